"""Command line for scheduled and on-demand runs.

    python -m payrisk.cli retrain --root /data/payments --out /data/models --as-of 2025-06-16
    python -m payrisk.cli screen --upload upload.csv --log /data/detections --upload-id u-42
    python -m payrisk.cli stream --root /data/payments --folder /data/live

``retrain`` is the daily job (a rerun for the same day replaces that day's
outputs); ``screen`` screens one uploaded file on demand; ``stream`` starts
the live stages as long-running queries.  With ``retrain --deploy DIR`` and
``stream --bundles DIR`` the scorer takes up each new bundle while it runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os

from payrisk.session import local_session
from payrisk.sources.bundle import deploy_bundle, load_bundle


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payrisk")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("retrain")
    r.add_argument("--root", required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--as-of", default=None)
    r.add_argument("--deploy", default=None, help="folder where live scorers look for new bundles")
    s = sub.add_parser("screen")
    s.add_argument("--upload", required=True)
    s.add_argument("--log", required=True)
    s.add_argument("--upload-id", required=True)
    t = sub.add_parser("stream")
    t.add_argument("--root", required=True)
    t.add_argument("--folder", required=True)
    t.add_argument("--trigger-seconds", type=int, default=10)
    t.add_argument("--key-file", default=None, help="file with the 32-byte key of a sealed topic")
    t.add_argument("--bundles", default=None, help="folder where retrained bundles are deployed")
    t.add_argument("--shadow", action="store_true", help="let every payment pass, record what would have fired")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    if args.command == "retrain":
        from payrisk.plans import retraining
        day = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
        as_of = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        retraining.daily_retraining(spark, args.root, args.out, as_of).show(truncate=False)
        if args.deploy:
            saved = os.path.join(args.out, as_of.strftime("%Y-%m-%d"), "bundle")
            deploy_bundle(spark, load_bundle(spark, saved), args.deploy)
    elif args.command == "screen":
        from payrisk.plans import screening
        from payrisk.sources.tables import read_transactions
        upload = read_transactions(spark, args.upload, "csv")
        screening.screen_and_log(upload, args.log, args.upload_id).show(truncate=False)
    else:
        from payrisk.streaming import jobs
        key = None
        if args.key_file:
            with open(args.key_file, "rb") as file:
                key = file.read()
        queries = [jobs.run_gateway(spark, args.root, args.folder, once=False, key=key),
                   jobs.run_first_arrivals(spark, args.folder, once=False),
                   jobs.run_velocity(spark, args.folder, once=False),
                   jobs.run_windows(spark, args.folder, once=False,
                                    trigger_seconds=args.trigger_seconds),
                   jobs.run_scoring(spark, args.root, args.folder, once=False,
                                    trigger_seconds=args.trigger_seconds, bundles=args.bundles,
                                    shadow=args.shadow)]
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
