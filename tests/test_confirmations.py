"""Confirmed labels merged into the history, and terminals where cards may have been copied."""

import datetime as dt
import random

import pytest

from payrisk.plans import confirmations
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

HISTORY = ("transaction_id string, user_id long, amount double, terminal_id long, timestamp timestamp, "
           "tx_count_1h int, target_fraud int")
START = dt.datetime(2025, 3, 1)


def test_confirmed_labels_correct_and_extend_the_history(spark):
    history = spark.createDataFrame([("a", 1, 5.0, 7, START, 2, 0), ("b", None, None, None, None, None, 1),
                                     ("c", 3, 1.0, 7, START, 1, 0)], HISTORY)
    later = START + dt.timedelta(days=1)
    feedback = spark.createDataFrame(
        [(1, "a", 5.0, 0, START), (2, "a", 5.0, 1, later), (3, "b", 2.0, 1, None), (4, "c", 1.0, None, later),
         (5, "live", 8.5, 1, later), (6, "LIVE", 9.0, 1, later), (7, "gone", 1.0, 0, later)],
        "id long, transaction_id string, amount double, confirmed_fraud int, confirmed_at timestamp")
    payments = spark.createDataFrame([("live", 4, None, START), ("a", 9, 9, later), ("other", 5, 5, START)],
                                     "transaction_id string, user_id long, terminal_id long, event_time timestamp")
    merged = confirmations.merge_labels(history, feedback, payments)
    assert {r.transaction_id: tuple(r)[1:] for r in merged.collect()} == {
        "a": (1, 5.0, 7, START, 2, 1, "relabelled"),
        "b": (None, None, None, None, None, 1, "unchanged"),
        "c": (3, 1.0, 7, START, 1, 0, "unchanged"),
        "live": (4, 8.5, None, START, None, 1, "added")}
    again = confirmations.merge_labels(merged.drop("change"), feedback, payments)
    assert {r.change for r in again.collect()} == {"unchanged"}
    assert sorted(map(str, again.drop("change").collect())) == sorted(map(str, merged.drop("change").collect()))


def brute_force(rows, hours):
    found = {}
    for _, user, _, terminal, at, _, fraud in rows:
        if fraud or None in (user, terminal, at):
            continue
        hit = any(f[6] == 1 and f[1] == user and f[3] not in (None, terminal) and f[4] is not None
                  and dt.timedelta(0) < f[4] - at <= dt.timedelta(hours=hours) for f in rows)
        found.setdefault(terminal, {}).setdefault(user, []).append(hit)
    return {t: (len(users), sum(any(h) for h in users.values())) for t, users in found.items()}


@pytest.mark.parametrize("seed", range(3))
def test_victims_equal_a_search_over_all_pairs(spark, seed):
    # Made-up payments on an hourly grid, with ties, nulls and frauds exactly at the edge of the period.
    draw = random.Random(seed)
    rows = [(str(i), draw.choice([1, 1, 1, 2, 3, 4, 5, None]), 1.0, draw.choice([1, 1, 2, 3, None]),
             draw.choice([START + dt.timedelta(hours=draw.randrange(60)), START, None]), 1,
             int(draw.random() < 0.15)) for i in range(150)]
    got = confirmations.victims_by_terminal(spark.createDataFrame(rows, HISTORY), hours=6)
    assert {r.terminal_id: (r.visitors, r.victims) for r in got.collect()} == brute_force(rows, 6)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_compromised_terminals_equal_their_statement(spark, scale):
    assert_same_rows(confirmations.compromised_terminals(spark, data_dir(scale)), duck(scale),
                     confirmations.COMPROMISED_TERMINALS_SQL)


def test_merged_history_is_written_for_the_next_retraining(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path / "history")
    merged = confirmations.confirmed_label_merge(spark, root, out)
    ids = [r.transaction_id for r in merged.collect()]
    assert len(ids) == len(set(ids)) and spark.read.parquet(out).count() == len(ids)
