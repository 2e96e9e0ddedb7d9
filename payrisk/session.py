"""Session settings the jobs are tuned for, and where jobs keep their state.

Jobs that must cut lineage or keep stream checkpoints write under the
session's ``spark.checkpoint.dir``: on a cluster that is a shared folder every
executor can reach.  A folder is only chosen here when the session names none
(local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "payrisk") -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE on)."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is created and
    recorded in the session so later calls agree.  A cluster must name one:
    its executors don't share local folders.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="payrisk-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per context).

    Jobs that run Python on executors (Arrow-batched pandas functions) pickle
    references to this package's functions; when the package is not
    installed on the workers, a zip of it is distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_payrisk_shipped", False):
        return
    import shutil
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="payrisk-pkg-")
    base = os.path.join(staging, "payrisk")
    archive = shutil.make_archive(base, "zip", root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    sc._payrisk_shipped = True


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where one intermediate result feeds several branches of a job: the
    branches then scan compact, column-pruned files instead of recomputing
    the intermediate, and the lineage is cut.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pin_utc(spark: SparkSession) -> None:
    """Payment times are UTC: make the session read and write them in UTC.

    Hours, weekdays, hour buckets and the parsing of zone-less time texts all
    follow the session time zone, so every reader pins it before use.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
