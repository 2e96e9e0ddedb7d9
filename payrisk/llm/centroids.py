"""Exact k-means over whole-number vectors that rescans only vectors whose cluster may have changed.

A vector keeps a lower bound of its distance to every centroid but its own.
When centroids move, the bound falls by what the distance can have shrunk for
any vector in the cluster's sphere, which plane geometry shows to be less than
the whole move.  A vector nearer to its own centroid than the bound stays; all others are
compared with every centroid, in whole numbers, so the result is that of plain k-means.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import materialize, ship_package

#: Components reach less than this after scaling, so that squared distances are exact in 64 bits.
LARGEST = 2**22
#: More than the rounding error of any distance or bound.
SLACK = 1e-5


def bound_losses(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, the most that a vector in its sphere can have come nearer to another centroid.

    ``radius`` is the largest distance of a cluster's vectors from its old
    centroid.  Points that came nearer to a centroid by the same length lie on a
    hyperbola whose foci are the centroid's old and new place; inside its
    asymptotes, so the gain is below the move times the cosine of the angle between the move and
    the point, seen from the middle of the move.  The smallest such angle in
    the sphere gives the bound.
    """
    move = new - old
    length = np.linalg.norm(move, axis=1)
    seen = old[:, None] - (old + new)[None] / 2
    distance = np.linalg.norm(seen, axis=2)
    along = np.einsum("ijd,jd->ij", seen, move) / np.maximum(length * distance, 1e-300)
    half_width = np.where(distance > radius[:, None],
                          np.arcsin(np.minimum(radius[:, None] / np.maximum(distance, 1e-300), 1)), np.pi)
    angle = np.clip(np.arccos(np.clip(along, -1, 1)) - half_width, 0, np.pi / 2)
    losses = length * np.cos(angle)
    np.fill_diagonal(losses, 0)
    return losses.max(1) + SLACK


def _assign(vectors: DataFrame, centroids: np.ndarray, losses: np.ndarray) -> DataFrame:
    """Give each vector its nearest centroid, scanning those whose bound leaves it open."""
    squares = (centroids**2).sum(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
            cluster = batch.column("cluster").to_numpy().copy()
            bound = batch.column("bound").to_numpy() - losses[cluster]
            distance = ((x - centroids[cluster])**2).sum(1)
            open_ = np.flatnonzero(np.sqrt(distance) + SLACK >= bound)
            every = (x[open_]**2).sum(1)[:, None] - 2 * (x[open_] @ centroids.T) + squares
            cluster[open_] = every.argmin(1)
            distance[open_] = every.min(1)
            np.put_along_axis(every, cluster[open_][:, None], np.iinfo(np.int64).max, 1)
            bound[open_] = np.sqrt(every.min(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cluster), pa.array(bound), pa.array(distance),
                 pa.array(np.isin(np.arange(len(x)), open_))],
                ["vec_id", "vector", "cluster", "bound", "distance", "scanned"])

    return materialize(vectors.mapInArrow(
        run, "vec_id long, vector array<int>, cluster int, bound double, distance long, scanned boolean"), "clusters")


def _totals(assigned: DataFrame, clusters: int, dimensions: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, largest squared distance and component sums of each cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, far = np.zeros((2, clusters), np.int64)
        sums = np.zeros((clusters, dimensions), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            n += np.bincount(cluster, minlength=clusters)
            np.maximum.at(far, cluster, batch.column("distance").to_numpy())
            np.add.at(sums, cluster, batch.column("vector").flatten().to_numpy().reshape(len(batch), dimensions))
        values = np.concatenate([n[:, None], far[:, None], sums], 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(clusters, dtype=np.int32)), pa.array(list(values))],
                                         ["cluster", "totals"])

    parts = assigned.select("cluster", "distance", "vector").mapInArrow(run, "cluster int, totals array<long>")
    rows = (parts.select("cluster", F.posexplode("totals")).groupBy("cluster", "pos")
            .agg(F.when(F.col("pos") == 1, F.max("col")).otherwise(F.sum("col")).alias("total")).collect())
    totals = np.zeros((clusters, dimensions + 2), np.int64)
    for r in rows:
        totals[r["cluster"], r["pos"]] = r["total"]
    return totals[:, 0], totals[:, 1], totals[:, 2:]


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2) -> DataFrame:
    """Cluster vectors (``vec_id``, ``embedding``) around centroids with whole-number components.

    Components x become floor(scale * x).  The first centroids are the vectors
    whose ``seed:vec_id`` has the smallest SHA-256.  Each round assigns every vector to its nearest
    centroid (ties: the smaller number) and moves each centroid to the floor of
    its vectors' mean; a centroid without vectors stays.  Then vectors are assigned once more.

    One row a vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (sums of it in the cluster and overall; null beyond 64 bits),
    ``centroid_sha256`` of the centroid's components joined by commas, and ``scanned``, whether the last
    round compared it with all centroids.  Left out are vectors that are null, of
    another length, or hold null, non-finite or huge components (``LARGEST`` or more after scaling).
    Repeated rows count each; rows without id are clustered but start no cluster
    unless too few others exist.  Fewer vectors than ``clusters`` make fewer clusters.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = materialize(
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"))
        .where((F.size("x") == dimensions)
               & F.forall("x", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST / scale), F.lit(False))))
        .select("vec_id", F.transform("x", lambda x: F.floor(scale * x).cast("int")).alias("vector"),
                F.lit(0).alias("cluster"), F.lit(float("-inf")).alias("bound")), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.select("vector", order.alias("order")).orderBy(F.col("order").asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([r["vector"] for r in first.collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return whole.select("vec_id", "cluster", *[F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"), F.lit(False).alias("scanned"))

    assigned, losses = whole, np.zeros(len(centroids))
    for _ in range(rounds):
        assigned = _assign(assigned, centroids, losses)
        n, far, sums = _totals(assigned, len(centroids), dimensions)
        moved = np.where(n[:, None] > 0, sums // np.maximum(n, 1)[:, None], centroids)
        centroids, losses = moved, bound_losses(centroids, moved, np.sqrt(far) + SLACK)
    assigned = _assign(assigned, centroids, losses)

    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    final = (inertia.crossJoin(inertia.agg(F.try_sum("cluster_inertia").alias("inertia")))
             .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    return (assigned.join(F.broadcast(final), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "scanned"))
