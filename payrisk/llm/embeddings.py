"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes the filters whose cosine with it is
large enough.  The directions are all concatenations of one codeword from each
of a few small random codes, so a vector finds every filter it passes by
list-decoding, without looking at the others.  Vectors that pass the same filter
are compared exactly.  The number of filters grows with the number of
vectors and the least cosine is set so that pairs at the threshold share a filter
with a probability of RECALL.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.components import connected_components
from payrisk.session import materialize, ship_package

COSINE = 0.9
RECALL = 0.998
#: Filters there are for each vector; more of them make fewer vectors share one by chance.
FILTERS_A_VECTOR = 64
#: Product codes, each over coordinates rotated anew; their misses are independent.
CODES = 16
#: Vectors of one filter compared in one block.
BLOCK = 1024


class CapFilters:
    """Filter directions: CODES product codes over blocks of rotated coordinates."""

    def __init__(self, dimensions: int, vectors: int, seed: int = 17):
        draw = np.random.default_rng(seed)
        wanted = max(64, FILTERS_A_VECTOR * vectors // CODES)
        blocks = next(m for m in range(min(2, dimensions), dimensions + 1) if wanted ** (1 / m) <= 2048 or m == dimensions)
        self.parts = np.array_split(np.arange(dimensions), blocks)
        self.size = int(np.ceil(wanted ** (1 / blocks)))
        self.codes = []
        for _ in range(CODES):
            rotation = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
            words = [draw.standard_normal((self.size, len(p))) for p in self.parts]
            words = [w / np.linalg.norm(w, axis=1, keepdims=True) / np.sqrt(blocks) for w in words]
            self.codes.append([rotation[:, p] @ w.T for p, w in zip(self.parts, words)])
        self.least = self._calibrate(draw, dimensions)

    def _calibrate(self, draw: np.random.Generator, dimensions: int, pairs: int = 500) -> float:
        """The largest least cosine at which RECALL of random pairs at the threshold share a filter."""
        x, y = draw.standard_normal((2, pairs, dimensions))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y = COSINE * x + y * np.sqrt(1 - COSINE**2) / np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-9)
        best = [max(self._best_shared(code, a, b) for code in self.codes) for a, b in zip(x, y)]
        return float(np.quantile(best, 1 - RECALL))

    @staticmethod
    def _best_shared(code: list[np.ndarray], a: np.ndarray, b: np.ndarray, keep: int = 48) -> float:
        """About the largest cosine that both vectors reach with one filter of a code."""
        both = np.zeros((1, 2))
        for words in code:
            cosines = np.stack([a @ words, b @ words], 1)
            cosines = cosines[np.argsort(-cosines.min(1))[:keep]]
            both = (both[:, None] + cosines[None]).reshape(-1, 2)
            both = both[np.argsort(-both.min(1))[:keep]]
        return both.min(1).max()

    def passed(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Numbers of all filters that each unit vector passes, ascending."""
        found = [[] for _ in vectors]
        for number, code in enumerate(self.codes):
            cosines = [vectors @ words for words in code]
            most = np.cumsum([c.max(1) for c in cosines[::-1]], 0)[::-1]  # reachable from each block on
            for i in np.flatnonzero(most[0] >= self.least):
                filters, sums = np.full(1, number, np.int64), np.zeros(1)
                for k, c in enumerate(cosines):
                    needed = self.least - (most[k + 1][i] if k + 1 < len(cosines) else 0.0)
                    own = np.flatnonzero(c[i] >= needed - sums.max())
                    total = sums[:, None] + c[i][own]
                    at, word = np.nonzero(total >= needed)
                    filters, sums = filters[at] * self.size + own[word], total[at, word]
                    if not len(sums):
                        break
                found[i].append(filters)
        return [np.sort(np.concatenate(f)) if f else np.zeros(0, np.int64) for f in found]


def _unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _filter_rows(classes: DataFrame, filters: CapFilters) -> DataFrame:
    """Each vector once for each filter it passes."""
    shared = classes.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                passed = shared.value.passed(_unit_vectors(part.column("embedding")))
                ends = np.concatenate([[0], np.cumsum([len(p) for p in passed])])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(passed)))],
                    [*part.schema.names, "filters"])

    return classes.mapInArrow(run, "node long, copies long, embedding array<float>, filters array<long>")


def _links_in_block(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, side: np.ndarray, own: int,
                    filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links among the vectors of one filter: nodes, the copies they link to, smallest node of each one's group.

    A pair counts at the first filter it shares only.  In a block of two
    sides, pairs within a side belong to another block.
    """
    near = vectors @ vectors.T >= COSINE
    np.fill_diagonal(near, False)
    if side.any() and not side.all():
        near &= side[:, None] != side[None]
    if not near.any():
        return ids[:0], copies[:0], ids[:0]
    earlier = [f[f < own] for f in filters]
    names, at = np.unique(np.concatenate(earlier), return_inverse=True)
    if len(names):
        member = np.zeros((len(ids), len(names)), np.float32)
        member[np.repeat(np.arange(len(ids)), [len(f) for f in earlier]), at] = 1
        near &= member @ member.T == 0
    label = ids.copy()
    a, b = np.nonzero(near)
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, label[b])
        if (label == before).all():
            break
    linked = near.any(1)
    return ids[linked], (near @ copies)[linked], label[linked]


def _compare(rows: DataFrame) -> DataFrame:
    """Links of each vector, by block of vectors that share a filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
            keys = np.stack([table.column(c).to_numpy() for c in ("filter", "low", "high")], 1)
            cuts = np.flatnonzero((np.diff(keys, axis=0) != 0).any(1)) + 1
            bounds = np.concatenate([[0], cuts, [len(keys)]])
            ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            vectors = _unit_vectors(table.column("embedding").combine_chunks())
            lists = table.column("filters").combine_chunks()
            flat, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            side = table.column("side").to_numpy()
            found = []
            for i, j in zip(bounds[:-1], bounds[1:]):
                if j - i > 1:
                    found.append(_links_in_block(ids[i:j], copies[i:j], vectors[i:j], side[i:j], keys[i, 0],
                                                 [flat[ends[k]:ends[k + 1]] for k in range(i, j)]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)],
                                                 ["node", "links", "near"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            keys = [held.column(c).to_numpy() for c in ("filter", "low", "high")]
            other = np.flatnonzero(np.logical_or.reduce([k != k[-1] for k in keys]))
            if len(other):  # the last block may go on in the next batch
                yield from blocks(held.slice(0, other[-1] + 1))
                held = held.slice(other[-1] + 1)
        if held:
            yield from blocks(held)

    return rows.mapInArrow(run, "node long, links long, near long")


def _links(classes: DataFrame, length: int) -> DataFrame:
    """Links of distinct vectors that all have one length."""
    passed = materialize(_filter_rows(classes, CapFilters(length, classes.count())), "passed-filters")
    hits = passed.select("node", F.explode("filters").alias("filter"))

    # Filters with many vectors are split into blocks; every two blocks meet in one place.
    sizes = (hits.groupBy("filter").count().where("count > 1")
             .select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    placed = (hits.join(sizes, "filter").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("node", "filter", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                      (F.col("block") > F.col("other")).alias("side"))
              .join(passed, "node"))
    return materialize(_compare(placed.repartition("filter", "low", "high").sortWithinPartitions("filter", "low", "high")),
                       "vector-links")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with a cosine of at least COSINE.

    One row a vector: ``vec_id``; ``n_links``, other vectors linked to it;
    ``component_id``, the smallest id reachable by links; ``kept``, whether that is
    its own.  Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing, others with vectors of their own length only.  Equal
    vectors are compared as one and count as often as they occur.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    usable = vectors.where("vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
                           "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    lengths = sorted(r["n"] for r in usable.select(F.size("embedding").alias("n")).distinct().collect())
    if not lengths:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    classes = materialize(usable.groupBy("embedding")
                          .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct-vectors")
    classes = classes.select("node", "copies", "embedding")
    found = reduce(DataFrame.union, [_links(classes.where(F.size("embedding") == n), n) for n in lengths])
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("near").alias("b")))
    state = (classes.join(links, "node", "left").join(groups, "node", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (vectors.join(state, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
