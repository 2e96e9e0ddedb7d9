"""Exact BM25 top-k search with block-max pruning.

Each partition of the documents is a shard with an inverted index of its own, in
blocks of consecutive documents.  A query first bounds the score of every block by the
largest contribution that each of its terms has there; blocks are scored from the
best bound down until no bound beats the k-th score found.  Document counts and
lengths are those of all documents, so the shards' results merge exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.corpus import text_slices, utf8_buffers
from payrisk.llm.shingles import PUNCTUATION, word_hashes
from payrisk.session import materialize, ship_package

K1, B = 1.2, 0.75
#: Documents a block of the index, and queries sent to the shards at a time.
BLOCK, QUERY_BLOCK = 64, 16_384


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct word hashes of each text and how often each occurs."""
    data, offsets = utf8_buffers(texts)
    for first, last in text_slices(offsets, 1 << 20):
        own = offsets[first:last + 1]
        words, counts = word_hashes(data[own[0]:own[-1]], own - own[0], PUNCTUATION)
        for part in np.split(words, np.cumsum(counts)[:-1]):
            yield np.unique(part, return_counts=True)


def term_table(docs: DataFrame) -> DataFrame:
    """Words of each text as parallel arrays of hashes and counts, with the text's length in words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                terms, counts = zip(*_terms(part.column("text")))
                ends = pa.array(np.concatenate([[0], np.cumsum([len(t) for t in terms])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([int(c.sum()) for c in counts], pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms).view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts), pa.int32()))],
                    ["doc_id", "words", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, words long, terms array<long>, counts array<int>")


class _Shard:
    """Inverted index of one partition: impacts by term and document, and their maxima by block."""

    def __init__(self, table: pa.Table, average: float):
        self.ids = table.column("doc_id").to_numpy()
        lists = table.column("terms").combine_chunks()
        terms = lists.flatten().to_numpy()
        docs = np.repeat(np.arange(len(table), dtype=np.int32), lists.value_lengths().to_numpy())
        counts = table.column("counts").combine_chunks().flatten().to_numpy()
        length = table.column("words").to_numpy() / max(average, 1e-9)
        impacts = (counts * (K1 + 1) / (counts + K1 * (1 - B + B * length[docs]))).astype(np.float32)
        order = np.argsort(terms, kind="stable")
        terms, self.docs, self.impacts = terms[order], docs[order], impacts[order]
        starts = np.flatnonzero(np.concatenate([[True], np.diff(terms) != 0])) if len(terms) else np.zeros(0, int)
        self.terms, self.starts = terms[starts], np.append(starts, len(terms))
        blocks = self.docs // BLOCK
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(terms) != 0) | (np.diff(blocks) != 0)])) if len(terms) else starts
        self.most = np.maximum.reduceat(self.impacts, cuts) if len(cuts) else self.impacts
        self.blocks, self.cuts = blocks[cuts], cuts
        self.block_starts = np.searchsorted(cuts, self.starts)

    @staticmethod
    def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """All positions of several ranges, one after the other."""
        sizes = ends - starts
        return np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents and their scores; ties go to the smaller id."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        if not len(at):
            return self.ids[:0], np.zeros(0)
        first, last = self.block_starts[at], self.block_starts[at + 1]
        parts = self._ranges(first, last)
        share = np.repeat(weights, last - first)
        blocks = self.blocks[parts]
        bounds = np.bincount(blocks, self.most[parts] * share, minlength=-(-len(self.ids) // BLOCK)) * (1 + 1e-6)
        order, done, least, step = np.argsort(-bounds), 0, 0.0, 4
        best_ids, best = self.ids[:0], np.zeros(0)
        while done < len(order) and bounds[order[done]] > 0 and bounds[order[done]] >= least:
            chosen = np.zeros(len(bounds), bool)
            chosen[[b for b in order[done:done + step] if bounds[b] >= least]] = True
            own = chosen[blocks]
            begins = self.cuts[parts[own]]
            ends = np.append(self.cuts, len(self.docs))[parts[own] + 1]
            postings = self._ranges(begins, ends)
            scores = np.bincount(self.docs[postings], self.impacts[postings] * np.repeat(share[own], ends - begins))
            hits = np.flatnonzero(scores)
            best_ids, best = np.concatenate([best_ids, self.ids[hits]]), np.concatenate([best, scores[hits]])
            top = np.lexsort([best_ids, -best])[:k]
            best_ids, best = best_ids[top], best[top]
            least = best[-1] if len(best) == k else 0.0
            done, step = done + step, step * 4
        return best_ids, best


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the highest BM25 score for each query text.

    ``docs`` and ``queries`` have ``doc_id`` and ``text``.  One row a hit: ``query_id``,
    ``doc_id``, ``score``, ``rank``.  A query's repeated words count as often as they occur.  Documents
    without a word of the query are no hits, so a query may have fewer than k or none; ties
    go to the smaller id.  Repeated queries are answered once, repeated documents are hits each.
    """
    ship_package(docs.sparkSession)
    spark = docs.sparkSession
    index = materialize(term_table(docs.where("doc_id is not null")), "term-table")
    size = index.agg(F.count("*").alias("docs"), F.avg("words").alias("average")).first()
    asked = materialize(term_table(queries.where("doc_id is not null").dropDuplicates(["doc_id"])), "query-terms")
    wanted = asked.select(F.explode("terms").alias("term")).distinct()
    held = (index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).join(wanted, "term")
            .select("term", F.log(1 + (size["docs"] - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("idf")))
    weighed = materialize(
        asked.select("doc_id", F.explode(F.arrays_zip("terms", "counts")).alias("t")).select("doc_id", "t.terms", "t.counts")
        .join(held, F.col("terms") == F.col("term"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("term", (F.col("idf") * F.col("counts")).cast("float").alias("weight"))).alias("terms"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(-(-max(1, asked.count()) // QUERY_BLOCK)))), "weighed-queries")

    def answer(part: int) -> DataFrame:
        """Hits of one block of queries in every shard."""
        rows = weighed.where(F.col("part") == part).select("doc_id", "terms").toArrow()
        lists = rows.column("terms").combine_chunks()
        flat = lists.flatten()
        shared = spark.sparkContext.broadcast((rows.column("doc_id").to_numpy(), lists.value_lengths().to_numpy(),
                                               flat.field("term").to_numpy(), flat.field("weight").to_numpy()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            batches = list(batches)
            if not batches:
                return
            shard = _Shard(pa.Table.from_batches(batches), size["average"] or 1.0)
            names, sizes, terms, weights = shared.value
            if not len(shard.terms):
                return
            ends = np.cumsum(sizes)
            found = [(name, *shard.search(terms[end - n:end], weights[end - n:end], k)) for name, n, end in zip(names, sizes, ends)]
            for first in range(0, len(found), 10_000):
                part = found[first:first + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in part], [len(i) for _, i, _ in part]), pa.int64()),
                     pa.array(np.concatenate([i for _, i, _ in part]), pa.int64()),
                     pa.array(np.concatenate([s for _, _, s in part]), pa.float64())], ["query_id", "doc_id", "score"])

        return materialize(index.mapInArrow(run, "query_id long, doc_id long, score double"), "shard-hits")

    parts = [r["part"] for r in weighed.select("part").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], "query_id long, doc_id long, score double, rank int")
    hits = answer(parts[0])
    for part in parts[1:]:
        hits = hits.union(answer(part))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
