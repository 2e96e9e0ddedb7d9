"""Similarity join of documents on the Jaccard similarity of their word shingles.

Signatures come from token-combination prefixes.  All documents order their
shingles alike, rare ones first.  A document indexes the shortest prefix of that
order that it must share with any similar document: rare shingles count one by
one, frequent ones in pairs, for which the prefix is extended.  Documents that
share a signature are verified on their full shingle sets.

Documents with equal sets are joined as one.  Of a group that shares a
signature, members are first verified against common pivots; pairs are only
compared where these leave the group in more than one component.  So a large
group of near copies costs a few links a document, and no link is lost that
connects different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.llm.shingles import mix, shingle_set, text_shingles
from payrisk.operators.components import connected_components
from payrisk.session import materialize, ship_package

#: Link when 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Counters of the frequency sketch (4 bytes each) and counters a row while it is summed.
SKETCH_BITS, CHUNK_BITS = 22, 14

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, chunk int, counts binary"


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets of shingles apart, as two signed integers."""
    sums = np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)])
    return tuple(sums.view(np.int64).tolist())


def profile_documents(docs: DataFrame) -> DataFrame:
    """Set size and fingerprint of each document, and each task's counts of shingles by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in PROFILE.split(", ")]
        counts, pending, waiting = np.zeros(1 << SKETCH_BITS, np.uint32), [], 0

        def count() -> None:
            nonlocal waiting
            slots = (np.concatenate(pending) & np.uint64(len(counts) - 1)).astype(np.int64)
            counts[:] += np.bincount(slots, minlength=len(counts)).astype(np.uint32)
            pending.clear()
            waiting = 0

        for batch in batches:
            rows = []
            for shingles in text_shingles(batch.column("text")):
                own = shingle_set(shingles)
                rows.append((len(own), *_fingerprint(own)))
                pending.append(own)
                waiting += len(own)
                if waiting > 1 << 21:
                    count()
            none = pa.nulls(len(rows))
            size, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 none.cast(pa.int32()), none.cast(pa.binary())], names)
        if pending:
            count()
        for chunk, part in enumerate(counts.reshape(-1, 1 << CHUNK_BITS)):
            if part.any():
                none = pa.nulls(1, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none, none, none, pa.array([chunk], pa.int32()), pa.array([zstandard.compress(part.tobytes(), 1)], pa.binary())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PROFILE)


def shingle_frequencies(profile: DataFrame) -> np.ndarray:
    """Upper bounds of how many documents hold a shingle, by the low bits of its hash.

    The array has ``2 ** SKETCH_BITS`` counters however many documents there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, part in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zstandard.decompress(part), np.uint32)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()),
                                              pa.array([s.astype(np.uint32).tobytes() for s in sums.values()], pa.binary())],
                                             ["chunk", "counts"])

    total = np.zeros((1 << SKETCH_BITS - CHUNK_BITS, 1 << CHUNK_BITS), np.uint32)
    for row in (profile.where("chunk is not null").select("chunk", "counts").repartition("chunk")
                .mapInArrow(add, "chunk int, counts binary").collect()):
        total[row["chunk"]] += np.frombuffer(row["counts"], np.uint32)
    return total.ravel()


def prefix_signatures(shingles: np.ndarray, frequency: np.ndarray, frequent_from: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of an ascending set of distinct shingles, and how many shingles go before each.

    Let the set have n shingles, of which a similar set lacks at most
    ``missing``.  Rare shingles are signatures themselves, frequent ones
    fall into groups and each pair in a group is a signature.  A similar set
    that shares no signature lacks every rare shingle of the prefix and
    all but one of each group, so the prefix ends where these are more than
    ``missing``.  The number of groups depends on the set's size class; sets
    of neighbouring classes meet in the upper one, so each set uses two.
    The lowest bit of a signature tells pairs (1) from single shingles (0).

    The second array counts, for each signature, the shingles that a set
    lacks which shares this signature but none before it.
    """
    n = len(shingles)
    if not n:
        return shingles, np.zeros(0, np.int32)
    needed = n - -(-PERCENT * n // 100) + 1
    seen = frequency[shingles & np.uint64(len(frequency) - 1)]
    rare = shingles[seen < frequent_from]
    if len(rare) >= needed:
        order = np.argsort(seen[seen < frequent_from], kind="stable")
        return rare[order[:needed]] & ~np.uint64(1), np.arange(needed, dtype=np.int32)
    frequent = shingles[seen >= frequent_from]
    frequent = frequent[np.argsort(seen[seen >= frequent_from], kind="stable")]
    rare = rare[np.argsort(seen[seen < frequent_from], kind="stable")]
    parts, lacked = [rare & ~np.uint64(1)], [np.arange(len(rare))]
    size_class = int(np.log(n) / np.log(100 / PERCENT) + 1e-9)
    for level in (size_class, size_class + 1):
        groups = max(1, int((100 / PERCENT) ** level / 8))
        group = (mix(frequent) % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        opens = np.concatenate([[True], np.diff(group[order]) != 0])
        counts = np.ones(len(frequent), np.int64)
        counts[order[opens]] = 0  # the first shingle of a group makes no pair yet
        before = len(rare) + np.cumsum(counts) - counts
        end = np.searchsorted(before + counts, needed) + 1
        order = order[order < end]
        tag = mix(np.uint64(level) + np.arange(1, 2, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
        for step in range(1, len(order)):
            same = group[order[step:]] == group[order[:-step]]
            if not same.any():
                break
            x, y = frequent[order[step:]][same], frequent[order[:-step]][same]
            parts.append(mix((x ^ y) + mix(np.maximum(x, y)) + tag) | np.uint64(1))
            lacked.append(before[order[step:]][same])
    return np.concatenate(parts), np.concatenate(lacked).astype(np.int32)


def document_signatures(docs: DataFrame, frequency: np.ndarray) -> DataFrame:
    """Fingerprint and signatures of each document.

    ``lacked`` is null where it would count up from 0, as it does for most documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequency)
    frequent_from = int(4 * frequency.mean() + 256)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            for first in range(0, len(batch), 1024):
                sets = [shingle_set(s) for s in text_shingles(texts[first:first + 1024])]
                prints = [_fingerprint(s) for s in sets]
                signatures, lacked = zip(*[prefix_signatures(s, shared.value, frequent_from) for s in sets])
                ends = np.concatenate([[0], np.cumsum([len(s) for s in signatures])])
                counts = [None if np.array_equal(x, np.arange(len(x))) else x for x in lacked]
                yield pa.RecordBatch.from_arrays(
                    [ids[first:first + 1024], pa.array([a for a, _ in prints], pa.int64()),
                     pa.array([b for _, b in prints], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signatures).view(np.int64))),
                     pa.array(counts, pa.list_(pa.int32()))],
                    ["doc_id", "set_a", "set_b", "signatures", "lacked"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, set_a long, set_b long, signatures array<long>, lacked array<int>")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = batch.column("text"), batch.column("doc_id")
            for first in range(0, len(batch), 1024):
                sets = [shingle_set(s).view(np.int64) for s in text_shingles(texts[first:first + 1024])]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                yield pa.RecordBatch.from_arrays(
                    [ids[first:first + 1024],
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))],
                    ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    The pairs are written first: knowing their size, Spark sends few pairs to
    the sets instead of shuffling the sets.
    """
    pairs = materialize(pairs, "candidate-pairs")
    common = F.size(F.array_intersect("x", "y")).cast("long")
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common))
            .select("a", "b"))


def _promising(size: str, lacked: str, other_size: str, other_lacked: str) -> Column:
    """Whether two sets may be similar, if this is the first signature they share.

    They have at most the shingles in common that neither is known to lack.
    """
    return F.expr(f"""{100 + PERCENT} * least({size} - {lacked}, {other_size} - {other_lacked})
                      >= {PERCENT} * ({size} + {other_size})""")


def _shared_signatures(signatures: DataFrame) -> DataFrame:
    """Rows whose signature another document of comparable size may have.

    A frequent shingle's pairs all stay.  A rare shingle is in fewer documents than
    the frequency sketch says, which bounds its window; the nearest sizes
    before and after a document's own tell whether any is comparable.
    """
    frequent = F.col("signature").bitwiseAND(F.lit(1)) == 1
    group = Window.partitionBy("signature", "apart").orderBy("n_shingles")
    size = F.col("n_shingles")
    return (signatures.withColumn("apart", F.when(frequent, F.col("doc_id")))
            .withColumn("smaller", F.lag("n_shingles").over(group))
            .withColumn("larger", F.lead("n_shingles").over(group))
            .where(frequent | (F.col("smaller") * 100 >= size * PERCENT) | (size * 100 >= F.col("larger") * PERCENT))
            .select("signature", "doc_id", "n_shingles", "lacked"))


def _open_groups(shared: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of the signature groups that the links leave in more than one component."""
    found = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    rows = materialize(shared.join(found, "doc_id", "left")
                       .withColumn("component", F.coalesce("component", "doc_id")), "grouped-signatures")
    split = (rows.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x < y").select("signature"))
    return rows.join(split, "signature")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by a similarity of at least PERCENT / 100.

    One row a document: ``doc_id``, ``n_shingles`` (size of its shingle set) and
    ``component_id`` (smallest id reachable by links, its own included).  Texts
    without words have no shingles and link with nothing.  Rows with the same
    id are one document, linked by whichever of its texts is similar.  Rows without an
    id take no part in links; their ``component_id`` is null.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profile = materialize(profile_documents(docs), "shingle-profile")
    frequency = shingle_frequencies(profile)
    sizes = profile.where("chunk is null").select("doc_id", "n_shingles", "set_a", "set_b")

    # Documents with equal sets are one class, which its smallest id stands for.
    classes = (sizes.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
               .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles")))
    first = classes.withColumnRenamed("first_id", "doc_id")
    signatures = (document_signatures(docs, frequency).join(first, ["doc_id", "set_a", "set_b"])
                  .select("doc_id", "n_shingles", "lacked", F.posexplode("signatures").alias("place", "signature"))
                  .withColumn("lacked", F.coalesce(F.get("lacked", "place"), "place")).drop("place"))
    shared = materialize(_shared_signatures(signatures), "shared-signatures")
    wanted = shared.select("doc_id").distinct()
    sets = materialize(_shingle_sets(docs.join(wanted, "doc_id", "left_semi")), "shingle-sets")

    # Two pivots a group, verified together, so that the sets are read once for both.
    columns = ("doc_id", "n_shingles", "lacked")
    pivots = shared.groupBy("signature").agg(F.array(*[
        F.struct(*[F.min_by(c, order).alias(f"pivot_{c}") for c in columns])
        for order in (F.col("doc_id"), F.xxhash64("doc_id"))]).alias("pivots"))
    pairs = (shared.join(pivots.select("signature", F.inline("pivots")), "signature").where("doc_id <> pivot_doc_id")
             .where(_promising("n_shingles", "lacked", "pivot_n_shingles", "pivot_lacked"))
             .select(F.least("doc_id", "pivot_doc_id").alias("a"), F.greatest("doc_id", "pivot_doc_id").alias("b")).distinct())
    links = materialize(_verified(pairs, sets), "similar-pairs")
    groups, columns = _open_groups(shared, links), (*columns, "component")
    # Of any two components in a group, one is not the group's first.
    lowest = groups.groupBy("signature").agg(F.min("component").alias("lowest"))
    others = (groups.join(lowest, "signature").where("component <> lowest")
              .select("signature", *[F.col(c).alias(f"other_{c}") for c in columns]))
    pairs = (groups.join(others, "signature").where("component <> other_component")
             .where(_promising("n_shingles", "lacked", "other_n_shingles", "other_lacked"))
             .select(F.least("doc_id", "other_doc_id").alias("a"), F.greatest("doc_id", "other_doc_id").alias("b")).distinct())
    links = links.union(_verified(pairs, sets))

    same_id = sizes.join(classes.drop("n_shingles"), ["set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = connected_components(links.union(same_id))
    return (sizes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def drop_similar(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each similar group is kept.

    The document with the smallest id stays; of several rows with that id, one.
    Rows without an id or without words are like no other and stay.
    """
    groups = similar_documents(docs.select("doc_id", "text"))
    stay = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id"))
            .agg(F.count("*").alias("kept_rows")))
    found = docs.join(stay, docs["doc_id"].cast("long") == stay["kept_id"])
    single = found.where(stay["kept_rows"] == 1).select(docs["*"])
    repeated = found.where(stay["kept_rows"] > 1).select(docs["*"]).dropDuplicates(["doc_id"])
    return single.union(repeated).union(docs.where("doc_id is null"))
