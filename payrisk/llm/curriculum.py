"""Mix sources to target weights that change over training, in Spark's own functions only.

A source's schedule gives its weight at points of the training time 0 to 1,
linear in between.  The area below it is the source's share of the mix.  A
document's place in its source, counted in words, is the demand at which its turn comes;
inverting the schedule's running area turns that into a training time, by which all
documents are sorted.  At any time the mix thus follows the weights of that time.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights at the start and end of training that sources take in turn: fading out, steady, growing; 1, 2 and 3 on average.
CYCLE = [(1.5, 0.5), (2.0, 2.0), (1.5, 4.5)]


def cycling_schedule(docs: DataFrame, source: str = "source", cycle: list[tuple[float, float]] | None = None) -> DataFrame:
    """A schedule (``source``, ``at``, ``weight``) that gives sources the weights of ``cycle`` in turn.

    Sources follow in code-point order, null last.  The list of distinct sources is numbered in one task.
    """
    ends = F.array(*[F.array(*[F.lit(float(w)) for w in pair]) for pair in cycle or CYCLE])
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select(F.col(source).alias("source")).distinct().withColumn("turn", F.pmod(number, F.size(ends)))
            .select("source", F.posexplode(F.get(ends, F.col("turn"))).alias("at", "weight"))
            .select("source", F.col("at").cast("double").alias("at"), "weight"))


def _areas(schedule: DataFrame) -> DataFrame:
    """Each source's whole area, and the stretches between its points with the area before them."""
    later = Window.partitionBy("source").orderBy("at")
    area = (F.col("until") - F.col("at")) * (F.col("weight") + F.col("end")) / 2
    return (schedule.select("source", "at", "weight", F.lead("at").over(later).alias("until"), F.lead("weight").over(later).alias("end"))
            .where("until > at")
            .withColumn("area", area)
            .withColumn("before", F.sum("area").over(later) - F.col("area"))
            .where("area > 0")
            .groupBy("source").agg(F.sum("area").alias("weight"), F.sort_array(F.collect_list(F.struct(
                "before", "at", F.col("weight").alias("start"),
                ((F.col("end") - F.col("weight")) / (F.col("until") - F.col("at"))).alias("slope")))).alias("stretches")))


def _time_of(demand: Column, stretches: Column) -> Column:
    """Training time at which a schedule's running area reaches ``demand``."""
    stretch = F.try_element_at(F.filter(stretches, lambda s: s["before"] <= demand), F.lit(-1))
    rest = demand - stretch["before"]
    speed = F.sqrt(F.greatest(stretch["start"] * stretch["start"] + 2 * stretch["slope"] * rest, F.lit(0.0)))
    return stretch["at"] + F.when(rest > 0, 2 * rest / (stretch["start"] + speed)).otherwise(0.0)


def source_targets(sizes: DataFrame, schedule: DataFrame, most: int = 3) -> DataFrame:
    """Words the mix takes of each source: shares by schedule area, up to ``most`` times its size.

    ``sizes`` has ``source`` and ``source_size``.  What a source can't give is shared among the others by
    weight, until none is above its limit: a common level per weight, found where the sources in
    order of limit per weight stop being exhausted.  One task handles the list of sources.
    """
    weighted = (sizes.alias("s").join(_areas(schedule).alias("w"), F.expr("s.source <=> w.source"), "left")
                .select("s.source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"), "stretches")
                .withColumn("limit", F.lit(float(most)) * F.col("source_size"))
                .withColumn("ratio", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight"))))
    all_, order = Window.partitionBy(), Window.orderBy(F.col("ratio").asc_nulls_first(), "source")
    given = F.when(F.col("weight") > 0, F.col("limit")).otherwise(0.0)
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    before = F.coalesce(F.sum(given).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = F.max(F.when(F.col("ratio") >= F.col("here"), F.col("here"))).over(all_)
    return (weighted.withColumn("here", F.when(F.col("weight") > 0, (F.sum("source_size").over(all_) - before) / rest))
            .withColumn("level", level)
            .select("source", "source_size", "weight", "stretches",
                    F.when(F.col("weight") > 0, F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
                    .otherwise(0.0).alias("target")))


def mix_documents(docs: DataFrame, schedule: DataFrame, most: int = 3, seed: int = 0) -> DataFrame:
    """Training order of ``docs`` (``doc_id``, ``source``, ``text``) that follows a weight schedule.

    One row for each time a document is taken, sorted by ``position`` (training time, 0 to 1):
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` (words the mix takes of the source),
    ``repeat`` (0 for the first time) and ``words`` taken.  A source is gone through in hashed order,
    again from the start when exhausted, ``most`` times at most.  Its last document is cut, so that the words taken add up
    to the rounded target.  Documents that aren't taken, null and empty texts among them, come last, once, with 0 words and null
    ``repeat`` and ``position``.

    ``schedule`` has rows (``source``, ``at``, ``weight``); null is a source like any other, one without
    schedule isn't taken.  Repeated rows count each.  Equal input gives equal output,
    however it is partitioned.  Other columns are ignored.
    """
    rows = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                   F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")), "document-sizes")
    # About as many buckets of keys as rows in each: neither their list nor one of them is ever large.
    bits = math.ceil(math.log2(max(1, rows.count())) / 2)
    rows = rows.withColumn("bucket", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long"))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), schedule, most)
    in_source = Window.partitionBy("source").orderBy("bucket")
    placed = (buckets.withColumn("before", F.sum("words").over(in_source) - F.col("words")).alias("b")
              .join(targets.alias("t"), F.expr("b.source <=> t.source"))
              .select("b.source", "bucket", "before", "source_size", "weight", "stretches", "target"))

    in_bucket = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.round("target").cast("long")
    repeats = F.when((F.col("size") > 0) & (F.col("start") < wanted),
                     F.sequence(F.lit(0).cast("long"), F.floor((wanted - F.col("start") - 1) / F.col("source_size"))))
    first_word = F.col("start") + F.col("repeat") * F.col("source_size")
    return (rows.withColumn("until", F.sum("size").over(in_bucket)).alias("r")
            .join(placed.alias("p"), F.expr("r.source <=> p.source and r.bucket = p.bucket"))
            .select("doc_id", "r.source", "size", "key", "source_size", "target", "weight", "stretches",
                    (F.col("before") + F.col("until") - F.col("size")).alias("start"))
            .select("*", F.explode_outer(repeats).alias("repeat"))
            .select("doc_id", "source", "size", "source_size", "target", "repeat",
                    F.when(F.col("repeat").isNull(), 0).otherwise(F.least("size", wanted - first_word)).cast("long").alias("words"),
                    _time_of(first_word / F.col("target") * F.col("weight"), F.col("stretches")).alias("position"), "key")
            .orderBy(F.col("position").asc_nulls_last(), "key", "doc_id").drop("key"))
