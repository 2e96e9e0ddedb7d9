"""Connected components of a link table, for graphs larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import materialize


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest node reachable from each linked node: rows (``node``, ``component``).

    ``links`` has long columns ``a`` and ``b``; direction, repeats, nulls and
    self-links don't matter.  Each round points every node at the smallest
    node among its neighbours, first for the larger neighbours, then for the
    smaller ones, until the links form stars around the smallest nodes.  Minima
    are aggregated before the shuffle and joined back, so a node with any number of
    links is never gathered in one task.  Rounds are cut by written tables.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), "links")
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u")
        edges = materialize(small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(lowest.select("u", F.col("m").alias("v"))).distinct(), "links")
        # Stars: each node has one link, to a node that has none itself.
        centres = edges.select(F.col("v").alias("u"), F.lit(1).alias("centre")).distinct()
        members = edges.groupBy("u").agg(F.count("*").alias("links"))
        if members.join(centres, "u", "left").where("links > 1 or centre = 1").isEmpty():
            break
    else:
        raise RuntimeError(f"links did not settle in {max_rounds} rounds")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
