"""Keep one row per key with an explicit order.

Implemented as a grouped ``min`` over a struct of (ordering keys, row), which
Spark aggregates partially on the map side: a key repeated millions of times
collapses before the shuffle instead of landing whole in one task, as a
``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc_nulls_last(c: Column | str) -> list[Column]:
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row smallest in ``order`` (a list of sort keys).

    Sort keys compare ascending (``asc_nulls_last`` puts NULLs last; negate a
    numeric key for descending order).  Rows equal in every sort key are
    interchangeable, so the remaining columns break ties.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_fields = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    best = F.min(F.struct(*sort_fields, *[F.col(c) for c in payload])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])
            .select(*df.columns))
