"""Sums of money that don't depend on the order of rows and keep every cent.

Amounts are added as decimals.  One that doesn't fit (10^20 or more, or not finite)
is added apart, so it can't swallow the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(amount: Column) -> Column:
    """The amount as a decimal, NULL if it doesn't fit one."""
    return amount.try_cast("decimal(28,8)")


def outsized(amount: Column) -> Column:
    """The amount if it doesn't fit a decimal, else NULL."""
    return F.when(exact(amount).isNull(), amount)


def exact_sum(amount: Column) -> Column:
    """Sum of an amount column as a double; NULLs count 0."""
    return F.coalesce(F.sum(exact(amount)).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(outsized(amount)), F.lit(0.0))
