"""Calendar features of an event time (UTC)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk import config


def hour_of_day(ts: Column) -> Column:
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def is_weekend(ts: Column) -> Column:
    return (F.weekday(ts) >= 5).cast("int")


def hour_sin(ts: Column) -> Column:
    return F.sin(F.hour(ts) * F.lit(2.0 * math.pi / 24.0))


def hour_cos(ts: Column) -> Column:
    return F.cos(F.hour(ts) * F.lit(2.0 * math.pi / 24.0))


def is_high_risk_hour(ts: Column, first: int = config.HIGH_RISK_FIRST_HOUR,
                      last: int = config.HIGH_RISK_LAST_HOUR) -> Column:
    """1 for early-morning hours first..last inclusive, else 0."""
    return F.hour(ts).between(first, last).cast("int")


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def temporal_columns(ts: Column) -> dict[str, Column]:
    """The calendar model inputs of one event time."""
    return {
        "hour_sin": hour_sin(ts),
        "hour_cos": hour_cos(ts),
        "day_of_week": day_of_week(ts),
        "is_weekend": is_weekend(ts),
    }
