"""The six hourly screening rules as boolean columns with their reasons.

Each rule reads the row's amount and hour and the user-hour aggregates
``batch_velocity`` (ids in the user's clock hour) and ``batch_sum`` (exact
decimal total of the hour).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reason texts of the screening rules, in rule order r1..r6.
REASON_CARD_TESTING = "Possible card testing"
REASON_NIGHT = "Suspicious activity during high-risk hours"
REASON_STRUCTURING = "Max limit avoidance (Structuring)"
REASON_HIGH_VALUE = "High-value transaction (>$4.5k)"
REASON_NONE = "Normal"


def high_velocity(batch_velocity: Column, limit: int = 5) -> Column:
    return batch_velocity > limit


def high_volume(batch_sum: Column, limit: float = 2000) -> Column:
    return batch_sum > F.lit(limit)


def card_testing(amount: Column, batch_velocity: Column, small: float = 5,
                 count: int = 1) -> Column:
    return (amount < small) & (batch_velocity > count)


def night_activity(amount: Column, hour: Column, batch_velocity: Column,
                   large: float = 1000, count: int = 2) -> Column:
    return ((hour >= 23) | (hour <= 5)) & ((amount > large) | (batch_velocity > count))


def limit_avoidance(amount: Column, low: float = 900, high: float = 1000) -> Column:
    return (amount >= low) & (amount < high)


def high_value(amount: Column, limit: float = 4500) -> Column:
    return amount > limit


def rule_columns(amount: Column, hour: Column, batch_velocity: Column,
                 batch_sum: Column) -> dict[str, Column]:
    """r1..r6 for one row."""
    return {
        "r1": high_velocity(batch_velocity),
        "r2": high_volume(batch_sum),
        "r3": card_testing(amount, batch_velocity),
        "r4": night_activity(amount, hour, batch_velocity),
        "r5": limit_avoidance(amount),
        "r6": high_value(amount),
    }


def screening_reason(batch_velocity: Column, batch_sum: Column) -> Column:
    """Reasons of the firing rules joined with ', ' in rule order, else 'Normal'.

    Expects boolean columns r1..r6 on the row.
    """
    parts = [
        F.when(F.col("r1"), F.format_string("High velocity (Batch: %d tx/hr)", batch_velocity)),
        F.when(F.col("r2"), F.concat(F.lit("High aggregate volume (Batch: $"),
                                     batch_sum.cast("decimal(18,2)").cast("string"),
                                     F.lit("/hr)"))),
        F.when(F.col("r3"), F.lit(REASON_CARD_TESTING)),
        F.when(F.col("r4"), F.lit(REASON_NIGHT)),
        F.when(F.col("r5"), F.lit(REASON_STRUCTURING)),
        F.when(F.col("r6"), F.lit(REASON_HIGH_VALUE)),
    ]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", F.lit(REASON_NONE)).otherwise(joined)


def any_rule() -> Column:
    return F.col("r1") | F.col("r2") | F.col("r3") | F.col("r4") | F.col("r5") | F.col("r6")
