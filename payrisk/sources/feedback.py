"""The feedback table of scored payments: windowed reads and snapshot expansion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.sources.messages import enclosed, whole_value
from payrisk import config

SNAPSHOT_OUTPUT = ["hour_sin", "hour_cos", "is_weekend", "tx_count_1h", "amount_last_1h",
                   "tx_count_24h", "amount_z_score", "avg_diff_ratio"] + [
                       f"v{i}" for i in range(1, 29)]

NUMBER_KINDS = ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL(")


def read_window(feedback: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Rows scored at or after ``as_of - days``; the stored verdict becomes the label.

    The bound is a literal timestamp, so it is pushed into the scan.
    """
    start = as_of - dt.timedelta(days=days)
    return (feedback.where(F.col("scored_at") >= F.lit(start))
            .select("transaction_id", "amount", F.col("is_fraud").cast("int").alias("target_fraud"),
                    "features_json", "scored_at"))


def _number(v: Column) -> Column:
    kind = F.call_function("schema_of_variant", v)
    ok = F.lit(False)
    for k in NUMBER_KINDS:
        ok = ok | (kind.startswith(k) if k.endswith("(") else kind == k)
    return F.when(ok, F.call_function("variant_get", v, F.lit("$"), F.lit("double")))


# The key each output column is written under by the scorer (components in upper case).
CANONICAL_KEYS = {name: (name.upper() if name.startswith("v") else name)
                  for name in SNAPSHOT_OUTPUT}

# Texts the fast parse cannot read exactly: a key matching an output column
# only when case is ignored, or a quoted non-finite number (a string, not a
# number, yet read as one by a double field).
IRREGULAR_SNAPSHOT_PATTERN = (
    '"(?!(?:' + "|".join(CANONICAL_KEYS.values()) + ')")(?i:'
    + "|".join(SNAPSHOT_OUTPUT) + r')"\s*:' + r'|:\s*"[+-]?(?:NaN|Infinity)"')


def _key_is(name: str):
    def match(k: Column, v: Column) -> Column:
        return F.lower(k) == F.lit(name)
    return match


def expand_snapshot(df: DataFrame) -> DataFrame:
    """Unpack ``features_json`` into lower-case double columns; drop it and ``scored_at``.

    Snapshot keys match the output columns case-insensitively; a key that is
    absent, null or not a JSON number gives NULL.  Canonically named keys are
    read with one native parse into double fields (which reject strings,
    booleans and nested values); only irregular texts go through a map of
    JSON values with an explicit type check per key.
    """
    text = F.col("features_json")
    schema = ", ".join(f"`{k}` double" for k in CANONICAL_KEYS.values())
    whole = F.from_json(enclosed(text), "v string, end int", {"allowNonNumericNumbers": "false"})
    # Each parsed form is a column of its own, so that it is parsed once and not for every output column.
    checked = df.withColumn("_text", F.when(whole_value(text, whole["end"]), text))
    text, irregular = F.col("_text"), F.col("_irregular")
    parsed = (checked.withColumn("_fast", F.from_json(text, schema))
              .withColumn("_irregular", F.coalesce(text.rlike(IRREGULAR_SNAPSHOT_PATTERN), F.lit(False)))
              .withColumn("_entries", F.when(irregular, F.from_json(text, "map<string,variant>"))))
    cols = {}
    for name in SNAPSHOT_OUTPUT:
        slow = _number(F.try_element_at(F.map_values(F.map_filter("_entries", _key_is(name))), F.lit(1)))
        cols[name] = F.when(irregular, slow).otherwise(F.col("_fast")[CANONICAL_KEYS[name]])
    return parsed.withColumns(cols).drop("_text", "_fast", "_irregular", "_entries", "features_json", "scored_at")


def snapshot_json(df: DataFrame) -> Column:
    """The JSON snapshot stored with a scored payment (anonymised components as 0.0)."""
    fields = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
              for c in config.SNAPSHOT_FEATURES]
    fields += [F.lit(0.0).alias(v) for v in config.V_COLUMNS]
    return F.to_json(F.struct(*fields))
