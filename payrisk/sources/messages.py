"""Payment messages from the topic: parse, admit or quarantine, notify.

The payload is parsed once with ``from_json`` into ``variant`` fields, so the
JSON type of every field can be checked exactly: a string field must be a
JSON string, an id a JSON integer, an amount or coordinate a JSON number.
Anything else becomes NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.timeparse import parse_event_time

STRING_FIELDS = ["transaction_id", "timestamp", "ip_address", "device_id", "merchant_id"]
INTEGER_FIELDS = ["user_id", "terminal_id"]
NUMBER_FIELDS = ["amount", "lat", "lon"]

PAYLOAD_SCHEMA = ", ".join(
    f"{f} variant" for f in STRING_FIELDS + INTEGER_FIELDS + NUMBER_FIELDS
)
ENCLOSED_SCHEMA = f"v struct<{PAYLOAD_SCHEMA.replace(' variant', ': variant')}>, end int, _corrupt_record string"

JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

KEY_COLUMNS = ["topic_partition", "topic_offset", "arrival_ts"]
PAYLOAD_COLUMNS = ["transaction_id", "user_id", "amount", "event_time", "lat", "lon",
                   "ip_address", "device_id", "merchant_id", "terminal_id"]
PARSED_COLUMNS = KEY_COLUMNS + PAYLOAD_COLUMNS
ACCEPTED_COLUMNS = KEY_COLUMNS + ["transaction_id", "user_id", "amount", "event_time",
                                  "timestamp_text", "lat", "lon", "ip_address", "device_id",
                                  "merchant_id", "terminal_id"]
REJECT_COLUMNS = ["topic_partition", "topic_offset", "arrival_ts", "msg_key", "value", "reason"]


def _typed(field: Column, kinds: tuple[str, ...], cast: str) -> Column:
    kind = F.call_function("schema_of_variant", field)
    ok = F.lit(False)
    for k in kinds:
        ok = ok | (kind.startswith(k) if k.endswith("(") else kind == k)
    return F.when(ok, F.call_function("variant_get", field, F.lit("$"), F.lit(cast)))


def enclosed(value: Column) -> Column:
    """The value as one member of an object that goes on after it.

    The parser stops at the end of the first object it reads, so what follows it would
    go unnoticed; here it spoils the enclosing object.
    """
    return F.concat(F.lit('{"v":'), value, F.lit(',"end":1}'))


def whole_value(value: Column, end: Column) -> Column:
    """Whether an enclosed value was one JSON object and nothing else."""
    members = F.size(F.json_object_keys(enclosed(value)))
    return (value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$") & F.coalesce(end == 1, F.lit(False))
            & F.when(value.rlike(r'\}\s*,\s*"'), members == 2).otherwise(True))


def parse_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed payload columns, ``timestamp_text`` and ``is_object``.

    ``is_object`` is true when the value is one valid JSON object.  Absent,
    NULL or mistyped fields, and every field of an invalid value, are NULL.
    """
    raw = F.col(value)
    parsed = df.withColumn("_w", F.from_json(enclosed(raw), ENCLOSED_SCHEMA, JSON_OPTIONS)).withColumn("_j", F.col("_w.v"))
    is_object = (F.col("_j").isNotNull() & F.col("_w._corrupt_record").isNull()
                 & whole_value(raw, F.col("_w.end")))
    cols = {"is_object": is_object}
    for f in STRING_FIELDS:
        cols[f"_{f}"] = _typed(F.col(f"_j.{f}"), ("STRING",), "string")
    for f in INTEGER_FIELDS:
        cols[f] = _typed(F.col(f"_j.{f}"), ("BIGINT",), "bigint")
    for f in NUMBER_FIELDS:
        cols[f] = _typed(F.col(f"_j.{f}"), ("BIGINT", "DOUBLE", "FLOAT", "DECIMAL("), "double")
    out = parsed.withColumns(cols)
    out = out.withColumns({
        "transaction_id": F.col("_transaction_id"),
        "timestamp_text": F.col("_timestamp"),
        "event_time": parse_event_time(F.col("_timestamp")),
        "ip_address": F.col("_ip_address"),
        "device_id": F.col("_device_id"),
        "merchant_id": F.col("_merchant_id"),
    })
    nulled = {c: F.when(F.col("is_object"), F.col(c))
              for c in PAYLOAD_COLUMNS + ["timestamp_text"]}
    return out.withColumns(nulled).drop("_w", "_j", *[f"_{f}" for f in STRING_FIELDS])


def reject_reason(parsed: DataFrame) -> Column:
    """'malformed', 'missing_id', or NULL for an admitted message."""
    tid = F.col("transaction_id")
    return (F.when(~F.col("is_object"), F.lit("malformed"))
            .when(tid.isNull() | (tid == ""), F.lit("missing_id")))


def admit(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw messages into (accepted payloads, rejected messages with a reason)."""
    parsed = parse_messages(df)
    parsed = parsed.withColumn("reason", reject_reason(parsed))
    accepted = parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return accepted, rejected


def to_notifications(accepted: DataFrame) -> DataFrame:
    """One ready notification per accepted payload."""
    return accepted.select("transaction_id", F.col("timestamp_text").alias("timestamp"),
                           "user_id", F.lit(True).alias("ready"))


def to_messages(df: DataFrame, key: str | None = "user_id") -> DataFrame:
    """Serialise rows to topic messages: JSON ``value`` and an optional text ``key``."""
    cols = [c for c in df.columns]
    value = F.to_json(F.struct(*cols))
    if key is None:
        return df.select(F.lit(None).cast("string").alias("key"), value.alias("value"))
    return df.select(F.col(key).cast("string").alias("key"), value.alias("value"))
