"""The payment topic on a Kafka-compatible broker, as a stream with the table's columns.

Reading yields the same columns as the ``tx_messages`` table
(``topic_partition, topic_offset, arrival_ts, msg_key, value``), so every
stream stage runs unchanged on the broker or on a file replay of the table.
The Kafka connector must be on the classpath (``spark.jars.packages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.session import pin_utc


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "latest",
               tls: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic``; ``starting`` is 'latest' or 'earliest'.

    ``tls`` carries ``kafka.ssl.*`` / ``kafka.security.protocol`` options.
    """
    pin_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    for k, v in (tls or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("topic_offset"),
                      F.col("timestamp").alias("arrival_ts"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                tls: dict[str, str] | None = None):
    """Publish ``key``/``value`` rows (see ``messages.to_messages``) to ``topic`` as a stream."""
    writer = (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
              .writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("topic", topic)
              .option("checkpointLocation", checkpoint))
    for k, v in (tls or {}).items():
        writer = writer.option(k, v)
    return writer.start()
