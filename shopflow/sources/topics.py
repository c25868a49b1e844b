"""Message-topic source and sink (Kafka), the transport the jobs use in production.

The file streams in ``tables`` are the offline equivalent; both produce the
same columns, so every operator and job accepts either.  Reading starts at
the latest offset when the checkpoint has none, and offsets are committed
only with the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "latest") -> DataFrame:
    """Messages of one topic as (value text, timestamp, partition, offset)."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load()
            .select(F.col("value").cast("string").alias("value"), "timestamp", "partition",
                    "offset"))


def app_logs_from_topic(messages: DataFrame) -> DataFrame:
    """Raw app-log lines from collector messages: the receive time is the message timestamp.

    ``log_id`` orders lines by (partition, offset) for one-partition topics; with
    several partitions it is unique and increasing within each partition.
    """
    return messages.select(
        ((F.col("partition").cast("long") * F.lit(1 << 40)) + F.col("offset")).alias("log_id"),
        F.col("timestamp").alias("received_at"), F.col("value").alias("body"))


BINLOG_MESSAGE = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("entry_type", T.StringType()),
    T.StructField("table_name", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("change_ts", T.TimestampType()), T.StructField("seq", T.LongType()),
    T.StructField("changed_rows", T.ArrayType(T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])))),
])


def binlog_from_topic(messages: DataFrame) -> DataFrame:
    """Change entries from JSON messages of the change-feed topic; see also :func:`rejected_messages`."""
    entries = messages.select(F.from_json("value", BINLOG_MESSAGE).alias("e")).select("e.*")
    return entries.where(F.col("entry_id").isNotNull())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages of the change-feed topic that are no JSON object with an entry_id, for a quarantine."""
    return messages.where(F.from_json("value", BINLOG_MESSAGE)["entry_id"].isNull())


def write_topics(rows: DataFrame, servers: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish (topic, value) rows, each to the topic named in its row."""
    writer = (rows.select("topic", F.col("value").cast("string").alias("value"))
              .writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
