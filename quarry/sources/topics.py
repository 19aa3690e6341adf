"""Topics: keyed binary messages, read and written in batch or as a stream.

A topic table has the columns of a message service's stream source:
``key``, ``value`` (binary), ``topic``, ``partition``, ``offset`` and
``timestamp``. On a cluster with a Kafka connector the same functions read
and write Kafka; otherwise a Parquet folder stands in for the service
(a *file topic*). Every transform downstream is the same for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import decode_int32_be, decode_utf8

TOPIC_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)


def pattern_matches(topic: Column, pattern: str) -> Column:
    """True when the whole topic name matches ``pattern``, ignoring case."""
    return topic.rlike(f"\\A(?i:{pattern})\\z")


def kafka_source_options(pattern: str, options: dict | None = None) -> dict:
    """Options to read every Kafka topic that matches ``pattern``, ignoring case.

    No group id is set: each query must see all messages, and queries that
    share a group may each get only a part.
    """
    return {"subscribePattern": f"(?i){pattern}", **(options or {})}


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read every message of a topic source in one batch (drain from the earliest offset)."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a topic source as a stream, from the earliest offset."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **(options or {})}
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def subscribe(messages: DataFrame, pattern: str) -> DataFrame:
    """Messages of every topic whose name fully matches ``pattern``, any case."""
    return messages.filter(pattern_matches(F.col("topic"), pattern))


def decoded(messages: DataFrame) -> DataFrame:
    """Messages with an integer key (NULL unless 4 bytes) and the value as text."""
    return messages.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_int32_be("key").alias("key"),
        decode_utf8("value").alias("line"),
    )


def as_messages(df: DataFrame, topic: Column, key: Column, value: Column, batch_id: int = 0) -> DataFrame:
    """Shape rows as topic messages for a file topic.

    The partition is the writing task and the offset grows within it and
    across batches, so (topic, partition, offset) stays unique without any
    global numbering step.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.select(
        key.alias("key"),
        value.alias("value"),
        topic.alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("bigint") * F.lit(1 << 33) + row_in_task).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )


def write_topic(messages: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None, batch_id: int | None = None) -> None:
    """Publish messages (key, value, topic, ...) to a topic sink.

    Nothing already in the topic is removed. For Kafka, ``path`` is the name of
    the topic that gets all messages; if it is empty, each message goes to the
    topic it names. For a file topic with a
    ``batch_id`` every attempt at a batch goes to its own subfolder, so a
    retried batch is delivered again (at least once, as from a message
    service) and consumers that take maxima or latest values are unaffected.
    """
    if fmt == "kafka":
        if path:
            messages = messages.withColumn("topic", F.lit(path))
        messages.select("topic", "key", "value").write.format("kafka").options(**(options or {})).save()
        return
    from quarry.sources.tables import new_version_name

    if batch_id is None:
        target = f"{path.rstrip('/')}/{new_version_name()}"
    else:
        target = f"{path.rstrip('/')}/batch-{batch_id:012d}/{new_version_name()}"
    messages.select("key", "value", "topic", "partition", "offset", "timestamp").write.mode("errorifexists").parquet(target)
