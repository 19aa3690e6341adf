"""Streaming day totals of hourly readings and complete-day means.

The stateful core is one streaming aggregation keyed by (topic, day) in
update mode: each micro-batch emits the new totals of the days it touched.
A day whose totals hold exactly 24 valid readings at the end of a batch is
published then; it is not retracted if a later reading pushes it past 24.
Checkpoints make a restart resume from the last committed offsets, so no
message is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quarry.functions import strict_int
from quarry.plans.air_quality import (
    HOURS_PER_DAY,
    READING_PATTERN,
    complete_days,
    daily_messages,
    daily_state,
    reading_rejects_of,
    readings,
    with_saved_state,
)
from quarry.sources.topics import read_topic_stream, subscribe, write_topic
from quarry.streaming.sinks import start, versioned_sink, write_batch

STATE_SCHEMA = "topic string, day string, sum bigint, count bigint, valid_count bigint"
MEAN_SCHEMA = "topic string, day string, mean int"
DEFAULT_TTL_MS = 300_000


def reading_stream(
    spark: SparkSession,
    topic_path: str,
    pattern: str = READING_PATTERN,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribed reading messages as a stream (not yet parsed)."""
    return subscribe(read_topic_stream(spark, topic_path, fmt, options, max_files_per_trigger), pattern)


def state_stream(messages: DataFrame) -> DataFrame:
    """Running (topic, day) totals of a message stream."""
    return daily_state(readings(messages))


def run_state(messages: DataFrame, checkpoint: str, output: str, drain: bool = True, interval_ms: int | None = None) -> StreamingQuery:
    """Keep running day totals; every batch writes the days it changed to ``output``."""
    writer = (
        state_stream(messages)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_sink(output))
    )
    return start(writer, drain, interval_ms)


def run_state_with_seed(
    messages: DataFrame, saved: DataFrame, checkpoint: str, output: str, drain: bool = True, interval_ms: int | None = None
) -> StreamingQuery:
    """Running totals that start from totals saved by an earlier run.

    The saved table is joined to each batch's updated days, so a saved day
    appears only once it receives a reading.
    """
    seeded = with_saved_state(state_stream(messages), saved)
    writer = seeded.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(versioned_sink(output))
    return start(writer, drain, interval_ms)


def _complete_days_sink(output: str, publish_to: str | None, fmt: str, options: dict | None):
    def sink(updated: DataFrame, batch_id: int) -> None:
        means = complete_days(updated)
        if publish_to is None:
            write_batch(means, output, batch_id)
            return
        # two writes of one batch: keep its rows instead of evaluating the batch twice
        means = means.persist()
        try:
            write_batch(means, output, batch_id)
            write_topic(_with_topic_columns(daily_messages(means), batch_id), publish_to, fmt, options, batch_id)
        finally:
            means.unpersist()

    return sink


def _with_topic_columns(messages: DataFrame, batch_id: int) -> DataFrame:
    from quarry.sources.topics import as_messages

    return as_messages(messages, F.col("topic"), F.col("key"), F.col("value"), batch_id)


def run_daily_means(
    messages: DataFrame,
    checkpoint: str,
    output: str,
    publish_to: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    drain: bool = True,
    interval_ms: int | None = None,
    deduplicate: bool = False,
) -> StreamingQuery:
    """Emit each day once its running totals reach exactly 24 valid readings.

    ``output`` receives (topic, day, mean) per batch; with ``publish_to`` the
    same days are published as daily-topic messages. With ``deduplicate``,
    replayed readings count once.
    """
    writer = (
        (daily_state(deduplicated_readings(readings(messages))) if deduplicate else state_stream(messages))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_complete_days_sink(output, publish_to, fmt, options))
    )
    return start(writer, drain, interval_ms)


def deduplicated_readings(rows: DataFrame, horizon: str | None = None) -> DataFrame:
    """Readings with each (topic, value bytes) kept once.

    Only well-formed readings come here, so messages without a payload, which
    would all share one key, take no part.

    Without ``horizon`` every distinct reading stays in state. With it, a
    watermark on the message timestamp bounds the state: a replay arriving
    more than ``horizon`` after the original is no longer recognised.
    """
    if horizon:
        return rows.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(["topic", "value"])
    return rows.dropDuplicates(["topic", "value"])


def run_rejects(messages: DataFrame, checkpoint: str, output: str, drain: bool = True, interval_ms: int | None = None) -> StreamingQuery:
    """Append malformed reading messages, with their reason, to ``output``."""
    writer = (
        reading_rejects_of(messages)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, drain, interval_ms)


def event_time_totals(messages: DataFrame, delay: str = "1 day") -> DataFrame:
    """Day totals over event-time days, closed by a watermark.

    The event time of a reading is its date and hour. A day is emitted once,
    when the watermark (latest event time seen minus ``delay``) passes its
    end. Spark compares arriving readings with the watermark of the previous
    micro-batch, so a reading later than that is dropped, and a day already
    emitted is never emitted again. A reading whose hour is not a whole number
    from 0 to 23 counts for the start of its day. Times are taken as UTC,
    whatever the session's time zone is.
    """
    hour = F.coalesce(F.when(strict_int(F.col("hour")).between(0, 23), strict_int(F.col("hour"))), F.lit(0))
    event_time = F.timestamp_seconds(F.unix_date("date").cast("bigint") * 86400 + hour * 3600)
    timed = readings(messages).withColumn("event_time", event_time)
    agg = (
        timed.withWatermark("event_time", delay)
        .groupBy("topic", F.window("event_time", "1 day").alias("w"))
        .agg(
            F.coalesce(F.sum("pm25"), F.lit(0)).cast("bigint").alias("sum"),
            F.count("*").alias("count"),
            F.count("pm25").alias("valid_count"),
        )
    )
    start_date = F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int"))
    return agg.select(
        "topic",
        F.concat_ws("/", F.year(start_date), F.month(start_date), F.dayofmonth(start_date)).alias("day"),
        "sum",
        "count",
        "valid_count",
        F.when(F.col("valid_count") == HOURS_PER_DAY, F.expr(f"sum div {HOURS_PER_DAY}").cast("int")).alias("mean"),
    )


def run_event_time_means(
    messages: DataFrame, checkpoint: str, output: str, delay: str = "1 day", drain: bool = True, interval_ms: int | None = None
) -> StreamingQuery:
    """Append each closed event-time day with its totals and mean (NULL unless complete)."""
    writer = (
        event_time_totals(messages, delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, drain, interval_ms)


def _expiring_totals(ttl_ms: int):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        total, count, valid = state.get if state.exists else (0, 0, 0)
        for pdf in batches:
            total += int(pdf["sum"].sum())
            count += int(pdf["count"].sum())
            valid += int(pdf["valid_count"].sum())
        state.update((total, count, valid))
        state.setTimeoutDuration(ttl_ms)
        yield pd.DataFrame(
            {"topic": [key[0]], "day": [key[1]], "sum": [total], "count": [count], "valid_count": [valid]}
        )

    return update


def _totals_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The totals of each day within every Arrow batch."""
    for pdf in batches:
        days = pdf.groupby(["topic", "day"])["pm25"].agg(["sum", "size", "count"]).reset_index()
        yield days.set_axis(["topic", "day", "sum", "count", "valid_count"], axis=1)


def expiring_state_stream(messages: DataFrame, ttl_ms: int = DEFAULT_TTL_MS) -> DataFrame:
    """Running day totals whose state expires after ``ttl_ms`` of processing time without input.

    An expired day emits nothing and starts again from zero if a reading
    arrives later. Readings are totalled where they are read, so a day with
    very many of them sends few rows to the task that keeps its state.
    """
    r = readings(messages).select("topic", "day", "pm25").mapInPandas(_totals_of_batches, STATE_SCHEMA)
    return r.groupBy("topic", "day").applyInPandasWithState(
        _expiring_totals(ttl_ms),
        STATE_SCHEMA,
        "sum long, count long, valid_count long",
        "update",
        GroupStateTimeout.ProcessingTimeTimeout,
    )


def run_expiring_state(
    messages: DataFrame, checkpoint: str, output: str, ttl_ms: int = DEFAULT_TTL_MS, drain: bool = True, interval_ms: int | None = None
) -> StreamingQuery:
    writer = (
        expiring_state_stream(messages, ttl_ms)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(versioned_sink(output))
    )
    return start(writer, drain, interval_ms)


def _batch_count_sink(output: str):
    def sink(df: DataFrame, batch_id: int) -> None:
        counted = df.agg(F.count("*").alias("records")).filter(F.col("records") > 0)
        write_batch(counted, output, batch_id)

    return sink


def read_batch_counts(spark: SparkSession, output: str) -> DataFrame:
    """The audit table: one row per non-empty batch, whatever the retries."""
    from quarry.streaming.sinks import read_batches

    rows = read_batches(spark, output, "records bigint")
    return rows.groupBy(F.col("batch_id").alias("batch")).agg(F.max("records").alias("records"))


def run_batch_counts(messages: DataFrame, checkpoint: str, output: str, drain: bool = True, interval_ms: int | None = None) -> StreamingQuery:
    """Audit table: matching messages in each non-empty micro-batch."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_count_sink(output))
    return start(writer, drain, interval_ms)
