"""Whole streaming jobs and their results read back as DataFrames.

``run_air_quality_job`` is the daily-mean job: subscribe to reading topics by
pattern, keep running day totals, publish complete days to the daily topic and
route malformed messages to a rejects table, all checkpointed. The functions
taking ``(spark, data_dir)`` run a job over a stored topic table in drain mode,
with checkpoints and outputs in fresh folders under the session's scratch root,
and return what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.functions import decode_int32_be, decode_utf8
from quarry.plans import stream_path, table_path
from quarry.plans.air_quality import READING_PATTERN
from quarry.session import scratch_path
from quarry.sources.topics import kafka_source_options, read_topic, read_topic_stream
from quarry.streaming import daily, peaks
from quarry.streaming.sinks import finish, first_rows, latest_rows


@dataclass
class AirQualityJob:
    """Handles of the two queries of a running daily-mean job."""

    means: StreamingQuery
    rejects: StreamingQuery

    def stop(self) -> None:
        for q in (self.means, self.rejects):
            if q.isActive:
                q.stop()

    def finish(self) -> None:
        """Wait until both queries have ended; if one fails, stop the other and raise."""
        try:
            finish(self.means)
            finish(self.rejects)
        finally:
            self.stop()


def run_air_quality_job(
    spark: SparkSession,
    input_topics: str,
    topic_pattern: str,
    output_topic: str,
    consumer_group: str,
    interval_ms: int | None,
    checkpoint_root: str,
    output_root: str,
    fmt: str = "parquet",
    options: dict | None = None,
    drain: bool = True,
    max_files_per_trigger: int | None = None,
) -> AirQualityJob:
    """Start the daily-mean job.

    ``drain=True`` processes what is available and stops; otherwise the job
    runs a micro-batch every ``interval_ms`` milliseconds until stopped. The
    consumer group names the checkpoint folders, so a restart with the same
    group resumes where it stopped. With Kafka, ``output_topic`` is the topic
    all means go to; left empty, each station's means go to a topic of its own.
    """
    opts = kafka_source_options(topic_pattern, options) if fmt == "kafka" else options
    messages = daily.reading_stream(spark, input_topics, topic_pattern, fmt, opts, max_files_per_trigger)
    root = f"{checkpoint_root.rstrip('/')}/{consumer_group}"
    means = daily.run_daily_means(
        messages,
        f"{root}/means",
        f"{output_root.rstrip('/')}/means",
        publish_to=output_topic,
        fmt=fmt,
        options=options,
        drain=drain,
        interval_ms=interval_ms,
    )
    rejects = daily.run_rejects(messages, f"{root}/rejects", f"{output_root.rstrip('/')}/rejects", drain, interval_ms)
    return AirQualityJob(means, rejects)


# Jobs over a stored topic table, drained and read back.


def _reading_stream(spark: SparkSession, data_dir: str, pattern: str = READING_PATTERN) -> DataFrame:
    return daily.reading_stream(spark, stream_path(data_dir, "reading_topic"), pattern)


def stream_daily_state(spark, data_dir):
    """Running day totals of the reading stream, as they stand after the last message."""
    out, ckpt = scratch_path(spark, "day-state"), scratch_path(spark, "ckpt")
    finish(daily.run_state(_reading_stream(spark, data_dir), ckpt, out))
    return latest_rows(spark, out, daily.STATE_SCHEMA, ["topic", "day"])


def stream_initial_state(spark, data_dir):
    """Running day totals that start from the saved totals of an earlier run."""
    out, ckpt = scratch_path(spark, "seeded-state"), scratch_path(spark, "ckpt")
    saved = spark.read.parquet(table_path(data_dir, "saved_state"))
    finish(daily.run_state_with_seed(_reading_stream(spark, data_dir), saved, ckpt, out))
    return latest_rows(spark, out, daily.STATE_SCHEMA, ["topic", "day"])


def stream_daily_mean(spark, data_dir):
    """Days emitted by the stream when their totals reach exactly 24 valid readings."""
    out, ckpt = scratch_path(spark, "day-means"), scratch_path(spark, "ckpt")
    finish(daily.run_daily_means(_reading_stream(spark, data_dir), ckpt, out))
    return first_rows(spark, out, daily.MEAN_SCHEMA, ["topic", "day"])


def stream_daily_mean_deduplicated(spark, data_dir):
    """Complete-day means of the stream with replayed messages counted once."""
    out, ckpt = scratch_path(spark, "dedup-means"), scratch_path(spark, "ckpt")
    finish(daily.run_daily_means(_reading_stream(spark, data_dir), ckpt, out, deduplicate=True))
    return first_rows(spark, out, daily.MEAN_SCHEMA, ["topic", "day"])


def stream_daily_mean_watermark(spark, data_dir, delay: str = "1 day"):
    """Event-time days closed by a watermark, with totals and the mean when complete."""
    out, ckpt = scratch_path(spark, "event-time-means"), scratch_path(spark, "ckpt")
    finish(daily.run_event_time_means(_reading_stream(spark, data_dir), ckpt, out, delay))
    return spark.read.schema(
        "topic string, day string, sum bigint, count bigint, valid_count bigint, mean int"
    ).parquet(out)


def stream_state_timeout(spark, data_dir, ttl_ms: int = daily.DEFAULT_TTL_MS):
    """Running day totals whose idle state expires after ``ttl_ms`` of processing time."""
    out, ckpt = scratch_path(spark, "expiring-state"), scratch_path(spark, "ckpt")
    finish(daily.run_expiring_state(_reading_stream(spark, data_dir), ckpt, out, ttl_ms), stop_when_idle=True)
    return latest_rows(spark, out, daily.STATE_SCHEMA, ["topic", "day"])


def stream_batch_counts(spark, data_dir, max_files_per_trigger: int | None = None):
    """Audit table of matching messages per non-empty micro-batch."""
    out, ckpt = scratch_path(spark, "batch-counts"), scratch_path(spark, "ckpt")
    messages = daily.reading_stream(spark, stream_path(data_dir, "reading_topic"), max_files_per_trigger=max_files_per_trigger)
    finish(daily.run_batch_counts(messages, ckpt, out))
    return daily.read_batch_counts(spark, out)


def air_quality_stream_job(spark, data_dir):
    """Run the daily-mean job to completion and decode what it published."""
    topic = scratch_path(spark, "daily-topic")
    job = run_air_quality_job(
        spark,
        stream_path(data_dir, "reading_topic"),
        READING_PATTERN,
        topic,
        "daily-means",
        None,
        scratch_path(spark, "ckpt"),
        scratch_path(spark, "job-out"),
    )
    job.finish()
    published = read_topic(spark, topic)
    return published.select("topic", decode_utf8("key").alias("day"), decode_int32_be("value").alias("mean"))


def stream_yearly_peak(spark, data_dir):
    """The worst day of each topic and year, kept current as daily means arrive."""
    out, ckpt = scratch_path(spark, "peaks"), scratch_path(spark, "ckpt")
    messages = read_topic_stream(spark, stream_path(data_dir, "daily_topic"))
    finish(peaks.run_peaks(messages, ckpt, out))
    return latest_rows(spark, out, peaks.PEAK_SCHEMA, ["topic", "year"])
