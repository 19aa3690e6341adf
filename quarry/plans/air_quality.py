"""Air quality: hourly PM2.5 readings to complete-day means to each year's worst day.

Station files are published as keyed messages, one per well-formed line.
A reading message's value is a 13-field line ``No,year,month,day,hour,pm25,...``;
its day key is the unpadded text ``year/month/day`` and ``NA`` marks a missing
value. A day is identified by topic and day key and is complete when exactly
24 readings carry a value; its mean is the integer sum divided by 24,
truncated. Daily means are published under the day key; the worst day of
each year per topic is the one with the highest mean, the earliest date
winning a tie.

Batch forms here match the streaming jobs in :mod:`quarry.streaming` when all
messages arrive in one micro-batch. Every aggregation is keyed by (topic, day)
or (topic, year) and is computed partially before its shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    calendar_date,
    day_key_date,
    decode_int32_be,
    decode_utf8,
    encode_int32_be,
    field,
    is_strict_int,
    is_utf8,
    parsed_once,
    split_fields,
    strict_int,
    year_of_day_key,
)
from quarry.operators.extremes import arg_extreme, extreme_value
from quarry.operators.quantiles import approx_quantiles
from quarry.operators.rules import first_failure
from quarry.plans import table_path
from quarry.session import scratch_path
from quarry.sources.lines import read_line_table, read_text_lines
from quarry.sources.tables import refuse_existing, replace_table, table_versions
from quarry.sources.topics import as_messages, decoded, kafka_source_options, read_topic, subscribe, write_topic

READING_PATTERN = r"airq\.pm25\..*"
DAILY_PATTERN = r"airq\.daily\..*"
ANY_TOPIC = ".*"
READING_FIELDS = 13
HOURS_PER_DAY = 24
STATION_TOPIC_PREFIX = "airq.pm25."
HEADER_PREFIX = "No,"
PERCENTILES = (0.5, 0.9)


# Publishing station files.


def _check_station(f: Column) -> Column:
    reason = first_failure(
        [
            ("field_count", F.size(f) == READING_FIELDS),
            ("bad_key", is_strict_int(field(f, 0))),
        ]
    )
    return F.struct(reason.alias("reason"), strict_int(field(f, 0)).alias("reading_no"))


def classify_station_lines(lines: DataFrame, keep=None) -> DataFrame:
    """Station lines other than headers with ``reason`` (NULL when publishable) and the key.

    ``keep`` takes both as a struct and tells which lines stay.
    """
    body = lines.filter(~F.col("line").startswith(HEADER_PREFIX))
    return body.select(*lines.columns, parsed_once(split_fields("line"), _check_station, keep))


def station_topic(file_name: Column) -> Column:
    """``airq.pm25.`` plus the file name without its ``.csv`` suffix."""
    return F.concat(F.lit(STATION_TOPIC_PREFIX), F.regexp_replace(file_name, r"\.csv\z", ""))


def publishable(lines: DataFrame, topic: str | None = None) -> DataFrame:
    """(topic, key, value) for every line the publish job sends."""
    c = classify_station_lines(lines, lambda p: p["reason"].isNull())
    t = F.lit(topic) if topic else station_topic(F.col("file_name"))
    return c.select(t.alias("topic"), F.col("reading_no").alias("key"), F.col("line").alias("value"))


def station_line_rejects(lines: DataFrame) -> DataFrame:
    """Non-header lines that cannot be published, with the first failed check."""
    return classify_station_lines(lines, lambda p: p["reason"].isNotNull()).select("file_name", "line_no", "line", "reason")


def publish(lines: DataFrame, topic_path: str, topic: str | None = None, fmt: str = "parquet", options: dict | None = None) -> None:
    """Send each publishable line: key as 4 big-endian bytes, value as UTF-8 text."""
    rows = publishable(lines, topic)
    earlier = 0 if fmt == "kafka" else len(table_versions(lines.sparkSession, topic_path))  # each publish has offsets of its own
    messages = as_messages(rows, F.col("topic"), encode_int32_be(F.col("key")), F.encode(F.col("value"), "UTF-8"), earlier)
    write_topic(messages, topic_path, fmt, options)


def run_publish_job(
    spark: SparkSession,
    input_path: str,
    topic_path: str,
    topic: str | None = None,
    rejects_path: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Publish raw station files to a topic and keep the lines that cannot be published.

    The rejected lines go to ``rejects_path``, by default a new version of the
    table ``topic_path`` + ``"_rejects"``.
    """
    publish_lines(read_text_lines(spark, input_path), topic_path, topic, rejects_path, fmt, options)


def publish_lines(
    lines: DataFrame, topic_path: str, topic: str | None = None, rejects_path: str | None = None, fmt: str = "parquet", options: dict | None = None
) -> None:
    """The publish job over a line table: messages to the topic, rejected lines with their reasons beside it."""
    if rejects_path:
        refuse_existing(lines.sparkSession, rejects_path)
    elif fmt == "kafka":
        raise ValueError("name a folder for the lines that cannot be published")
    publish(lines, topic_path, topic, fmt, options)
    if rejects_path:
        station_line_rejects(lines).write.mode("errorifexists").parquet(rejects_path)
    else:
        replace_table(station_line_rejects(lines), topic_path.rstrip("/") + "_rejects")


# Reading messages.


def _check_reading(f: Column) -> Column:
    y, m, d = (strict_int(field(f, i)) for i in (1, 2, 3))
    date = calendar_date(y, m, d)
    pm_text = field(f, 5)
    reason = first_failure(
        [
            ("field_count", F.size(f) == READING_FIELDS),
            ("bad_date", date.isNotNull()),
            ("bad_pm25", (pm_text == "NA") | is_strict_int(pm_text)),
        ]
    )
    reason = F.when(~F.coalesce(is_utf8("value"), F.lit(False)), F.lit("not_text")).otherwise(reason)
    return F.struct(
        F.concat_ws("/", y, m, d).alias("day"),
        date.alias("date"),
        field(f, 4).alias("hour"),
        strict_int(pm_text).alias("pm25"),
        reason.alias("reason"),
    )


def classify_readings(messages: DataFrame, keep=None) -> DataFrame:
    """Messages with their parsed reading fields and ``reason`` (NULL for a reading).

    The value is decoded and split once per message; the checks read the
    bound field array. The condition ``keep`` takes the parsed fields as a struct.
    """
    parsed = parsed_once(split_fields(decode_utf8("value")), _check_reading, keep)
    return messages.select("topic", "partition", "offset", "timestamp", "value", parsed)


def readings(messages: DataFrame) -> DataFrame:
    """One row per well-formed reading: day key, hour text and value (NULL for NA)."""
    return classify_readings(messages, lambda p: p["reason"].isNull()).drop("reason")


def reading_rejects_of(messages: DataFrame) -> DataFrame:
    """Messages that are not readings, with the first failed check."""
    c = classify_readings(messages, lambda p: p["reason"].isNotNull())
    return c.select("topic", "partition", "offset", decode_utf8("value").alias("line"), "reason")


def day_coverage(rows: DataFrame) -> DataFrame:
    """Per topic and day: readings, valid readings, distinct hours, completeness."""
    return (
        rows.groupBy("topic", "day")
        .agg(
            F.count("*").alias("readings"),
            F.count("pm25").alias("valid"),
            F.count_distinct("hour").alias("distinct_hours"),
        )
        .withColumn("complete", F.col("valid") == HOURS_PER_DAY)
    )


def daily_state(rows: DataFrame) -> DataFrame:
    """Per topic and day: sum of values (0 when none), readings and valid readings."""
    return rows.groupBy("topic", "day").agg(
        F.coalesce(F.sum("pm25"), F.lit(0)).cast("bigint").alias("sum"),
        F.count("*").alias("count"),
        F.count("pm25").alias("valid_count"),
    )


def complete_days(state: DataFrame) -> DataFrame:
    """Days whose totals hold exactly 24 valid readings, with their truncated mean."""
    return state.filter(F.col("valid_count") == HOURS_PER_DAY).select(
        "topic", "day", F.expr(f"sum div {HOURS_PER_DAY}").cast("int").alias("mean")
    )


def with_saved_state(state: DataFrame, saved: DataFrame) -> DataFrame:
    """Add saved totals of the same topic and day; saved days with no reading are absent.

    Saved rows of the same topic and day are copies of one another, so one of
    them is kept; the join then adds at most one saved row to each day.
    """
    s = saved.dropDuplicates(["topic", "day"]).select(
        "topic",
        "day",
        F.col("sum").alias("_s_sum"),
        F.col("count").alias("_s_count"),
        F.col("valid_count").alias("_s_valid"),
    )
    j = state.join(s, ["topic", "day"], "left")
    return j.select(
        "topic",
        "day",
        (F.col("sum") + F.coalesce(F.col("_s_sum"), F.lit(0))).cast("bigint").alias("sum"),
        (F.col("count") + F.coalesce(F.col("_s_count"), F.lit(0))).cast("bigint").alias("count"),
        (F.col("valid_count") + F.coalesce(F.col("_s_valid"), F.lit(0))).cast("bigint").alias("valid_count"),
    )


def deduplicated(rows: DataFrame) -> DataFrame:
    """Readings with each (topic, value bytes) counted once.

    The duplicate removal is keyed by the message bytes, so copies collapse
    inside each task before the shuffle and the distinct readings of one busy
    day still spread over many tasks; the day totals that follow are again
    computed partially before their own, much smaller, shuffle.
    """
    # day, hour and value follow from the message bytes, so a plain distinct
    # over them drops exactly the repeated (topic, value) pairs and plans as a
    # hash aggregation with no per-row buffer
    return rows.select("topic", "value", "day", "hour", "pm25").distinct()


def daily_topic_name(topic: Column) -> Column:
    """The source topic with its first ``pm25``, in any case, replaced by ``daily``."""
    parts = r"\A(?s)(.*?)(?i:pm25)(.*)\z"
    return F.when(
        topic.rlike(parts),
        F.concat(F.regexp_extract(topic, parts, 1), F.lit("daily"), F.regexp_extract(topic, parts, 2)),
    ).otherwise(topic)


def daily_messages(means: DataFrame) -> DataFrame:
    """Complete-day means as daily-topic messages: day text key, 4-byte mean value."""
    return means.select(
        daily_topic_name(F.col("topic")).alias("topic"),
        F.encode(F.col("day"), "UTF-8").alias("key"),
        encode_int32_be(F.col("mean")).alias("value"),
    )


def counted_daily_messages(messages: DataFrame) -> DataFrame:
    """Daily-topic messages with a day and a mean that can be read: (topic, partition, offset, timestamp, day, mean)."""
    key_ok = F.col("key").isNotNull() & F.coalesce(is_utf8("key"), F.lit(False))
    day = decode_utf8("key")
    mean = decode_int32_be("value")
    ok = key_ok & F.col("value").isNotNull() & day_key_date(day).isNotNull() & mean.isNotNull()
    return messages.filter(ok).select("topic", "partition", "offset", "timestamp", day.alias("day"), mean.alias("mean"))


def daily_means_of(messages: DataFrame) -> DataFrame:
    """Counted daily-topic messages: (topic, partition, offset, day, mean)."""
    return counted_daily_messages(messages).drop("timestamp")


def yearly_peaks(means: DataFrame) -> DataFrame:
    """Per topic and year, the day with the highest mean; the earliest date wins a tie."""
    dated = means.select("topic", "day", "mean", day_key_date("day").alias("date"), year_of_day_key("day").alias("year"))
    peak = arg_extreme(F.col("mean"), ["date", "day"], largest=True)
    return dated.groupBy("topic", "year").agg(peak.alias("_p")).select(
        "topic", "year", F.col("_p.day").alias("day"), extreme_value(F.col("_p"), largest=True).cast("int").alias("mean")
    )


def percentiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of PM2.5 per topic and year, exact counts."""
    valid = rows.filter(F.col("pm25").isNotNull()).withColumn("year", year_of_day_key("day"))
    q = approx_quantiles(F.col("pm25"), PERCENTILES, accuracy)
    return valid.groupBy("topic", "year").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "topic", "year", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def run_yearly_peak_job(
    spark: SparkSession,
    topic_path: str,
    output_path: str,
    topic_pattern: str = ANY_TOPIC,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Drain the daily topic from the earliest offset, then write the worst day of each year, sorted by year.

    All topics count unless ``topic_pattern`` names some.
    """
    opts = kafka_source_options(topic_pattern, options) if fmt == "kafka" else options
    means = daily_means_of(subscribe(read_topic(spark, topic_path, fmt, opts), topic_pattern))
    report = yearly_peaks(means).orderBy("year", "topic")
    report.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path).orderBy("year", "topic")


def exact_topic(name: str) -> str:
    """A pattern matching exactly one topic name."""
    return re.escape(name)


# Queries over a folder of stored tables.


def _messages(spark: SparkSession, data_dir: str, pattern: str = READING_PATTERN) -> DataFrame:
    return subscribe(read_topic(spark, table_path(data_dir, "reading_topic")), pattern)


def _readings(spark, data_dir, pattern: str = READING_PATTERN) -> DataFrame:
    return readings(_messages(spark, data_dir, pattern))


def _station_lines(spark, data_dir):
    return read_line_table(spark, table_path(data_dir, "station_lines"))


def station_publish_job(spark, data_dir):
    """Publish the station lines to a fresh file topic and read the messages back."""
    path = scratch_path(spark, "reading-topic")
    publish_lines(_station_lines(spark, data_dir), path)
    back = read_topic(spark, path)
    return back.select("topic", decode_int32_be("key").alias("key"), decode_utf8("value").alias("value"))


def station_rejects(spark, data_dir):
    """Station lines that cannot be published, with the first failed check."""
    return station_line_rejects(_station_lines(spark, data_dir))


def readings_subscribe(spark, data_dir, pattern: str = READING_PATTERN):
    """Messages of every matching reading topic with decoded key and line."""
    return decoded(_messages(spark, data_dir, pattern))


def reading_day_key(spark, data_dir, pattern: str = READING_PATTERN):
    """Each reading message as day key, hour text and PM2.5 value."""
    return _readings(spark, data_dir, pattern).select("topic", "partition", "offset", "day", "hour", "pm25")


def reading_rejects(spark, data_dir, pattern: str = READING_PATTERN):
    """Matching messages that are not well-formed readings, with the first failed check."""
    return reading_rejects_of(_messages(spark, data_dir, pattern))


def reading_day_coverage(spark, data_dir):
    """Per topic and day: readings, valid readings, distinct hours, completeness."""
    return day_coverage(_readings(spark, data_dir))


def daily_mean_batch(spark, data_dir):
    """Integer mean of every day holding exactly 24 valid readings."""
    return complete_days(daily_state(_readings(spark, data_dir)))


def daily_state_batch(spark, data_dir):
    """Per topic and day: sum of values, readings and valid readings."""
    return daily_state(_readings(spark, data_dir))


def initial_state_batch(spark, data_dir):
    """Day totals plus the totals saved by an earlier run."""
    saved = spark.read.parquet(table_path(data_dir, "saved_state"))
    return with_saved_state(daily_state(_readings(spark, data_dir)), saved)


def daily_publish(spark, data_dir):
    """Complete-day means encoded as daily-topic messages."""
    return daily_messages(complete_days(daily_state(_readings(spark, data_dir))))


def _daily(spark, data_dir):
    return read_topic(spark, table_path(data_dir, "daily_topic"))


def daily_subscribe(spark, data_dir):
    """Counted daily-topic messages: day key and integer mean."""
    return daily_means_of(_daily(spark, data_dir))


def yearly_peak(spark, data_dir):
    """Per daily topic and year, the day with the highest mean."""
    return yearly_peaks(daily_means_of(_daily(spark, data_dir)))


def yearly_peak_job(spark, data_dir):
    """Drain every daily topic and write the yearly report to the scratch folder."""
    return run_yearly_peak_job(spark, table_path(data_dir, "daily_topic"), scratch_path(spark, "yearly-peaks"))


def air_quality_batch_job(spark, data_dir):
    """Readings to complete-day means to each topic's worst day per year, in one batch."""
    means = complete_days(daily_state(_readings(spark, data_dir)))
    return yearly_peaks(means)


def pm25_percentiles_approx(spark, data_dir):
    """Approximate median and 90th percentile of PM2.5 per topic and year."""
    return percentiles(_readings(spark, data_dir))


def replay_counts(messages: DataFrame) -> DataFrame:
    """Per topic: messages, distinct payloads and replays (messages repeating an earlier payload).

    Counted in two partial aggregations, by (topic, value) and then by topic,
    so a busy topic is spread over tasks by payload.
    """
    per_value = messages.groupBy("topic", "value").agg(F.count("*").alias("_n"))
    return per_value.groupBy("topic").agg(
        F.sum("_n").cast("bigint").alias("messages"),
        F.count("*").alias("distinct_values"),
    ).withColumn("replays", F.col("messages") - F.col("distinct_values"))


def reading_replays(spark, data_dir, pattern: str = READING_PATTERN):
    """Per reading topic: messages, distinct payloads and replays."""
    return replay_counts(_messages(spark, data_dir, pattern))
