"""Checks of the air-quality topics after the fact: wrong means, long episodes and late readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import day_key_date, decode_utf8, encode_int32_be, field, split_fields
from quarry.plans import table_path
from quarry.plans.air_quality import ANY_TOPIC, HOURS_PER_DAY, READING_PATTERN, counted_daily_messages, daily_topic_name, readings
from quarry.session import scratch_path
from quarry.sources.tables import refuse_existing
from quarry.sources.topics import as_messages, kafka_source_options, read_topic, subscribe, write_topic

POLLUTED_ABOVE = 75
WIND_FIELD = 9


def day_text(date: Column) -> Column:
    """A date as a day key, ``year/month/day`` without leading zeros."""
    return F.concat_ws("/", F.year(date), F.month(date), F.day(date))


def mean_audit(reading_messages: DataFrame, daily_messages: DataFrame) -> DataFrame:
    """Each day's published mean beside the one its hourly readings give.

    A day belongs to a daily topic, in lower case, and a calendar date. Its
    last message counts as published. ``verdict`` is match, differs,
    unpublished or unexpected.

    Readings and published means go through one aggregation by day, so a day
    that one side lacks needs no outer join, and repeated messages are reduced
    in each task.
    """
    topic = F.lower("topic")
    hourly = readings(reading_messages).select(daily_topic_name(topic).alias("topic"), "date", F.col("pm25").cast("long").alias("pm25"))
    last = F.struct("timestamp", "partition", "offset", "mean").alias("last")
    published = counted_daily_messages(daily_messages).select(topic.alias("topic"), day_key_date("day").alias("date"), last)
    days = hourly.unionByName(published, allowMissingColumns=True).groupBy("topic", "date").agg(
        F.count("pm25").alias("valid_count"), F.sum("pm25").alias("total"), F.max("last").getField("mean").alias("published")
    )
    days = days.withColumn("expected", F.when(F.col("valid_count") == HOURS_PER_DAY, F.expr(f"total div {HOURS_PER_DAY}")).cast("int"))
    verdict = F.when(F.col("published").isNull(), "unpublished").when(F.col("expected").isNull(), "unexpected").when(F.col("expected") == F.col("published"), "match").otherwise("differs")
    found = days.where("expected is not null or published is not null")
    return found.select("topic", day_text(F.col("date")).alias("day"), "valid_count", "expected", "published", verdict.alias("verdict"))


def corrections(audit: DataFrame) -> DataFrame:
    """A message with the right mean for each day that was published wrongly or not at all."""
    wrong = audit.where("verdict in ('differs', 'unpublished')")
    return as_messages(wrong, F.col("topic"), F.encode("day", "UTF-8"), encode_int32_be(F.col("expected")))


def run_mean_audit_job(
    spark: SparkSession,
    reading_topics: str,
    daily_topics: str,
    output: str,
    correction_topic: str,
    pattern: str = READING_PATTERN,
    daily_pattern: str = ANY_TOPIC,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Drain both kinds of topics, write the audit to ``output`` and the corrections to their own topic.

    The daily topics themselves are left as they are; whoever reviews the
    audit decides whether its corrections are sent on.
    """
    refuse_existing(spark, output)
    read = {topic_pattern: kafka_source_options(topic_pattern, options) if fmt == "kafka" else options for topic_pattern in (pattern, daily_pattern)}
    hourly = subscribe(read_topic(spark, reading_topics, fmt, read[pattern]), pattern)
    published = subscribe(read_topic(spark, daily_topics, fmt, read[daily_pattern]), daily_pattern)
    mean_audit(hourly, published).write.mode("errorifexists").parquet(output)
    audit = spark.read.parquet(output)
    write_topic(corrections(audit), correction_topic, fmt, options)
    return audit


def episodes(messages: DataFrame, limit: int = POLLUTED_ABOVE) -> DataFrame:
    """Each longest run of consecutive dates on which a topic's mean was above ``limit``.

    A day's mean is the highest one published for it. Within a topic's
    polluted dates, the date minus its rank stays the same exactly as long as
    no date is missing. The ranking sees a topic's dates, not its messages.
    """
    days = counted_daily_messages(messages).groupBy("topic", day_key_date("day").alias("date")).agg(F.max("mean").alias("mean")).where(F.col("mean") > limit)
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("topic").orderBy("date")))
    peak = F.min(F.struct((-F.col("mean").cast("long")).alias("key"), "date", "mean"))
    runs = days.withColumn("run", run).groupBy("topic", "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"), F.avg("mean").alias("avg_mean"), peak.alias("peak")
    )
    return runs.select("topic", "first_day", "last_day", "days", "avg_mean", F.col("peak.date").alias("peak_day"), F.col("peak.mean").alias("peak_mean"))


def run_episode_job(
    spark: SparkSession, daily_topics: str, output: str, limit: int = POLLUTED_ABOVE, pattern: str = ANY_TOPIC, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Drain the daily topics from the earliest offset, write the episodes to ``output``, and stop."""
    refuse_existing(spark, output)
    options = kafka_source_options(pattern, options) if fmt == "kafka" else options
    found = episodes(subscribe(read_topic(spark, daily_topics, fmt, options), pattern), limit)
    found.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Per day, the readings that arrived after it first had 24 values, and how late the last of them was.

    Finding the moment needs each day's first 24 values in order of arrival.
    Every task keeps no more than its own first 24 of a day, so a day with a
    large share of all messages is never sorted in one place. The readings
    after that moment are then counted by a join, which adaptive execution
    splits where one day holds very many.
    """
    place = ["timestamp", "partition", "offset"]
    rows = readings(messages).select("topic", "day", "pm25", *place)
    order = Window.partitionBy("topic", "day").orderBy(*place)
    first = rows.where("pm25 is not null").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HOURS_PER_DAY)
    reached = first.where(F.col("rank") == HOURS_PER_DAY).select("topic", "day", F.struct(*place).alias("reached"))
    late = rows.select("topic", "day", F.struct(*place).alias("place")).join(reached, ["topic", "day"]).where("place >= reached")
    # the 24th value itself keeps days that nothing followed
    found = late.groupBy("topic", "day", F.col("reached.timestamp").alias("reached_at")).agg((F.count("*") - 1).alias("late_readings"), F.max("place.timestamp").alias("last"))
    behind = F.timestamp_diff("SECOND", F.col("reached_at"), F.col("last"))
    return found.select("topic", "day", "reached_at", "late_readings", F.when(F.col("late_readings") > 0, behind).alias("max_behind_seconds"))


def means_by_wind(messages: DataFrame) -> DataFrame:
    """Per topic and wind direction: readings with a value, their mean, and their share of the topic's."""
    valid = readings(messages).where("pm25 is not null").select("topic", "pm25", field(split_fields(decode_utf8("value")), WIND_FIELD).alias("wind"))
    winds = valid.groupBy("topic", "wind").agg(F.count("*").alias("readings"), F.avg("pm25").alias("avg_pm25"))
    return winds.withColumn("share", F.col("readings") / F.sum("readings").over(Window.partitionBy("topic")))


def daily_mean_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all stored daily means; corrections go to a scratch topic."""
    paths = (scratch_path(spark, name) for name in ("mean-audit", "corrections"))
    return run_mean_audit_job(spark, table_path(data_dir, "reading_topic"), table_path(data_dir, "daily_topic"), *paths)


def air_quality_episode_job(spark: SparkSession, data_dir: str, limit: int = POLLUTED_ABOVE) -> DataFrame:
    """The polluted episodes of all stored daily means."""
    return run_episode_job(spark, table_path(data_dir, "daily_topic"), scratch_path(spark, "episodes"), limit)


def reading_late_arrivals(spark: SparkSession, data_dir: str, pattern: str = READING_PATTERN) -> DataFrame:
    """Late readings per station topic and day of the stored reading topic."""
    return late_arrivals(subscribe(read_topic(spark, table_path(data_dir, "reading_topic")), pattern))


def pm25_by_wind(spark: SparkSession, data_dir: str, pattern: str = READING_PATTERN) -> DataFrame:
    """Mean PM2.5 per station topic and wind direction of the stored reading topic."""
    return means_by_wind(subscribe(read_topic(spark, table_path(data_dir, "reading_topic")), pattern))
