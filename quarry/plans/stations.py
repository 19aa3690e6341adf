"""What the stations' readings say beyond single complete days: bridged gaps, agreement and forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import day_key_date
from quarry.plans import table_path
from quarry.plans.air_quality import ANY_TOPIC, HOURS_PER_DAY, READING_PATTERN, counted_daily_messages, readings
from quarry.plans.air_quality_audit import day_text
from quarry.sources.tables import materialize
from quarry.sources.topics import read_topic, subscribe

HOUR_PATTERN = r"\A0*([0-9]|1[0-9]|2[0-3])\z"
#: The longest gap, in hours, that is bridged.
MAX_GAP = 3
#: How much of a forecast is the latest mean; the rest is the mean of all earlier days. The first one is used until errors are known.
LATEST_SHARES = (0.5, 0.75, 0.25, 1.0, 0.0)


def hourly_values(messages: DataFrame) -> DataFrame:
    """The highest value of each topic, date and hour; repeated messages change nothing."""
    valid = readings(messages).where(F.col("pm25").isNotNull() & F.col("hour").rlike(HOUR_PATTERN))
    return valid.groupBy("topic", "date", F.col("hour").cast("int").alias("hour")).agg(F.max("pm25").alias("pm25"))


def bridged_means(messages: DataFrame, max_gap: int = MAX_GAP) -> DataFrame:
    """The mean of each day whose 24 hours have a value, where gaps of at most ``max_gap`` hours are bridged.

    A gap lies between two hours of a topic that have a value, also across
    midnight, and is filled along the straight line between them. Each hour
    brings the filled ones that follow it. The window sees a topic's hours,
    which the calendar bounds, not its messages.
    """
    at = F.datediff("date", F.lit("1970-01-01").cast("date")).cast("long") * HOURS_PER_DAY + F.col("hour")
    order = Window.partitionBy("topic").orderBy("at")
    hours = hourly_values(messages).select("topic", at.alias("at"), F.col("pm25").cast("double").alias("value"))
    hours = hours.withColumns({"steps": F.lead("at").over(order) - F.col("at"), "rise": F.lead("value").over(order) - F.col("value")})
    last = F.when(F.col("steps") - 1 <= max_gap, F.col("steps") - 1).otherwise(0)
    filled = hours.select("topic", "at", "value", "steps", "rise", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("step"))
    value = F.when(F.col("step") == 0, F.col("value")).otherwise(F.col("value") + F.col("rise") * F.col("step") / F.col("steps"))
    number = F.floor((F.col("at") + F.col("step")) / HOURS_PER_DAY).cast("int")
    days = filled.groupBy("topic", number.alias("number")).agg(F.count("*").alias("hours"), F.count_if(F.col("step") > 0).cast("int").alias("filled_hours"), F.avg(value).alias("mean"))
    return days.where(F.col("hours") == HOURS_PER_DAY).select("topic", day_text(F.date_add(F.lit("1970-01-01").cast("date"), F.col("number"))).alias("day"), "filled_hours", "mean")


def agreement(messages: DataFrame) -> DataFrame:
    """Per pair of topics with values at the same hours: how many, their mean difference and their correlation.

    Hours are matched by a join on date and hour, which no station makes hot,
    and every task adds up its pairs before they are shuffled.
    """
    hours = materialize(messages.sparkSession, hourly_values(messages).withColumn("pm25", F.col("pm25").cast("double")), "station-hours")
    one, other = (hours.select("date", "hour", F.col("topic").alias(f"topic_{name}"), F.col("pm25").alias(name)) for name in "ab")
    shared = one.join(other, ["date", "hour"]).where("topic_a < topic_b")
    sums = shared.groupBy("topic_a", "topic_b").agg(
        F.count("*").alias("hours"),
        F.avg(F.col("a") - F.col("b")).alias("avg_difference"),
        F.covar_pop("a", "b").alias("together"),
        *(F.stddev_pop(name).alias(f"spread_{name}") for name in "ab"),
        *((F.min(name) < F.max(name)).alias(f"varies_{name}") for name in "ab"),
    )
    correlation = F.when(F.col("varies_a") & F.col("varies_b"), F.col("together") / (F.col("spread_a") * F.col("spread_b")))
    return sums.select("topic_a", "topic_b", "hours", "avg_difference", correlation.alias("correlation"))


def forecasts(messages: DataFrame) -> DataFrame:
    """Each published daily mean beside its forecast, and a forecast for the day after each topic's last.

    A forecast mixes the topic's latest earlier mean with the mean of all its
    earlier ones. The share of each is the one that had the smallest total
    error over all topics before that date, so it is learned from the past
    alone. A topic's first day has no forecast. The errors are added up by
    date, so that the last window sees one row per calendar date.
    """
    by_date = Window.partitionBy("topic").orderBy("date")
    means = counted_daily_messages(messages).groupBy("topic", day_key_date("day").alias("date")).agg(F.max("mean").alias("mean"))
    following = F.when(F.lead("date").over(by_date).isNull(), F.struct(F.date_add("date", 1).alias("date"), F.lit(None).cast("int").alias("mean")))
    days = means.withColumn("following", following).select("topic", F.inline(F.filter(F.array(F.struct("date", "mean"), "following"), lambda day: day.isNotNull())))
    earlier = by_date.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"latest": F.lag("mean").over(by_date), "usual": F.avg("mean").over(earlier)}).where("latest is not null")
    mixed = F.array(*(share * F.col("latest") + (1 - share) * F.col("usual") for share in LATEST_SHARES))
    days = materialize(messages.sparkSession, days.select("topic", "date", "mean", mixed.alias("mixed")), "forecasts")

    errors = days.groupBy("date").agg(*(F.coalesce(F.sum(F.abs(F.col("mixed")[i] - F.col("mean"))), F.lit(0.0)).alias(f"error_{i}") for i in range(len(LATEST_SHARES))))
    past = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    totals = [F.struct(F.coalesce(F.sum(f"error_{i}").over(past), F.lit(0.0)).alias("error"), F.lit(i).alias("best")) for i in range(len(LATEST_SHARES))]
    best = errors.select("date", reduce(F.least, totals).getField("best").alias("best"))
    return days.join(best, "date").select("topic", F.col("date").alias("day"), "mean", F.get("mixed", F.col("best")).alias("forecast"))


def daily_mean_repair_job(spark: SparkSession, data_dir: str, pattern: str = READING_PATTERN, max_gap: int = MAX_GAP) -> DataFrame:
    """Daily means of the stored reading topic, with short gaps bridged."""
    return bridged_means(subscribe(read_topic(spark, table_path(data_dir, "reading_topic")), pattern), max_gap)


def station_agreement(spark: SparkSession, data_dir: str, pattern: str = READING_PATTERN) -> DataFrame:
    """How closely each pair of stations in the stored reading topic agrees."""
    return agreement(subscribe(read_topic(spark, table_path(data_dir, "reading_topic")), pattern))


def pm25_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts beside all stored daily means."""
    return forecasts(subscribe(read_topic(spark, table_path(data_dir, "daily_topic")), ANY_TOPIC))
