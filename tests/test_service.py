"""The air-quality service: chained, stopped, started again, and after a crash."""

import glob
import os
import threading
import time

import pytest
from pyspark.sql import functions as F

from quarry.functions import decode_utf8
from quarry.plans import air_quality
from quarry.sources.topics import as_messages, read_topic
from quarry.streaming import service
from tests.helpers import reading_line, rows_of


def peaks_in_one_batch(lines):
    """Each year's worst day, computed from all station lines at once."""
    rows = air_quality.publishable(lines)
    messages = as_messages(rows, F.col("topic"), F.lit(None).cast("binary"), F.encode("value", "UTF-8"))
    means = air_quality.complete_days(air_quality.daily_state(air_quality.readings(messages)))
    return air_quality.yearly_peaks(means.withColumn("topic", air_quality.daily_topic_name(F.col("topic"))))


def test_drained_service(spark, sf01):
    want = rows_of(peaks_in_one_batch(spark.read.parquet(f"{sf01}/station_lines.parquet")))
    assert want
    assert rows_of(service.air_quality_service_job(spark, sf01)) == want


def write_days(folder, station, days, number=1):
    """Made-up readings of whole days, in a file for each day; every day's mean is its number."""
    for day in days:
        lines = [reading_line(number + hour, 2020, 3, day, hour, day) for hour in range(24)]
        with open(f"{folder}/.{station}-{day}", "w") as file:
            file.write("\n".join(["No,year,month,day", *lines, "no reading", reading_line("x", 1, 1, 1, 1, 1), reading_line(99, 2020, 2, 31, 0, 7)]))
        os.rename(f"{folder}/.{station}-{day}", f"{folder}/{station}-{day}.csv")


class Places:
    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        os.mkdir(f"{folder}/stations")
        self.readings = service.Topics(f"{folder}/readings", air_quality.READING_PATTERN)
        self.means = service.Topics(f"{folder}/means", air_quality.DAILY_PATTERN)

    def service(self, **options):
        lines = service.station_line_stream(self.spark, f"{self.folder}/stations", options.get("batch_limit"))
        return service.air_quality_service(lines, self.readings, self.means, f"{self.folder}/checkpoints", f"{self.folder}/out", **options)

    def sent(self, topics):
        return read_topic(self.spark, topics.path).count() if os.path.exists(topics.path) else 0

    def check(self, days):
        """Every line was published once, every day once, and the worst day of each station is known."""
        assert self.sent(self.readings) == 25 * days
        assert self.sent(self.means) == days
        rejected = self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.folder}/out/line_rejects")
        assert {(row.reason, row["count"]) for row in rejected.groupBy("reason").count().collect()} == {("field_count", days), ("bad_key", days)}
        malformed = self.spark.read.option("recursiveFileLookup", True).parquet(f"{self.folder}/out/reading_rejects")
        assert malformed.select("offset", "topic").distinct().count() == days


def test_stop_and_start_again(spark, tmp_dir):
    places = Places(spark, tmp_dir)
    write_days(f"{tmp_dir}/stations", "a", range(1, 5))
    running = places.service(interval_ms=200, batch_limit=2)
    thread = threading.Thread(target=running.run)
    thread.start()
    deadline = time.monotonic() + 120
    while places.sent(places.means) < 1 and time.monotonic() < deadline:
        time.sleep(0.5)
    running.stop()
    thread.join(120)
    assert not thread.is_alive()
    assert places.sent(places.means) >= 1
    assert not [query for query in spark.streams.active if query.isActive]
    write_days(f"{tmp_dir}/stations", "b", range(7, 9))
    places.service(drain=True, batch_limit=2).run()
    places.check(6)
    worst = {(row.topic, row.day, row.mean) for row in service.worst_days(spark, f"{tmp_dir}/out").collect()}
    assert worst == {*((f"airq.daily.a-{day}", f"2020/3/{day}", day) for day in range(1, 5)), *((f"airq.daily.b-{day}", f"2020/3/{day}", day) for day in (7, 8))}


def test_batches_repeated_after_a_crash(spark, tmp_dir):
    places = Places(spark, tmp_dir)
    write_days(f"{tmp_dir}/stations", "a", range(1, 4))
    places.service(drain=True).run()
    for name in ("lines", "means"):  # as if the process had ended after a batch was written, before it was noted
        for path in glob.glob(f"{tmp_dir}/checkpoints/{name}/commits/*") + glob.glob(f"{tmp_dir}/checkpoints/{name}/commits/.*.crc"):
            os.remove(path)
    places.service(drain=True).run()
    places.check(3)


def test_an_error_ends_all_queries(spark, tmp_dir):
    places = Places(spark, tmp_dir)
    write_days(f"{tmp_dir}/stations", "a", [1])
    lines = service.station_line_stream(spark, f"{tmp_dir}/stations").withColumn("line", F.raise_error(F.lit("broken line")).cast("string"))
    with pytest.raises(Exception, match="broken line"):
        service.air_quality_service(lines, places.readings, places.means, f"{tmp_dir}/checkpoints", f"{tmp_dir}/out").run()
    assert not spark.streams.active


def test_messages_keep_their_lines(spark, tmp_dir):
    places = Places(spark, tmp_dir)
    write_days(f"{tmp_dir}/stations", "é", [2])
    places.service(drain=True).run()
    lines = {row[0] for row in read_topic(spark, places.readings.path).select(decode_utf8("value")).collect()}
    assert reading_line(1, 2020, 3, 2, 0, 2) in lines
