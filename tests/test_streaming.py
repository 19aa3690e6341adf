import os

from pyspark.sql import functions as F

from quarry.plans import air_quality as aq
from quarry.sources.topics import TOPIC_SCHEMA, read_topic_stream, subscribe
from quarry.streaming import daily, peaks
from quarry.streaming.sinks import finish, first_rows, latest_rows, read_batches
from tests.helpers import reading_line, topic_frame

T = "airq.pm25.st1"


def write_parts(spark, frames, folder):
    """Write each DataFrame as its own file in ``folder`` (one file per micro-batch)."""
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


def msgs(rows):
    return [(T, b"\x00\x00\x00\x01", reading_line(i, y, m, d, h, v).encode()) for i, (y, m, d, h, v) in enumerate(rows)]


def stream(spark, folder):
    return subscribe(read_topic_stream(spark, folder, max_files_per_trigger=1), aq.READING_PATTERN)


def test_day_split_across_batches_emits_once(spark, tmp_dir):
    first = topic_frame(spark, msgs([(2010, 1, 1, h, 5) for h in range(12)]))
    second = topic_frame(spark, msgs([(2010, 1, 1, h, 6) for h in range(12, 24)] + [(2010, 1, 2, 0, "NA")]))
    write_parts(spark, [first, second], f"{tmp_dir}/in")
    finish(daily.run_daily_means(stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/ck", f"{tmp_dir}/out"))
    rows = read_batches(spark, f"{tmp_dir}/out", daily.MEAN_SCHEMA).collect()
    assert [(r.day, r.mean, r.batch_id) for r in rows] == [("2010/1/1", 5, 1)]


def test_day_sent_at_24_is_not_retracted(spark, tmp_dir):
    first = topic_frame(spark, msgs([(2010, 1, 1, h, 10) for h in range(24)]))
    second = topic_frame(spark, msgs([(2010, 1, 1, 0, 10)]))
    write_parts(spark, [first, second], f"{tmp_dir}/in")
    finish(daily.run_daily_means(stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/ck", f"{tmp_dir}/out"))
    got = first_rows(spark, f"{tmp_dir}/out", daily.MEAN_SCHEMA, ["topic", "day"]).collect()
    assert [(r.day, r.mean) for r in got] == [("2010/1/1", 10)]


def test_stream_equals_batch_across_batches_and_restart(spark, sf01, tmp_dir):
    all_msgs = spark.read.parquet(f"{sf01}/reading_topic.parquet")
    parts = all_msgs.randomSplit([1.0] * 4, seed=7)
    folder = f"{tmp_dir}/in"
    write_parts(spark, parts[:2], folder)
    ck, out = f"{tmp_dir}/ck", f"{tmp_dir}/out"
    finish(daily.run_state(stream(spark, folder), ck, out))
    # new files arrive; a restart from the same checkpoint reads only those
    for i, df in enumerate(parts[2:], start=2):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")
    finish(daily.run_state(stream(spark, folder), ck, out))
    got = latest_rows(spark, out, daily.STATE_SCHEMA, ["topic", "day"])
    want = aq.daily_state_batch(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert read_batches(spark, out, daily.STATE_SCHEMA).select("batch_id").distinct().count() == 4


def test_batch_counts_one_row_per_nonempty_batch(spark, sf01, tmp_dir):
    all_msgs = spark.read.parquet(f"{sf01}/reading_topic.parquet")
    write_parts(spark, all_msgs.randomSplit([1.0] * 3, seed=3), f"{tmp_dir}/in")
    msgs_stream = subscribe(read_topic_stream(spark, f"{tmp_dir}/in", max_files_per_trigger=1), aq.READING_PATTERN)
    finish(daily.run_batch_counts(msgs_stream, f"{tmp_dir}/ck", f"{tmp_dir}/out"))
    counts = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_dir}/out").collect()
    assert len(counts) == 3
    assert sum(r.records for r in counts) == aq.subscribe(all_msgs, aq.READING_PATTERN).count()


def test_expiring_state_totals_before_expiry(spark, sf01, tmp_dir):
    all_msgs = spark.read.parquet(f"{sf01}/reading_topic.parquet")
    write_parts(spark, all_msgs.randomSplit([1.0] * 2, seed=5), f"{tmp_dir}/in")
    finish(daily.run_expiring_state(stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/ck", f"{tmp_dir}/out"), stop_when_idle=True)
    got = latest_rows(spark, f"{tmp_dir}/out", daily.STATE_SCHEMA, ["topic", "day"])
    want = aq.daily_state_batch(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_expired_day_restarts_from_zero():
    import pandas as pd

    class State:
        def __init__(self, timed_out, value=None):
            self.hasTimedOut = timed_out
            self.exists = value is not None
            self.get = value
            self.removed = False
            self.updated = None

        def remove(self):
            self.removed = True

        def update(self, v):
            self.updated = v

        def setTimeoutDuration(self, ms):
            self.timeout = ms

    fn = daily._expiring_totals(300_000)
    st = State(True, (10, 2, 1))
    assert list(fn(("t", "d"), iter([]), st)) == [] and st.removed
    st = State(False)
    readings = pd.DataFrame({"topic": ["t", "t"], "day": ["d", "d"], "pm25": [4.0, None]})
    out = list(fn(("t", "d"), daily._totals_of_batches(iter([readings])), st))
    assert st.updated == (4, 2, 1) and st.timeout == 300_000 and out[0]["sum"][0] == 4


def test_seeded_state(spark, sf01, tmp_dir):
    saved = spark.read.parquet(f"{sf01}/saved_state.parquet")
    src = stream(spark, os.path.join(sf01, "reading_topic.parque[t]"))
    finish(daily.run_state_with_seed(src, saved, f"{tmp_dir}/ck", f"{tmp_dir}/out"))
    got = latest_rows(spark, f"{tmp_dir}/out", daily.STATE_SCHEMA, ["topic", "day"])
    want = aq.initial_state_batch(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_yearly_peak_stream_is_order_free(spark, sf01, tmp_dir):
    daily_msgs = spark.read.parquet(f"{sf01}/daily_topic.parquet")
    parts = daily_msgs.orderBy(F.rand(11)).randomSplit([1.0] * 3, seed=11)
    write_parts(spark, parts, f"{tmp_dir}/in")
    src = subscribe(spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(f"{tmp_dir}/in"), aq.DAILY_PATTERN)
    finish(peaks.run_peaks(src, f"{tmp_dir}/ck", f"{tmp_dir}/out"))
    got = latest_rows(spark, f"{tmp_dir}/out", peaks.PEAK_SCHEMA, ["topic", "year"])
    want = aq.yearly_peak(spark, sf01)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_whole_job_publishes_complete_days_and_rejects(spark, sf01, tmp_dir):
    from quarry.streaming.jobs import run_air_quality_job

    job = run_air_quality_job(
        spark, os.path.join(sf01, "reading_topic.parque[t]"), aq.READING_PATTERN, f"{tmp_dir}/daily", "g1",
        None, f"{tmp_dir}/ck", f"{tmp_dir}/out",
    )
    job.finish()
    published = aq.daily_means_of(aq.read_topic(spark, f"{tmp_dir}/daily")).select("topic", "day", "mean")
    want = aq.daily_mean_batch(spark, sf01).select(aq.daily_topic_name(F.col("topic")).alias("topic"), "day", "mean")
    assert published.exceptAll(want).count() == 0 and want.exceptAll(published).count() == 0
    assert spark.read.parquet(f"{tmp_dir}/out/rejects").count() == aq.reading_rejects(spark, sf01).count()


def test_whole_job_restart_from_checkpoint(spark, sf01, tmp_dir):
    from quarry.streaming.jobs import run_air_quality_job

    all_msgs = spark.read.parquet(f"{sf01}/reading_topic.parquet")
    parts = all_msgs.randomSplit([1.0, 1.0], seed=21)
    folder = f"{tmp_dir}/in"
    write_parts(spark, parts[:1], folder)

    def run():
        job = run_air_quality_job(
            spark, folder, aq.READING_PATTERN, f"{tmp_dir}/daily", "g1", None, f"{tmp_dir}/ck", f"{tmp_dir}/out"
        )
        job.finish()

    run()
    parts[1].coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-001")
    run()
    published = aq.daily_means_of(aq.read_topic(spark, f"{tmp_dir}/daily"))
    final = aq.daily_state_batch(spark, sf01).select(
        aq.daily_topic_name(F.col("topic")).alias("topic"), "day", "valid_count", F.expr("sum div 24").alias("mean")
    )
    want = {(r.topic, r.day, r.mean) for r in final.filter("valid_count = 24").collect()}
    got = [(r.topic, r.day, r.mean) for r in published.collect()]
    # each day is published at most once per batch that leaves it at exactly 24
    assert want <= set(got)
    over = {(r.topic, r.day) for r in final.filter("valid_count > 24").collect()}
    assert all((t, d) in over for t, d, _ in set(got) - want)
    # rejects are appended once per message across the restart
    assert spark.read.parquet(f"{tmp_dir}/out/rejects").count() == aq.reading_rejects(spark, sf01).count()


def test_idle_day_expires_and_restarts_from_zero(spark, tmp_dir):
    import time

    folder = f"{tmp_dir}/in"
    first = topic_frame(spark, msgs([(2010, 1, 1, h, 5) for h in range(3)]))
    write_parts(spark, [first], folder)
    src = stream(spark, folder)
    q = daily.run_expiring_state(src, f"{tmp_dir}/ck", f"{tmp_dir}/out", ttl_ms=1000, drain=False, interval_ms=200)
    try:
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline and not os.path.exists(f"{tmp_dir}/out"):
            time.sleep(0.2)
        time.sleep(4)  # idle for longer than the time-to-live: the day's state expires
        second = topic_frame(spark, msgs([(2010, 1, 1, 7, 9)]))
        second.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-001")
        while time.monotonic() < deadline:
            rows = read_batches(spark, f"{tmp_dir}/out", daily.STATE_SCHEMA).collect()
            if any(r.sum == 9 for r in rows):
                break
            time.sleep(0.5)
    finally:
        q.stop()
    got = latest_rows(spark, f"{tmp_dir}/out", daily.STATE_SCHEMA, ["topic", "day"]).collect()
    assert [(r["sum"], r["count"], r["valid_count"]) for r in got] == [(9, 1, 1)]


def test_watermark_closes_days_and_drops_late_readings(spark, tmp_dir):
    first = topic_frame(spark, msgs([(2010, 1, 1, h, 10) for h in range(24)] + [(2010, 1, 5, 0, 3)]))
    later = topic_frame(spark, msgs([(2010, 1, 9, 0, 4)]))
    late = topic_frame(spark, msgs([(2010, 1, 1, 5, 99)]))
    write_parts(spark, [first, later, late], f"{tmp_dir}/in")
    finish(daily.run_event_time_means(stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/ck", f"{tmp_dir}/out", delay="1 day"))
    rows = spark.read.parquet(f"{tmp_dir}/out").collect()
    days = [r.day for r in rows]
    got = {r.day: (r["count"], r["valid_count"], r["mean"]) for r in rows}
    # 2010/1/1 closed once the watermark passed it; its late reading is not counted
    assert days.count("2010/1/1") == 1 and got["2010/1/1"] == (24, 24, 10)
    assert "2010/1/5" in got and "2010/1/9" not in got
