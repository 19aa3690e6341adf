"""Limits, restarts of numbering, time zones and other things that only a whole run shows."""

import time

import pytest
from pyspark.sql import functions as F

from helpers import line_table, reading_line, topic_frame
from quarry.plans import air_quality, houses, salaries, titles
from quarry.sources.lines import body_lines, read_text_lines
from quarry.sources.tables import read_stored_table
from quarry.sources.topics import kafka_source_options, read_topic, write_topic
from quarry.streaming import daily, jobs
from quarry.streaming.sinks import finish


def daily_frame(spark, rows):
    return topic_frame(spark, [(topic, day.encode(), mean.to_bytes(4, "big", signed=True)) for topic, day, mean in rows])


def day_of_readings(topic, hours=range(24), day=9):
    return [(topic, i.to_bytes(4, "big"), reading_line(i + 1, 2017, 3, day, hour, 10).encode()) for i, hour in enumerate(hours)]


def test_a_limit_raises_instead_of_leaving_part_of_the_result(spark, tmp_dir):
    write_topic(topic_frame(spark, day_of_readings("airq.pm25.a")), f"{tmp_dir}/in")
    query = daily.run_daily_means(daily.reading_stream(spark, f"{tmp_dir}/in"), f"{tmp_dir}/ck", f"{tmp_dir}/out")
    with pytest.raises(TimeoutError):
        finish(query, limit_s=0)
    assert not query.isActive


def test_continuous_job_runs_until_it_is_stopped(spark, tmp_dir):
    write_topic(topic_frame(spark, day_of_readings("airq.pm25.a")), f"{tmp_dir}/in")
    job = jobs.run_air_quality_job(spark, f"{tmp_dir}/in", air_quality.READING_PATTERN, f"{tmp_dir}/topic", "g", 100, f"{tmp_dir}/ck", f"{tmp_dir}/out", drain=False)
    deadline = time.monotonic() + 90
    while time.monotonic() < deadline and not (job.means.lastProgress and job.means.lastProgress["batchId"] >= 1):
        time.sleep(0.2)
    assert job.means.isActive and job.rejects.isActive
    job.stop()
    assert not job.means.isActive and not job.rejects.isActive
    assert [r.topic for r in read_topic(spark, f"{tmp_dir}/topic").collect()] == ["airq.daily.a"]


def test_yearly_peaks_take_any_topic_and_the_smallest_mean(spark, tmp_dir):
    rows = [("b.x", "2018/1/2", -(2**31)), ("a.x", "2018/1/3", 5), ("a.x", "2017/5/5", 7), ("a.x", "2017/5/4", 7)]
    write_topic(daily_frame(spark, rows), f"{tmp_dir}/in")
    found = [tuple(r) for r in air_quality.run_yearly_peak_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out").collect()]
    assert found == [("a.x", "2017", "2017/5/4", 7), ("a.x", "2018", "2018/1/3", 5), ("b.x", "2018", "2018/1/2", -(2**31))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_event_days_do_not_depend_on_the_time_zone(spark, tmp_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        write_topic(topic_frame(spark, day_of_readings("airq.pm25.a") + day_of_readings("airq.pm25.b", [*range(23), "x"])), f"{tmp_dir}/a")
        write_topic(topic_frame(spark, day_of_readings("airq.pm25.a", day=20)), f"{tmp_dir}/b")
        for part in ("a", "b"):
            finish(daily.run_event_time_means(daily.reading_stream(spark, f"{tmp_dir}/{part}*"), f"{tmp_dir}/ck-{part}", f"{tmp_dir}/out-{part}"))
        finish(daily.run_event_time_means(daily.reading_stream(spark, f"{tmp_dir}/[ab]", max_files_per_trigger=1), f"{tmp_dir}/ck", f"{tmp_dir}/out"))
        rows = spark.read.parquet(f"{tmp_dir}/out").where("day = '2017/3/9'").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {(r.topic, r["count"], r.mean) for r in rows} <= {("airq.pm25.a", 24, 10), ("airq.pm25.b", 24, 10)} and rows


def test_publishing_keeps_rejects_and_gives_new_offsets(spark, tmp_dir):
    lines = line_table(spark, [reading_line(1, 2017, 3, 9, 0, 10), "x1,2"], "s.csv", "No,a")
    for _ in range(2):
        air_quality.publish_lines(lines, f"{tmp_dir}/topic")
    places = [(r.topic, r.partition, r.offset) for r in read_topic(spark, f"{tmp_dir}/topic").collect()]
    assert len(places) == len(set(places)) == 2
    assert [r.line for r in read_stored_table(spark, f"{tmp_dir}/topic_rejects").collect()] == ["x1,2"]


def test_kafka_options():
    assert kafka_source_options("a.*", {"x": "1"}) == {"subscribePattern": "(?i)a.*", "x": "1"}


def test_quotes_in_pay_files(spark, tmp_dir):
    text = ['"Lee ""Bob"" A",Clerk' + ",1.00" * 6 + ",2017,,A,FT", '"Ann\\",Clerk' + ",1.00" * 6 + ",2017,,A,FT"]
    found = salaries.parse_records(line_table(spark, text)).orderBy("line_no").collect()
    assert [(r.employeeName, r.jobTitle, r.status) for r in found] == [('Lee "Bob" A', "Clerk", "FT"), ("Ann\\", "Clerk", "FT")]
    spark.createDataFrame([("h",), *((line,) for line in text)], "value string").coalesce(1).write.text(f"{tmp_dir}/pay")
    assert {r.employeeName for r in salaries.read_csv_files(spark, f"{tmp_dir}/pay").collect()} == {'Lee "Bob" A', "Ann\\"}


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_parsed_once_and_not_shuffled(spark, tmp_dir):
    lines = spark.range(300_000).select(F.concat_ws(",", *[F.col("id")] * 13).alias("value"))
    lines.coalesce(1).write.text(f"{tmp_dir}/big")
    read = read_text_lines(spark, f"{tmp_dir}/big")
    # the one exchange is that of the small table of splits
    assert "BroadcastHashJoin" in plan_of(read)[1] and plan_of(read)[1].count("hashpartitioning") == 1
    for df in (houses.validate(body_lines(read)), titles.kept(read), air_quality.publishable(read)):
        assert plan_of(df)[0].count("split(") == 1


def test_house_report_checks_both_folders_first(spark, tmp_dir):
    spark.range(1).write.parquet(f"{tmp_dir}/out_rejects")
    with pytest.raises(FileExistsError):
        houses.run_report_job(spark, line_table(spark, ["x"]), f"{tmp_dir}/out")
    with pytest.raises(FileExistsError):
        houses.run_report_job(spark, line_table(spark, ["x"]), f"{tmp_dir}/out_rejects")


def test_highest_single_pays(spark, sf01):
    rows = [r for r in salaries.with_dataset(salaries.salary_csv_scan(spark, sf01)).collect()]
    for query, dataset, column, title in (
        (salaries.salary_top_overtime, "SJ17", "overtimePay", None),
        (salaries.salary_top_benefits, "SJ17", "benefits", None),
        (salaries.salary_top_in_title_sf, "SF17", "totalPayAndBenefits", "Police Officer"),
    ):
        best = max(r[column] for r in rows if r.dataset == dataset and r[column] is not None and title in (None, r.jobTitle))
        (found,) = query(spark, sf01).collect()
        assert best in tuple(found)
