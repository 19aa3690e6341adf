from pyspark.sql import functions as F

from quarry.functions import decode_int32_be, encode_int32_be
from quarry.plans import air_quality as aq
from tests.helpers import line_table, reading_line, topic_frame

T = "airq.pm25.st1"


def msg(line, topic=T, key=b"\x00\x00\x00\x01"):
    return (topic, key, line.encode("utf-8") if isinstance(line, str) else line)


def day_means(spark, messages):
    rows = aq.readings(aq.subscribe(topic_frame(spark, messages), aq.READING_PATTERN))
    return {(r.topic, r.day): r.mean for r in aq.complete_days(aq.daily_state(rows)).collect()}


def test_int32_round_trip(spark):
    df = spark.createDataFrame([(v,) for v in (0, 200, -2, 2**31 - 1, -(2**31))], "v int")
    out = df.select("v", encode_int32_be("v").alias("b")).select("v", "b", decode_int32_be("b").alias("back"))
    rows = out.collect()
    assert all(r.v == r.back for r in rows)
    assert [bytes(r.b) for r in rows if r.v == 200] == [b"\x00\x00\x00\xc8"]


def test_complete_day_rules(spark):
    day = [msg(reading_line(i, 2010, 1, 1, i, 10)) for i in range(23)] + [msg(reading_line(24, 2010, 1, 1, 23, 33))]
    assert day_means(spark, day) == {(T, "2010/1/1"): 10}
    with_na = [msg(reading_line(i, 2010, 1, 2, i, 10)) for i in range(23)] + [msg(reading_line(24, 2010, 1, 2, 23, "NA"))]
    assert day_means(spark, with_na) == {}
    repeated_hour = [msg(reading_line(i, 2010, 1, 3, min(i, 22), 10)) for i in range(24)]
    assert day_means(spark, repeated_hour) == {(T, "2010/1/3"): 10}
    too_many = [msg(reading_line(i, 2010, 1, 4, i % 24, 10)) for i in range(25)]
    assert day_means(spark, too_many) == {}


def test_reading_checks(spark):
    messages = [
        msg(b"\xff\xfe,2010"),  # deliberately invalid UTF-8, made up for the test
        msg(reading_line(1, 2010, 1, 1, 0, 5).rsplit(",", 1)[0]),
        msg("No,year,month,day,hour,pm25,dew,temp,press,dir,speed,snow,rain"),
        msg(reading_line(1, 2010, 2, 30, 0, 5)),
        msg(reading_line(1, 2010, 1, 1, 0, " 40")),
        msg(reading_line(1, 2010, 1, 1, 0, "12.5")),
        msg(reading_line(1, "2010", "03", "09", 0, "NA")),
        msg(reading_line(1, 2010, 1, 1, 0, 5), topic="airq.temp.st1"),
        msg(reading_line(1, 2010, 1, 1, 0, 5), topic="AIRQ.PM25.ST2"),
    ]
    df = topic_frame(spark, messages)
    sub = aq.subscribe(df, aq.READING_PATTERN)
    rejects = [r.reason for r in aq.reading_rejects_of(sub).orderBy("offset").collect()]
    assert rejects == ["not_text", "field_count", "bad_date", "bad_date", "bad_pm25", "bad_pm25"]
    rows = aq.readings(sub).orderBy("offset").collect()
    assert [(r.day, r.pm25, r.topic) for r in rows] == [("2010/3/9", None, T), ("2010/1/1", 5, "AIRQ.PM25.ST2")]
    assert aq.reading_rejects_of(sub).filter(F.col("reason") == "not_text").collect()[0].line == "��,2010"


def test_yearly_peak_ties_go_to_earliest_date(spark):
    rows = [("airq.daily.a", b"2010/10/1", b"\x00\x00\x00\x05"), ("airq.daily.a", b"2010/2/1", b"\x00\x00\x00\x05"),
            ("airq.daily.a", b"2010/3/1", b"\x00\x00\x00"), ("airq.daily.a", b"2010/2/30", b"\x00\x00\x00\x09")]
    df = spark.createDataFrame(
        [(k, v, t, 0, i, None) for i, (t, k, v) in enumerate(rows)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    got = aq.yearly_peaks(aq.daily_means_of(df)).collect()
    assert [(r.year, r.day, r.mean) for r in got] == [("2010", "2010/2/1", 5)]


def test_daily_topic_name_and_encoding(spark):
    means = spark.createDataFrame([("airq.PM25.st1", "2017/3/9", 200)], "topic string, day string, mean int")
    m = aq.daily_messages(means).collect()[0]
    assert m.topic == "airq.daily.st1" and bytes(m.key) == b"2017/3/9" and bytes(m.value) == b"\x00\x00\x00\xc8"


def test_station_publish_and_rejects(spark, tmp_dir):
    lines = [reading_line(1, 2010, 1, 1, 0, 5), "No,year", reading_line("x1", 2010, 1, 1, 1, 5), "1,2,3", ""]
    df = line_table(spark, lines, file_name="st9.csv", header="No,year,month,day,hour,pm25,a,b,c,d,e,f,g")
    rejects = [r.reason for r in aq.station_line_rejects(df).orderBy("line_no").collect()]
    assert rejects == ["bad_key", "field_count", "field_count"]
    aq.publish(df, f"{tmp_dir}/topic")
    back = aq.read_topic(spark, f"{tmp_dir}/topic").collect()
    assert [(r.topic, bytes(r.key), bytes(r.value).decode()) for r in back] == [
        ("airq.pm25.st9", b"\x00\x00\x00\x01", lines[0])
    ]


def test_batch_job_and_percentiles(spark, sf01):
    peaks = aq.air_quality_batch_job(spark, sf01).collect()
    means = aq.daily_mean_batch(spark, sf01).collect()
    for p in peaks:
        in_year = [m for m in means if m.topic == p.topic and m.day.split("/")[0] == p.year]
        assert p.mean == max(m.mean for m in in_year)
    readings = aq.reading_day_key(spark, sf01).filter("pm25 is not null").toPandas()
    readings["year"] = readings.day.str.split("/").str[0]
    for r in aq.pm25_percentiles_approx(spark, sf01).collect():
        vals = sorted(readings[(readings.topic == r.topic) & (readings.year == r.year)].pm25)
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert any(abs(i + 1 - q * n) <= 0.01 * n + 1 for i, x in enumerate(vals) if x == v)


def test_coverage_counts(spark, sf01):
    cov = aq.reading_day_coverage(spark, sf01)
    state = aq.daily_state_batch(spark, sf01)
    joined = cov.join(state, ["topic", "day"])
    assert joined.count() == cov.count() == state.count()
    assert joined.filter("readings <> count or valid <> valid_count or complete <> (valid = 24)").count() == 0


def test_saved_copies_add_once(spark):
    state = spark.createDataFrame([(T, "2010/1/1", 10, 2, 1)], "topic string, day string, sum bigint, count bigint, valid_count bigint")
    saved = spark.createDataFrame(
        [(T, "2010/1/1", 5, 1, 1), (T, "2010/1/1", 5, 1, 1), (T, "2010/1/9", 7, 1, 1)],
        "topic string, day string, sum bigint, count int, valid_count int",
    )
    got = [tuple(r) for r in aq.with_saved_state(state, saved).collect()]
    assert got == [(T, "2010/1/1", 15, 3, 2)]
