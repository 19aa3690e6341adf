"""Audits of the air-quality topics against plain Python over the stored tables."""

from collections import defaultdict
from datetime import date, timedelta

from quarry.functions import decode_int32_be, decode_utf8
from quarry.plans import air_quality, air_quality_audit
from quarry.sources.topics import read_topic


def unpadded(day):
    return f"{day.year}/{day.month}/{day.day}"


def as_date(key):
    return date(*map(int, key.split("/")))


def audit_by_hand(hourly, published):
    values, last = defaultdict(list), {}
    for row in hourly:
        values[row.topic.lower().replace("pm25", "daily", 1), row.date].append(row.pm25)
    for row in published:
        place = (row.timestamp, row.partition, row.offset, row.mean)
        key = (row.topic.lower(), as_date(row.day))
        last[key] = max(last.get(key, place), place)
    for key in {*values, *last}:
        valid = [value for value in values[key] if value is not None]
        expected = int(sum(valid) / 24) if len(valid) == 24 else None
        found = last[key][-1] if key in last else None
        if expected is not None or found is not None:
            verdict = "unpublished" if found is None else "unexpected" if expected is None else "match" if expected == found else "differs"
            yield key[0], unpadded(key[1]), len(valid), expected, found, verdict


def test_mean_audit_and_corrections(spark, sf01, tmp_dir):
    hourly = read_topic(spark, f"{sf01}/reading_topic.parquet")
    # half of the right means are published, and some wrong ones, so that every verdict occurs
    means = air_quality.complete_days(air_quality.daily_state(air_quality.readings(air_quality.subscribe(hourly, air_quality.READING_PATTERN))))
    some = means.where("crc32(cast(day as binary)) % 4 > 0").selectExpr("topic", "day", "if(crc32(cast(day as binary)) % 4 = 1, mean + 1, mean) as mean")
    own = air_quality.daily_messages(some).selectExpr("key", "value", "topic", "0 as partition", "1L as offset", "timestamp'2030-01-01' as timestamp")
    read_topic(spark, f"{sf01}/daily_topic.parquet").unionByName(own).write.parquet(f"{tmp_dir}/daily")
    audit = air_quality_audit.run_mean_audit_job(spark, f"{sf01}/reading_topic.parquet", f"{tmp_dir}/daily", f"{tmp_dir}/audit", f"{tmp_dir}/corrections")
    rows = air_quality.readings(air_quality.subscribe(hourly, air_quality.READING_PATTERN)).select("topic", "date", "pm25").collect()
    want = sorted(audit_by_hand(rows, air_quality.counted_daily_messages(read_topic(spark, f"{tmp_dir}/daily")).collect()), key=str)
    assert sorted(map(tuple, audit.collect()), key=str) == want
    assert {row[-1] for row in want} == {"match", "differs", "unpublished", "unexpected"}
    sent = read_topic(spark, f"{tmp_dir}/corrections").select("topic", decode_utf8("key"), decode_int32_be("value")).collect()
    assert sorted(map(tuple, sent)) == sorted((topic, day, expected) for topic, day, _, expected, _, verdict in want if verdict in ("differs", "unpublished"))


def test_episodes(spark, sf01, tmp_dir):
    highest = {}
    for row in air_quality.daily_subscribe(spark, sf01).collect():
        key = (row.topic, as_date(row.day))
        highest[key] = max(row.mean, highest.get(key, row.mean))
    bad = {key: mean for key, mean in highest.items() if mean > 60}
    want = []
    for topic, first in bad:
        if (topic, first - timedelta(1)) in bad:
            continue
        days = [first]
        while (topic, days[-1] + timedelta(1)) in bad:
            days.append(days[-1] + timedelta(1))
        means = [bad[topic, day] for day in days]
        want.append((topic, first, days[-1], len(days), round(sum(means) / len(means), 9), days[means.index(max(means))], max(means)))
    found = air_quality_audit.run_episode_job(spark, f"{sf01}/daily_topic.parquet", f"{tmp_dir}/episodes", limit=60).collect()
    assert sorted((*row[:4], round(row.avg_mean, 9), *row[5:]) for row in found) == sorted(want)
    assert max(row[3] for row in want) > 1


def test_late_arrivals(spark, sf01):
    days = defaultdict(list)
    for row in air_quality.readings(air_quality.subscribe(read_topic(spark, f"{sf01}/reading_topic.parquet"), air_quality.READING_PATTERN)).collect():
        days[row.topic, row.day].append((row.timestamp, row.partition, row.offset, row.pm25 is not None))
    want = []
    for key, arrivals in days.items():
        arrivals.sort()
        valid = [i for i, arrival in enumerate(arrivals) if arrival[3]]
        if len(valid) >= 24:
            late = arrivals[valid[23] + 1 :]
            reached = arrivals[valid[23]][0]
            want.append((*key, reached, len(late), int((late[-1][0] - reached).total_seconds()) if late else None))
    assert sorted(map(tuple, air_quality_audit.reading_late_arrivals(spark, sf01).collect())) == sorted(want)
    assert any(row[3] for row in want)
