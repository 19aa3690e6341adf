"""Bridged days, agreement and forecasts against plain Python, from made-up messages and the stored tables."""

from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from quarry.functions import encode_int32_be
from quarry.plans import air_quality, stations
from quarry.sources.topics import read_topic
from tests.helpers import reading_line, topic_frame

DAYS = 12


@pytest.fixture(scope="module")
def messages(spark):
    """Three stations whose readings miss some hours, come twice, or hold no hour."""
    dice, sent = np.random.default_rng(4), []
    for station in ("a", "b", "flat"):
        for hour in range(24 * DAYS):
            if dice.random() < (0.04 if station == "a" else 0.15):
                continue
            day = date(2019, 12, 27) + timedelta(hour // 24)
            value = 7 if station == "flat" else int(dice.integers(1, 400))
            clock = f"{hour % 24:02}" if hour % 5 else str(hour % 24)
            lines = [reading_line(hour, day.year, day.month, day.day, clock, value)]
            if hour % 7 == 0:
                lines += [lines[0], reading_line(hour, day.year, day.month, day.day, clock, max(1, value - 3)), reading_line(hour, day.year, day.month, day.day, clock, "NA")]
            if hour % 11 == 0:
                lines.append(reading_line(hour, day.year, day.month, day.day, 24, 999))
            sent += [(f"airq.pm25.{station}", b"k", line.encode()) for line in lines]
    return topic_frame(spark, sent)


def values_by_hand(messages):
    hours = defaultdict(dict)
    for row in air_quality.readings(messages).collect():
        if row.pm25 is not None and int(row.hour) < 24:
            at = row.date.toordinal() * 24 + int(row.hour)
            hours[row.topic][at] = max(row.pm25, hours[row.topic].get(at, row.pm25))
    return hours


def means_by_hand(hours, max_gap):
    for topic, values in hours.items():
        all_values = dict(values)
        known = sorted(values)
        for a, b in zip(known, known[1:]):
            if b - a - 1 <= max_gap:
                all_values |= {at: values[a] + (values[b] - values[a]) * (at - a) / (b - a) for at in range(a + 1, b)}
        for number in {at // 24 for at in all_values}:
            day = [number * 24 + i for i in range(24)]
            if all(at in all_values for at in day):
                name = date.fromordinal(number)
                yield topic, f"{name.year}/{name.month}/{name.day}", sum(at not in values for at in day), round(fmean(all_values[at] for at in day), 8)


@pytest.mark.parametrize("max_gap", [0, 1, 3])
def test_bridged_means(messages, max_gap):
    want = sorted(means_by_hand(values_by_hand(messages), max_gap))
    assert sorted((*row[:3], round(row[3], 8)) for row in stations.bridged_means(messages, max_gap).collect()) == want
    assert len(want) > 3 or max_gap < 3


def test_agreement(messages):
    hours = values_by_hand(messages)
    found = {tuple(row[:2]): row[2:] for row in stations.agreement(messages).collect()}
    assert sorted(found) == [(a, b) for a in sorted(hours) for b in sorted(hours) if a < b]
    for (one, other), (count, difference, correlation) in found.items():
        a, b = np.array([(hours[one][at], hours[other][at]) for at in hours[one] if at in hours[other]]).T
        assert count == len(a) and difference == pytest.approx((a - b).mean())
        if "flat" in other:
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef(a, b)[0, 1])


def published(spark, means):
    rows = spark.createDataFrame([(topic, f"{day.year}/{day.month}/{day.day}", mean) for topic, day, mean in means], "topic string, day string, mean int")
    return rows.selectExpr("encode(day, 'UTF-8') as key", "mean", "topic", "0 as partition", "1L as offset", "timestamp'2020-01-01' as timestamp").withColumn("value", encode_int32_be("mean"))


def test_forecasts_use_the_past_alone(spark):
    dice = np.random.default_rng(5)
    means = [(topic, date(2020, 1, 1) + timedelta(int(i)), int(dice.integers(1, 200))) for topic in "ab" for i in range(0, 40, 1 + (topic == "b"))]
    cut = date(2020, 1, 20)
    found = {tuple(row[:2]): row for row in stations.forecasts(published(spark, [*means, means[3]])).collect()}
    changed = {tuple(row[:2]): row for row in stations.forecasts(published(spark, [(t, d, m if d < cut else 5000) for t, d, m in means])).collect()}
    assert found.keys() == {(t, d) for t, d, _ in means if d > date(2020, 1, 1)} | {("a", date(2020, 2, 10)), ("b", date(2020, 2, 9))}
    assert [key for key, row in found.items() if row["mean"] is None] == [key for key in found if key not in {(t, d) for t, d, _ in means}]
    assert all(row.forecast == changed[key].forecast for key, row in found.items() if key[1] <= cut)


def test_forecasts_are_as_good_as_simple_ones(spark, sf01):
    latest, usual, own = [], [], []
    past = defaultdict(list)
    for row in sorted(stations.pm25_forecast_job(spark, sf01).collect(), key=lambda row: row.day):
        if row["mean"] is not None:
            own.append(abs(row.forecast - row["mean"]))
    highest = {}
    for row in air_quality.counted_daily_messages(read_topic(spark, f"{sf01}/daily_topic.parquet")).collect():
        key = (row.topic, date(*map(int, row.day.split("/"))))
        highest[key] = max(row.mean, highest.get(key, row.mean))
    for (topic, _), mean in sorted(highest.items()):
        if past[topic]:
            latest.append(abs(past[topic][-1] - mean))
            usual.append(abs(fmean(past[topic]) - mean))
        past[topic].append(mean)
    assert len(own) == len(latest)
    assert fmean(own) <= 1.05 * min(fmean(latest), fmean(usual))
