from collections import Counter, defaultdict

from quarry.plans import air_quality, houses, titles


def test_neighborhood_variants_brute_force(spark, sf01):
    valid = [r.neighborhood for r in houses.house_validate(spark, sf01).collect()]
    counts = Counter(valid)
    keys = defaultdict(set)
    for n in counts:
        keys[n.strip().lower()].add(n)
    want = sorted((n.strip().lower(), n, c, len(keys[n.strip().lower()])) for n, c in counts.items())
    got = sorted(tuple(r) for r in houses.house_neighborhood_variants(spark, sf01).collect())
    assert got == want


def test_replays_brute_force(spark, sf01):
    msgs = air_quality.subscribe(
        spark.read.parquet(f"{sf01}/reading_topic.parquet"), air_quality.READING_PATTERN
    ).select("topic", "value").collect()
    per_topic = defaultdict(list)
    for m in msgs:
        per_topic[m.topic].append(None if m.value is None else bytes(m.value))
    want = sorted((t, len(v), len(set(v)), len(v) - len(set(v))) for t, v in per_topic.items())
    got = sorted(tuple(r) for r in air_quality.reading_replays(spark, sf01).collect())
    assert got == want


def test_repeat_changes_brute_force(spark, sf01):
    cells = titles.title_cells(spark, sf01).collect()
    lines = defaultdict(set)
    values = defaultdict(set)
    for c in cells:
        lines[c.row_key].add((c.file_name, c.line_no))
        values[(c.row_key, c.family, c.qualifier)].add(c.value)
    changed = Counter(k[0] for k, v in values.items() if len(v) > 1)
    want = sorted((k, len(v), changed.get(k, 0)) for k, v in lines.items() if len(v) > 1)
    got = sorted(tuple(r) for r in titles.title_repeat_changes(spark, sf01).collect())
    assert got == want and len(want) > 0


def test_pay_bands_brute_force(spark, sf01):
    import math

    from quarry.plans import salaries

    recs = salaries.dataset(salaries.salary_csv_scan(spark, sf01), "SJ17").select("jobTitle", "totalPayAndBenefits").collect()
    want = Counter()
    for r in recs:
        pay = r.totalPayAndBenefits
        if pay is None or math.isnan(pay):
            continue
        low = math.floor(pay / 25000.0) * 25000.0
        want[(r.jobTitle, low, low + 25000.0)] += 1
    got = {(r.jobTitle, r.band_low, r.band_high): r.records for r in salaries.salary_title_pay_bands(spark, sf01).collect()}
    assert got == dict(want)
