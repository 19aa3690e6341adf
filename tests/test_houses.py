import pytest

from quarry.plans import houses
from tests.helpers import line_table, rows_of


def sale(lot="8450", hood="Ashgrove", built="2003", remod="2003", sold="2008", price="208500", n=81):
    fields = ["x"] * n
    for pos, v in ((4, lot), (12, hood), (19, built), (20, remod), (77, sold), (80, price)):
        if pos < n:
            fields[pos] = v
    return ",".join(fields)


def reasons(spark, lines):
    df = houses.rejects(houses.house_lines_scan_of(line_table(spark, lines)))
    return [r.reason for r in df.orderBy("line_no").collect()]


def test_field_count_rules(spark):
    lines = [
        sale(n=80),
        sale(n=82),
        sale(price=""),  # 81 fields with an empty last field counts 80
        sale() + ",,",  # trailing empty fields are not counted: kept
    ]
    assert reasons(spark, lines) == ["field_count", "field_count", "field_count"]


def test_first_failed_check_wins(spark):
    assert reasons(spark, [sale(hood="", lot="NA")]) == ["missing_key"]
    for bad in ("NA", "12.5", "2147483648", " 12"):
        assert reasons(spark, [sale(lot=bad)]) == ["not_integer"], bad
    for bad in ("0", "-5"):
        assert reasons(spark, [sale(lot=bad)]) == ["not_positive"], bad
    # a carriage return left at the end of the line makes the price not an integer
    assert reasons(spark, [sale() + "\r"]) == ["not_integer"]


def test_kept_variants(spark):
    lines = [sale(hood="NA", lot="+12"), sale()]
    valid = houses.validate(houses.house_lines_scan_of(line_table(spark, lines)))
    got = rows_of(valid.select("neighborhood", "lot_area"))
    assert got == [("Ashgrove", 8450), ("NA", 12)]


def test_header_and_empty_lines_are_not_scanned(spark):
    df = line_table(spark, ["", sale()], header=sale())
    assert houses.house_lines_scan_of(df).count() == 1


def test_stats_means_and_extremes(spark):
    lines = [sale(lot="100", price="1000"), sale(lot="400", price="2000")]
    rep = houses.report(houses.validate(houses.house_lines_scan_of(line_table(spark, lines))))
    got = {(r.metric, r.stat): (r.value, r.lot_area) for r in rep.collect()}
    assert got[("per_house", "max")] == (2000.0, 400)
    assert got[("per_house", "mean")] == (1500.0, None)
    assert got[("per_house", "min")] == (1000.0, 100)
    assert got[("per_square_foot", "max")] == (10.0, 100)
    assert got[("per_square_foot", "mean")] == (7.5, None)
    assert got[("per_square_foot", "min")] == (5.0, 400)


def test_ties_go_to_smallest_details(spark):
    lines = [sale(lot="400", price="1000"), sale(lot="100", price="1000")]
    stats = houses.price_stats(houses.validate(houses.house_lines_scan_of(line_table(spark, lines)))).collect()[0]
    assert stats.max_lot_area == 100 and stats.min_lot_area == 100 and stats.houses == 2


def test_report_text_layout(spark):
    lines = [sale(lot="100", price="1000", built="1990", remod="1991", sold="2000"), sale(lot="400", price="2000")]
    rep = houses.report(houses.validate(houses.house_lines_scan_of(line_table(spark, lines))))
    text = {r.line for r in houses.report_text(rep).collect()}
    assert "Per-house-min    Ashgrove   100   1990   1991   2000   \t1000.0" in text
    assert "Per-house-mean   Ashgrove\t1500.0" in text
    assert "Per-square-foot-mean   Ashgrove\t7.5" in text


def test_reject_law_and_summary(spark, sf01):
    scanned = houses.house_lines_scan(spark, sf01)
    kept = houses.house_validate(spark, sf01).count()
    rejected = houses.house_rejects(spark, sf01).count()
    assert kept + rejected == scanned.count()
    s = houses.house_reject_summary(spark, sf01).collect()
    assert sum(r.kept for r in s) == kept
    for r in s:
        assert r.kept + r.field_count + r.missing_key + r.not_integer + r.not_positive == r.scanned


def test_quantiles_within_rank_bound(spark, sf01):
    valid = houses.house_validate(spark, sf01).select("neighborhood", "sale_price").toPandas()
    for r in houses.house_price_quantiles_approx(spark, sf01).collect():
        prices = sorted(valid[valid.neighborhood == r.neighborhood].sale_price)
        n = len(prices)
        assert r.houses == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            positions = [i + 1 for i, p in enumerate(prices) if p == v]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)


def test_job_writes_report_and_refuses_existing_folder(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/report"
    lines = spark.read.parquet(f"{sf001}/house_lines.parquet")
    rows = houses.run_report_job(spark, lines, out)
    text = spark.read.text(out)
    assert text.count() == rows.count() > 0
    assert spark.read.parquet(out + "_rejects").count() == houses.house_rejects(spark, sf001).count()
    with pytest.raises(Exception):
        houses.run_report_job(spark, lines, out)


def test_raw_file_scan_numbers_lines(spark, tmp_dir):
    path = f"{tmp_dir}/sales"
    import os

    os.makedirs(path)
    with open(f"{path}/a.csv", "w") as fh:
        fh.write("header\n" + sale(price="100") + "\r\n\n" + sale(price="200") + "\n")
    lines = houses.read_text_lines(spark, path).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert lines[1].line.endswith("\r")
    valid = houses.validate(houses.body_lines(houses.read_text_lines(spark, path)))
    assert [r.sale_price for r in valid.collect()] == [200]


def test_line_numbers_across_many_splits(spark, tmp_dir):
    import os

    from quarry.sources.lines import read_text_lines

    path = f"{tmp_dir}/many"
    os.makedirs(path)
    expected = {}
    for name, n in (("a.csv", 700), ("b.csv", 5), ("c.csv", 1)):
        lines = [f"{name}-{i}," + "x" * (i % 37) for i in range(1, n + 1)]
        with open(f"{path}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected.update({(name, i): text for i, text in enumerate(lines, start=1)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_text_lines(spark, path)
        assert df.rdd.getNumPartitions() > 5
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_same_file_name_in_two_folders(spark, tmp_dir):
    import os

    from quarry.sources.lines import read_text_lines

    for day, n in (("d1", 3), ("d2", 2)):
        os.makedirs(f"{tmp_dir}/in/{day}")
        with open(f"{tmp_dir}/in/{day}/a.csv", "w") as fh:
            fh.write("\n".join(f"{day}-{i}" for i in range(1, n + 1)) + "\n")
    got = sorted((r.line, r.line_no) for r in read_text_lines(spark, f"{tmp_dir}/in/*/").collect())
    assert got == [("d1-1", 1), ("d1-2", 2), ("d1-3", 3), ("d2-1", 1), ("d2-2", 2)]
