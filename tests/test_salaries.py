import csv
import io

from pyspark.sql import functions as F

from quarry.plans import salaries
from tests.helpers import LINE_SCHEMA

HEADER = "Name,Title,Base,Overtime,Other,Benefits,Total,TotalWithBenefits,Year,Notes,Agency,Status"


# Names, titles and pay in these records are made up for the test.
def record(name="Ann Lee", title="Clerk", pay="100.00", overtime="0.00", benefits="10.00"):
    return f'"{name}",{title},50.00,{overtime},0.00,{benefits},90.00,{pay},2017,,San Jose,FT'


def records(spark, rows, file_name="sj2017_000.csv"):
    lines = [(file_name, 1, HEADER)] + [(file_name, i + 2, r) for i, r in enumerate(rows)]
    return salaries.parse_records(spark.createDataFrame(lines, LINE_SCHEMA))


def test_parse_keeps_record_when_a_field_is_bad(spark):
    # made-up records with deliberately unparsable amounts
    rows = [
        '"Lee, Ann",Clerk,$12.50,Not Provided,0.00,,90.00,100.25,2017,,San Jose,FT,extra',
        "Bob,,1,2",
    ]
    got = records(spark, rows).orderBy("line_no").collect()
    assert got[0].employeeName == "Lee, Ann" and got[0].basePay is None and got[0].overtimePay is None
    assert got[0].benefits is None and got[0].totalPayAndBenefits == 100.25 and got[0].status == "FT"
    assert got[1].jobTitle is None and got[1].overtimePay == 2.0 and got[1].status is None


def test_counts_treat_missing_title_as_one(spark):
    df = salaries.dataset(records(spark, [record(title="a"), record(title="a"), record(title="")]), "SJ17")
    r = salaries.counts(df).collect()[0]
    assert (r.records, r.titles) == (3, 2)
    assert salaries.title_count_approx(df).collect()[0].titles_approx == 2


def test_lowest_and_highest_null_order(spark):
    df = salaries.dataset(records(spark, [record(pay=""), record(pay="1"), record(pay="2"), record(pay="3")]), "SJ17")
    assert [r.totalPayAndBenefits for r in salaries.lowest(df).collect()] == [None, 1.0, 2.0]
    assert [r.totalPayAndBenefits for r in salaries.highest(df).collect()] == [3.0, 2.0, 1.0]
    assert [r.rank for r in salaries.highest(df).collect()] == [1, 2, 3]


def test_name_breaks_ties(spark):
    df = salaries.dataset(records(spark, [record(name="B"), record(name="A")], "sf2017_x.csv"), "SF17")
    assert [r.employeeName for r in salaries.lowest_by_name(df).collect()] == ["A", "B"]
    assert [r.employeeName for r in salaries.highest_by_name(df).collect()] == ["B", "A"]


def test_title_match_is_exact(spark):
    df = salaries.dataset(
        records(spark, [record(title="police officer"), record(title="Police Officer 2"), record(title="Police Officer ")]),
        "SJ17",
    )
    assert salaries.top_in_title(df).count() == 0


def test_spread_and_yoy_skip_missing_and_one_year_titles(spark):
    sj16 = [record(title="A", pay="10"), record(title="Only16", pay="5"), record(title="", pay="1")]
    sj17 = [record(title="A", pay="30"), record(title="A", pay="50"), record(title="", pay="900"), record(title="B", pay="7")]
    lines = [("sj2016_0.csv", 1, HEADER)] + [("sj2016_0.csv", i + 2, r) for i, r in enumerate(sj16)]
    lines += [("sj2017_0.csv", 1, HEADER)] + [("sj2017_0.csv", i + 2, r) for i, r in enumerate(sj17)]
    recs = salaries.parse_records(spark.createDataFrame(lines, LINE_SCHEMA))
    yoy = salaries.year_over_year(recs).collect()
    assert [(r.rank, r.jobTitle, r.diff1617TotalPayAndBenefits) for r in yoy] == [(1, "A", 30.0)]
    spread = salaries.spread(salaries.dataset(recs, "SJ17")).collect()
    assert [(r.jobTitle, r.diffMaxMinTotalPayAndBenefits) for r in spread] == [("A", 20.0), ("B", 0.0)]
    best = salaries.best_title(salaries.dataset(recs, "SJ17")).collect()[0]
    assert best.jobTitle is None and best.avgTotalPayAndBenefitsSJ17 == 900.0


def test_parse_matches_python_csv(spark, sf01):
    parsed = {(r.file_name, r.line_no): r for r in salaries.salary_csv_scan(spark, sf01).collect()}
    lines = spark.read.parquet(f"{sf01}/salary_lines.parquet").filter("line_no <> 1").collect()
    assert len(parsed) == len(lines)
    for line in lines:
        fields = next(csv.reader(io.StringIO(line.line))) if line.line else []
        r = parsed[(line.file_name, line.line_no)]
        assert r.employeeName == (fields[0] or None if fields else None)
        assert r.jobTitle == (fields[1] or None if len(fields) > 1 else None)


def test_answers_against_pandas(spark, sf01):
    recs = salaries.salary_csv_scan(spark, sf01)
    pdf = salaries.with_dataset(recs).toPandas()
    sj17 = pdf[pdf.dataset == "SJ17"]
    pay = "totalPayAndBenefits"
    # best title: mean pay, NULL title a group of its own
    means = sj17.groupby(sj17.jobTitle.fillna("\0"), dropna=False)[pay].mean().dropna()
    best = salaries.salary_best_title(spark, sf01).collect()[0]
    top = means.max()
    assert abs(best.avgTotalPayAndBenefitsSJ17 - top) < 1e-6
    # titles
    assert salaries.salary_counts(spark, sf01).collect()[0].titles == sj17.jobTitle.fillna("\0").nunique()
    # year over year
    sj16 = pdf[pdf.dataset == "SJ16"]
    a16 = sj16.dropna(subset=["jobTitle"]).groupby("jobTitle")[pay].mean()
    a17 = sj17.dropna(subset=["jobTitle"]).groupby("jobTitle")[pay].mean()
    both = sorted(set(sj16.jobTitle.dropna()) & set(sj17.jobTitle.dropna()))
    diffs = sorted(((a17[t] - a16[t], t) for t in both if a16[t] == a16[t] and a17[t] == a17[t]), key=lambda x: (-x[0], x[1]))
    got = salaries.salary_yoy(spark, sf01).collect()
    assert [r.jobTitle for r in got] == [t for _, t in diffs[:2]]
    # stats per data set and title
    stats = salaries.salary_title_stats(spark, sf01).agg(F.sum("records")).collect()[0][0]
    assert stats == len(pdf)


def test_report_has_twelve_questions(spark, sf001):
    got = salaries.salary_report_job(spark, sf001)
    assert sorted({r.question for r in got.collect()}) == list(range(1, 13))
