"""Whole jobs on raw files written by the tests, through the command line."""

import os
import subprocess
import sys

from quarry.plans import air_quality, salaries, titles
from tests.conftest import REPO
from tests.helpers import reading_line

SAL_HEADER = "Name,Title,Base,Overtime,Other,Benefits,Total,TotalWithBenefits,Year,Notes,Agency,Status"


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_salary_job_on_files(spark, tmp_dir):
    # pay records made up for the test
    rows = {
        "sj16": ["A,Clerk,1,0,0,1,1,10,2016,,San Jose,FT"],
        "sj17": ["B,Clerk,1,0,0,1,1,30,2017,,San Jose,FT", '"C, D",Police Officer,1,0,0,1,1,50,2017,,San Jose,FT'],
        "sf17": ["E,Police Officer,1,0,0,1,1,70,2017,,San Francisco,FT"],
    }
    paths = []
    for name, lines in rows.items():
        write(f"{tmp_dir}/{name}/data.csv", "\n".join([SAL_HEADER] + lines) + "\n")
        paths.append(f"{tmp_dir}/{name}")
    report = salaries.run_report_job(spark, *paths)
    by_name = {r.name: r.answer for r in report.collect()}
    assert '"records":2' in by_name["counts"]
    assert '"jobTitle":"Clerk"' in by_name["yoy"] and "20.0" in by_name["yoy"]
    assert '"employeeName":"C, D"' in by_name["top_in_title_sj"]


def test_title_load_job_on_files(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/title_lines.parquet").orderBy("line_no").collect()
    write(f"{tmp_dir}/titles/t.csv", "\n".join(r.line for r in lines) + "\n")
    stored = titles.run_load_job_on_files(spark, f"{tmp_dir}/titles", f"{tmp_dir}/cells")
    want = titles.cell_upsert(spark, sf001)
    assert stored.exceptAll(want).count() == 0 and want.exceptAll(stored).count() == 0
    (version,) = [n for n in os.listdir(f"{tmp_dir}/cells") if n.startswith("v-")]
    families = sorted(n for n in os.listdir(f"{tmp_dir}/cells/{version}") if n.startswith("family="))
    assert families == ["family=catalog", "family=info", "family=rating"]


def test_station_publish_job_on_files(spark, tmp_dir):
    lines = ["No,year,month,day,hour,pm25,a,b,c,d,e,f,g", reading_line(1, 2010, 1, 1, 0, 7), "bad"]
    write(f"{tmp_dir}/st/st5.csv", "\n".join(lines) + "\n")
    air_quality.run_publish_job(spark, f"{tmp_dir}/st", f"{tmp_dir}/topic", rejects_path=f"{tmp_dir}/rej")
    msgs = air_quality.read_topic(spark, f"{tmp_dir}/topic").collect()
    assert [(m.topic, bytes(m.value).decode()) for m in msgs] == [("airq.pm25.st5", lines[1])]
    assert [r.reason for r in spark.read.parquet(f"{tmp_dir}/rej").collect()] == ["field_count"]


def test_command_line_house_report(tmp_dir):
    header = ",".join(f"c{i}" for i in range(81))
    fields = ["x"] * 81
    for pos, v in ((4, "100"), (12, "Elm"), (19, "1990"), (20, "1990"), (77, "2000"), (80, "1000")):
        fields[pos] = v
    write(f"{tmp_dir}/in/a.csv", header + "\n" + ",".join(fields) + "\n")
    env = dict(os.environ, PYTHONPATH=REPO)
    cmd = [sys.executable, "-m", "quarry", "--master", "local[2]", "house-report", f"{tmp_dir}/in", f"{tmp_dir}/out"]
    subprocess.run(cmd, check=True, env=env, cwd=REPO, capture_output=True, timeout=300)
    text = []
    for name in os.listdir(f"{tmp_dir}/out"):
        if name.startswith("part-"):
            with open(f"{tmp_dir}/out/{name}", encoding="utf-8") as fh:
                text += fh.read().splitlines()
    assert "Per-house-mean   Elm\t1000.0" in text and len(text) == 6
    again = subprocess.run(cmd, env=env, cwd=REPO, capture_output=True, timeout=300)
    assert again.returncode != 0


def _cli(args, tmp_dir):
    env = dict(os.environ, PYTHONPATH=REPO)
    cmd = [sys.executable, "-m", "quarry", "--master", "local[2]", *args]
    done = subprocess.run(cmd, env=env, cwd=REPO, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr.decode()[-2000:]


def test_command_line_title_chain(spark, sf001, tmp_dir):
    lines = spark.read.parquet(f"{sf001}/title_lines.parquet").orderBy("line_no").collect()
    write(f"{tmp_dir}/titles/t.csv", "\n".join(r.line for r in lines) + "\n")
    _cli(["load-titles", f"{tmp_dir}/titles", f"{tmp_dir}/cells"], tmp_dir)
    _cli(["build-documents", f"{tmp_dir}/cells", f"{tmp_dir}/docs"], tmp_dir)
    _cli(["genre-top", f"{tmp_dir}/docs", f"{tmp_dir}/top"], tmp_dir)
    got = {(r.genre, r["rank"]): r._id for r in spark.read.json(f"{tmp_dir}/top").collect()}
    want = {(r.genre, r["rank"]): r._id for r in titles.genre_top_titles(spark, sf001).collect()}
    assert got == want and len(got) > 0


def test_command_line_yearly_peaks(spark, sf001, tmp_dir):
    spark.read.parquet(f"{sf001}/daily_topic.parquet").write.parquet(f"{tmp_dir}/daily")
    _cli(["yearly-peaks", f"{tmp_dir}/daily", f"{tmp_dir}/peaks"], tmp_dir)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_dir}/peaks").collect())
    want = sorted(tuple(r) for r in air_quality.yearly_peak(spark, sf001).collect())
    assert got == want and len(got) > 0


def test_command_line_daily_means(spark, sf001, tmp_dir):
    from pyspark.sql import functions as F

    spark.read.parquet(f"{sf001}/reading_topic.parquet").write.parquet(f"{tmp_dir}/readings")
    _cli(
        ["daily-means", f"{tmp_dir}/readings", f"{tmp_dir}/daily", "g1", "--drain",
         "--checkpoint", f"{tmp_dir}/ck", "--output", f"{tmp_dir}/out"],
        tmp_dir,
    )
    got = air_quality.daily_means_of(air_quality.read_topic(spark, f"{tmp_dir}/daily")).select("topic", "day", "mean")
    want = air_quality.daily_mean_batch(spark, sf001).select(
        air_quality.daily_topic_name(F.col("topic")).alias("topic"), "day", "mean"
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_command_line_salary_report_and_station_publish(spark, tmp_dir):
    # pay records and station readings made up for the test
    for name, line in (("sj16", "A,Clerk,1,0,0,1,1,10,2016,,San Jose,FT"), ("sj17", "B,Clerk,1,0,0,1,1,30,2017,,San Jose,FT"),
                       ("sf17", "C,Clerk,1,0,0,1,1,70,2017,,San Francisco,FT")):
        write(f"{tmp_dir}/{name}/d.csv", SAL_HEADER + "\n" + line + "\n")
    _cli(["salary-report", f"{tmp_dir}/sj16", f"{tmp_dir}/sj17", f"{tmp_dir}/sf17", f"{tmp_dir}/answers"], tmp_dir)
    answers = {r["name"] for r in spark.read.json(f"{tmp_dir}/answers").collect()}
    assert {"counts", "yoy", "spread"} <= answers
    write(f"{tmp_dir}/st/st7.csv", "No,year\n" + reading_line(1, 2011, 5, 6, 0, 9) + "\n1,2\n")
    _cli(["publish-stations", f"{tmp_dir}/st", f"{tmp_dir}/topic", "--rejects", f"{tmp_dir}/rej"], tmp_dir)
    msgs = air_quality.read_topic(spark, f"{tmp_dir}/topic").collect()
    assert [(m.topic, bytes(m.key)) for m in msgs] == [("airq.pm25.st7", b"\x00\x00\x00\x01")]
    assert spark.read.parquet(f"{tmp_dir}/rej").count() == 1
