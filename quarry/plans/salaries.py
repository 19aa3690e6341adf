"""Public pay records: twelve questions over three yearly pay files.

Records are header CSV lines with a declared twelve-column schema; values that
do not parse as their type become NULL while the rest of the record is kept.
Files whose names start ``sj2016``, ``sj2017`` and ``sf2017`` form the data
sets SJ16, SJ17 and SF17. "Pay" is ``totalPayAndBenefits``.

Rankings use ``orderBy().limit(k)`` (a bounded heap per task); statistics per
job title are single aggregations with partial aggregation, and the
year-over-year comparison is one aggregation over both years instead of a join
of two aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import full_row_order, top_k
from quarry.plans import table_path
from quarry.sources.lines import read_line_table
from quarry.sources.tables import materialize

SCHEMA_DDL = (
    "employeeName STRING, jobTitle STRING, basePay FLOAT, overtimePay FLOAT, otherPay FLOAT, "
    "benefits FLOAT, totalPay FLOAT, totalPayAndBenefits FLOAT, year INT, notes STRING, "
    "agency STRING, status STRING"
)
COLUMNS = (
    "employeeName",
    "jobTitle",
    "basePay",
    "overtimePay",
    "otherPay",
    "benefits",
    "totalPay",
    "totalPayAndBenefits",
    "year",
    "notes",
    "agency",
    "status",
)
PAY = "totalPayAndBenefits"
# File-name prefixes of the three data sets.
DATASETS = {"SJ16": "sj2016", "SJ17": "sj2017", "SF17": "sf2017"}
DEFAULT_TITLE = "Police Officer"
# A quote inside a quoted field is doubled; a backslash is an ordinary character.
CSV_OPTIONS = {"mode": "PERMISSIVE", "sep": ",", "quote": '"', "escape": '"'}


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse body lines (line 1 of each file dropped) into typed records."""
    body = lines.filter(F.col("line_no") != 1)
    rec = F.from_csv(F.col("line"), SCHEMA_DDL, CSV_OPTIONS)
    # generated, so that a filter on a parsed column does not parse the line again
    return body.select("file_name", "line_no", F.inline(F.array(rec)))


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw pay CSV files with a header and the declared schema."""
    return (
        spark.read.option("header", True)
        .options(**CSV_OPTIONS)
        .schema(SCHEMA_DDL)
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )


def with_dataset(records: DataFrame) -> DataFrame:
    """Tag each record with SJ16, SJ17 or SF17 by its file name; drop the rest."""
    tag = None
    known = None
    for name, prefix in DATASETS.items():
        cond = F.col("file_name").startswith(prefix)
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
        known = cond if known is None else known | cond
    # the prefix test on file names reaches the scan as a pushed filter
    return records.filter(known).withColumn("dataset", tag)


def dataset(records: DataFrame, name: str) -> DataFrame:
    """Records of one data set, as the twelve parsed columns."""
    return records.filter(F.col("file_name").startswith(DATASETS[name])).select(*COLUMNS)


def ranked_records(records: DataFrame, leading: list[Column], k: int) -> DataFrame:
    """First ``k`` records in ``leading`` order, remaining ties by all columns."""
    return top_k(records, full_row_order(records, leading), k)


def counts(sj17: DataFrame) -> DataFrame:
    """Number of records and of distinct titles, a missing title being one title."""
    return sj17.agg(
        F.count("*").alias("records"), F.count_distinct(F.struct("jobTitle")).alias("titles")
    )


def title_count_approx(sj17: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct titles, a missing title counting as one."""
    has_null = F.max(F.col("jobTitle").isNull().cast("int"))
    return sj17.agg((F.approx_count_distinct("jobTitle", rsd) + F.coalesce(has_null, F.lit(0))).alias("titles_approx"))


def best_title(sj17: DataFrame) -> DataFrame:
    """The title with the highest mean pay; ties to the smallest title, NULL first."""
    means = sj17.groupBy("jobTitle").agg(F.avg(PAY).alias("avgTotalPayAndBenefitsSJ17"))
    order = [F.col("avgTotalPayAndBenefitsSJ17").desc_nulls_last(), F.col("jobTitle").asc_nulls_first()]
    return top_k(means, order, 1).drop("rank")


def spread(sj17: DataFrame) -> DataFrame:
    """The two titles with the widest gap between highest and lowest pay."""
    g = (
        sj17.filter(F.col("jobTitle").isNotNull())
        .groupBy("jobTitle")
        .agg(F.max(PAY).alias("maxTotalPayAndBenefitsSJ17"), F.min(PAY).alias("minTotalPayAndBenefitsSJ17"))
        .withColumn(
            "diffMaxMinTotalPayAndBenefits",
            (F.col("maxTotalPayAndBenefitsSJ17") - F.col("minTotalPayAndBenefitsSJ17")).cast("float"),
        )
    )
    order = [F.col("diffMaxMinTotalPayAndBenefits").desc_nulls_last(), F.col("jobTitle").asc()]
    return top_k(g, order, 2)


def year_over_year(records: DataFrame) -> DataFrame:
    """The two San Jose titles whose mean pay rose most from 2016 to 2017.

    One aggregation over both years replaces a join of two per-year
    aggregates; a title must have records in both years.
    """
    years = records.filter(
        F.col("file_name").startswith(DATASETS["SJ16"]) | F.col("file_name").startswith(DATASETS["SJ17"])
    )
    tagged = with_dataset(years).filter(F.col("jobTitle").isNotNull())
    in16 = F.col("dataset") == "SJ16"
    in17 = F.col("dataset") == "SJ17"
    g = (
        tagged.groupBy("jobTitle")
        .agg(
            F.count_if(in16).alias("_n16"),
            F.count_if(in17).alias("_n17"),
            F.avg(F.when(in16, F.col(PAY))).alias("avgTotalPayAndBenefitsSJ16"),
            F.avg(F.when(in17, F.col(PAY))).alias("avgTotalPayAndBenefitsSJ17"),
        )
        .filter((F.col("_n16") > 0) & (F.col("_n17") > 0))
        .withColumn(
            "diff1617TotalPayAndBenefits",
            F.col("avgTotalPayAndBenefitsSJ17") - F.col("avgTotalPayAndBenefitsSJ16"),
        )
        .drop("_n16", "_n17")
    )
    order = [F.col("diff1617TotalPayAndBenefits").desc_nulls_last(), F.col("jobTitle").asc()]
    return top_k(g, order, 2)


def title_stats(records: DataFrame) -> DataFrame:
    """Per data set and title: records, paid records, mean, min and max pay."""
    return (
        with_dataset(records)
        .groupBy("dataset", "jobTitle")
        .agg(
            F.count("*").alias("records"),
            F.count(PAY).alias("paid"),
            F.avg(PAY).alias("avg_pay"),
            F.min(PAY).alias("min_pay"),
            F.max(PAY).alias("max_pay"),
        )
    )


def pay_median_approx(sj17: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median pay per title with the exact number of paid records."""
    return sj17.groupBy("jobTitle").agg(
        F.count(PAY).alias("paid"), F.percentile_approx(PAY, 0.5, accuracy).alias("median_pay")
    )


def lowest(ds: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` records with the lowest pay, missing pay first."""
    return ranked_records(ds, [F.col(PAY).asc_nulls_first()], k)


def highest(ds: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` records with the highest pay, missing pay last."""
    return ranked_records(ds, [F.col(PAY).desc_nulls_last()], k)


def top_by(ds: DataFrame, column: str) -> DataFrame:
    """The record with the highest value of ``column``, missing values last."""
    return ranked_records(ds, [F.col(column).desc_nulls_last()], 1)


def lowest_by_name(ds: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` records with the lowest pay, ties by employee name ascending."""
    return ranked_records(ds, [F.col(PAY).asc_nulls_first(), F.col("employeeName").asc_nulls_first()], k)


def highest_by_name(ds: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` records with the highest pay, ties by employee name descending."""
    return ranked_records(ds, [F.col(PAY).desc_nulls_last(), F.col("employeeName").desc_nulls_last()], k)


def top_in_title(ds: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """The best-paid record whose job title is exactly ``title``."""
    return ranked_records(ds.filter(F.col("jobTitle") == F.lit(title)), [F.col(PAY).desc_nulls_last()], 1)


def answers(records: DataFrame, title: str = DEFAULT_TITLE) -> dict[str, DataFrame]:
    """The twelve pay questions, keyed by a short name, over parsed records."""
    sj17 = dataset(records, "SJ17")
    sf17 = dataset(records, "SF17")
    return {
        "counts": counts(sj17),
        "lowest": lowest(sj17),
        "highest": highest(sj17),
        "top_overtime": top_by(sj17, "overtimePay"),
        "top_benefits": top_by(sj17, "benefits"),
        "lowest_by_name": lowest_by_name(sf17),
        "highest_by_name": highest_by_name(sf17),
        "top_in_title_sj": top_in_title(sj17, title),
        "top_in_title_sf": top_in_title(sf17, title),
        "best_title": best_title(sj17),
        "spread": spread(sj17),
        "yoy": year_over_year(records),
    }


def report(records: DataFrame, title: str = DEFAULT_TITLE) -> DataFrame:
    """All twelve answers in one table: question number, name, row number, row as JSON."""
    parts = []
    for i, (name, df) in enumerate(answers(records, title).items(), start=1):
        parts.append(
            df.select(
                F.lit(i).alias("question"),
                F.lit(name).alias("name"),
                F.to_json(F.struct(*df.columns)).alias("answer"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_report_job(spark: SparkSession, sj16_path: str, sj17_path: str, sf17_path: str) -> DataFrame:
    """The salary job on raw CSV files: the twelve answers as one table.

    The three paths are read with the declared schema; each is tagged with
    its data set by position, whatever the file names.
    """
    frames = []
    for prefix, path in zip(DATASETS.values(), (sj16_path, sj17_path, sf17_path)):
        frames.append(
            read_csv_files(spark, path).withColumn("file_name", F.concat(F.lit(prefix), F.lit("_"), F.col("file_name")))
        )
    records = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return report(materialize(spark, records, "pay-records"))


# Queries over a folder of stored line tables.


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_line_table(spark, table_path(data_dir, "salary_lines")))


def salary_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay record of the stored pay lines, typed by the declared schema."""
    return _records(spark, data_dir)


def salary_counts(spark, data_dir):
    """SJ17 record count and distinct job titles (a missing title counts as one)."""
    return counts(dataset(_records(spark, data_dir), "SJ17"))


def salary_lowest(spark, data_dir):
    """The three SJ17 records with the lowest pay, missing pay first."""
    return lowest(dataset(_records(spark, data_dir), "SJ17"))


def salary_highest(spark, data_dir):
    """The three SJ17 records with the highest pay."""
    return highest(dataset(_records(spark, data_dir), "SJ17"))


def salary_top_overtime(spark, data_dir):
    """The SJ17 record with the highest overtime pay."""
    return top_by(dataset(_records(spark, data_dir), "SJ17"), "overtimePay")


def salary_top_benefits(spark, data_dir):
    """The SJ17 record with the highest benefits."""
    return top_by(dataset(_records(spark, data_dir), "SJ17"), "benefits")


def salary_lowest_by_name(spark, data_dir):
    """The three SF17 records with the lowest pay, ties by employee name ascending."""
    return lowest_by_name(dataset(_records(spark, data_dir), "SF17"))


def salary_highest_by_name(spark, data_dir):
    """The three SF17 records with the highest pay, ties by employee name descending."""
    return highest_by_name(dataset(_records(spark, data_dir), "SF17"))


def salary_top_in_title_sj(spark, data_dir, title: str = DEFAULT_TITLE):
    """The best-paid SJ17 record with exactly the given job title."""
    return top_in_title(dataset(_records(spark, data_dir), "SJ17"), title)


def salary_top_in_title_sf(spark, data_dir, title: str = DEFAULT_TITLE):
    """The best-paid SF17 record with exactly the given job title."""
    return top_in_title(dataset(_records(spark, data_dir), "SF17"), title)


def salary_best_title(spark, data_dir):
    """The SJ17 job title with the highest mean pay."""
    return best_title(dataset(_records(spark, data_dir), "SJ17"))


def salary_spread(spark, data_dir):
    """The two SJ17 job titles with the widest gap between highest and lowest pay."""
    return spread(dataset(_records(spark, data_dir), "SJ17"))


def salary_yoy(spark, data_dir):
    """The two San Jose job titles whose mean pay rose most from 2016 to 2017."""
    return year_over_year(_records(spark, data_dir))


def salary_title_stats(spark, data_dir):
    """Per data set and job title: records, paid records, mean, minimum and maximum pay."""
    return title_stats(_records(spark, data_dir))


def salary_title_count_approx(spark, data_dir):
    """Estimated number of distinct SJ17 job titles, for inputs too large to count exactly."""
    return title_count_approx(dataset(_records(spark, data_dir), "SJ17"))


def salary_pay_median_approx(spark, data_dir):
    """Approximate median pay per SJ17 job title with exact paid counts."""
    return pay_median_approx(dataset(_records(spark, data_dir), "SJ17"))


def salary_report_job(spark, data_dir):
    """The twelve answers, from records parsed once into a scratch table."""
    return report(materialize(spark, _records(spark, data_dir), "pay-records"))


DEFAULT_BAND_WIDTH = 25000.0


def pay_bands(sj17: DataFrame, width: float = DEFAULT_BAND_WIDTH) -> DataFrame:
    """Per job title (NULL a group of its own), records with pay in each band of ``width``.

    A band is ``[band_low, band_low + width)``; records without pay are left out.
    One aggregation keyed by title and band, computed partially in every task.
    """
    band = F.floor(F.col(PAY).cast("double") / F.lit(width))
    paid = sj17.filter(F.col(PAY).isNotNull() & ~F.isnan(PAY))
    return (
        paid.groupBy("jobTitle", band.alias("_band"))
        .agg(F.count("*").alias("records"))
        .select(
            "jobTitle",
            (F.col("_band") * F.lit(width)).alias("band_low"),
            ((F.col("_band") + 1) * F.lit(width)).alias("band_high"),
            "records",
        )
    )


def salary_title_pay_bands(spark, data_dir):
    """Per SJ17 job title, records in each 25,000-wide pay band."""
    return pay_bands(dataset(_records(spark, data_dir), "SJ17"))
