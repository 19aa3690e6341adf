"""House sales: validate raw sale lines and report price extremes per neighborhood.

A sale line has 81 comma-separated fields and no quoting. Six fields matter:
lot area (4), neighborhood (12), year built (19), year remodeled (20), year
sold (77) and sale price (80). A line is a house when it has exactly 81 fields
(trailing empty fields not counted), a non-empty neighborhood and five
positive 32-bit integers. The report gives, per neighborhood, the maximum,
mean and minimum of the price and of price per lot area, each extreme with
the details of the house behind it; ties go to the house with the smallest
(lot area, year built, year remodeled, year sold).

Everything after the scan is one aggregation keyed by neighborhood. Partial
aggregation in every task means a neighborhood holding a large share of the
lines adds nothing to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import field, is_strict_int, parsed_once, split_fields, strict_int
from quarry.functions.numbers import float_text
from quarry.operators.extremes import arg_extreme, extreme_value
from quarry.operators.quantiles import approx_quantiles
from quarry.operators.rules import first_failure
from quarry.plans import table_path
from quarry.session import scratch_path, scratch_root
from quarry.sources.lines import body_lines, read_line_table, read_text_lines, write_text_lines
from quarry.sources.tables import refuse_existing

FIELD_COUNT = 81
# Positions (from 0) of the fields the house job reads.
POSITIONS = {
    "lot_area": 4,
    "neighborhood": 12,
    "year_built": 19,
    "year_remod": 20,
    "year_sold": 77,
    "sale_price": 80,
}
NUMBERS = ("lot_area", "year_built", "year_remod", "year_sold", "sale_price")
DETAILS = ("lot_area", "year_built", "year_remod", "year_sold")
REASONS = ("field_count", "missing_key", "not_integer", "not_positive")


def _classify_fields(f: Column) -> Column:
    """Struct of field count, raw fields, typed numbers and reason for one field array."""
    raw = {name: field(f, pos) for name, pos in POSITIONS.items()}
    typed = {name: strict_int(raw[name]) for name in NUMBERS}
    reason = first_failure(
        [
            ("field_count", F.size(f) == FIELD_COUNT),
            ("missing_key", raw["neighborhood"] != ""),
            ("not_integer", _all(is_strict_int(raw[n]) for n in NUMBERS)),
            ("not_positive", _all(typed[n] > 0 for n in NUMBERS)),
        ]
    )
    return F.struct(
        F.size(f).alias("n_fields"),
        *[c.alias(f"raw_{name}") for name, c in raw.items()],
        *[typed[n].alias(n) for n in NUMBERS],
        reason.alias("reason"),
    )


def classify(lines: DataFrame, keep=None) -> DataFrame:
    """Add the field count, the six raw fields, their typed values and ``reason`` (NULL when valid).

    ``keep`` takes these as a struct and tells which lines stay. Each line is
    split once; every check reads the bound field array.
    """
    return lines.select(*lines.columns, parsed_once(split_fields("line"), _classify_fields, keep))


def _all(conds) -> Column:
    conds = list(conds)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def project(lines: DataFrame) -> DataFrame:
    """Lines of exactly 81 fields with the six raw field texts."""
    return classify(lines, lambda p: p["n_fields"] == FIELD_COUNT).select(
        "file_name", "line_no", *[F.col(f"raw_{n}").alias(n) for n in POSITIONS]
    )


def validate(lines: DataFrame) -> DataFrame:
    """Typed houses from the lines that pass every check."""
    return classify(lines, lambda p: p["reason"].isNull()).select(
        "file_name",
        "line_no",
        F.col("raw_neighborhood").alias("neighborhood"),
        *NUMBERS,
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not houses, with the first check each fails."""
    return classify(lines, lambda p: p["reason"].isNotNull()).select("file_name", "line_no", "line", "reason")


def reject_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines scanned, kept, and rejected for each reason."""
    c = classify(lines)
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    return c.groupBy("file_name").agg(
        F.count("*").alias("scanned"), F.count_if(F.col("reason").isNull()).alias("kept"), *counts
    )


def _stats_columns(houses: DataFrame) -> DataFrame:
    """One aggregation with both metrics' extremes, means and the house count."""
    price = F.col("sale_price").cast("double")
    per_sqft = F.col("sale_price").cast("double") / F.col("lot_area").cast("double")
    return houses.groupBy("neighborhood").agg(
        arg_extreme(price, DETAILS, largest=True).alias("house_max"),
        F.avg(price).alias("house_mean"),
        arg_extreme(price, DETAILS, largest=False).alias("house_min"),
        arg_extreme(per_sqft, DETAILS, largest=True).alias("sqft_max"),
        F.avg(per_sqft).alias("sqft_mean"),
        arg_extreme(per_sqft, DETAILS, largest=False).alias("sqft_min"),
        F.count("*").alias("houses"),
    )


def _wide(stats: DataFrame, metric: str) -> DataFrame:
    def side(name: str, largest: bool) -> list[Column]:
        s = F.col(f"{metric}_{name}")
        return [extreme_value(s, largest).alias(f"{name}_value")] + [
            s.getField(d).alias(f"{name}_{d}") for d in DETAILS
        ]

    return stats.select(
        "neighborhood",
        *side("max", True),
        F.col(f"{metric}_mean").alias("mean_value"),
        *side("min", False),
        "houses",
    )


def price_stats(houses: DataFrame) -> DataFrame:
    """Max, mean and min sale price per neighborhood, extremes with their house."""
    return _wide(_stats_columns(houses), "house")


def sqft_stats(houses: DataFrame) -> DataFrame:
    """Max, mean and min of price per lot area per neighborhood."""
    return _wide(_stats_columns(houses), "sqft")


def report(houses: DataFrame) -> DataFrame:
    """Six long-form rows per neighborhood: max, mean, min per house and per lot area."""
    stats = _stats_columns(houses)
    null_int = F.lit(None).cast("int")

    def row(metric: str, prefix: str, stat: str) -> Column:
        if stat == "mean":
            value = F.col(f"{prefix}_mean")
            details = [null_int.alias(d) for d in DETAILS]
        else:
            s = F.col(f"{prefix}_{stat}")
            value = extreme_value(s, stat == "max")
            details = [s.getField(d).alias(d) for d in DETAILS]
        return F.struct(
            F.lit(metric).alias("metric"), F.lit(stat).alias("stat"), value.alias("value"), *details
        )

    rows = [
        row(metric, prefix, stat)
        for metric, prefix in (("per_house", "house"), ("per_square_foot", "sqft"))
        for stat in ("max", "mean", "min")
    ]
    return stats.select("neighborhood", F.inline(F.array(*rows)))


def report_text(report_rows: DataFrame) -> DataFrame:
    """Render report rows as the fixed-width lines of the house report files.

    ``Per-house-<stat>`` is padded to 17 characters and
    ``Per-square-foot-<stat>`` to 23, then the neighborhood. Max and min lines
    add the four details, each after three spaces, and three more spaces. A
    tab and the value as a single-precision number end every line.
    """
    is_house = F.col("metric") == "per_house"
    label = F.when(is_house, F.rpad(F.concat(F.lit("Per-house-"), F.col("stat")), 17, " ")).otherwise(
        F.rpad(F.concat(F.lit("Per-square-foot-"), F.col("stat")), 23, " ")
    )
    details = F.concat(*[F.concat(F.lit("   "), F.col(d).cast("string")) for d in DETAILS], F.lit("   "))
    body = F.when(F.col("stat") == "mean", F.lit("")).otherwise(details)
    value = float_text(F.col("value"))
    return report_rows.select(F.concat(label, F.col("neighborhood"), body, F.lit("\t"), value).alias("line"))


def price_quantiles(houses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of sale price per neighborhood with exact counts."""
    q = approx_quantiles(F.col("sale_price"), [0.25, 0.5, 0.75], accuracy)
    return houses.groupBy("neighborhood").agg(F.count("*").alias("houses"), q.alias("_q")).select(
        "neighborhood",
        "houses",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def run_report_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """The whole house job over a line table.

    Validates every scanned line, writes the report as text lines to
    ``output_dir`` and the rejected lines with their reasons to
    ``output_dir`` + ``"_rejects"``. If either folder exists, nothing is
    computed or written. Returns the report rows.
    """
    rejects_dir = output_dir.rstrip("/") + "_rejects"
    refuse_existing(spark, output_dir, rejects_dir)
    scanned = body_lines(lines)
    scratch_root(spark)  # makes sure the checkpoint folder is set
    # one pass over the input; the text and the returned rows reuse the checkpoint
    rows = report(validate(scanned)).checkpoint()
    write_text_lines(report_text(rows), output_dir)
    rejects(scanned).write.mode("errorifexists").parquet(rejects_dir)
    return rows


def run_report_job_on_files(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """The house job on raw sale files: one header line dropped per file."""
    return run_report_job(spark, read_text_lines(spark, input_path), output_dir)


# Queries over a folder of stored line tables.


def house_lines_scan_of(lines: DataFrame) -> DataFrame:
    """Line 1 of each file and empty lines removed."""
    return body_lines(lines)


def _scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return body_lines(read_line_table(spark, table_path(data_dir, "house_lines")))


def house_lines_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines without each file's first line and without empty lines."""
    return _scanned(spark, data_dir)


def house_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines of exactly 81 fields with the six fields the report uses, as text."""
    return project(_scanned(spark, data_dir))


def house_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed houses from the sale lines that pass every check."""
    return validate(_scanned(spark, data_dir))


def house_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned sale lines that are not houses, with the first check each fails."""
    return rejects(_scanned(spark, data_dir))


def house_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale file: lines scanned, kept and rejected for each reason."""
    return reject_summary(_scanned(spark, data_dir))


def house_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood: max, mean and min sale price, extremes with their house."""
    return price_stats(validate(_scanned(spark, data_dir)))


def house_sqft_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood: max, mean and min price per lot area, extremes with their house."""
    return sqft_stats(validate(_scanned(spark, data_dir)))


def house_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six long-form report rows per neighborhood."""
    return report(validate(_scanned(spark, data_dir)))


def house_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighborhood report as fixed-width text lines."""
    return report_text(report(validate(_scanned(spark, data_dir))))


def house_price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sale-price quartiles per neighborhood with exact house counts."""
    return price_quantiles(validate(_scanned(spark, data_dir)))


def house_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job on the stored sale lines, writing into a new scratch folder."""
    lines = read_line_table(spark, table_path(data_dir, "house_lines"))
    return run_report_job(spark, lines, scratch_path(spark, "house-report"))


def neighborhood_variants(houses_df: DataFrame) -> DataFrame:
    """Spellings of each neighborhood that differ only in case or surrounding spaces.

    One row per exact spelling among valid houses: the folded key (lower
    case, trimmed), the spelling, its house count, and how many spellings
    share the key. Counting per spelling is a partial aggregation; the window
    then runs over that small result.
    """
    from pyspark.sql import Window

    per_spelling = houses_df.groupBy("neighborhood").agg(F.count("*").alias("houses"))
    keyed = per_spelling.withColumn("neighborhood_key", F.lower(F.trim(F.col("neighborhood"))))
    spellings = F.count("*").over(Window.partitionBy("neighborhood_key"))
    return keyed.select("neighborhood_key", "neighborhood", "houses", spellings.alias("spellings"))


def house_neighborhood_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood spellings that differ only in case or surrounding spaces."""
    return neighborhood_variants(validate(_scanned(spark, data_dir)))
