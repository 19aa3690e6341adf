"""What typed pay records lose or get wrong: values that do not parse, and totals that do not add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import parsed_once
from quarry.plans import table_path
from quarry.plans.salaries import COLUMNS, CSV_OPTIONS, SCHEMA_DDL
from quarry.sources.lines import read_line_table

#: Totals and the amounts they are made of.
TOTALS = {"totalPay": ("basePay", "overtimePay", "otherPay"), "totalPayAndBenefits": ("totalPay", "benefits")}
NUMBERS = ("basePay", "overtimePay", "otherPay", "benefits", "totalPay", "totalPayAndBenefits", "year")
TOLERANCE = 0.005
TEXT_DDL = ", ".join(f"{name} STRING" for name in COLUMNS)


def _findings(record: Column) -> Column:
    typed, text = record["typed"], record["text"]

    def finding(column: str, kind: str, expected: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(kind).alias("finding"), text[column].alias("text"), expected.cast("double").alias("expected"))

    def amount(column: str) -> Column:
        """The amount as written, since single precision would round it; NULL unless it is a finite number."""
        value = F.when(typed[column].isNotNull(), text[column].try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)

    unparsed = [F.when((text[name] != "") & typed[name].isNull(), finding(name, "unparsed", F.lit(None))) for name in NUMBERS]
    wrong = []
    for total, parts in TOTALS.items():
        expected = sum((amount(part) for part in parts[1:]), amount(parts[0]))
        # rounded, so that a difference of exactly the tolerance is none
        wrong.append(F.when(F.round(F.abs(amount(total) - expected), 6) > TOLERANCE, finding(total, "sum", expected)))
    return F.filter(F.array(*unparsed, *wrong), lambda found: found.isNotNull())


def audit(lines: DataFrame) -> DataFrame:
    """One row per finding in pay lines; a record can have several.

    ``unparsed`` is text that the typed scan turns into NULL; ``sum`` is a total
    that differs from the sum of its amounts, which ``expected`` gives.
    """
    body = lines.where("line_no != 1")
    record = F.struct(*(F.from_csv("line", ddl, CSV_OPTIONS).alias(name) for name, ddl in (("typed", SCHEMA_DDL), ("text", TEXT_DDL))))
    rows = body.select("file_name", "line_no", parsed_once(record, lambda r: F.struct(_findings(r).alias("findings")), lambda r: F.size(r["findings"]) > 0))
    return rows.select("file_name", "line_no", F.inline("findings"))


def salary_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The findings in all stored pay lines."""
    return audit(read_line_table(spark, table_path(data_dir, "salary_lines")))
