"""Who joined, left, stayed or changed title between two years of public pay records, and who is paid by two cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import table_path
from quarry.plans.salaries import COLUMNS, PAY, dataset, parse_records
from quarry.sources.lines import read_line_table

#: The data sets that are compared, by year.
YEARS = {"2016": "SJ16", "2017": "SJ17"}
#: The data sets of one year, by city.
CITIES = {"sj": "SJ17", "sf": "SF17"}


def movements(records: DataFrame) -> DataFrame:
    """One row per employee name found in either year, with how the employee moved.

    Records of one year that agree in every column are one record, so a file
    that was sent twice changes nothing. A name that still has several records
    in a year cannot be followed and is ``ambiguous``. Records without a name
    are left out.

    Both years are compared in one aggregation by name instead of a full outer
    join: each task first reduces a name to its counts and one record a year.
    """
    earlier, later = YEARS
    both = dataset(records, YEARS[earlier]).withColumn("_year", F.lit(earlier)).union(dataset(records, YEARS[later]).withColumn("_year", F.lit(later)))
    single = both.where("employeeName is not null").select("_year", *COLUMNS).distinct()

    def record(year: str):
        return F.max(F.when(F.col("_year") == year, F.struct(F.col("jobTitle").alias("title"), F.col(PAY).alias("pay")))).alias(f"_{year}")

    names = single.groupBy("employeeName").agg(*(F.count_if(F.col("_year") == year).alias(f"_n{year}") for year in YEARS), *map(record, YEARS))
    before, after = F.col(f"_{earlier}"), F.col(f"_{later}")
    ambiguous = (F.col(f"_n{earlier}") > 1) | (F.col(f"_n{later}") > 1)
    movement = (
        F.when(ambiguous, "ambiguous")
        .when(F.col(f"_n{earlier}") == 0, "joined")
        .when(F.col(f"_n{later}") == 0, "left")
        .when(before["title"].eqNullSafe(after["title"]), "same_title")
        .otherwise("new_title")
    )
    followed = {f"{name}_{year}": F.when(~ambiguous, F.col(f"_{year}.{name}")) for name in ("title", "pay") for year in YEARS}
    change = followed[f"pay_{later}"].cast("double") - followed[f"pay_{earlier}"].cast("double")
    return names.select("employeeName", movement.alias("movement"), *(value.alias(name) for name, value in followed.items()), change.alias("pay_change"))


def folded_name(name: Column) -> Column:
    """A name as both cities would write it: ``Doe,  Jane`` and ``JANE DOE`` give ``jane doe``."""
    parts = F.split(name, ",", -1)
    turned = F.when(F.size(parts) == 2, F.concat(F.get(parts, 1), F.lit(" "), F.get(parts, 0))).otherwise(name)
    return F.trim(F.regexp_replace(F.lower(turned), " +", " "))


def two_payrolls(records: DataFrame) -> DataFrame:
    """People with records in both cities in the same year, by folded name, with what each city pays them.

    Records of one city that agree in every column count once. A name alone
    does not prove that two records are of one person; the result is a list to
    look into.
    """
    both = [dataset(records, name).withColumn("_city", F.lit(city)) for city, name in CITIES.items()]
    named = both[0].union(both[1]).distinct().withColumn("name", folded_name(F.col("employeeName"))).where("name != ''")

    def of(city: str, value: Column) -> Column:
        return F.when(F.col("_city") == city, value)

    people = named.groupBy("name").agg(
        *(F.count_if(F.col("_city") == city).alias(f"{city}_records") for city in CITIES),
        *(F.sum(of(city, F.col(PAY).cast("double"))).alias(f"{city}_pay") for city in CITIES),
        *(F.coalesce(F.max(of(city, F.col("status") == "FT")), F.lit(False)).alias(f"_{city}_full") for city in CITIES),
    )
    one, other = CITIES
    found = people.where((F.col(f"{one}_records") > 0) & (F.col(f"{other}_records") > 0))
    return found.withColumn("both_full_time", F.col(f"_{one}_full") & F.col(f"_{other}_full")).drop(f"_{one}_full", f"_{other}_full")


def salary_movement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movements of all San Jose employees in the stored pay lines."""
    return movements(parse_records(read_line_table(spark, table_path(data_dir, "salary_lines"))))


def salary_two_payrolls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who may be on the payroll of both cities, from the stored pay lines."""
    return two_payrolls(parse_records(read_line_table(spark, table_path(data_dir, "salary_lines"))))
