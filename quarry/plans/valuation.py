"""House valuation: a sale-price model for every neighborhood, and the houses sold out of line with it.

The logarithm of the price is one constant per neighborhood plus a linear
function of the logarithm of the lot area and of three years, with the same
slopes everywhere. The ordinary least-squares fit of such a model needs only
each neighborhood's means and covariances, which every task adds up for its
own lines; what is left to solve has as many unknowns as there are slopes,
however many neighborhoods and houses there are.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import table_path
from quarry.plans.houses import validate
from quarry.session import scratch_path
from quarry.sources.lines import body_lines, read_line_table, read_text_lines
from quarry.sources.tables import materialize, read_stored_table, refuse_existing, replace_table

#: What the linear part is made of. Each column is a house's value before scaling.
FACTORS: dict[str, Column | str] = {"log_lot_area": "ln(lot_area)", "year_built": "year_built", "year_remod": "year_remod", "year_sold": "year_sold"}
#: What varies less than this, beside its own size or beside the other factors, is taken for rounding.
SMALLEST_SHARE = 1e-10


def _with_factors(houses: DataFrame) -> DataFrame:
    factors = {f"_{name}": F.expr(value).cast("double") for name, value in FACTORS.items()}
    return houses.withColumns({"_log_price": F.ln(F.col("sale_price").cast("double")), **factors})


def slopes(products: dict[tuple[str, str], float], squares: dict[str, float]) -> dict[str, float]:
    """The least-squares slopes from the sums of products of the centered factors and log prices.

    ``squares`` are the sums of squares of the factors as they are.

    Factors that hang together, such as a year that is the same for all
    houses, have no slopes of their own; the shortest solution is taken then,
    and fitted values are the same for every solution.
    """
    names = list(FACTORS)
    cross = np.array([[products[min(a, b, key=names.index), max(a, b, key=names.index)] for b in names] for a in names])
    spread = np.sqrt(np.diag(cross))
    varies = spread > SMALLEST_SHARE * np.sqrt([squares[name] for name in names])
    # a factor that does not vary has a column of zeros, and so no slope
    weight = np.where(varies, 1 / np.where(varies, spread, 1), 0)
    scaled = np.linalg.pinv(cross * np.outer(weight, weight), SMALLEST_SHARE, hermitian=True)
    found = weight * (scaled @ (weight * [products[name, "log_price"] for name in names]))
    return dict(zip(names, found.tolist(), strict=True))


def fit_prices(houses: DataFrame) -> DataFrame:
    """The price model fitted to all ``houses``: a row per neighborhood.

    Holds ``neighborhood``, the number of ``houses``, the means of the log
    price and of each factor there, and the slopes, which all rows share.
    """
    names = list(FACTORS)
    pairs = [*combinations_with_replacement(names, 2), *((name, "log_price") for name in names)]
    groups = _with_factors(houses).groupBy("neighborhood").agg(
        F.count("*").alias("houses"),
        *(F.avg(f"_{name}").alias(f"mean_{name}") for name in ("log_price", *names)),
        *((F.covar_pop(f"_{a}", f"_{b}") * F.count("*")).alias(f"_{a}*{b}") for a, b in pairs),
        *(F.sum(F.col(f"_{name}") * F.col(f"_{name}")).alias(f"_{name}^2") for name in names),
    )
    groups = materialize(houses.sparkSession, groups, "price-sums")
    columns = [f"_{a}*{b}" for a, b in pairs] + [f"_{name}^2" for name in names]
    sums = groups.agg(*(F.coalesce(F.sum(column), F.lit(0.0)) for column in columns)).first()
    fitted = slopes(dict(zip(pairs, sums, strict=False)), dict(zip(names, sums[len(pairs) :], strict=True)))
    return groups.select("neighborhood", "houses", *(f"mean_{name}" for name in ("log_price", *names)), *(F.lit(value).alias(f"slope_{name}") for name, value in fitted.items()))


def value_houses(houses: DataFrame, model: DataFrame) -> DataFrame:
    """``houses`` with the price that ``model`` expects, and the ratio of the real price to it.

    Both are NULL for a house in a neighborhood that the model does not know.
    """
    parts = (F.col(f"slope_{name}") * (F.col(f"_{name}") - F.col(f"mean_{name}")) for name in FACTORS)
    expected = F.exp(sum(parts, F.col("mean_log_price")))
    known = model.drop("houses")
    return _with_factors(houses).join(known, "neighborhood", "left").select(
        "file_name", "line_no", "neighborhood", "sale_price", expected.alias("expected_price"), (F.col("sale_price") / expected).alias("price_ratio")
    )


def run_valuation_job(spark: SparkSession, lines: DataFrame, model_table: str, output: str) -> DataFrame:
    """Fit the model to the houses among ``lines``, store it as ``model_table``, and write every house's value to ``output``."""
    refuse_existing(spark, output)
    # parsed once for the fit and the valuation
    houses = materialize(spark, validate(body_lines(lines)), "houses")
    replace_table(fit_prices(houses), model_table)
    value_houses(houses, read_stored_table(spark, model_table)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def run_valuation_job_on_files(spark: SparkSession, input_path: str, model_table: str, output: str) -> DataFrame:
    """The valuation job on raw sale files."""
    return run_valuation_job(spark, read_text_lines(spark, input_path), model_table, output)


def run_revaluation_job_on_files(spark: SparkSession, input_path: str, model_table: str, output: str) -> DataFrame:
    """Value the houses of further sale files with the stored model; nothing is fitted."""
    refuse_existing(spark, output)
    houses = validate(body_lines(read_text_lines(spark, input_path)))
    value_houses(houses, read_stored_table(spark, model_table)).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def house_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every house of the stored sale lines with its expected price."""
    lines = read_line_table(spark, table_path(data_dir, "house_lines"))
    return run_valuation_job(spark, lines, scratch_path(spark, "price-model"), scratch_path(spark, "house-values"))
