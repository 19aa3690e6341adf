"""The price model against a least-squares fit with one column per neighborhood."""

import numpy as np
import pytest

from quarry.plans import valuation
from tests.helpers import LINE_SCHEMA

HOUSES = "file_name string, line_no long, neighborhood string, lot_area int, year_built int, year_remod int, year_sold int, sale_price int"


def made_up_houses(count, same_year=False):
    dice = np.random.default_rng(6)
    rows = []
    for i in range(count):
        place = ["Old Town", "old town ", "Côte", "Hill"][int(dice.choice(4, p=[0.6, 0.2, 0.1, 0.1]))]
        built = int(dice.integers(1900, 2000))
        sold = 2010 if same_year else int(dice.integers(2006, 2011))
        area = int(dice.integers(500, 90_000))
        price = int(np.exp(8 + 0.3 * np.log(area) + len(place) / 10 + dice.normal(0, 0.3)))
        rows.append(("f", i, place, area, built, built if same_year else int(dice.integers(built, 2006)), sold, price))
    return [*rows, ("f", count, "Lone", 700, 1950, 1950, 2010, 123_456), rows[0][:1] + (count + 1,) + rows[0][2:]]


def least_squares(rows):
    """Expected prices from a fit with a column for each neighborhood, by house."""
    places = sorted({row[2] for row in rows})
    factors = np.array([[np.log(row[3]), *row[4:7]] for row in rows], float)
    factors = factors - factors.mean(0)
    table = np.column_stack([factors, *([row[2] == place for row in rows] for place in places)])
    prices = np.log([row[7] for row in rows])
    return dict(zip((row[1] for row in rows), np.exp(table @ np.linalg.lstsq(table, prices, rcond=None)[0]), strict=True))


@pytest.mark.parametrize("same_year", [False, True])
def test_expected_prices(spark, same_year):
    rows = made_up_houses(400, same_year)
    houses = spark.createDataFrame(rows, HOUSES)
    found = valuation.value_houses(houses, valuation.fit_prices(houses)).collect()
    want = least_squares(rows)
    assert len(found) == len(rows)
    for row in found:
        assert row.expected_price == pytest.approx(want[row.line_no], rel=1e-8)
        assert row.price_ratio == pytest.approx(row.sale_price / row.expected_price)
    assert next(row.price_ratio for row in found if row.neighborhood == "Lone") == pytest.approx(1)


def sale_line(house):
    fields = ["x"] * 81
    for position, value in zip((4, 12, 19, 20, 77, 80), (house[3], house[2], *house[4:]), strict=True):
        fields[position] = str(value)
    return ",".join(fields)


def test_stored_model_values_further_houses(spark, tmp_dir):
    rows = made_up_houses(50)
    lines = [("f", 1, "header")] + [("f", i, sale_line(row)) for i, row in enumerate(rows, 2)]
    first = valuation.run_valuation_job(spark, spark.createDataFrame(lines, LINE_SCHEMA), f"{tmp_dir}/model", f"{tmp_dir}/values")
    expected = {row.line_no: row.expected_price for row in first.collect()}
    unknown = list(rows[0])
    unknown[2] = "Nowhere"
    with open(f"{tmp_dir}/more.csv", "w") as file:
        file.write("\n".join(["header", sale_line(rows[7]), sale_line(unknown), "no house"]))
    found = valuation.run_revaluation_job_on_files(spark, f"{tmp_dir}/more.csv", f"{tmp_dir}/model", f"{tmp_dir}/more-values")
    assert {row.line_no: row.expected_price for row in found.collect()} == {2: pytest.approx(expected[9]), 3: None}


def test_no_houses(spark, tmp_dir):
    assert valuation.run_valuation_job(spark, spark.createDataFrame([], LINE_SCHEMA), f"{tmp_dir}/model", f"{tmp_dir}/values").collect() == []
