"""Values at the edge of what the parsers and the trend test accept."""

import os

import pytest

from wxledger.functions.parsing import measure_value, strict_date
from wxledger.operators.trends import annual_trend_regression


def test_text_after_a_value_is_no_part_of_it(spark):
    cells = ["2019-01-01", "2019-01-01\n", "0000-01-01", "0001-01-01", "2019-02-29"]
    dates = spark.createDataFrame([(c,) for c in cells], "c string").select(strict_date("c").cast("string")).collect()
    assert [r[0] for r in dates] == ["2019-01-01", None, None, "0001-01-01", None]
    numbers = spark.createDataFrame([("12",), ("12\n",)], "c string").select(measure_value("c")).collect()
    assert [r[0] for r in numbers] == [12.0, None]


def test_exact_line_has_no_p_value(spark):
    rows = [(2000 + i, 0.1 * i, float(i % 3)) for i in range(20)]
    trend = spark.createDataFrame(rows, "obs_year int, temp_mean double, prcp_mean double")
    found = {r.variable: r for r in annual_trend_regression(trend).collect()}
    assert found["temp_mean"].slope == pytest.approx(0.1)
    assert found["temp_mean"].p_value is None and found["prcp_mean"].p_value is not None
