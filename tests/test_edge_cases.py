"""Edge cases of parsing, labels, rankings and checks, on rows built here."""

import datetime as dt

from wxledger.functions import (
    correlation_strength,
    fixed_decimals_label,
    measure_value,
    season,
    strict_date,
)
from wxledger.functions.stats import two_sided_t_p
from wxledger.operators import analyses, presentation


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_measure_cells(spark):
    cells = ["285", "  -30", "285.0", "", "   ", "NaN", "NA", "TMAX", "-9999", None, "1e5", ".5"]
    got = [r[0] for r in one_col(spark, cells).select(measure_value("v")).collect()]
    assert got == [285.0, -30.0, 285.0, None, None, None, None, None, -9999.0, None, None, 0.5]


def test_strict_dates(spark):
    texts = ["2020-02-29", "2019-02-29", "2020-04-31", "2020-13-05", "20200315", "1763-01-01", "DATE", None]
    got = [r[0] for r in one_col(spark, texts).select(strict_date("v")).collect()]
    assert got == [dt.date(2020, 2, 29), None, None, None, None, dt.date(1763, 1, 1), None, None]


def test_seasons(spark):
    months = [2, 3, 5, 6, 8, 9, 11, 12, None]
    got = [r[0] for r in one_col(spark, months, "int").select(season("v")).collect()]
    assert got == ["winter", "spring", "spring", "summer", "summer", "autumn", "autumn", "winter", "winter"]


def test_correlation_strength(spark):
    got = [r[0] for r in one_col(spark, [0.29, 0.3, -0.69, 0.7, None], "double")
           .select(correlation_strength("v")).collect()]
    assert got == ["weak", "moderate", "moderate", "strong", None]


def test_labels_round_exact_value_half_even(spark):
    df = one_col(spark, [1.25, 0.15, -0.04, 24.0, None], "double")
    got = [r[0] for r in df.select(fixed_decimals_label("v", 1, "C")).collect()]
    assert got == ["1.2C", "0.1C", "-0.0C", "24.0C", None]
    got2 = [r[0] for r in one_col(spark, [4.125], "double").select(fixed_decimals_label("v", 2, "mm")).collect()]
    assert got2 == ["4.12mm"]


def obs_rows(spark, rows):
    schema = ("station string, obs_date date, tmax_c double, tmin_c double, prcp_mm double, "
              "obs_year int, obs_month int, obs_day int, temp_c double")
    return spark.createDataFrame(rows, schema)


def test_correlation_undefined_is_null(spark):
    d = dt.date(2020, 1, 1)
    constant = obs_rows(spark, [("S", d, 1.0, 0.0, 0.0, 2020, 1, 1, 0.5), ("S", d, 2.0, 0.0, 0.0, 2020, 1, 1, 1.0)])
    assert analyses.temp_precip_correlation(constant).first().pearson_r is None
    single = obs_rows(spark, [("S", d, 1.0, 0.0, 3.0, 2020, 1, 1, 0.5)])
    assert analyses.temp_precip_correlation(single).first().pearson_r is None
    empty = obs_rows(spark, [])
    row = analyses.temp_precip_correlation(empty).first()
    assert (row.n_pairs, row.pearson_r, row.strength) == (0, None, None)


def test_top_extremes_tie_keeps_lower_id(spark):
    rows = [(f"S{i:02d}", 30.0 - i, 0.0, 1.0, 10.0, 5) for i in range(9)]
    rows += [("S99", 10.0, 0.0, 1.0, 10.0, 5), ("S50", 10.0, 0.0, 1.0, 10.0, 5)]
    extremes = spark.createDataFrame(
        rows, "station string, temp_max double, temp_min double, prcp_max double, temp_mean double, n_obs long"
    )
    top = presentation.top_extremes(extremes).collect()
    assert len(top) == 10 and top[-1].station == "S50" and top[-1].rank_label == "Est-10"


def test_series_head_skips_gaps(spark):
    months = [(2000 + m // 12, m % 12 + 1) for m in range(61) if m != 5]
    monthly = spark.createDataFrame(
        [("S1", y, mo, 1.0, 1.0, 1.0, None, 1) for y, mo in months],
        "station string, obs_year int, obs_month int, temp_mean double, temp_max double, "
        "temp_min double, temp_stddev double, n_obs long",
    )
    head = presentation.monthly_series_head(monthly).orderBy("series_index").collect()
    assert len(head) == 50 and head[0].series_index == 0 and head[-1].series_index == 49
    assert (head[5].obs_year, head[5].obs_month) == (2000, 7)


def test_t_distribution_p_values():
    # Two-sided critical values of Student's t: p = 0.05 and p = 0.01.
    assert abs(two_sided_t_p(2.228, 10) - 0.05) < 1e-3
    assert abs(two_sided_t_p(2.042, 30) - 0.05) < 1e-3
    assert abs(two_sided_t_p(2.750, 30) - 0.01) < 1e-3
    assert abs(two_sided_t_p(0.0, 5) - 1.0) < 1e-12
