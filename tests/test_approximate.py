"""Approximate and fitted figures against brute-force computations."""

import math

import numpy as np
import pandas as pd

from wxledger.operators import analyses, quantiles, trends
from wxledger.operators.cleaning import observations_from_deliveries
from wxledger.operators.deliveries import latest_observations
from wxledger.functions.parsing import strict_date
from wxledger.session import read_table


def latest(spark, d):
    return latest_observations(read_table(spark, d, "station_daily"), read_table(spark, d, "fetch_log"))


def rank_ok(values, v, q, n):
    s = sorted(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


def test_temperature_quantiles_rank_error(spark, mid_dir):
    lat = latest(spark, mid_dir)
    got = quantiles.approx_temperature_quantiles(lat).toPandas()
    temps = lat.where("temp_c is not null").select("station", "temp_c").toPandas()
    for row in got.itertuples():
        vals = temps.loc[temps.station == row.station, "temp_c"].tolist()
        assert row.n_days == len(vals)
        assert row.p05 <= row.p50 <= row.p95
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert rank_ok(vals, v, q, len(vals)), (row.station, q)


def test_heavy_rain_threshold(spark, mid_dir):
    lat = latest(spark, mid_dir)
    got = quantiles.heavy_rain_threshold(lat).toPandas()
    wet = lat.where("prcp_mm >= 1.0").select("station", "prcp_mm").toPandas()
    for row in got.itertuples():
        vals = wet.loc[wet.station == row.station, "prcp_mm"].tolist()
        assert row.n_wet_days == len(vals)
        assert rank_ok(vals, row.p95, 0.95, len(vals))
        assert row.n_above == sum(v > row.p95 for v in vals)


def test_daily_active_stations(spark, mid_dir):
    deliveries = read_table(spark, mid_dir, "station_daily")
    got = quantiles.approx_daily_active_stations(deliveries).toPandas()
    exact = (
        deliveries.select("station", strict_date("date").alias("obs_date"))
        .where("obs_date is not null and station <> 'STATION'")
        .distinct()
        .groupBy("obs_date")
        .count()
    ).toPandas()
    merged = got.merge(exact, on="obs_date")
    assert len(merged) == len(exact) == len(got)
    small = merged["count"] < 20
    assert (merged.loc[small, "n_stations"] == merged.loc[small, "count"]).all()
    big = merged.loc[~small]
    assert ((big.n_stations - big["count"]).abs() <= 0.05 * big["count"]).all()


def test_trend_regression_against_numpy(spark, mid_dir):
    obs = observations_from_deliveries(read_table(spark, mid_dir, "station_daily"))
    trend = analyses.annual_trend(obs)
    fit = {r.variable: r for r in trends.annual_trend_regression(trend).collect()}
    t = trend.toPandas().sort_values("obs_year")
    for var in ("temp_mean", "prcp_mean"):
        x, y = t.obs_year.to_numpy(float), t[var].to_numpy(float)
        slope, intercept = np.polyfit(x, y, 1)
        resid = y - (slope * x + intercept)
        r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
        assert math.isclose(fit[var].slope, slope, rel_tol=1e-6)
        assert math.isclose(fit[var].intercept, intercept, rel_tol=1e-6)
        assert math.isclose(fit[var].r2, r2, rel_tol=1e-6)
        assert fit[var].n_years == len(t)
        assert 0.0 <= fit[var].p_value <= 1.0


def test_regression_short_series_has_null_p(spark):
    two_years = spark.createDataFrame(pd.DataFrame({"obs_year": [2000, 2001], "temp_mean": [1.0, 2.0],
                                                    "prcp_mean": [3.0, 3.0], "n_obs": [1, 1]}))
    rows = {r.variable: r for r in trends.annual_trend_regression(two_years).collect()}
    assert rows["temp_mean"].p_value is None and math.isclose(rows["temp_mean"].slope, 1.0)
