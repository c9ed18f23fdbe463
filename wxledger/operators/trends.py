"""Trends over years: fitted lines, per-station warming rates and change points.

Yearly means are small (one row per station and year), and every statistic is
an aggregate over them: least squares through ``regr_*`` aggregates, and the
two-segment change point through running sums over a window ordered by year, so
each candidate split costs O(1) and no pairs of years are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.stats import t_test_p_value
from wxledger.operators.analyses import ANNUAL_TREND_SQL
from wxledger.operators.deliveries import LATEST_CTE


def annual_trend_regression(trend: DataFrame) -> DataFrame:
    """Ordinary least squares of each yearly mean (temperature and precipitation) on
    the year, each year weighing one: slope, intercept, r2, a two-sided p-value of the
    slope's t statistic (n - 2 degrees of freedom) and the number of years."""
    x = F.col("obs_year").cast("double")
    long = trend.select(
        x.alias("x"),
        F.inline(
            F.array(
                F.struct(F.lit("temp_mean").alias("variable"), F.col("temp_mean").alias("y")),
                F.struct(F.lit("prcp_mean").alias("variable"), F.col("prcp_mean").alias("y")),
            )
        ),
    )
    fit = long.groupBy("variable").agg(
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.regr_count("y", "x").alias("n_years"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    n = F.col("n_years")
    ss_res = F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx"))
    std_err = F.sqrt(F.try_divide(ss_res, (n - 2) * F.col("sxx")))
    t_stat = F.try_divide(F.col("slope"), std_err)
    # Residuals of an exact line are not quite zero in floating point.
    defined = (n >= 3) & (F.col("sxx") > 0) & (ss_res > F.col("syy") * 1e-12)
    return fit.select(
        "variable",
        "slope",
        "intercept",
        "r2",
        F.when(defined, t_test_p_value(t_stat, n - 2)).alias("p_value"),
        F.col("n_years").cast("bigint").alias("n_years"),
    )


def yearly_station_means(latest: DataFrame) -> DataFrame:
    """Per station and calendar year: the mean daily mean temperature."""
    return (
        latest.where(F.col("temp_c").isNotNull())
        .groupBy("station", F.year("obs_date").alias("obs_year"))
        .agg(F.avg("temp_c").alias("year_mean"))
    )


def station_temperature_trend(latest: DataFrame) -> DataFrame:
    """Per station: years with data, first and last year, least-squares slope of the
    yearly mean on the year (null with one year) and the mean of the yearly means."""
    yearly = yearly_station_means(latest)
    return yearly.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.min("obs_year").alias("first_year"),
        F.max("obs_year").alias("last_year"),
        F.regr_slope("year_mean", F.col("obs_year").cast("double")).alias("slope_c_per_year"),
        F.avg("year_mean").alias("mean_temp"),
    )


def temperature_changepoint(latest: DataFrame, min_segment: int = 3) -> DataFrame:
    """Per station with at least two segments' worth of years: the split year that
    minimises the summed squared deviations of both segments from their means
    (earliest on ties), the two means, the shift and the cost."""
    yearly = yearly_station_means(latest)
    by_station = Window.partitionBy("station")
    ordered = by_station.orderBy("obs_year")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # Centre on the station mean so the running sums of squares keep their precision.
    y = F.col("year_mean") - F.avg("year_mean").over(by_station)
    rows = yearly.withColumn("y", y).withColumns(
        {
            "n_all": F.count(F.lit(1)).over(by_station),
            "s_all": F.sum("y").over(by_station),
            "q_all": F.sum(F.col("y") * F.col("y")).over(by_station),
            "n_b": F.count(F.lit(1)).over(before),
            "s_b": F.coalesce(F.sum("y").over(before), F.lit(0.0)),
            "q_b": F.coalesce(F.sum(F.col("y") * F.col("y")).over(before), F.lit(0.0)),
            "offset": F.avg("year_mean").over(by_station),
        }
    )
    n_a = F.col("n_all") - F.col("n_b")
    s_a = F.col("s_all") - F.col("s_b")
    q_a = F.col("q_all") - F.col("q_b")
    cost = (F.col("q_b") - F.col("s_b") * F.col("s_b") / F.col("n_b")) + (q_a - s_a * s_a / n_a)
    candidates = rows.where(
        (F.col("n_all") >= 2 * min_segment) & (F.col("n_b") >= min_segment) & (n_a >= min_segment)
    ).select(
        "station",
        "obs_year",
        cost.alias("cost"),
        (F.col("s_b") / F.col("n_b") + F.col("offset")).alias("mean_before"),
        (s_a / n_a + F.col("offset")).alias("mean_after"),
    )
    best = candidates.groupBy("station").agg(
        F.min(F.struct("cost", "obs_year", "mean_before", "mean_after")).alias("b")
    )
    return best.select(
        "station",
        F.col("b.obs_year").alias("split_year"),
        F.col("b.mean_before").alias("mean_before"),
        F.col("b.mean_after").alias("mean_after"),
        (F.col("b.mean_after") - F.col("b.mean_before")).alias("shift"),
        F.col("b.cost").alias("cost"),
    )


# Reference SQL (DuckDB).
YEARLY_CTE = (
    LATEST_CTE
    + """,
yearly AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year, avg(temp_c) AS year_mean
           FROM latest WHERE temp_c IS NOT NULL GROUP BY ALL)"""
)

STATION_TEMPERATURE_TREND_SQL = (
    "WITH "
    + YEARLY_CTE
    + """
SELECT station, CAST(count(*) AS BIGINT) AS n_years, min(obs_year) AS first_year, max(obs_year) AS last_year,
       regr_slope(year_mean, obs_year) AS slope_c_per_year, avg(year_mean) AS mean_temp
FROM yearly GROUP BY station"""
)

TEMPERATURE_CHANGEPOINT_SQL = (
    "WITH "
    + YEARLY_CTE
    + """,
st AS (SELECT station FROM yearly GROUP BY station HAVING count(*) >= 6),
splits AS (
  SELECT y.station, y.obs_year AS split_year FROM yearly y JOIN st USING (station)
  WHERE (SELECT count(*) FROM yearly b WHERE b.station = y.station AND b.obs_year < y.obs_year) >= 3
    AND (SELECT count(*) FROM yearly a WHERE a.station = y.station AND a.obs_year >= y.obs_year) >= 3
),
seg AS (
  SELECT s.station, s.split_year, y.year_mean, y.obs_year >= s.split_year AS after
  FROM splits s JOIN yearly y ON s.station = y.station
),
m AS (SELECT station, split_year, after, avg(year_mean) AS mu FROM seg GROUP BY ALL),
c AS (
  SELECT seg.station, seg.split_year,
         sum((seg.year_mean - m.mu) * (seg.year_mean - m.mu)) AS cost,
         max(m.mu) FILTER (WHERE NOT seg.after) AS mean_before,
         max(m.mu) FILTER (WHERE seg.after) AS mean_after
  FROM seg JOIN m ON seg.station = m.station AND seg.split_year = m.split_year AND seg.after = m.after
  GROUP BY ALL
)
SELECT station, arg_min(split_year, (cost, split_year)) AS split_year,
       arg_min(mean_before, (cost, split_year)) AS mean_before,
       arg_min(mean_after, (cost, split_year)) AS mean_after,
       arg_min(mean_after - mean_before, (cost, split_year)) AS shift,
       min(cost) AS cost
FROM c GROUP BY station"""
)

ANNUAL_TREND_REGRESSION_TEMP_SQL = f"""
WITH t AS ({ANNUAL_TREND_SQL})
SELECT regr_slope(temp_mean, obs_year) AS slope, regr_intercept(temp_mean, obs_year) AS intercept,
       regr_r2(temp_mean, obs_year) AS r2, CAST(regr_count(temp_mean, obs_year) AS BIGINT) AS n_years
FROM t"""
