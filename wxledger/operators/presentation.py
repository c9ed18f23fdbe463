"""Rankings, selections and labels that feed the report's charts.

Top-k selections are written as ``orderBy(...).limit(k)``, which Spark plans as a
distributed top-k (each task keeps k rows) instead of a full sort; per-group
heads use ``row_number`` filters, planned with a group limit before the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.labels import fixed_decimals_label
from wxledger.operators.analyses import (
    ANNUAL_TREND_SQL,
    MONTHLY_TEMPERATURE_SQL,
    SEASONAL_SUMMARY_SQL,
    STATION_EXTREMES_SQL,
)


def earliest_stations(monthly: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` stations whose monthly series start earliest (ties by station id)."""
    firsts = (
        monthly.where(F.col("station").isNotNull())
        .groupBy("station")
        .agg(F.min(F.struct("obs_year", "obs_month")).alias("first"))
        .select("station", F.col("first.obs_year").alias("first_year"),
                F.col("first.obs_month").alias("first_month"))
    )
    top = firsts.orderBy("first_year", "first_month", "station").limit(n)
    # The window runs over at most n rows left by the top-n.
    w = Window.orderBy("first_year", "first_month", "station")
    return top.withColumn("station_rank", F.row_number().over(w).cast("int"))


def monthly_series_head(monthly: DataFrame, stations: int = 3, months: int = 50) -> DataFrame:
    """The first ``months`` available months of each of the earliest ``stations``
    stations, indexed from 0 with no gaps for missing months."""
    chosen = earliest_stations(monthly, stations).select("station")
    # ``chosen`` holds at most ``stations`` rows, so broadcasting it is bounded.
    rows = monthly.join(F.broadcast(chosen), "station", "left_semi")
    w = Window.partitionBy("station").orderBy("obs_year", "obs_month")
    return (
        rows.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") <= months)
        .select(
            "station",
            (F.col("rn") - 1).cast("int").alias("series_index"),
            "obs_year",
            "obs_month",
            "temp_mean",
        )
    )


def top_extremes(extremes: DataFrame, k: int | None = 10, prefix: str = "Est-") -> DataFrame:
    """Stations ranked by their highest daily mean temperature (ties by station id,
    nulls last), the first ``k`` kept, with rank and a chart label."""
    ordered = extremes.orderBy(F.desc_nulls_last("temp_max"), F.asc_nulls_last("station"))
    top = ordered.limit(k) if k is not None else ordered
    w = Window.orderBy(F.desc_nulls_last("temp_max"), F.asc_nulls_last("station"))
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "rank",
        F.concat(F.lit(prefix), F.col("rank").cast("string")).alias("rank_label"),
        "station",
        "temp_max",
        "temp_min",
        "prcp_max",
        "temp_mean",
        "n_obs",
    )


def extremes_rank_labels(extremes: DataFrame, k: int = 10, prefix: str = "Est-") -> DataFrame:
    """The chart's view of ``top_extremes``: station, label and the two extremes."""
    return top_extremes(extremes, k, prefix).select(
        "station", "rank_label", "temp_max", "temp_min"
    )


def seasonal_value_labels(seasonal: DataFrame) -> DataFrame:
    """Labels for the seasonal chart: mean temperature to one decimal with 'C' and
    mean precipitation to two decimals with 'mm' (exact value, half to even)."""
    return seasonal.select(
        "season",
        "season_index",
        fixed_decimals_label("temp_mean", 1, "C").alias("temp_label"),
        fixed_decimals_label("prcp_mean", 2, "mm").alias("prcp_label"),
    )


def notable_years(trend: DataFrame) -> DataFrame:
    """Warmest, coldest, wettest and driest years of the pooled yearly means (ties to
    the earliest year), with the mean and the number of years."""
    year = F.col("obs_year")
    agg = trend.agg(
        F.max_by(F.struct(year, F.col("temp_mean").alias("v")), F.struct("temp_mean", -year)).alias("warmest"),
        F.min_by(F.struct(year, F.col("temp_mean").alias("v")), F.struct("temp_mean", year)).alias("coldest"),
        F.max_by(F.struct(year, F.col("prcp_mean").alias("v")), F.struct("prcp_mean", -year)).alias("wettest"),
        F.min_by(F.struct(year, F.col("prcp_mean").alias("v")), F.struct("prcp_mean", year)).alias("driest"),
        F.count(F.lit(1)).alias("n_years"),
    )
    entries = ", ".join(
        f"struct('{c}' AS category, {c}.obs_year AS obs_year, {c}.v AS value, n_years)"
        for c in ("warmest", "coldest", "wettest", "driest")
    )
    return agg.selectExpr(f"inline(array({entries}))")


# Reference SQL (DuckDB).
EARLIEST_STATIONS_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL}),
f AS (
  SELECT station, min(obs_year * 100 + obs_month) AS ym FROM m WHERE station IS NOT NULL GROUP BY station
)
SELECT station, CAST(ym // 100 AS INTEGER) AS first_year, CAST(ym % 100 AS INTEGER) AS first_month,
       CAST(row_number() OVER (ORDER BY ym, station) AS INTEGER) AS station_rank
FROM f ORDER BY ym, station LIMIT 3"""

MONTHLY_SERIES_HEAD_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL}),
e AS ({EARLIEST_STATIONS_SQL}),
r AS (
  SELECT m.station, m.obs_year, m.obs_month, m.temp_mean,
         row_number() OVER (PARTITION BY m.station ORDER BY m.obs_year, m.obs_month) AS rn
  FROM m SEMI JOIN e ON m.station = e.station
)
SELECT station, CAST(rn - 1 AS INTEGER) AS series_index, obs_year, obs_month, temp_mean
FROM r WHERE rn <= 50"""

TOP_EXTREMES_SQL = f"""
WITH x AS ({STATION_EXTREMES_SQL})
SELECT CAST(row_number() OVER (ORDER BY temp_max DESC NULLS LAST, station ASC NULLS LAST) AS INTEGER) AS rank,
       'Est-' || CAST(row_number() OVER (ORDER BY temp_max DESC NULLS LAST, station ASC NULLS LAST) AS VARCHAR)
         AS rank_label,
       station, temp_max, temp_min, prcp_max, temp_mean, n_obs
FROM x ORDER BY temp_max DESC NULLS LAST, station ASC NULLS LAST LIMIT 10"""

SEASONAL_VALUE_LABELS_SQL = f"""
WITH s AS ({SEASONAL_SUMMARY_SQL})
SELECT season, season_index,
       printf('%.1f', temp_mean) || 'C' AS temp_label,
       printf('%.2f', prcp_mean) || 'mm' AS prcp_label
FROM s"""

NOTABLE_YEARS_SQL = f"""
WITH t AS ({ANNUAL_TREND_SQL}),
n AS (SELECT CAST(count(*) AS BIGINT) AS n_years FROM t)
SELECT * FROM (
  (SELECT 'warmest' AS category, obs_year, temp_mean AS value FROM t ORDER BY temp_mean DESC, obs_year LIMIT 1)
  UNION ALL
  (SELECT 'coldest', obs_year, temp_mean FROM t ORDER BY temp_mean ASC, obs_year LIMIT 1)
  UNION ALL
  (SELECT 'wettest', obs_year, prcp_mean FROM t ORDER BY prcp_mean DESC, obs_year LIMIT 1)
  UNION ALL
  (SELECT 'driest', obs_year, prcp_mean FROM t ORDER BY prcp_mean ASC, obs_year LIMIT 1)
) CROSS JOIN n"""

EXTREMES_RANK_LABELS_SQL = f"""
WITH t AS ({TOP_EXTREMES_SQL})
SELECT station, rank_label, temp_max, temp_min FROM t"""
