"""The climate analyses over the observation table ("obs").

Each analysis is one grouped aggregation.  Spark plans it as a partial
aggregate next to the scan, a hash exchange of the (small) partial results and a
final aggregate, so only one row per group and task crosses the network however
large ``obs`` is.  Standard deviations and variances are the sample forms.
Repeated station-days count as separate rows everywhere, as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.functions.calendar import season, season_index
from wxledger.functions.labels import correlation_strength
from wxledger.functions.stats import pearson_r
from wxledger.operators.cleaning import OBS_CTE

MONTH_KEY = ["station", "obs_year", "obs_month"]


def monthly_temperature(obs: DataFrame) -> DataFrame:
    """Per station, year and month: mean, maximum, minimum and sample standard
    deviation of the daily mean temperature, and the row count."""
    return obs.groupBy(*MONTH_KEY).agg(
        F.avg("temp_c").alias("temp_mean"),
        F.max("temp_c").alias("temp_max"),
        F.min("temp_c").alias("temp_min"),
        F.stddev_samp("temp_c").alias("temp_stddev"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def annual_precipitation(obs: DataFrame) -> DataFrame:
    """Per year, all stations pooled: total, mean, sample deviation and maximum of
    daily precipitation.  The total grows with the number of stations."""
    return obs.groupBy("obs_year").agg(
        F.sum("prcp_mm").alias("prcp_total"),
        F.avg("prcp_mm").alias("prcp_mean"),
        F.stddev_samp("prcp_mm").alias("prcp_stddev"),
        F.max("prcp_mm").alias("prcp_max"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def station_extremes(obs: DataFrame) -> DataFrame:
    """Per station: extremes of the daily *mean* temperature, the largest daily
    precipitation, the mean temperature and the row count."""
    return obs.groupBy("station").agg(
        F.max("temp_c").alias("temp_max"),
        F.min("temp_c").alias("temp_min"),
        F.max("prcp_mm").alias("prcp_max"),
        F.avg("temp_c").alias("temp_mean"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def assign_season(obs: DataFrame) -> DataFrame:
    """Add ``season`` from the month (northern-hemisphere meteorological seasons)."""
    return obs.withColumn("season", season("obs_month"))


def seasonal_summary(obs: DataFrame) -> DataFrame:
    """Per season, all stations and years pooled, in season order: mean temperature
    and precipitation, temperature extremes and the row count."""
    agg = (
        obs.transform(assign_season)
        .groupBy("season")
        .agg(
            F.avg("temp_c").alias("temp_mean"),
            F.avg("prcp_mm").alias("prcp_mean"),
            F.max("temp_c").alias("temp_max"),
            F.min("temp_c").alias("temp_min"),
            F.count(F.lit(1)).alias("n_obs"),
        )
    )
    return season_order(agg)


def season_order(seasonal: DataFrame) -> DataFrame:
    """Add ``season_index`` (spring 1 ... winter 4) right after ``season`` and sort by it."""
    cols = [c for c in seasonal.columns if c not in ("season", "season_index")]
    return seasonal.select(
        "season", season_index("season").alias("season_index"), *cols
    ).orderBy("season_index")


def annual_trend(obs: DataFrame) -> DataFrame:
    """Per year, mean daily temperature and precipitation over all stations."""
    return obs.groupBy("obs_year").agg(
        F.avg("temp_c").alias("temp_mean"),
        F.avg("prcp_mm").alias("prcp_mean"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def temp_precip_correlation(obs: DataFrame) -> DataFrame:
    """Pearson correlation of daily mean temperature and daily precipitation over
    all complete rows, with a strength label; null when undefined."""
    pairs = obs.where(F.col("temp_c").isNotNull() & F.col("prcp_mm").isNotNull())
    r = pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"), pearson_r("temp_c", "prcp_mm").alias("pearson_r")
    )
    return r.withColumn("strength", correlation_strength("pearson_r"))


def station_temp_precip_correlation(obs: DataFrame) -> DataFrame:
    """Per station, the temperature-precipitation correlation and its label."""
    pairs = obs.where(F.col("temp_c").isNotNull() & F.col("prcp_mm").isNotNull())
    r = pairs.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_pairs"), pearson_r("temp_c", "prcp_mm").alias("pearson_r")
    )
    return r.withColumn("strength", correlation_strength("pearson_r"))


def yearly_temp_precip_correlation(obs: DataFrame) -> DataFrame:
    """Per year, the temperature-precipitation correlation and its label."""
    pairs = obs.where(F.col("temp_c").isNotNull() & F.col("prcp_mm").isNotNull())
    r = pairs.groupBy("obs_year").agg(
        F.count(F.lit(1)).alias("n_pairs"), pearson_r("temp_c", "prcp_mm").alias("pearson_r")
    )
    return r.withColumn("strength", correlation_strength("pearson_r"))


def overall_summary(obs: DataFrame) -> DataFrame:
    """One row: mean, highest and lowest daily mean temperature, mean precipitation."""
    return obs.agg(
        F.avg("temp_c").alias("temp_mean"),
        F.max("temp_c").alias("temp_max"),
        F.min("temp_c").alias("temp_min"),
        F.avg("prcp_mm").alias("prcp_mean"),
    )


def record_summary(obs: DataFrame) -> DataFrame:
    """One row of record figures: mean daily temperature, highest daily maximum,
    lowest daily minimum and mean precipitation, with no plausibility filter."""
    return obs.agg(
        F.avg("temp_c").alias("temp_mean"),
        F.max("tmax_c").alias("tmax_record"),
        F.min("tmin_c").alias("tmin_record"),
        F.avg("prcp_mm").alias("prcp_mean"),
    )


def monthly_median_variance(obs: DataFrame) -> DataFrame:
    """Per station, year and month: exact medians and sample variances of the daily
    mean temperature and precipitation."""
    return obs.groupBy(*MONTH_KEY).agg(
        F.median("temp_c").alias("temp_median"),
        F.var_samp("temp_c").alias("temp_var"),
        F.median("prcp_mm").alias("prcp_median"),
        F.var_samp("prcp_mm").alias("prcp_var"),
        F.count(F.lit(1)).alias("n_obs"),
    )


def duplicate_station_days(obs: DataFrame) -> DataFrame:
    """Station-days present more than once in ``obs`` and whether the copies agree."""
    return (
        obs.groupBy("station", "obs_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("tmax_c", "tmin_c", "prcp_mm")).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("identical", F.col("n_versions") == 1)
    )


def chronological_order(result: DataFrame) -> DataFrame:
    """Sort a result by year and month where present, with station as last key."""
    keys = [c for c in ("obs_year", "obs_month", "station") if c in result.columns]
    return result.orderBy(*keys)


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a full sort)."""
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)


# Reference SQL (DuckDB) for the analyses above.
MONTHLY_TEMPERATURE_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT station, obs_year, obs_month, avg(temp_c) AS temp_mean, max(temp_c) AS temp_max,
       min(temp_c) AS temp_min, stddev_samp(temp_c) AS temp_stddev, CAST(count(*) AS BIGINT) AS n_obs
FROM obs GROUP BY station, obs_year, obs_month"""
)

ANNUAL_PRECIPITATION_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT obs_year, sum(prcp_mm) AS prcp_total, avg(prcp_mm) AS prcp_mean,
       stddev_samp(prcp_mm) AS prcp_stddev, max(prcp_mm) AS prcp_max, CAST(count(*) AS BIGINT) AS n_obs
FROM obs GROUP BY obs_year"""
)

STATION_EXTREMES_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT station, max(temp_c) AS temp_max, min(temp_c) AS temp_min, max(prcp_mm) AS prcp_max,
       avg(temp_c) AS temp_mean, CAST(count(*) AS BIGINT) AS n_obs
FROM obs GROUP BY station"""
)

SEASON_CASE = """CASE WHEN obs_month BETWEEN 3 AND 5 THEN 'spring'
            WHEN obs_month BETWEEN 6 AND 8 THEN 'summer'
            WHEN obs_month BETWEEN 9 AND 11 THEN 'autumn' ELSE 'winter' END"""

SEASONAL_SUMMARY_SQL = (
    "WITH "
    + OBS_CTE
    + f""",
s AS (SELECT *, {SEASON_CASE} AS season FROM obs)
SELECT season,
       CAST(CASE season WHEN 'spring' THEN 1 WHEN 'summer' THEN 2 WHEN 'autumn' THEN 3 ELSE 4 END AS INTEGER)
         AS season_index,
       avg(temp_c) AS temp_mean, avg(prcp_mm) AS prcp_mean, max(temp_c) AS temp_max,
       min(temp_c) AS temp_min, CAST(count(*) AS BIGINT) AS n_obs
FROM s GROUP BY season"""
)

ANNUAL_TREND_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT obs_year, avg(temp_c) AS temp_mean, avg(prcp_mm) AS prcp_mean, CAST(count(*) AS BIGINT) AS n_obs
FROM obs GROUP BY obs_year"""
)

CORRELATION_BODY = """CAST(count(*) AS BIGINT) AS n_pairs,
       CASE WHEN stddev_samp(temp_c) > 0 AND stddev_samp(prcp_mm) > 0
            THEN covar_samp(temp_c, prcp_mm) / (stddev_samp(temp_c) * stddev_samp(prcp_mm)) END AS pearson_r"""

STRENGTH_CASE = """CASE WHEN pearson_r IS NULL THEN NULL WHEN abs(pearson_r) < 0.3 THEN 'weak'
            WHEN abs(pearson_r) < 0.7 THEN 'moderate' ELSE 'strong' END"""

TEMP_PRECIP_CORRELATION_SQL = (
    "WITH "
    + OBS_CTE
    + f""",
r AS (SELECT {CORRELATION_BODY} FROM obs WHERE temp_c IS NOT NULL AND prcp_mm IS NOT NULL)
SELECT n_pairs, pearson_r, {STRENGTH_CASE} AS strength FROM r"""
)

STATION_TEMP_PRECIP_CORRELATION_SQL = (
    "WITH "
    + OBS_CTE
    + f""",
r AS (SELECT station, {CORRELATION_BODY} FROM obs WHERE temp_c IS NOT NULL AND prcp_mm IS NOT NULL
      GROUP BY station)
SELECT station, n_pairs, pearson_r, {STRENGTH_CASE} AS strength FROM r"""
)

OVERALL_SUMMARY_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT avg(temp_c) AS temp_mean, max(temp_c) AS temp_max, min(temp_c) AS temp_min, avg(prcp_mm) AS prcp_mean
FROM obs"""
)

RECORD_SUMMARY_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT avg(temp_c) AS temp_mean, max(tmax_c) AS tmax_record, min(tmin_c) AS tmin_record,
       avg(prcp_mm) AS prcp_mean
FROM obs"""
)

MONTHLY_MEDIAN_VARIANCE_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT station, obs_year, obs_month, median(temp_c) AS temp_median, var_samp(temp_c) AS temp_var,
       median(prcp_mm) AS prcp_median, var_samp(prcp_mm) AS prcp_var, CAST(count(*) AS BIGINT) AS n_obs
FROM obs GROUP BY station, obs_year, obs_month"""
)

DUPLICATE_STATION_DAYS_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT station, obs_date, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT {'a': tmax_c, 'b': tmin_c, 'c': prcp_mm}) AS BIGINT) AS n_versions,
       count(DISTINCT {'a': tmax_c, 'b': tmin_c, 'c': prcp_mm}) = 1 AS identical
FROM obs GROUP BY station, obs_date HAVING count(*) > 1"""
)

YEARLY_TEMP_PRECIP_CORRELATION_SQL = (
    "WITH "
    + OBS_CTE
    + f""",
r AS (SELECT obs_year, {CORRELATION_BODY} FROM obs WHERE temp_c IS NOT NULL AND prcp_mm IS NOT NULL
      GROUP BY obs_year)
SELECT obs_year, n_pairs, pearson_r, {STRENGTH_CASE} AS strength FROM r"""
)

ASSIGN_SEASON_SQL = "WITH " + OBS_CTE + f"\nSELECT *, {SEASON_CASE} AS season FROM obs"

PERIOD_LABEL_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL})
SELECT *, printf('%d-%02d', obs_year, obs_month) AS period FROM m"""

CHRONOLOGICAL_ORDER_SQL = MONTHLY_TEMPERATURE_SQL

PREVIEW_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL})
SELECT * FROM m ORDER BY obs_year, obs_month, station LIMIT 15"""
