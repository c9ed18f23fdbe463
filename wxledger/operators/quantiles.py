"""Approximate distribution figures: percentiles and distinct counts.

Percentiles use ``percentile_approx`` (a mergeable quantile summary, so partial
aggregation applies and no group is ever sorted whole); its rank error is at
most ``n / accuracy``.  Distinct station counts use HyperLogLog sketches
(``hll_sketch_agg``), which are exact for small counts and within a fraction of
a percent beyond, and merge across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.parsing import strict_date

# Quantile summary size: rank error at most n / 10000, well inside a 1% budget.
PERCENTILE_ACCURACY = 10000

# HyperLogLog sketch size (log2 of buckets): about 0.8% relative standard error.
HLL_LG_CONFIG_K = 14


def approx_temperature_quantiles(latest: DataFrame) -> DataFrame:
    """Per station: day count and approximate 5th, 50th and 95th percentiles of the
    daily mean temperature over the whole record."""
    agg = (
        latest.where(F.col("temp_c").isNotNull())
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.percentile_approx("temp_c", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY).alias("q"),
        )
    )
    return agg.select(
        "station",
        "n_days",
        F.col("q")[0].alias("p05"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p95"),
    )


def heavy_rain_threshold(latest: DataFrame, wet_mm: float = 1.0, q: float = 0.95) -> DataFrame:
    """Per station: wet days (at least ``wet_mm``), an approximate ``q`` percentile of
    wet-day precipitation, and the exact number of wet days above it.

    The percentile is a window aggregate over the station's wet days, so the count
    above it reuses the same partitioning without a join.
    """
    wet = latest.where(F.col("prcp_mm") >= wet_mm).select("station", "prcp_mm")
    w = Window.partitionBy("station")
    scored = wet.withColumn("p95", F.percentile_approx("prcp_mm", q, PERCENTILE_ACCURACY).over(w))
    return scored.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_wet_days"),
        F.max("p95").alias("p95"),
        F.count_if(F.col("prcp_mm") > F.col("p95")).alias("n_above"),
    )


def approx_daily_active_stations(deliveries: DataFrame) -> DataFrame:
    """Per calendar day: approximately how many distinct stations delivered a row for
    it (repeats and revisions counted once; stray header lines ignored)."""
    rows = deliveries.select("station", strict_date("date").alias("obs_date")).where(
        F.col("obs_date").isNotNull() & (F.col("station") != "STATION")
    )
    return rows.groupBy("obs_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("station", HLL_LG_CONFIG_K)).alias("n_stations")
    )
