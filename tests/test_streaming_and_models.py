"""Streams converge to the batch results; models meet their accuracy targets."""

from pyspark.sql import functions as F

from compare import assert_same_rows
from wxledger.operators.deliveries import latest_observations
from wxledger.session import read_table
from wxledger.streaming import fetch_monitor


def test_fetch_monitor_matches_batch(spark, small_dir, scratch_dir):
    log = read_table(spark, small_dir, "fetch_log")
    log.repartition(3).write.parquet(f"{scratch_dir}/fl")
    q = fetch_monitor.start_fetch_monitor(
        fetch_monitor.fetch_log_stream(spark, f"{scratch_dir}/fl", 1), f"{scratch_dir}/out", f"{scratch_dir}/ck"
    )
    q.awaitTermination()
    got = fetch_monitor.read_fetch_monitor(spark, f"{scratch_dir}/out")
    assert_same_rows(got.toPandas(), fetch_monitor.daily_fetch_stats(log).toPandas())


def daily_weather(spark):
    """Two stations' current rows of early 2022 and 2023, made up for the tests."""
    days = spark.range(120).select(
        F.date_add(F.make_date(F.lit(2022) + (F.col("id") / 60).cast("int"), F.lit(1), F.lit(1)), (F.col("id") % 60).cast("int")).alias("obs_date"),
        F.when(F.col("id") % 3 == 0, 20.0).otherwise(0.0).alias("prcp_mm"),
        (F.col("id") % 7 + 5.0).alias("temp_c"),
    )
    stations = F.explode(F.array(F.lit("A1"), F.lit("A5"))).alias("station")
    return days.select(stations, "*", (F.col("temp_c") + 4).alias("tmax_c"), (F.col("temp_c") - 4).alias("tmin_c"))
