"""Streaming monitor of the downloader: daily attempts, outcomes, bytes, durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxledger.plans.commits import CommitLog
from wxledger.schema import FETCH_LOG_SCHEMA


def fetch_log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetch-log records landed as Parquet files, as a stream."""
    reader = spark.readStream.schema(FETCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def daily_fetch_stats(fetch_log: DataFrame) -> DataFrame:
    """Per day of request (tumbling one-day windows on the local request time):
    attempts, successes, failures, bytes of successes and mean duration."""
    ok = F.col("status") == 200
    agg = fetch_log.groupBy(F.window("requested_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("n_failed"),
        F.sum(F.when(ok, F.coalesce("bytes", F.lit(0))).otherwise(0)).cast("bigint").alias("bytes_ok"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    return agg.select(
        F.to_date(F.col("w.start")).alias("request_date"),
        "n_attempts",
        "n_ok",
        "n_failed",
        "bytes_ok",
        "mean_elapsed_ms",
    )


def start_fetch_monitor(
    stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the daily fetch statistics; each micro-batch writes the complete,
    updated table as a new committed version (one row per day, so it stays small)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        log = CommitLog(batch.sparkSession, out_dir)
        if batch_id in log.committed():
            return
        attempt = log.new_attempt()
        batch.write.parquet(f"{out_dir}/v={batch_id}.{attempt}")
        log.commit(batch_id, attempt)

    writer = (
        daily_fetch_stats(stream)
        .writeStream.outputMode("complete")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_fetch_monitor(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed version of the daily fetch statistics."""
    versions = CommitLog(spark, out_dir).committed_folders(out_dir, "v")
    return spark.read.parquet(versions[-1][1])


# Reference SQL (DuckDB) of what the monitor converges to.
STREAM_FETCH_MONITOR_SQL = """
SELECT CAST(requested_at AS DATE) AS request_date, CAST(count(*) AS BIGINT) AS n_attempts,
       CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE status IS NULL OR status <> 200) AS BIGINT) AS n_failed,
       CAST(coalesce(sum(coalesce(bytes, 0)) FILTER (WHERE status = 200), 0) AS BIGINT) AS bytes_ok,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM fetch_log GROUP BY 1"""
