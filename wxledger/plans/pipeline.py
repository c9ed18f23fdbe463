"""The three runs of the workflow, end to end on Spark.

* ``download_and_prepare``: fetch the watched stations' files, merge them by
  header into the raw table, clean it into the observation table.
* ``analyse``: the analysis run over a written observation table.
* ``sample``: the seeded per-station sample of a written observation table.

``analyse_and_sample_csv`` does the last two for a table kept as CSV.

Each run takes folders on shared storage and returns what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.operators.sampling import sample_observations
from wxledger.plans.ingest_files import MergeResult, merge_station_files
from wxledger.plans.tables import (
    AnalysisRun,
    PrepareResult,
    SampleResult,
    climate_analysis_run,
    folder_bytes,
    load_observations,
    path_exists,
    prepare_clean_table,
    print_figures,
    write_sample,
    written,
)
from wxledger.sources.fetch import fetch_station_files, watched_stations
from wxledger.sources.files import scan_observations, write_observations_csv

#: Failed stations named in the output of a run; all of them are in its status table.
MOST_PRINTED = 20


@dataclass
class DownloadResult:
    fetched: DataFrame
    merged: MergeResult
    prepared: PrepareResult


def download_and_prepare(
    spark: SparkSession, watch_list: DataFrame, base_url: str, work_dir: str, **fetch_options
) -> DownloadResult:
    """Fetch every enabled watched station into ``work_dir/files``, merge the files
    into ``work_dir/raw`` and write the clean table to ``work_dir/obs``.

    Success, size and error of each station are in the returned ``fetched``.  Stations
    that fail stop nothing, unless no file arrives at all.
    """
    fetched = fetch_station_files(
        spark,
        watched_stations(watch_list),
        base_url,
        f"{work_dir}/files",
        f"{work_dir}/fetch_status",
        **fetch_options,
    )
    counts = fetched.agg(
        F.count_if("ok").alias("files"), F.count_if(~F.col("ok")).alias("failed"), F.sum("size_bytes").alias("size_bytes")
    )
    print_figures("fetched", counts)
    print_figures("not fetched", fetched.where("NOT ok").select("station", "error").orderBy("station").limit(MOST_PRINTED))
    if not counts.first()["files"]:
        raise RuntimeError(f"no station file arrived from {base_url}")
    merged = merge_station_files(spark, f"{work_dir}/files", f"{work_dir}/raw", recursive=False)
    prepared = prepare_clean_table(merged.raw, f"{work_dir}/obs")
    return DownloadResult(fetched=fetched, merged=merged, prepared=prepared)


@dataclass
class CsvRun:
    analysis: AnalysisRun
    sample: DataFrame
    stations: DataFrame


def analyse_and_sample_csv(
    spark: SparkSession, csv_path: str, out_dir: str, fraction: float = 0.05, seed: int = 42
) -> CsvRun:
    """All analyses and the sample of an observation table that is kept as headed CSV.

    The CSV is parsed once, into ``out_dir/obs``; the analyses then read only the columns
    that they need.  The sample goes to ``out_dir/sample`` as CSV like the input.  Returns
    what was written, and ``stations``: the extremes of each station, its rows and how many
    of them are in the sample.
    """
    if not path_exists(spark, csv_path):
        raise FileNotFoundError(f"observation table not found: {csv_path}")
    obs = written(scan_observations(spark, csv_path), f"{out_dir}/obs")
    analysis = climate_analysis_run(spark, f"{out_dir}/obs", f"{out_dir}/analysis")
    write_observations_csv(sample_observations(obs, fraction, seed), f"{out_dir}/sample")
    drawn = scan_observations(spark, f"{out_dir}/sample")
    per_station = drawn.groupBy("station").agg(F.count(F.lit(1)).alias("n_sample"))
    size = folder_bytes(spark, f"{out_dir}/sample")
    print_figures("sample", per_station.agg(F.sum("n_sample").alias("n_rows"), F.lit(size).alias("size_bytes")))
    extremes = analysis.station_extremes
    stations = extremes.join(per_station, extremes["station"].eqNullSafe(per_station["station"]), "left").select(
        extremes["station"], "temp_max", "temp_min", "prcp_max", "temp_mean", "n_obs",
        F.coalesce("n_sample", F.lit(0)).alias("n_sample"),
    )
    return CsvRun(analysis=analysis, sample=drawn, stations=stations)


def analyse(spark: SparkSession, obs_path: str, out_dir: str) -> AnalysisRun:
    """The analysis run over a written observation table."""
    return climate_analysis_run(spark, obs_path, out_dir)


def sample(spark: SparkSession, obs_path: str, out_path: str, fraction: float = 0.05, seed: int = 42) -> SampleResult:
    """The seeded per-station sample of a written observation table."""
    return write_sample(load_observations(spark, obs_path), out_path, fraction, seed)
