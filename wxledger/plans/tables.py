"""Jobs that write tables: the clean table, the analysis run, yearly export,
the sample, validation with quarantine and the quality-filtered table.

Each job writes with Spark's writers (so every task's output commits through
Spark's output committer and a lost executor only reruns its tasks), reads the
written table back, and returns that together with its report tables.  Output
paths must not exist yet; the yearly export is the one job that replaces data,
and only the years present in its input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.operators import analyses, cleaning, profiling
from wxledger.operators.sampling import sample_observations
from wxledger.operators.validation import RULE_NAMES, flag_rules, rule_violations
from wxledger.schema import OBS_SCHEMA

def print_figures(title: str, df: DataFrame) -> None:
    """Print a report of one row, or a few fixed ones, as every run of a job does."""
    for row in df.collect():
        print(f"{title}: {', '.join(f'{name}={value}' for name, value in row.asDict().items())}")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, output_path: str, name: str) -> DataFrame:
    """Write a report table beside a job's output, as ``<output_path>_<name>``."""
    return written(df, f"{output_path.rstrip('/')}_{name}")


@dataclass
class PrepareResult:
    obs: DataFrame
    audit: DataFrame
    coverage: DataFrame
    summary: DataFrame


def prepare_clean_table(raw: DataFrame, obs_path: str) -> PrepareResult:
    """Clean the raw table, write it as Parquet and report counts, coverage and the
    record summary of what was written."""
    spark = raw.sparkSession
    cleaning.prepare_observations(raw).write.parquet(obs_path)
    obs = load_observations(spark, obs_path)
    result = PrepareResult(
        obs=obs,
        audit=cleaning.cleaning_audit(raw),
        coverage=profiling.clean_coverage(obs),
        summary=analyses.record_summary(obs),
    )
    print_figures("cleaning counts", result.audit)
    print_figures("clean coverage", result.coverage)
    print_figures("record summary", result.summary)
    return result


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(own)


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files in a folder."""
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(own).getLength())


def load_observations(spark: SparkSession, obs_path: str) -> DataFrame:
    """Load a written observation table with the declared schema; a missing table is
    an error that names the path."""
    if not path_exists(spark, obs_path):
        raise FileNotFoundError(f"observation table not found: {obs_path}")
    return spark.read.schema(OBS_SCHEMA).parquet(obs_path)


@dataclass
class AnalysisRun:
    monthly: DataFrame
    annual_precipitation: DataFrame
    station_extremes: DataFrame
    seasonal_summary: DataFrame
    annual_trend: DataFrame
    correlation: DataFrame
    overall_summary: DataFrame


def climate_analysis_run(spark: SparkSession, obs_path: str, out_dir: str) -> AnalysisRun:
    """Load ``obs`` once (declared schema), run the five analyses, the correlation and
    the overall summary, and write each result under ``out_dir``.

    The observation table is read from Parquet, so each analysis scans only the
    columns it needs; the results are small and are written as Parquet tables.
    """
    obs = load_observations(spark, obs_path)
    results = {
        "monthly_temperature": analyses.monthly_temperature(obs),
        "annual_precipitation": analyses.annual_precipitation(obs),
        "station_extremes": analyses.station_extremes(obs),
        "seasonal_summary": analyses.seasonal_summary(obs),
        "annual_trend": analyses.annual_trend(obs),
        "temp_precip_correlation": analyses.temp_precip_correlation(obs),
        "overall_summary": analyses.overall_summary(obs),
    }
    written = {}
    for name, df in results.items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        written[name] = spark.read.parquet(path)
    print_figures("overall summary", written["overall_summary"])
    print_figures("temperature-precipitation correlation", written["temp_precip_correlation"])
    return AnalysisRun(
        monthly=written["monthly_temperature"],
        annual_precipitation=written["annual_precipitation"],
        station_extremes=written["station_extremes"],
        seasonal_summary=written["seasonal_summary"],
        annual_trend=written["annual_trend"],
        correlation=written["temp_precip_correlation"],
        overall_summary=written["overall_summary"],
    )


@dataclass
class ExportResult:
    table: DataFrame
    report: DataFrame


def export_observations_by_year(obs: DataFrame, path: str) -> ExportResult:
    """Write ``obs`` as Parquet partitioned by year, replacing only the years present
    in this input (dynamic partition overwrite), then read it back and compare the
    per-year counts with what was written; a difference is an error."""
    spark = obs.sparkSession
    expected = obs.groupBy("obs_year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("station").alias("n_stations")
    )
    # Each year is spread over all shuffle partitions by a hash of the station-day,
    # so no task writes a whole year (or a whole station) and files per year stay
    # bounded by the partition count.
    spread = F.pmod(F.xxhash64("station", "obs_date"), F.lit(1 << 20))
    (
        obs.repartition("obs_year", spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_year")
        .parquet(path)
    )
    table = spark.read.parquet(path).select(*OBS_SCHEMA.fieldNames())
    years = obs.select("obs_year").distinct()
    back = (
        table.join(years, "obs_year", "left_semi")
        .groupBy("obs_year")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("station").alias("n_stations"))
    )
    diff = back.exceptAll(expected).union(expected.exceptAll(back))
    if not diff.isEmpty():
        raise RuntimeError(f"export by year to {path}: the rows read back differ from those written")
    return ExportResult(table=table, report=back.select(F.col("obs_year").cast("int"), "n_rows", "n_stations"))


@dataclass
class SampleResult:
    sample: DataFrame
    n_rows: int
    size_bytes: int


def write_sample(obs: DataFrame, path: str, fraction: float = 0.05, seed: int = 42) -> SampleResult:
    """Draw the stratified sample, write it as its own table and report rows and size."""
    spark = obs.sparkSession
    sample = written(sample_observations(obs, fraction, seed), path)
    result = SampleResult(sample=sample, n_rows=sample.count(), size_bytes=folder_bytes(spark, path))
    print(f"sample at {path}: n_rows={result.n_rows}, size_bytes={result.size_bytes}")
    return result


@dataclass
class ValidationResult:
    violations: DataFrame
    validated: DataFrame
    quarantine: DataFrame
    rule_counts: DataFrame


def validate_and_quarantine(obs: DataFrame, out_dir: str) -> ValidationResult:
    """Check every rule, write failing rows (with their broken rules) to a quarantine
    table and passing rows to a validated table, and count violations per rule."""
    spark = obs.sparkSession
    flagged = flag_rules(obs)
    flagged.write.parquet(f"{out_dir}/flagged")
    checked = spark.read.parquet(f"{out_dir}/flagged")
    failing = F.size("failed_rules") > 0
    checked.where(failing).write.parquet(f"{out_dir}/quarantine")
    checked.where(~failing).drop("failed_rules").write.parquet(f"{out_dir}/validated")
    violations = rule_violations(checked)
    names = RULE_NAMES
    counts = checked.select(F.explode("failed_rules").alias("rule")).groupBy("rule").count()
    all_rules = spark.createDataFrame([(n,) for n in names], "rule string")
    rule_counts = all_rules.join(counts, "rule", "left").select(
        "rule", F.coalesce("count", F.lit(0)).alias("n_rows")
    )
    rule_counts = write_report(rule_counts, f"{out_dir}/validated", "rule_counts")
    print_figures("rows failing rule", rule_counts)
    return ValidationResult(
        violations=violations,
        validated=spark.read.parquet(f"{out_dir}/validated"),
        quarantine=spark.read.parquet(f"{out_dir}/quarantine"),
        rule_counts=rule_counts,
    )


@dataclass
class QualityFilterResult:
    table: DataFrame
    removed_per_station: DataFrame


def write_quality_filtered(flagged_kept: DataFrame, path: str) -> QualityFilterResult:
    """Write the observation table of current, complete, unflagged station-days and
    report how many station-days each station lost to quality flags."""
    from wxledger.operators.deliveries import obs_from_kept

    spark = flagged_kept.sparkSession
    obs_from_kept(flagged_kept.where(~F.col("flagged"))).write.parquet(path)
    removed = flagged_kept.groupBy("station").agg(F.count_if("flagged").alias("n_removed"))
    removed = write_report(removed, path, "removed_per_station")
    return QualityFilterResult(table=spark.read.parquet(path), removed_per_station=removed)


# Reference SQL (DuckDB) of the export report.
EXPORT_OBSERVATIONS_BY_YEAR_SQL = (
    "WITH "
    + cleaning.OBS_CTE
    + """
SELECT obs_year, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT station) AS BIGINT) AS n_stations
FROM obs GROUP BY obs_year"""
)
