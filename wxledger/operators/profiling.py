"""Coverage and profile figures of the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.operators.cleaning import OBS_CTE, RAW_CTE


def raw_coverage(raw: DataFrame) -> DataFrame:
    """Row count and the smallest and largest date text (compared as text) of the
    raw table, so malformed dates and stray header words take part."""
    return raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("date_text").alias("first_date_text"),
        F.max("date_text").alias("last_date_text"),
    )


def clean_coverage(obs: DataFrame) -> DataFrame:
    """Row count, year range, inclusive span and exact distinct station count of ``obs``."""
    agg = obs.agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("obs_year").alias("first_year"),
        F.max("obs_year").alias("last_year"),
        F.count_distinct("station").alias("n_stations"),
    )
    return agg.select(
        "n_obs",
        "first_year",
        "last_year",
        (F.col("last_year") - F.col("first_year") + 1).cast("int").alias("span_years"),
        "n_stations",
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position from 1, name, Spark type name, column count and
    row count.  The row count is the only job; the rest comes from the schema."""
    fields = df.schema.fields
    entries = ", ".join(
        f"struct({i} AS column_index, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, {len(fields)} AS n_columns, n_rows)"
        for i, f in enumerate(fields, start=1)
    )
    return df.agg(F.count(F.lit(1)).alias("n_rows")).selectExpr(f"inline(array({entries}))")


# Reference SQL (DuckDB).
RAW_COVERAGE_SQL = (
    "WITH "
    + RAW_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS n_rows, min(date_text) AS first_date_text, max(date_text) AS last_date_text
FROM raw"""
)

CLEAN_COVERAGE_SQL = (
    "WITH "
    + OBS_CTE
    + """
SELECT CAST(count(*) AS BIGINT) AS n_obs, min(obs_year) AS first_year, max(obs_year) AS last_year,
       CAST(max(obs_year) - min(obs_year) + 1 AS INTEGER) AS span_years,
       CAST(count(DISTINCT station) AS BIGINT) AS n_stations
FROM obs"""
)

TABLE_PROFILE_SQL = (
    "WITH "
    + OBS_CTE
    + """,
cols(column_index, column_name, data_type) AS (
  VALUES (1, 'station', 'string'), (2, 'obs_date', 'date'), (3, 'tmax_c', 'double'),
         (4, 'tmin_c', 'double'), (5, 'prcp_mm', 'double'), (6, 'obs_year', 'int'),
         (7, 'obs_month', 'int'), (8, 'obs_day', 'int'), (9, 'temp_c', 'double')
)
SELECT CAST(column_index AS INTEGER) AS column_index, column_name, data_type,
       CAST(9 AS INTEGER) AS n_columns, (SELECT CAST(count(*) AS BIGINT) FROM obs) AS n_rows
FROM cols"""
)
