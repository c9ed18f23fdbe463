"""Cleaning: landed deliveries -> raw table -> typed observation table ("obs").

The chain mirrors how a station file is cleaned by hand: read the five columns
by name, drop rows missing any of the three measures, drop rows whose date is
not a real ``YYYY-MM-DD`` day, then scale tenths to degrees and millimetres and
add the calendar parts and the daily mean temperature.  All steps are
narrow (no shuffle) and Catalyst fuses them into one stage with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.functions.parsing import cell_class, measure_value, strict_date
from wxledger.schema import ELEMENTS, OBS_COLUMNS

MEASURES_TENTHS = ["tmax_tenths", "tmin_tenths", "prcp_tenths"]


def raw_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """The raw table from landed delivery rows: station, date text and the three
    measures read as numbers (still in tenths)."""
    return deliveries.select(
        F.col("station"),
        F.col("date").alias("date_text"),
        measure_value("tmax").alias("tmax_tenths"),
        measure_value("tmin").alias("tmin_tenths"),
        measure_value("prcp").alias("prcp_tenths"),
    )


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows missing (null or NaN) any of the three measures; a null station stays."""
    return raw.dropna(how="any", subset=MEASURES_TENTHS)


def parse_dates(df: DataFrame, pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Add ``obs_date``: the parsed date text, null when it is not a real day."""
    return df.withColumn("obs_date", strict_date("date_text", pattern))


def drop_invalid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose parsed date is present."""
    return df.where(F.col("obs_date").isNotNull())


def date_parts(df: DataFrame) -> DataFrame:
    """Add calendar year, month and day of ``obs_date``."""
    return df.withColumns(
        {
            "obs_year": F.year("obs_date"),
            "obs_month": F.month("obs_date"),
            "obs_day": F.dayofmonth("obs_date"),
        }
    )


def daily_mean_temperature(df: DataFrame) -> DataFrame:
    """Add ``temp_c``: the midpoint of maximum and minimum, taken in tenths then scaled."""
    return df.withColumn("temp_c", (F.col("tmax_tenths") + F.col("tmin_tenths")) / 2 / 10)


def scale_units(df: DataFrame) -> DataFrame:
    """Add ``tmax_c``, ``tmin_c`` and ``prcp_mm`` from tenths, without rounding."""
    return df.withColumns(
        {
            "tmax_c": F.col("tmax_tenths") / 10,
            "tmin_c": F.col("tmin_tenths") / 10,
            "prcp_mm": F.col("prcp_tenths") / 10,
        }
    )


def prepare_observations(raw: DataFrame, date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """The whole cleaning step: raw rows in, the nine ``obs`` columns out.

    Repeated station-days are kept; no range checks are applied, so negative
    precipitation, a maximum below the minimum and sentinel values survive.
    """
    return (
        raw.transform(drop_incomplete)
        .transform(parse_dates, date_pattern)
        .transform(drop_invalid_dates)
        .transform(date_parts)
        .transform(daily_mean_temperature)
        .transform(scale_units)
        .select(*OBS_COLUMNS)
    )


def observations_from_deliveries(deliveries: DataFrame) -> DataFrame:
    """``obs`` straight from landed delivery rows (every delivery kept)."""
    return prepare_observations(raw_from_deliveries(deliveries))


def cleaning_audit(raw: DataFrame, date_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """One row of counts: rows in, dropped as incomplete, dropped for a bad date, kept.

    A row with both faults counts as incomplete only, so the parts add up to the input.
    """
    complete = F.col("tmax_tenths").isNotNull() & ~F.isnan("tmax_tenths")
    for c in MEASURES_TENTHS[1:]:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    valid_date = strict_date("date_text", date_pattern).isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(~complete).alias("n_incomplete"),
        F.count_if(complete & ~valid_date).alias("n_invalid_date"),
        F.count_if(complete & valid_date).alias("n_kept"),
    )


def measure_parse_audit(deliveries: DataFrame) -> DataFrame:
    """Per measure column, how its text cells read: absent, empty, NaN-like,
    sentinel, number or other text.  The six counts add up to the row count.

    One pass over the table: each cell is classified once, the classes are
    counted with conditional aggregates, then unpivoted to one row per column.
    """
    classes = ["absent", "empty", "nan", "sentinel", "number", "other"]
    columns = [e.lower() for e in ELEMENTS]
    classed = deliveries.select(*[cell_class(c).alias(c) for c in columns])
    aggs = [F.count_if(F.col(c) == k).alias(f"{c}__{k}") for c in columns for k in classes]
    wide = classed.agg(*aggs)
    rows = ", ".join(
        "struct('{c}' AS column_name, {cols})".format(
            c=c, cols=", ".join(f"`{c}__{k}` AS n_{k}" for k in classes)
        )
        for c in columns
    )
    return wide.selectExpr(f"inline(array({rows}))")


# Reference SQL (DuckDB) for the raw and obs tables, composed by the SQL of each job.
RAW_CTE = r"""
raw AS (
  SELECT station,
         date AS date_text,
         CASE WHEN regexp_full_match(trim(tmax), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(tmax) AS DOUBLE) END AS tmax_tenths,
         CASE WHEN regexp_full_match(trim(tmin), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(tmin) AS DOUBLE) END AS tmin_tenths,
         CASE WHEN regexp_full_match(trim(prcp), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(trim(prcp) AS DOUBLE) END AS prcp_tenths
  FROM station_daily
)"""

OBS_CTE = (
    RAW_CTE
    + r""",
dated AS (
  SELECT *,
         CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS obs_date
  FROM raw
  WHERE tmax_tenths IS NOT NULL AND tmin_tenths IS NOT NULL AND prcp_tenths IS NOT NULL
),
obs AS (
  SELECT station, obs_date,
         tmax_tenths / 10 AS tmax_c, tmin_tenths / 10 AS tmin_c, prcp_tenths / 10 AS prcp_mm,
         CAST(year(obs_date) AS INTEGER) AS obs_year,
         CAST(month(obs_date) AS INTEGER) AS obs_month,
         CAST(day(obs_date) AS INTEGER) AS obs_day,
         (tmax_tenths + tmin_tenths) / 2 / 10 AS temp_c
  FROM dated
  WHERE obs_date IS NOT NULL
)"""
)

PREPARE_OBSERVATIONS_SQL = "WITH " + OBS_CTE + "\nSELECT * FROM obs"

RAW_SQL = "WITH " + RAW_CTE + "\nSELECT * FROM raw"

CLEANING_AUDIT_SQL = (
    "WITH "
    + RAW_CTE
    + r"""
SELECT CAST(count(*) AS BIGINT) AS n_input,
       CAST(count(*) FILTER (WHERE NOT complete) AS BIGINT) AS n_incomplete,
       CAST(count(*) FILTER (WHERE complete AND NOT valid) AS BIGINT) AS n_invalid_date,
       CAST(count(*) FILTER (WHERE complete AND valid) AS BIGINT) AS n_kept
FROM (
  SELECT tmax_tenths IS NOT NULL AND tmin_tenths IS NOT NULL AND prcp_tenths IS NOT NULL AS complete,
         coalesce(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  AND try_strptime(date_text, '%Y-%m-%d') IS NOT NULL, false) AS valid
  FROM raw
)"""
)

MEASURE_PARSE_AUDIT_SQL = r"""
WITH cells AS (
  SELECT column_name, cell FROM station_daily
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (prcp, snow, snwd, tmax, tmin, tavg, awnd, wsf2, wdf2))
),
classed AS (
  SELECT column_name,
         CASE WHEN cell IS NULL THEN 'absent'
              WHEN trim(cell) = '' THEN 'empty'
              WHEN upper(trim(cell)) IN ('NAN', 'NA') THEN 'nan'
              WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                   AND CAST(trim(cell) AS DOUBLE) = -9999 THEN 'sentinel'
              WHEN regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN 'number'
              ELSE 'other' END AS k
  FROM cells
)
SELECT column_name,
       CAST(count(*) FILTER (WHERE k = 'absent') AS BIGINT) AS n_absent,
       CAST(count(*) FILTER (WHERE k = 'empty') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE k = 'nan') AS BIGINT) AS n_nan,
       CAST(count(*) FILTER (WHERE k = 'sentinel') AS BIGINT) AS n_sentinel,
       CAST(count(*) FILTER (WHERE k = 'number') AS BIGINT) AS n_number,
       CAST(count(*) FILTER (WHERE k = 'other') AS BIGINT) AS n_other
FROM classed
GROUP BY column_name
"""

# Reference SQL (DuckDB) of the single cleaning steps, each building on the last.
_STEP_DATE = r"""CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END"""

DROP_INCOMPLETE_SQL = (
    "WITH " + RAW_CTE
    + "\nSELECT * FROM raw WHERE tmax_tenths IS NOT NULL AND tmin_tenths IS NOT NULL AND prcp_tenths IS NOT NULL"
)

PARSE_DATES_SQL = f"WITH c AS ({DROP_INCOMPLETE_SQL})\nSELECT *, {_STEP_DATE} AS obs_date FROM c"

DROP_INVALID_DATES_SQL = f"WITH d AS ({PARSE_DATES_SQL})\nSELECT * FROM d WHERE obs_date IS NOT NULL"

DATE_PARTS_SQL = f"""WITH d AS ({DROP_INVALID_DATES_SQL})
SELECT *, CAST(year(obs_date) AS INTEGER) AS obs_year, CAST(month(obs_date) AS INTEGER) AS obs_month,
       CAST(day(obs_date) AS INTEGER) AS obs_day FROM d"""

DAILY_MEAN_TEMPERATURE_SQL = f"""WITH d AS ({DATE_PARTS_SQL})
SELECT *, (tmax_tenths + tmin_tenths) / 2 / 10 AS temp_c FROM d"""

SCALE_UNITS_SQL = f"""WITH d AS ({DAILY_MEAN_TEMPERATURE_SQL})
SELECT *, tmax_tenths / 10 AS tmax_c, tmin_tenths / 10 AS tmin_c, prcp_tenths / 10 AS prcp_mm FROM d"""
