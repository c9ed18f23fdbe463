"""Column names and schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Measure columns of a delivered station file, in the order the long format lists them.
ELEMENTS = ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TAVG", "AWND", "WSF2", "WDF2"]

# Elements that carry an attribute text 'mflag,qflag,sflag,obs_time'.
FLAGGED_ELEMENTS = ["PRCP", "TMAX", "TMIN"]

# The three measures the observation table is built from.
CORE_MEASURES = ["tmax", "tmin", "prcp"]

# Raw table: the five columns kept from each station file, measures still in tenths.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("tmax_tenths", T.DoubleType()),
        T.StructField("tmin_tenths", T.DoubleType()),
        T.StructField("prcp_tenths", T.DoubleType()),
    ]
)

# Observation table ("obs"): cleaned daily rows in degrees Celsius and millimetres.
OBS_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("tmax_c", T.DoubleType()),
        T.StructField("tmin_c", T.DoubleType()),
        T.StructField("prcp_mm", T.DoubleType()),
        T.StructField("obs_year", T.IntegerType()),
        T.StructField("obs_month", T.IntegerType()),
        T.StructField("obs_day", T.IntegerType()),
        T.StructField("temp_c", T.DoubleType()),
    ]
)
OBS_COLUMNS = [f.name for f in OBS_SCHEMA.fields]

# Current table ("latest"): one row per station and day from its newest delivery.
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("obs_date", T.DateType()),
        T.StructField("tmax_c", T.DoubleType()),
        T.StructField("tmin_c", T.DoubleType()),
        T.StructField("prcp_mm", T.DoubleType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("n_deliveries", T.LongType()),
    ]
)
LATEST_COLUMNS = [f.name for f in LATEST_SCHEMA.fields]

# Landed deliveries: one row per data line of a fetched station file, cells as text.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("name", T.StringType()),
        T.StructField("prcp", T.StringType()),
        T.StructField("prcp_attributes", T.StringType()),
        T.StructField("snow", T.StringType()),
        T.StructField("snwd", T.StringType()),
        T.StructField("tmax", T.StringType()),
        T.StructField("tmax_attributes", T.StringType()),
        T.StructField("tmin", T.StringType()),
        T.StructField("tmin_attributes", T.StringType()),
        T.StructField("awnd", T.StringType()),
        T.StructField("tavg", T.StringType()),
        T.StructField("wdf2", T.StringType()),
        T.StructField("wsf2", T.StringType()),
    ]
)

FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("header", T.StringType()),
    ]
)

# Source header names of the five columns the raw table keeps.
RAW_SOURCE_COLUMNS = {
    "STATION": "station",
    "DATE": "date_text",
    "TMAX": "tmax_tenths",
    "TMIN": "tmin_tenths",
    "PRCP": "prcp_tenths",
}
