"""Deliveries: choosing the current value of each station-day and tracing revisions.

A station is fetched again and again; every fetch re-delivers recent days and
sometimes corrects old ones.  The *current* table ("latest") keeps, per station
and day, the row of the most recently requested fetch.  It is a two-level
aggregation: first per delivery (station, day, fetch), then per station-day.
Few lines repeat, so combining them before they move would sort the whole table
for nothing.  Rows are dealt out by station-day once instead, which serves both
levels; each then runs over sorted rows and keeps one of them at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.parsing import attribute_part, measure_value, strict_date
from wxledger.schema import ELEMENTS, FLAGGED_ELEMENTS, OBS_COLUMNS
from wxledger.session import fits_broadcast, source_bytes

DAY_KEY = ["station", "obs_date"]

# Delivered cells carried along with the chosen row when the long format needs them.
ALL_CELLS = [e.lower() for e in ELEMENTS] + [f"{e.lower()}_attributes" for e in FLAGGED_ELEMENTS]


def dated_deliveries(
    deliveries: DataFrame, fetch_log: DataFrame, carry: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Delivery rows with a valid date, the three measures read as numbers (tenths)
    and the request time of their fetch.

    Carried cells keep their text under the name ``raw_<column>``.  The fetch
    log is joined on ``fetch_id``; the planner broadcasts it while it
    is small.  When it is not, both sides are dealt out by fetch into parts that grow in
    number, so that no task sorts more rows as the tables grow.
    """
    rows = deliveries.select(
        "fetch_id",
        "station",
        strict_date("date").alias("obs_date"),
        measure_value("tmax").alias("tmax"),
        measure_value("tmin").alias("tmin"),
        measure_value("prcp").alias("prcp"),
        *[F.col(c).alias(f"raw_{c}") for c in carry],
    ).where(F.col("obs_date").isNotNull())
    fetches = fetch_log.select("fetch_id", "requested_at")
    parts = parts_of(rows)
    if parts and not fits_broadcast(fetches):
        rows, fetches = rows.repartition(parts, "fetch_id"), fetches.repartition(parts, "fetch_id")
    return rows.join(fetches, "fetch_id", "left")


#: Stored bytes of deliveries that one task takes: about a million rows, which it sorts.
PART_BYTES = 8 << 20


def by_station_day(rows: DataFrame) -> DataFrame:
    """The rows dealt out by station-day, so that groups and windows within one move nothing."""
    return dealt_out(rows, DAY_KEY)


def parts_of(rows: DataFrame) -> int | None:
    """The number of parts that keeps each at ``PART_BYTES`` of the stored tables that the
    rows come from, or None where that is no more than Spark makes by itself.

    Spark joins small parts into larger ones where it chooses their number, up to one for
    each core.  With more parts than that, their number is therefore given.
    """
    spark = rows.sparkSession
    parts = -(-source_bytes(rows) // PART_BYTES)
    few = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return parts if parts > few else None


def dealt_out(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows dealt out by ``key`` into parts that grow in number, not in size, with the
    stored tables that the rows come from."""
    parts = parts_of(rows)
    return rows.repartition(parts, *key) if parts else rows.repartition(*key)


def _newest_first_key(*cols: str) -> Column:
    """Struct whose maximum is the newest delivery, then the largest triple (nulls lowest)."""
    return F.struct(*[F.col(c) for c in cols])


def kept_deliveries(
    deliveries: DataFrame, fetch_log: DataFrame, carry: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Per station and valid day, the delivered row the current table keeps.

    The kept row is the one of the fetch requested last (ties to the larger
    fetch id); exact repeats collapse, and if one fetch holds differing rows the
    largest ``(tmax, tmin, prcp)`` wins with nulls lowest.  Columns: station,
    obs_date, requested_at, fetch_id, tmax, tmin, prcp (tenths), the carried
    cells as ``raw_<column>``, and n_deliveries, the number of distinct fetches of that day.
    """
    rows = by_station_day(dated_deliveries(deliveries, fetch_log, carry))
    order = _newest_first_key(
        "requested_at", "fetch_id", "tmax", "tmin", "prcp", *[f"raw_{c}" for c in carry]
    )
    # One row per delivery (fetch), then the newest delivery per day.
    per_fetch = rows.groupBy(*DAY_KEY, "fetch_id").agg(F.max(order).alias("kept"))
    agg = per_fetch.groupBy(*DAY_KEY).agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n_deliveries")
    )
    return agg.select(*DAY_KEY, "kept.*", "n_deliveries")


def latest_from_kept(kept: DataFrame) -> DataFrame:
    """The current table's columns from kept delivery rows (tenths -> units)."""
    return kept.select(
        "station",
        "obs_date",
        (F.col("tmax") / 10).alias("tmax_c"),
        (F.col("tmin") / 10).alias("tmin_c"),
        (F.col("prcp") / 10).alias("prcp_mm"),
        ((F.col("tmax") + F.col("tmin")) / 2 / 10).alias("temp_c"),
        F.col("fetch_id").cast("bigint").alias("fetch_id"),
        F.col("n_deliveries").cast("bigint").alias("n_deliveries"),
    )


def latest_observations(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The current table: one row per station and valid day from its newest delivery.

    A value missing in the newest delivery is null even if an older delivery had
    it.  Columns: station, obs_date, tmax_c, tmin_c, prcp_mm, temp_c, fetch_id,
    n_deliveries.
    """
    return latest_from_kept(kept_deliveries(deliveries, fetch_log))


def revision_changes(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Station-days whose delivered (tmax, tmin, prcp) values differ between
    deliveries, with the first and the latest delivered values in units.

    A delivery's values are its fetch's largest triple (nulls lowest); the number
    of versions counts every distinct delivered triple.  Every grouping is
    mergeable and combines map-side, so many copies of one station-day never
    gather in one task.
    """
    rows = dated_deliveries(deliveries, fetch_log).withColumn(
        "triple", F.struct("tmax", "tmin", "prcp")
    )
    versions = (
        rows.groupBy(*DAY_KEY, "triple")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*DAY_KEY)
        .agg(F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") > 1)
    )
    per_fetch = rows.groupBy(*DAY_KEY, "fetch_id").agg(
        F.max("requested_at").alias("requested_at"), F.max("triple").alias("v")
    )
    history = per_fetch.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min(F.struct("requested_at", "fetch_id", "v")).alias("first"),
        F.max(F.struct("requested_at", "fetch_id", "v")).alias("latest"),
    )
    return versions.join(history, DAY_KEY).select(
        *DAY_KEY,
        "n_deliveries",
        "n_versions",
        (F.col("first.v.tmax") / 10).alias("first_tmax_c"),
        (F.col("latest.v.tmax") / 10).alias("latest_tmax_c"),
        (F.col("first.v.tmin") / 10).alias("first_tmin_c"),
        (F.col("latest.v.tmin") / 10).alias("latest_tmin_c"),
        (F.col("first.v.prcp") / 10).alias("first_prcp_mm"),
        (F.col("latest.v.prcp") / 10).alias("latest_prcp_mm"),
    )


def observation_version_history(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Every version of each station-day, with the time from which and to which it was valid.

    A version is a run of successive deliveries with the same (tmax, tmin, prcp) values;
    values that return later form a new one.  The versions valid at some time are the
    current table as it was then.  Only the changes of a station-day are numbered, and
    Spark sorts deliveries on disk where one day has very many.
    """
    per_fetch = (
        by_station_day(dated_deliveries(deliveries, fetch_log))
        .groupBy(*DAY_KEY, "fetch_id")
        .agg(F.max("requested_at").alias("requested_at"), F.max(F.struct("tmax", "tmin", "prcp")).alias("v"))
    )
    order = Window.partitionBy(*DAY_KEY).orderBy("requested_at", "fetch_id")
    changes = per_fetch.withColumn("before", F.lag("v").over(order)).where(
        F.col("before").isNull() | ~F.col("v").eqNullSafe(F.col("before"))
    )
    return changes.select(
        *DAY_KEY,
        F.row_number().over(order).alias("version_no"),
        F.col("fetch_id").cast("bigint").alias("fetch_id"),
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(order).alias("valid_to"),
        (F.col("v.tmax") / 10).alias("tmax_c"),
        (F.col("v.tmin") / 10).alias("tmin_c"),
        (F.col("v.prcp") / 10).alias("prcp_mm"),
    )


def late_corrections(
    deliveries: DataFrame, fetch_log: DataFrame, min_lag_days: int = 30
) -> DataFrame:
    """Deliveries that changed a station-day's values more than ``min_lag_days``
    after that day: not the first delivery, a triple different from the previous
    delivery's (nulls equal), requested strictly later than day + lag."""
    from pyspark.sql import Window

    rows = dated_deliveries(deliveries, fetch_log)
    per_fetch = rows.groupBy(*DAY_KEY, "fetch_id").agg(
        F.max("requested_at").alias("requested_at"),
        F.max(F.struct("tmax", "tmin", "prcp")).alias("v"),
    )
    w = Window.partitionBy(*DAY_KEY).orderBy("requested_at", "fetch_id")
    prev = F.lag("v").over(w)
    same = (
        F.col("v.tmax").eqNullSafe(prev.getField("tmax"))
        & F.col("v.tmin").eqNullSafe(prev.getField("tmin"))
        & F.col("v.prcp").eqNullSafe(prev.getField("prcp"))
    )
    flagged = per_fetch.withColumn("changed", F.row_number().over(w).__gt__(1) & ~same)
    cutoff = F.col("obs_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(min_lag_days))
    return flagged.where(F.col("changed") & (F.col("requested_at") > cutoff)).select(
        *DAY_KEY,
        F.col("fetch_id").cast("bigint").alias("fetch_id"),
        "requested_at",
        F.datediff(F.to_date("requested_at"), F.col("obs_date")).cast("int").alias("lag_days"),
    )


def long_format_elements(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Unpivot the kept delivery of each station-day into one row per element whose
    cell reads as a number, with the attribute parts of PRCP, TMAX and TMIN."""
    kept = kept_deliveries(deliveries, fetch_log, carry=ALL_CELLS)
    entries = []
    for e in ELEMENTS:
        c = e.lower()
        attrs = (
            F.col(f"raw_{c}_attributes") if e in FLAGGED_ELEMENTS else F.lit(None).cast("string")
        )
        entries.append(
            F.struct(
                F.lit(e).alias("element"),
                measure_value(f"raw_{c}").alias("value"),
                attrs.alias("attrs"),
            )
        )
    long = kept.select(*DAY_KEY, F.inline(F.array(*entries)))
    return long.where(F.col("value").isNotNull()).select(
        *DAY_KEY,
        "element",
        "value",
        attribute_part("attrs", 0).alias("mflag"),
        attribute_part("attrs", 1).alias("qflag"),
        attribute_part("attrs", 2).alias("sflag"),
        attribute_part("attrs", 3).alias("obs_time"),
    )


def quality_flag_summary(long: DataFrame) -> DataFrame:
    """Per station, element and quality-flag letter: how many current values carry
    it, and their share of that station-element's values."""
    from pyspark.sql import Window

    per_flag = long.groupBy("station", "element", "qflag").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("station", "element")
    return (
        per_flag.withColumn("total", F.sum("n").over(w))
        .where(F.col("qflag").isNotNull())
        .select(
            "station",
            "element",
            "qflag",
            F.col("n").alias("n_values"),
            (F.col("n") / F.col("total")).alias("share"),
        )
    )


def station_inventory(long: DataFrame) -> DataFrame:
    """Per station and element: first and last year with data, values and flagged values."""
    return long.groupBy("station", "element").agg(
        F.min(F.year("obs_date")).alias("first_year"),
        F.max(F.year("obs_date")).alias("last_year"),
        F.count(F.lit(1)).alias("n_values"),
        F.count("qflag").alias("n_flagged"),
    )


def flagged_kept_deliveries(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Kept rows of complete station-days with ``flagged``: true when the kept
    delivery failed a quality check on PRCP, TMAX or TMIN."""
    carry = [f"{e.lower()}_attributes" for e in FLAGGED_ELEMENTS]
    kept = kept_deliveries(deliveries, fetch_log, carry=carry)
    flagged = F.lit(False)
    for c in carry:
        flagged = flagged | F.coalesce(attribute_part(f"raw_{c}", 1).isNotNull(), F.lit(False))
    complete = F.col("tmax").isNotNull() & F.col("tmin").isNotNull() & F.col("prcp").isNotNull()
    return kept.where(complete).withColumn("flagged", flagged)


def drop_flagged_observations(deliveries: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """The observation table from current values, leaving out station-days whose
    kept delivery failed a quality check on temperature or precipitation."""
    return obs_from_kept(flagged_kept_deliveries(deliveries, fetch_log).where(~F.col("flagged")))


def obs_from_kept(kept: DataFrame) -> DataFrame:
    """The nine observation columns from kept delivery rows (tenths)."""
    return kept.select(
        "station",
        "obs_date",
        (F.col("tmax") / 10).alias("tmax_c"),
        (F.col("tmin") / 10).alias("tmin_c"),
        (F.col("prcp") / 10).alias("prcp_mm"),
        F.year("obs_date").alias("obs_year"),
        F.month("obs_date").alias("obs_month"),
        F.dayofmonth("obs_date").alias("obs_day"),
        ((F.col("tmax") + F.col("tmin")) / 2 / 10).alias("temp_c"),
    ).select(*OBS_COLUMNS)


# Reference SQL (DuckDB) for the current table, composed by the SQL of each job.
NUM = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim({c}) AS DOUBLE) END"
DAY = (
    r"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    r"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"
)

DELIVERIES_CTE = f"""
dl AS (
  SELECT d.*, f.requested_at,
         {DAY.format(c="d.date")} AS obs_date,
         {NUM.format(c="d.tmax")} AS tmax_n,
         {NUM.format(c="d.tmin")} AS tmin_n,
         {NUM.format(c="d.prcp")} AS prcp_n
  FROM station_daily d LEFT JOIN fetch_log f ON d.fetch_id = f.fetch_id
),
dv AS (SELECT * FROM dl WHERE obs_date IS NOT NULL)"""

KEPT_CTE = (
    DELIVERIES_CTE
    + """,
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY station, obs_date
           ORDER BY requested_at DESC NULLS LAST, fetch_id DESC,
                    tmax_n DESC NULLS LAST, tmin_n DESC NULLS LAST, prcp_n DESC NULLS LAST,
                    prcp DESC NULLS LAST, snow DESC NULLS LAST, snwd DESC NULLS LAST,
                    tmax DESC NULLS LAST, tmin DESC NULLS LAST, tavg DESC NULLS LAST,
                    awnd DESC NULLS LAST, wsf2 DESC NULLS LAST, wdf2 DESC NULLS LAST,
                    prcp_attributes DESC NULLS LAST, tmax_attributes DESC NULLS LAST,
                    tmin_attributes DESC NULLS LAST) AS rn
  FROM dv
),
ndeliv AS (
  SELECT station, obs_date, count(DISTINCT fetch_id) AS n_deliveries FROM dv GROUP BY station, obs_date
),
kept AS (
  SELECT r.*, n.n_deliveries FROM ranked r JOIN ndeliv n
    ON r.station = n.station AND r.obs_date = n.obs_date
  WHERE r.rn = 1
)"""
)

LATEST_CTE = (
    KEPT_CTE
    + """,
latest AS (
  SELECT station, obs_date, tmax_n / 10 AS tmax_c, tmin_n / 10 AS tmin_c, prcp_n / 10 AS prcp_mm,
         (tmax_n + tmin_n) / 2 / 10 AS temp_c,
         CAST(fetch_id AS BIGINT) AS fetch_id, CAST(n_deliveries AS BIGINT) AS n_deliveries
  FROM kept
)"""
)

INGEST_DELIVERIES_UPSERT_SQL = "WITH " + LATEST_CTE + "\nSELECT * FROM latest"

PER_FETCH_CTE = (
    DELIVERIES_CTE
    + """,
per_fetch AS (
  SELECT station, obs_date, fetch_id, requested_at,
         {'tmax': tmax_n, 'tmin': tmin_n, 'prcp': prcp_n} AS v
  FROM (SELECT *, row_number() OVER (
                    PARTITION BY station, obs_date, fetch_id
                    ORDER BY tmax_n DESC NULLS LAST, tmin_n DESC NULLS LAST, prcp_n DESC NULLS LAST) AS rf
        FROM dv)
  WHERE rf = 1
)"""
)

REVISION_CHANGES_SQL = (
    "WITH "
    + PER_FETCH_CTE
    + """,
versions AS (
  SELECT station, obs_date, count(DISTINCT {'a': tmax_n, 'b': tmin_n, 'c': prcp_n}) AS n_versions
  FROM dv GROUP BY station, obs_date
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY station, obs_date ORDER BY requested_at NULLS FIRST, fetch_id) AS r_first,
            row_number() OVER (PARTITION BY station, obs_date ORDER BY requested_at DESC NULLS LAST, fetch_id DESC) AS r_last,
            count(*) OVER (PARTITION BY station, obs_date) AS n_deliveries
  FROM per_fetch
)
SELECT f.station, f.obs_date, CAST(f.n_deliveries AS BIGINT) AS n_deliveries,
       CAST(v.n_versions AS BIGINT) AS n_versions,
       f.v.tmax / 10 AS first_tmax_c, l.v.tmax / 10 AS latest_tmax_c,
       f.v.tmin / 10 AS first_tmin_c, l.v.tmin / 10 AS latest_tmin_c,
       f.v.prcp / 10 AS first_prcp_mm, l.v.prcp / 10 AS latest_prcp_mm
FROM ordered f
JOIN ordered l ON f.station = l.station AND f.obs_date = l.obs_date AND l.r_last = 1
JOIN versions v ON f.station = v.station AND f.obs_date = v.obs_date
WHERE f.r_first = 1 AND v.n_versions > 1"""
)

LATE_CORRECTIONS_SQL = (
    "WITH "
    + PER_FETCH_CTE
    + """,
seq AS (
  SELECT *, lag(v) OVER w AS prev, row_number() OVER w AS rn
  FROM per_fetch
  WINDOW w AS (PARTITION BY station, obs_date ORDER BY requested_at NULLS FIRST, fetch_id)
)
SELECT station, obs_date, CAST(fetch_id AS BIGINT) AS fetch_id, requested_at,
       CAST(CAST(requested_at AS DATE) - obs_date AS INTEGER) AS lag_days
FROM seq
WHERE rn > 1
  AND NOT (v.tmax IS NOT DISTINCT FROM prev.tmax AND v.tmin IS NOT DISTINCT FROM prev.tmin
           AND v.prcp IS NOT DISTINCT FROM prev.prcp)
  AND requested_at > CAST(obs_date AS TIMESTAMP) + INTERVAL 30 DAY"""
)

LONG_CTE = (
    KEPT_CTE
    + r""",
cells AS (
  SELECT station, obs_date, element, cell,
         CASE element WHEN 'PRCP' THEN prcp_attributes WHEN 'TMAX' THEN tmax_attributes
                      WHEN 'TMIN' THEN tmin_attributes END AS attrs
  FROM (SELECT station, obs_date, prcp_attributes, tmax_attributes, tmin_attributes,
               prcp AS "PRCP", snow AS "SNOW", snwd AS "SNWD", tmax AS "TMAX", tmin AS "TMIN",
               tavg AS "TAVG", awnd AS "AWND", wsf2 AS "WSF2", wdf2 AS "WDF2" FROM kept)
  UNPIVOT (cell FOR element IN ("PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TAVG", "AWND", "WSF2", "WDF2"))
),
long AS (
  SELECT station, obs_date, element,
         CAST(trim(cell) AS DOUBLE) AS value,
         nullif(string_split(attrs, ',')[1], '') AS mflag,
         nullif(string_split(attrs, ',')[2], '') AS qflag,
         nullif(string_split(attrs, ',')[3], '') AS sflag,
         nullif(string_split(attrs, ',')[4], '') AS obs_time
  FROM cells
  WHERE regexp_full_match(trim(cell), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)"""
)

LONG_FORMAT_ELEMENTS_SQL = "WITH " + LONG_CTE + "\nSELECT * FROM long"

QUALITY_FLAG_SUMMARY_SQL = (
    "WITH "
    + LONG_CTE
    + """
SELECT station, element, qflag, CAST(n AS BIGINT) AS n_values, n / total AS share
FROM (SELECT station, element, qflag, count(*) AS n,
             sum(count(*)) OVER (PARTITION BY station, element) AS total
      FROM long GROUP BY station, element, qflag)
WHERE qflag IS NOT NULL"""
)

STATION_INVENTORY_SQL = (
    "WITH "
    + LONG_CTE
    + """
SELECT station, element, CAST(min(year(obs_date)) AS INTEGER) AS first_year,
       CAST(max(year(obs_date)) AS INTEGER) AS last_year,
       CAST(count(*) AS BIGINT) AS n_values, CAST(count(qflag) AS BIGINT) AS n_flagged
FROM long GROUP BY station, element"""
)

DROP_FLAGGED_OBSERVATIONS_SQL = (
    "WITH "
    + KEPT_CTE
    + """
SELECT station, obs_date, tmax_n / 10 AS tmax_c, tmin_n / 10 AS tmin_c, prcp_n / 10 AS prcp_mm,
       CAST(year(obs_date) AS INTEGER) AS obs_year, CAST(month(obs_date) AS INTEGER) AS obs_month,
       CAST(day(obs_date) AS INTEGER) AS obs_day, (tmax_n + tmin_n) / 2 / 10 AS temp_c
FROM kept
WHERE tmax_n IS NOT NULL AND tmin_n IS NOT NULL AND prcp_n IS NOT NULL
  AND coalesce(nullif(string_split(prcp_attributes, ',')[2], ''), '') = ''
  AND coalesce(nullif(string_split(tmax_attributes, ',')[2], ''), '') = ''
  AND coalesce(nullif(string_split(tmin_attributes, ',')[2], ''), '') = ''"""
)
