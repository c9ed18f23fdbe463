"""Runs of consecutive days: heat waves, dry spells, gaps, multi-day totals.

Runs are found with the gaps-and-islands method: among the qualifying days of a
station, ``day_number - row_number`` is constant exactly along a run of
consecutive calendar dates.  The window is partitioned by station over the
current table (at most one row per station and day), so it is bounded by the
length of the record; the runs are then ordinary grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.operators.deliveries import LATEST_CTE
from wxledger.session import stored_once


def consecutive_runs(days: DataFrame, key: str = "station") -> DataFrame:
    """Label runs of consecutive dates: adds ``run_id`` (constant along a run)."""
    w = Window.partitionBy(key).orderBy("obs_date")
    return days.withColumn("run_id", F.unix_date("obs_date") - F.row_number().over(w))


def heat_wave_events(latest: DataFrame, hot_c: float = 35.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a maximum of ``hot_c`` or
    more at one station; a missing day or a null maximum ends a run."""
    hot = latest.where(F.col("tmax_c") >= hot_c).select("station", "obs_date", "tmax_c")
    runs = consecutive_runs(hot).groupBy("station", "run_id").agg(
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("tmax_c").alias("peak_tmax"),
        F.avg("tmax_c").alias("mean_tmax"),
    )
    return runs.where(F.col("n_days") >= min_days).drop("run_id")


def dry_spells(latest: DataFrame, long_days: int = 10) -> DataFrame:
    """Per station and year: the longest run of consecutive dry days (0 mm) starting
    that year, its start (earliest on ties) and the number of spells of at least
    ``long_days`` days.  A spell belongs to the year it starts in."""
    dry = latest.where(F.col("prcp_mm") == 0).select("station", "obs_date")
    spells = (
        consecutive_runs(dry)
        .groupBy("station", "run_id")
        .agg(F.min("obs_date").alias("start"), F.count(F.lit(1)).cast("int").alias("length"))
        .withColumn("obs_year", F.year("start"))
    )
    per_year = spells.groupBy("station", "obs_year").agg(
        F.max(F.struct("length", F.negative(F.unix_date("start")).alias("neg_start"))).alias("best"),
        F.count_if(F.col("length") >= long_days).alias("n_spells_10"),
    )
    years = (
        latest.where(F.col("prcp_mm").isNotNull())
        .select("station", F.year("obs_date").alias("obs_year"))
        .distinct()
    )
    joined = years.join(per_year, ["station", "obs_year"], "left")
    return joined.select(
        "station",
        "obs_year",
        F.coalesce(F.col("best.length"), F.lit(0)).cast("int").alias("longest_spell"),
        F.date_from_unix_date(-F.col("best.neg_start")).alias("longest_start"),
        F.coalesce("n_spells_10", F.lit(0)).cast("bigint").alias("n_spells_10"),
    )


def max_precip_intensity(latest: DataFrame, window_days: int = 5) -> DataFrame:
    """Per station and year: largest one-day total (earliest date on ties) and largest
    total over ``window_days`` consecutive dates inside the year, all present."""
    rows = latest.where(F.col("prcp_mm").isNotNull()).select("station", "obs_date", "prcp_mm")
    w = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-(window_days - 1), 0)
    )
    windowed = rows.withColumns(
        {
            "wsum": F.sum("prcp_mm").over(w),
            "wcount": F.count(F.lit(1)).over(w),
            "obs_year": F.year("obs_date"),
        }
    )
    full = (F.col("wcount") == window_days) & (F.dayofyear("obs_date") >= window_days)
    agg = windowed.groupBy("station", "obs_year").agg(
        F.max(F.struct("prcp_mm", F.negative(F.unix_date("obs_date")).alias("neg"))).alias("rx1"),
        F.max(F.when(full, F.col("wsum"))).alias("rx5day"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return agg.select(
        "station",
        "obs_year",
        F.col("rx1.prcp_mm").alias("rx1day"),
        F.date_from_unix_date(-F.col("rx1.neg")).alias("rx1day_date"),
        "rx5day",
        "n_days",
    )


def station_day_gaps(latest: DataFrame) -> DataFrame:
    """Every run of absent days between a station's first and last present day."""
    w = Window.partitionBy("station").orderBy("obs_date")
    nxt = F.lead("obs_date").over(w)
    gaps = latest.select("station", "obs_date", nxt.alias("next_date")).where(
        F.datediff("next_date", "obs_date") > 1
    )
    return gaps.select(
        "station",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "obs_date") - 1).cast("int").alias("n_days"),
    )


def interpolate_short_gaps(latest: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Fill the daily mean temperature of gaps up to ``max_gap_days`` days between two
    known days by straight-line interpolation; known days are not output."""
    known = latest.where(F.col("temp_c").isNotNull()).select("station", "obs_date", "temp_c")
    w = Window.partitionBy("station").orderBy("obs_date")
    pairs = known.select(
        "station",
        F.col("obs_date").alias("a"),
        F.col("temp_c").alias("ta"),
        F.lead("obs_date").over(w).alias("b"),
        F.lead("temp_c").over(w).alias("tb"),
    )
    span = F.datediff("b", "a")
    short = pairs.where((span >= 2) & (span <= max_gap_days + 1)).withColumn("span", span)
    filled = short.select(
        "station",
        "a",
        "ta",
        "tb",
        "span",
        F.explode(F.sequence(F.date_add("a", 1), F.date_sub("b", 1))).alias("obs_date"),
    )
    offset = F.datediff("obs_date", "a")
    return filled.select(
        "station",
        "obs_date",
        (F.col("ta") + (F.col("tb") - F.col("ta")) * offset / F.col("span")).alias("temp_c_filled"),
        (F.col("span") - 1).cast("int").alias("gap_days"),
    )


def gap_fill_report(latest: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Per station and year: days without a mean temperature between the station's first
    and last known day, how many of them ``interpolate_short_gaps`` fills, and the rest.

    Years without a gap, or without a known day, have a row too.
    """
    known = latest.where(F.col("temp_c").isNotNull()).select("station", "obs_date")
    record = known.groupBy("station").agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    years = record.select("*", F.explode(F.sequence(F.year("first"), F.year("last"))).alias("obs_year"))
    begin = F.greatest("first", F.make_date("obs_year", F.lit(1), F.lit(1)))
    end = F.least("last", F.make_date("obs_year", F.lit(12), F.lit(31)))

    def counted(rows: DataFrame, missing: int, filled: int) -> DataFrame:
        return rows.select("station", F.year("obs_date").alias("obs_year"), F.lit(missing).alias("missing"), F.lit(filled).alias("filled"))

    # Every day of the record counts as missing until a known day takes it off again.
    days = years.select("station", "obs_year", (F.datediff(end, begin) + 1).alias("missing"), F.lit(0).alias("filled"))
    parts = days.unionByName(counted(known, -1, 0)).unionByName(counted(interpolate_short_gaps(latest, max_gap_days), 0, 1))
    return (
        parts.groupBy("station", "obs_year")
        .agg(F.sum("missing").alias("missing_days"), F.sum("filled").alias("filled_days"))
        .withColumn("left_days", F.col("missing_days") - F.col("filled_days"))
    )


def complete_daily_series(
    latest: DataFrame, neighbors: DataFrame, max_gap_days: int = 3, low: float = -45.0, high: float = 55.0
) -> DataFrame:
    """Daily mean temperature of each station from its first to its last known day.

    Days with a value from ``low`` to ``high`` are known and keep it.  Gaps of up to
    ``max_gap_days`` days are filled along a straight line.  On each day of a longer gap,
    the neighbours with a known value tell how much warmer than usual it was, each against
    its own mean of the calendar month; their mean is added to that of the station.
    ``source`` says which: observed, interpolated, neighbors or missing.  Known values are
    stored first, since every step starts from them.
    """
    known = latest.where(F.col("temp_c").between(low, high)).select("station", "obs_date", "temp_c")
    known = stored_once(known, "known-temperatures")
    w = Window.partitionBy("station").orderBy("obs_date")
    days = known.select(
        "station",
        F.col("obs_date").alias("a"),
        F.col("temp_c").alias("ta"),
        F.lead("temp_c").over(w).alias("tb"),
        F.coalesce(F.datediff(F.lead("obs_date").over(w), "obs_date"), F.lit(1)).alias("span"),
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("span") - 1)).alias("offset"))
    short = F.col("span") <= max_gap_days + 1
    line = F.col("ta") + (F.col("tb") - F.col("ta")) * F.col("offset") / F.col("span")
    days = days.select(
        "station",
        F.date_add("a", F.col("offset")).alias("obs_date"),
        F.when(F.col("offset") == 0, F.col("ta")).when(short, line).alias("temp_c"),
        F.when(F.col("offset") == 0, F.lit("observed")).when(short, F.lit("interpolated")).alias("source"),
    )
    month = F.month("obs_date").alias("month")
    usual = known.groupBy("station", month).agg(F.avg("temp_c").alias("usual"))
    warmer = known.withColumn("month", month).join(usual, ["station", "month"]).select(
        F.col("station").alias("neighbor"), "obs_date", (F.col("temp_c") - F.col("usual")).alias("warmer")
    )
    estimates = (
        days.where("source IS NULL")
        .select("station", "obs_date", month)
        .join(neighbors.select("station", "neighbor"), "station")
        .join(warmer, ["neighbor", "obs_date"])
        .groupBy("station", "obs_date", "month")
        .agg(F.avg("warmer").alias("warmer"))
        .join(usual, ["station", "month"])
        .select("station", "obs_date", (F.col("usual") + F.col("warmer")).alias("estimate"))
    )
    return days.join(estimates, ["station", "obs_date"], "left").select(
        "station",
        "obs_date",
        F.coalesce("temp_c", "estimate").alias("temp_c"),
        F.coalesce("source", F.when(F.col("estimate").isNotNull(), F.lit("neighbors")).otherwise(F.lit("missing"))).alias("source"),
    )


# Reference SQL (DuckDB).
def _over_latest(body: str) -> str:
    return "WITH " + LATEST_CTE + ",\n" + body


HEAT_WAVE_EVENTS_SQL = _over_latest(
    """
h AS (SELECT station, obs_date, tmax_c,
             obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS g
      FROM latest WHERE tmax_c >= 35)
SELECT station, min(obs_date) AS start_date, max(obs_date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       max(tmax_c) AS peak_tmax, avg(tmax_c) AS mean_tmax
FROM h GROUP BY station, g HAVING count(*) >= 3"""
)

DRY_SPELLS_SQL = _over_latest(
    """
d AS (SELECT station, obs_date,
             obs_date - CAST(row_number() OVER (PARTITION BY station ORDER BY obs_date) AS INTEGER) AS g
      FROM latest WHERE prcp_mm = 0),
s AS (SELECT station, min(obs_date) AS start, count(*) AS len FROM d GROUP BY station, g),
y AS (SELECT station, CAST(year(start) AS INTEGER) AS obs_year,
             max(len) AS longest, arg_min(start, (-len, start)) AS longest_start,
             count(*) FILTER (WHERE len >= 10) AS n10
      FROM s GROUP BY ALL),
yrs AS (SELECT DISTINCT station, CAST(year(obs_date) AS INTEGER) AS obs_year FROM latest WHERE prcp_mm IS NOT NULL)
SELECT yrs.station, yrs.obs_year, CAST(coalesce(y.longest, 0) AS INTEGER) AS longest_spell,
       y.longest_start, CAST(coalesce(y.n10, 0) AS BIGINT) AS n_spells_10
FROM yrs LEFT JOIN y ON yrs.station = y.station AND yrs.obs_year = y.obs_year"""
)

MAX_PRECIP_INTENSITY_SQL = _over_latest(
    """
p AS (SELECT station, obs_date, prcp_mm,
             sum(prcp_mm) OVER w AS wsum, count(*) OVER w AS wcount
      FROM latest WHERE prcp_mm IS NOT NULL
      WINDOW w AS (PARTITION BY station ORDER BY obs_date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW))
SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year, max(prcp_mm) AS rx1day,
       arg_min(obs_date, (-prcp_mm, obs_date)) AS rx1day_date,
       max(wsum) FILTER (WHERE wcount = 5 AND dayofyear(obs_date) >= 5) AS rx5day,
       CAST(count(*) AS BIGINT) AS n_days
FROM p GROUP BY ALL"""
)

STATION_DAY_GAPS_SQL = _over_latest(
    """
n AS (SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS nxt FROM latest)
SELECT station, CAST(obs_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - obs_date - 1 AS INTEGER) AS n_days
FROM n WHERE nxt - obs_date > 1"""
)

INTERPOLATE_SHORT_GAPS_SQL = _over_latest(
    """
k AS (SELECT station, obs_date AS a, temp_c AS ta,
             lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS b,
             lead(temp_c) OVER (PARTITION BY station ORDER BY obs_date) AS tb
      FROM latest WHERE temp_c IS NOT NULL),
g AS (SELECT *, b - a AS span FROM k WHERE b - a BETWEEN 2 AND 4),
d AS (SELECT station, a, ta, tb, span, CAST(unnest(generate_series(a + 1, b - 1, INTERVAL 1 DAY)) AS DATE) AS obs_date
      FROM g)
SELECT station, obs_date, ta + (tb - ta) * (obs_date - a) / span AS temp_c_filled,
       CAST(span - 1 AS INTEGER) AS gap_days
FROM d"""
)

GAP_FILL_REPORT_SQL = f"""
WITH {LATEST_CTE},
known AS (
  SELECT station, obs_date, lead(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS next_date
  FROM latest WHERE temp_c IS NOT NULL
),
absent AS (
  SELECT station, next_date - obs_date - 1 AS gap,
         unnest(generate_series(obs_date + 1, next_date - 1, INTERVAL 1 DAY)) AS day
  FROM known WHERE next_date - obs_date > 1
),
counted AS (
  SELECT station, year(day) AS y, count(*) AS missing, count(*) FILTER (gap <= 3) AS filled FROM absent GROUP BY ALL
),
years AS (
  SELECT station, unnest(generate_series(min(year(obs_date)), max(year(obs_date)))) AS y FROM known GROUP BY station
)
SELECT years.station, CAST(years.y AS INTEGER) AS obs_year, coalesce(missing, 0) AS missing_days,
       coalesce(filled, 0) AS filled_days, coalesce(missing, 0) - coalesce(filled, 0) AS left_days
FROM years LEFT JOIN counted c ON c.station IS NOT DISTINCT FROM years.station AND c.y = years.y"""
