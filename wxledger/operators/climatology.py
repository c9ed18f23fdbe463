"""Climatology, counts and records over the current table ("latest").

``latest`` holds at most one row per station and calendar day, so a window
partitioned by station (or station and year) is bounded by the calendar, not by
how often a station is fetched: a station fetched many times a day is no larger
here than any other.  Grouped statistics are plain aggregations with map-side
partial aggregation; per-group references (a month's climate, a station-year's
maximum) are window aggregates over the same partitioning instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.calendar import days_in_month
from wxledger.operators.analyses import MONTHLY_TEMPERATURE_SQL
from wxledger.operators.deliveries import LATEST_CTE


def _year_month(df: DataFrame) -> DataFrame:
    return df.withColumns({"obs_year": F.year("obs_date"), "obs_month": F.month("obs_date")})


def calendar_month_climatology(latest: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: mean daily mean, maximum and
    minimum temperature and mean precipitation, days with a mean temperature and
    the distinct years among them."""
    any_measure = (
        F.col("tmax_c").isNotNull() | F.col("tmin_c").isNotNull() | F.col("prcp_mm").isNotNull()
    )
    has_temp = F.col("temp_c").isNotNull()
    return (
        latest.where(any_measure)
        .groupBy("station", F.month("obs_date").alias("month"))
        .agg(
            F.avg("temp_c").alias("temp_mean"),
            F.avg("tmax_c").alias("tmax_mean"),
            F.avg("tmin_c").alias("tmin_mean"),
            F.avg("prcp_mm").alias("prcp_mean"),
            F.count("temp_c").alias("n_days"),
            F.count_distinct(F.when(has_temp, F.year("obs_date"))).alias("n_years"),
        )
    )


def growing_degree_days(latest: DataFrame, base: float = 10.0) -> DataFrame:
    """Per station and year: the sum of daily mean temperature above ``base`` and the
    days with a mean temperature.  Missing days add nothing."""
    above = F.greatest(F.col("temp_c") - base, F.lit(0.0))
    return (
        latest.where(F.col("temp_c").isNotNull())
        .groupBy("station", F.year("obs_date").alias("obs_year"))
        .agg(F.sum(above).alias("gdd"), F.count(F.lit(1)).alias("n_days"))
    )


def monthly_anomalies(latest: DataFrame) -> DataFrame:
    """Per station and month: the monthly mean temperature, the station's mean of
    that calendar month over all years (each year weighing one) and the departure."""
    monthly = (
        latest.where(F.col("temp_c").isNotNull())
        .transform(_year_month)
        .groupBy("station", "obs_year", "obs_month")
        .agg(F.avg("temp_c").alias("month_mean"), F.count(F.lit(1)).alias("n_days"))
    )
    clim = F.avg("month_mean").over(Window.partitionBy("station", "obs_month"))
    return monthly.withColumn("clim_mean", clim).select(
        "station",
        "obs_year",
        "obs_month",
        "month_mean",
        "clim_mean",
        (F.col("month_mean") - F.col("clim_mean")).alias("anomaly"),
        "n_days",
    )


def daily_temperature_anomalies(latest: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days whose mean temperature lies more than ``threshold`` sample standard
    deviations from the station's mean for that calendar month."""
    w = Window.partitionBy("station", F.month("obs_date"))
    scored = (
        latest.where(F.col("temp_c").isNotNull())
        .select("station", "obs_date", "temp_c")
        .withColumn("clim_mean", F.avg("temp_c").over(w))
        .withColumn("clim_stddev", F.stddev_samp("temp_c").over(w))
        .withColumn("z", F.try_divide(F.col("temp_c") - F.col("clim_mean"), F.col("clim_stddev")))
    )
    return scored.where(
        (F.col("clim_stddev") > 0) & (F.abs("z") > threshold)
    ).select("station", "obs_date", "temp_c", "clim_mean", "clim_stddev", "z")


def diurnal_temperature_range(latest: DataFrame) -> DataFrame:
    """Per station, year and month: mean and largest daily range (max - min), days,
    and days where the maximum is below the minimum."""
    dtr = F.col("tmax_c") - F.col("tmin_c")
    return (
        latest.where(F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull())
        .transform(_year_month)
        .groupBy("station", "obs_year", "obs_month")
        .agg(
            F.avg(dtr).alias("dtr_mean"),
            F.max(dtr).alias("dtr_max"),
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(dtr < 0).alias("n_negative"),
        )
    )


def summer_winter_contrast(latest: DataFrame) -> DataFrame:
    """Per station: mean temperature of summer (Jun-Aug) and winter (Dec-Feb) days
    and their difference, the thermal contrast."""
    month = F.month("obs_date")
    summer = month.between(6, 8)
    winter = month.isin(12, 1, 2)
    agg = (
        latest.where(F.col("temp_c").isNotNull())
        .groupBy("station")
        .agg(
            F.avg(F.when(summer, F.col("temp_c"))).alias("summer_mean"),
            F.avg(F.when(winter, F.col("temp_c"))).alias("winter_mean"),
            F.count_if(summer).alias("n_summer"),
            F.count_if(winter).alias("n_winter"),
        )
    )
    return agg.select(
        "station",
        "summer_mean",
        "winter_mean",
        (F.col("summer_mean") - F.col("winter_mean")).alias("contrast"),
        "n_summer",
        "n_winter",
    )


def frost_and_summer_days(latest: DataFrame) -> DataFrame:
    """Per station and year: frost days (min < 0), icing days (max < 0), summer days
    (max > 25), tropical nights (min > 20) and the days with each measure."""
    return (
        latest.where(F.col("tmax_c").isNotNull() | F.col("tmin_c").isNotNull())
        .groupBy("station", F.year("obs_date").alias("obs_year"))
        .agg(
            F.count_if(F.col("tmin_c") < 0).alias("frost_days"),
            F.count_if(F.col("tmax_c") < 0).alias("icing_days"),
            F.count_if(F.col("tmax_c") > 25).alias("summer_days"),
            F.count_if(F.col("tmin_c") > 20).alias("tropical_nights"),
            F.count("tmax_c").alias("n_tmax_days"),
            F.count("tmin_c").alias("n_tmin_days"),
        )
    )


def rain_day_shares(latest: DataFrame, heavy_mm: float = 10.0) -> DataFrame:
    """Per station and year: days with precipitation, share of dry days (0 mm) and of
    days above ``heavy_mm``."""
    agg = (
        latest.where(F.col("prcp_mm").isNotNull())
        .groupBy("station", F.year("obs_date").alias("obs_year"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.count_if(F.col("prcp_mm") == 0).alias("n_dry"),
            F.count_if(F.col("prcp_mm") > heavy_mm).alias("n_heavy"),
        )
    )
    return agg.select(
        "station",
        "obs_year",
        "n_days",
        (F.col("n_dry") / F.col("n_days")).alias("dry_share"),
        (F.col("n_heavy") / F.col("n_days")).alias("heavy_share"),
    )


def _complete(df: DataFrame) -> DataFrame:
    return df.where(
        F.col("tmax_c").isNotNull() & F.col("tmin_c").isNotNull() & F.col("prcp_mm").isNotNull()
    )


def station_completeness(
    latest: DataFrame, min_days: int = 3653, max_missing: float = 0.05
) -> DataFrame:
    """Per station: span of complete days, share missing inside it, and whether the
    station meets the selection rule (at least ten years, under 5% missing)."""
    agg = (
        _complete(latest)
        .groupBy("station")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count(F.lit(1)).alias("complete_days"),
        )
    )
    expected = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return (
        agg.withColumn("expected_days", expected)
        .withColumn("missing_share", 1 - F.col("complete_days") / F.col("expected_days"))
        .select(
            "station",
            "first_date",
            "last_date",
            "expected_days",
            "complete_days",
            "missing_share",
            ((F.col("expected_days") >= min_days) & (F.col("missing_share") < max_missing)).alias(
                "qualifies"
            ),
        )
    )


def monthly_completeness(latest: DataFrame) -> DataFrame:
    """Per station and month inside its record (first to last complete month, every
    month listed): calendar length, complete days and their share."""
    month_start = F.trunc("obs_date", "month")
    counts = (
        _complete(latest)
        .groupBy("station", month_start.alias("month_start"))
        .agg(F.count(F.lit(1)).alias("complete_days"))
    )
    # Each station's calendar of months is generated from its own first and last
    # month: at most twelve rows per year of record.
    spans = counts.groupBy("station").agg(
        F.min("month_start").alias("lo"), F.max("month_start").alias("hi")
    )
    calendar = spans.select(
        "station",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start"),
    )
    filled = calendar.join(counts, ["station", "month_start"], "left")
    year, month = F.year("month_start"), F.month("month_start")
    return filled.select(
        "station",
        year.alias("obs_year"),
        month.alias("obs_month"),
        days_in_month(year, month).alias("days_in_month"),
        F.coalesce("complete_days", F.lit(0)).cast("bigint").alias("complete_days"),
        (F.coalesce("complete_days", F.lit(0)) / days_in_month(year, month)).alias(
            "complete_share"
        ),
    )


def record_dates(latest: DataFrame) -> DataFrame:
    """When and where the all-time records happened: highest daily maximum, lowest
    daily minimum and largest daily precipitation, ties to the earliest day and then
    the smallest station id, with the number of station-days sharing the value.

    The candidate rows are scored so that each record is a maximum; the three
    maxima form a three-row table that is broadcast back to find the holders.
    """
    cand = latest.select(
        "station",
        "obs_date",
        F.inline(
            F.array(
                F.struct(F.lit("tmax_high").alias("record"), F.col("tmax_c").alias("value"),
                         F.col("tmax_c").alias("score")),
                F.struct(F.lit("tmin_low").alias("record"), F.col("tmin_c").alias("value"),
                         (-F.col("tmin_c")).alias("score")),
                F.struct(F.lit("prcp_high").alias("record"), F.col("prcp_mm").alias("value"),
                         F.col("prcp_mm").alias("score")),
            )
        ),
    ).where(F.col("score").isNotNull())
    best = cand.groupBy("record").agg(F.max("score").alias("top"))
    holders = cand.join(F.broadcast(best), "record").where(F.col("score") == F.col("top"))
    aggs = []
    names = ["tmax_high", "tmin_low", "prcp_high"]
    for r in names:
        is_r = F.col("record") == r
        aggs += [
            F.max(F.when(is_r, F.col("value"))).alias(f"{r}_value"),
            F.min(F.when(is_r, F.struct("obs_date", "station"))).alias(f"{r}_holder"),
            F.count_if(is_r).alias(f"{r}_n"),
        ]
    one = holders.agg(*aggs)
    entries = ", ".join(
        f"struct('{r}' AS record, {r}_value AS value, {r}_holder.station AS station, "
        f"{r}_holder.obs_date AS obs_date, {r}_n AS n_holders)"
        for r in names
    )
    return one.selectExpr(f"inline(array({entries}))")


def hottest_day_per_year(latest: DataFrame) -> DataFrame:
    """Per station and year: the highest daily maximum, the earliest day holding it
    and how many days hold it."""
    year = F.year("obs_date")
    rows = latest.where(F.col("tmax_c").isNotNull()).select(
        "station", "obs_date", "tmax_c", year.alias("obs_year")
    )
    w = Window.partitionBy("station", "obs_year")
    top = rows.withColumn("top", F.max("tmax_c").over(w)).where(F.col("tmax_c") == F.col("top"))
    return top.groupBy("station", "obs_year").agg(
        F.min("obs_date").alias("obs_date"),
        F.max("tmax_c").alias("tmax_c"),
        F.count(F.lit(1)).alias("n_ties"),
    )


def top_wettest_days(latest: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` wettest station-days of the record, ranked (ties by date, station)."""
    order = [F.desc("prcp_mm"), F.asc("obs_date"), F.asc("station")]
    top = (
        latest.where(F.col("prcp_mm").isNotNull())
        .select("station", "obs_date", "prcp_mm")
        .orderBy(*order)
        .limit(k)
    )
    # The window runs over the k rows left by the distributed top-k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "station",
        "obs_date",
        "prcp_mm",
    )


def cumulative_precipitation_ytd(latest: DataFrame) -> DataFrame:
    """Per station and day: precipitation accumulated since 1 January and the days
    counted, over days with a precipitation value."""
    w = (
        Window.partitionBy("station", F.year("obs_date"))
        .orderBy("obs_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        latest.where(F.col("prcp_mm").isNotNull())
        .select("station", "obs_date", "prcp_mm")
        .withColumn("prcp_ytd", F.sum("prcp_mm").over(w))
        .withColumn("n_days_ytd", F.count(F.lit(1)).over(w).cast("int"))
    )


def rolling_30_day_mean(latest: DataFrame, days: int = 30) -> DataFrame:
    """Per station and day: mean temperature over the ``days`` calendar days ending
    that day (a range frame over day numbers, so gaps shrink the window)."""
    w = (
        Window.partitionBy("station")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-(days - 1), 0)
    )
    return (
        latest.where(F.col("temp_c").isNotNull())
        .select("station", "obs_date", "temp_c")
        .withColumn("mean_30d", F.avg("temp_c").over(w))
        .withColumn("n_days", F.count(F.lit(1)).over(w).cast("int"))
    )


def year_over_year_monthly_change(monthly: DataFrame) -> DataFrame:
    """Per station and month: change of the monthly mean against the same month one
    calendar year earlier (null when that month is absent)."""
    w = Window.partitionBy("station", "obs_month").orderBy("obs_year")
    prev_year = F.lag("obs_year").over(w)
    prev_mean = F.lag("temp_mean").over(w)
    out = monthly.select(
        "station",
        "obs_year",
        "obs_month",
        "temp_mean",
        F.when(prev_year == F.col("obs_year") - 1, prev_mean).alias("prev_year_mean"),
    )
    return out.withColumn("change", F.col("temp_mean") - F.col("prev_year_mean"))


def monthly_pivot(monthly: DataFrame) -> DataFrame:
    """One row per station and year with the twelve monthly means as columns."""
    wide = (
        monthly.groupBy("station", "obs_year")
        .pivot("obs_month", list(range(1, 13)))
        .agg(F.first("temp_mean"))
    )
    months = [F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)]
    n_months = sum((F.col(str(m)).isNotNull().cast("int") for m in range(1, 13)), F.lit(0))
    return wide.select("station", "obs_year", *months, n_months.cast("int").alias("n_months"))


# Reference SQL (DuckDB).
def _over_latest(body: str) -> str:
    return "WITH " + LATEST_CTE + ",\n" + body


CALENDAR_MONTH_CLIMATOLOGY_SQL = _over_latest(
    """
x AS (SELECT *, CAST(month(obs_date) AS INTEGER) AS month FROM latest
      WHERE tmax_c IS NOT NULL OR tmin_c IS NOT NULL OR prcp_mm IS NOT NULL)
SELECT station, month, avg(temp_c) AS temp_mean, avg(tmax_c) AS tmax_mean, avg(tmin_c) AS tmin_mean,
       avg(prcp_mm) AS prcp_mean, CAST(count(temp_c) AS BIGINT) AS n_days,
       CAST(count(DISTINCT CASE WHEN temp_c IS NOT NULL THEN year(obs_date) END) AS BIGINT) AS n_years
FROM x GROUP BY station, month"""
)

MONTHLY_ANOMALIES_SQL = _over_latest(
    """
m AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year, CAST(month(obs_date) AS INTEGER) AS obs_month,
             avg(temp_c) AS month_mean, CAST(count(*) AS BIGINT) AS n_days
      FROM latest WHERE temp_c IS NOT NULL GROUP BY ALL)
SELECT station, obs_year, obs_month, month_mean,
       avg(month_mean) OVER (PARTITION BY station, obs_month) AS clim_mean,
       month_mean - avg(month_mean) OVER (PARTITION BY station, obs_month) AS anomaly, n_days
FROM m"""
)

DAILY_TEMPERATURE_ANOMALIES_SQL = _over_latest(
    """
s AS (SELECT station, obs_date, temp_c,
             avg(temp_c) OVER (PARTITION BY station, month(obs_date)) AS clim_mean,
             stddev_samp(temp_c) OVER (PARTITION BY station, month(obs_date)) AS clim_stddev
      FROM latest WHERE temp_c IS NOT NULL)
SELECT station, obs_date, temp_c, clim_mean, clim_stddev, (temp_c - clim_mean) / clim_stddev AS z
FROM s WHERE clim_stddev > 0 AND abs((temp_c - clim_mean) / clim_stddev) > 3"""
)

DIURNAL_TEMPERATURE_RANGE_SQL = _over_latest(
    """
d AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year, CAST(month(obs_date) AS INTEGER) AS obs_month,
             tmax_c - tmin_c AS r
      FROM latest WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL)
SELECT station, obs_year, obs_month, avg(r) AS dtr_mean, max(r) AS dtr_max, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE r < 0) AS BIGINT) AS n_negative
FROM d GROUP BY ALL"""
)

SUMMER_WINTER_CONTRAST_SQL = _over_latest(
    """
a AS (SELECT station,
             avg(temp_c) FILTER (WHERE month(obs_date) BETWEEN 6 AND 8) AS summer_mean,
             avg(temp_c) FILTER (WHERE month(obs_date) IN (12, 1, 2)) AS winter_mean,
             CAST(count(*) FILTER (WHERE month(obs_date) BETWEEN 6 AND 8) AS BIGINT) AS n_summer,
             CAST(count(*) FILTER (WHERE month(obs_date) IN (12, 1, 2)) AS BIGINT) AS n_winter
      FROM latest WHERE temp_c IS NOT NULL GROUP BY station)
SELECT station, summer_mean, winter_mean, summer_mean - winter_mean AS contrast, n_summer, n_winter FROM a"""
)

FROST_AND_SUMMER_DAYS_SQL = _over_latest(
    """
x AS (SELECT * FROM latest WHERE tmax_c IS NOT NULL OR tmin_c IS NOT NULL)
SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year,
       CAST(count(*) FILTER (WHERE tmin_c < 0) AS BIGINT) AS frost_days,
       CAST(count(*) FILTER (WHERE tmax_c < 0) AS BIGINT) AS icing_days,
       CAST(count(*) FILTER (WHERE tmax_c > 25) AS BIGINT) AS summer_days,
       CAST(count(*) FILTER (WHERE tmin_c > 20) AS BIGINT) AS tropical_nights,
       CAST(count(tmax_c) AS BIGINT) AS n_tmax_days, CAST(count(tmin_c) AS BIGINT) AS n_tmin_days
FROM x GROUP BY ALL"""
)

RAIN_DAY_SHARES_SQL = _over_latest(
    """
x AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year, count(*) AS n,
             count(*) FILTER (WHERE prcp_mm = 0) AS dry, count(*) FILTER (WHERE prcp_mm > 10) AS heavy
      FROM latest WHERE prcp_mm IS NOT NULL GROUP BY ALL)
SELECT station, obs_year, CAST(n AS BIGINT) AS n_days, dry / n AS dry_share, heavy / n AS heavy_share FROM x"""
)

STATION_COMPLETENESS_SQL = _over_latest(
    """
c AS (SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS complete_days
      FROM latest WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL AND prcp_mm IS NOT NULL GROUP BY station)
SELECT station, first_date, last_date, CAST(last_date - first_date + 1 AS BIGINT) AS expected_days,
       CAST(complete_days AS BIGINT) AS complete_days,
       1 - complete_days / (last_date - first_date + 1) AS missing_share,
       (last_date - first_date + 1) >= 3653 AND 1 - complete_days / (last_date - first_date + 1) < 0.05 AS qualifies
FROM c"""
)

MONTHLY_COMPLETENESS_SQL = _over_latest(
    """
c AS (SELECT station, date_trunc('month', obs_date) AS ms, count(*) AS n
      FROM latest WHERE tmax_c IS NOT NULL AND tmin_c IS NOT NULL AND prcp_mm IS NOT NULL GROUP BY ALL),
s AS (SELECT station, min(ms) AS lo, max(ms) AS hi FROM c GROUP BY station),
cal AS (SELECT station, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ms FROM s)
SELECT cal.station, CAST(year(cal.ms) AS INTEGER) AS obs_year, CAST(month(cal.ms) AS INTEGER) AS obs_month,
       CAST(day(last_day(cal.ms)) AS INTEGER) AS days_in_month,
       CAST(coalesce(c.n, 0) AS BIGINT) AS complete_days,
       coalesce(c.n, 0) / day(last_day(cal.ms)) AS complete_share
FROM cal LEFT JOIN c ON cal.station = c.station AND cal.ms = c.ms"""
)

RECORD_DATES_SQL = _over_latest(
    """
cand AS (
  SELECT 'tmax_high' AS record, tmax_c AS value, tmax_c AS score, station, obs_date FROM latest WHERE tmax_c IS NOT NULL
  UNION ALL SELECT 'tmin_low', tmin_c, -tmin_c, station, obs_date FROM latest WHERE tmin_c IS NOT NULL
  UNION ALL SELECT 'prcp_high', prcp_mm, prcp_mm, station, obs_date FROM latest WHERE prcp_mm IS NOT NULL
),
h AS (SELECT * FROM cand WHERE score = (SELECT max(score) FROM cand c2 WHERE c2.record = cand.record)),
r AS (SELECT record, max(value) AS value, arg_min(station, (obs_date, station)) AS station,
             min(obs_date) AS obs_date, CAST(count(*) AS BIGINT) AS n_holders FROM h GROUP BY record),
names(record) AS (VALUES ('tmax_high'), ('tmin_low'), ('prcp_high'))
SELECT names.record, r.value, r.station, r.obs_date, CAST(coalesce(r.n_holders, 0) AS BIGINT) AS n_holders
FROM names LEFT JOIN r ON names.record = r.record"""
)

HOTTEST_DAY_PER_YEAR_SQL = _over_latest(
    """
x AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year, obs_date, tmax_c,
             max(tmax_c) OVER (PARTITION BY station, year(obs_date)) AS top
      FROM latest WHERE tmax_c IS NOT NULL)
SELECT station, obs_year, min(obs_date) AS obs_date, max(tmax_c) AS tmax_c, CAST(count(*) AS BIGINT) AS n_ties
FROM x WHERE tmax_c = top GROUP BY station, obs_year"""
)

TOP_WETTEST_DAYS_SQL = _over_latest(
    """
x AS (SELECT station, obs_date, prcp_mm FROM latest WHERE prcp_mm IS NOT NULL
      ORDER BY prcp_mm DESC, obs_date, station LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY prcp_mm DESC, obs_date, station) AS INTEGER) AS rank,
       station, obs_date, prcp_mm FROM x"""
)

CUMULATIVE_PRECIPITATION_YTD_SQL = _over_latest(
    """
x AS (SELECT station, obs_date, prcp_mm FROM latest WHERE prcp_mm IS NOT NULL)
SELECT station, obs_date, prcp_mm,
       sum(prcp_mm) OVER w AS prcp_ytd, CAST(count(*) OVER w AS INTEGER) AS n_days_ytd
FROM x WINDOW w AS (PARTITION BY station, year(obs_date) ORDER BY obs_date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
)

ROLLING_30_DAY_MEAN_SQL = _over_latest(
    """
x AS (SELECT station, obs_date, temp_c FROM latest WHERE temp_c IS NOT NULL)
SELECT station, obs_date, temp_c, avg(temp_c) OVER w AS mean_30d, CAST(count(*) OVER w AS INTEGER) AS n_days
FROM x WINDOW w AS (PARTITION BY station ORDER BY obs_date
                    RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)"""
)

YEAR_OVER_YEAR_MONTHLY_CHANGE_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL})
SELECT a.station, a.obs_year, a.obs_month, a.temp_mean, b.temp_mean AS prev_year_mean,
       a.temp_mean - b.temp_mean AS change
FROM m a LEFT JOIN m b
  ON a.station = b.station AND a.obs_month = b.obs_month AND b.obs_year = a.obs_year - 1"""

MONTHLY_PIVOT_SQL = f"""
WITH m AS ({MONTHLY_TEMPERATURE_SQL})
SELECT station, obs_year,
       {", ".join(f"max(temp_mean) FILTER (WHERE obs_month = {i}) AS m{i:02d}" for i in range(1, 13))},
       CAST(count(*) AS INTEGER) AS n_months
FROM m GROUP BY station, obs_year"""

GROWING_DEGREE_DAYS_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT station, CAST(year(obs_date) AS INTEGER) AS obs_year,
       sum(greatest(temp_c - 10, 0)) AS gdd, count(*) AS n_days
FROM latest WHERE temp_c IS NOT NULL GROUP BY ALL"""
)
