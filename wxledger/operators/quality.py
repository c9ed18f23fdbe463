"""Faulty values of the current table, found by rules that need no quality flags.

Many station files deliver no flags, so the values themselves must tell.  Every rule
sees all values, those that other rules find faulty included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.operators.deliveries import LATEST_CTE

#: Element: its column of the current table, and the least and largest plausible value.
BOUNDS = {"TMAX": ("tmax_c", -40.0, 60.0), "TMIN": ("tmin_c", -50.0, 50.0), "PRCP": ("prcp_mm", 0.0, None)}


def faulty_values(
    latest: DataFrame, spike_c: float = 25.0, streak_values: int = 20, month_values: int = 20
) -> DataFrame:
    """One row per value and rule that it breaks: station, obs_date, element, rule, value.

    - range: outside the bounds of its element.
    - order: the maximum is below the minimum of that day; both break it.
    - spike: a temperature at least ``spike_c`` away from those of the day before and after.
    - streak: one of ``streak_values`` or more successive equal values; days without a
      value, and days without rain, are skipped.
    - repeated_month: a station's month of ``month_values`` or more temperatures that
      another of its months repeats day by day.

    Windows hold one station's record, which the calendar bounds.
    """
    values = latest.select(
        "station",
        "obs_date",
        F.coalesce(F.col("tmax_c") < F.col("tmin_c"), F.lit(False)).alias("crossed"),
        F.inline(F.array(*[F.struct(F.lit(e).alias("element"), F.col(c).alias("value")) for e, (c, _, _) in BOUNDS.items()])),
    ).where("value IS NOT NULL")
    outside = F.lit(False)
    for element, (_, low, high) in BOUNDS.items():
        beyond = F.col("value") < low if high is None else ~F.col("value").between(low, high)
        outside = outside | ((F.col("element") == element) & beyond)
    temperature = F.col("element") != "PRCP"

    series = Window.partitionBy("station", "element").orderBy("obs_date")

    def far_from(neighbor, days: int):
        adjacent = F.datediff(neighbor("obs_date").over(series), "obs_date") == days
        return adjacent & (F.abs(F.round(F.col("value") - neighbor("value").over(series), 3)) >= spike_c)

    # Dry days form a series of their own, so that they don't part equal amounts of rain.
    dry = (~temperature & (F.col("value") == 0)).alias("dry")
    wet_series = Window.partitionBy("station", "element", "dry").orderBy("obs_date")
    changed = F.coalesce(F.col("value") != F.lag("value").over(wet_series), F.lit(True)).cast("int")
    month = F.trunc("obs_date", "month")
    marked = (
        values.select("*", dry, month.alias("month"), (temperature & far_from(F.lag, -1) & far_from(F.lead, 1)).alias("spike"))
        .withColumn("changed", changed)
        .withColumn("run", F.sum("changed").over(wet_series))
        .withColumn("run_values", F.count(F.lit(1)).over(Window.partitionBy("station", "element", "dry", "run")))
    )
    months = (
        values.where(temperature)
        .groupBy("station", "element", month.alias("month"))
        .agg(F.sort_array(F.collect_list(F.struct(F.dayofmonth("obs_date").alias("day"), "value"))).alias("days"))
        .where(F.size("days") >= month_values)
        .groupBy("station", "element", "days")
        .agg(F.collect_list("month").alias("months"))
        .where(F.size("months") > 1)
        .select(F.col("station").alias("s"), F.col("element").alias("e"), F.explode("months").alias("m"))
    )
    same_month = F.col("station").eqNullSafe(F.col("s")) & (F.col("element") == F.col("e")) & (F.col("month") == F.col("m"))
    broken = {
        "range": outside,
        "order": F.col("crossed") & temperature,
        "spike": F.col("spike"),
        "streak": ~F.col("dry") & (F.col("run_values") >= streak_values),
        "repeated_month": F.col("m").isNotNull(),
    }
    rules = F.array_compact(F.array(*[F.when(is_broken, rule) for rule, is_broken in broken.items()]))
    return marked.join(months, same_month, "left").select(
        "station", "obs_date", "element", F.explode(rules).alias("rule"), "value"
    )


def without_faulty(latest: DataFrame, faulty: DataFrame) -> DataFrame:
    """The current table with faulty values, and daily means made from them, set to null."""
    found = faulty.groupBy(F.col("station").alias("s"), F.col("obs_date").alias("d")).agg(F.collect_set("element").alias("found"))
    rows = latest.join(found, F.col("station").eqNullSafe(F.col("s")) & (F.col("obs_date") == F.col("d")), "left")

    def is_faulty(element: str):
        return F.coalesce(F.array_contains("found", element), F.lit(False))

    cleaned = {column: F.when(~is_faulty(element), F.col(column)) for element, (column, _, _) in BOUNDS.items()}
    cleaned["temp_c"] = F.when(~is_faulty("TMAX") & ~is_faulty("TMIN"), F.col("temp_c"))
    return rows.withColumns(cleaned).select(*latest.columns)


FAULTY_VALUES_SQL = f"""
WITH {LATEST_CTE},
v AS (
  SELECT station, obs_date, 'TMAX' AS element, tmax_c AS value, tmin_c AS other FROM latest WHERE tmax_c IS NOT NULL
  UNION ALL SELECT station, obs_date, 'TMIN', tmin_c, tmax_c FROM latest WHERE tmin_c IS NOT NULL
  UNION ALL SELECT station, obs_date, 'PRCP', prcp_mm, NULL FROM latest WHERE prcp_mm IS NOT NULL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY station, element ORDER BY obs_date)
          - row_number() OVER (PARTITION BY station, element, value ORDER BY obs_date) AS run
  FROM v WHERE NOT (element = 'PRCP' AND value = 0)
),
streaks AS (SELECT *, count(*) OVER (PARTITION BY station, element, value, run) AS length FROM numbered),
months AS (
  SELECT station, element, date_trunc('month', obs_date) AS month,
         string_agg(day(obs_date) || '=' || value, ',' ORDER BY obs_date) AS days
  FROM v WHERE element <> 'PRCP' GROUP BY ALL HAVING count(*) >= 20
),
repeated AS (SELECT *, count(*) OVER (PARTITION BY station, element, days) AS times FROM months)
SELECT station, obs_date, element, 'range' AS rule, value FROM v
WHERE (element = 'TMAX' AND (value < -40 OR value > 60)) OR (element = 'TMIN' AND (value < -50 OR value > 50))
   OR (element = 'PRCP' AND value < 0)
UNION ALL
SELECT station, obs_date, element, 'order', value FROM v
WHERE (element = 'TMAX' AND value < other) OR (element = 'TMIN' AND value > other)
UNION ALL
SELECT v.station, v.obs_date, v.element, 'spike', v.value FROM v
JOIN v p ON p.station IS NOT DISTINCT FROM v.station AND p.element = v.element AND p.obs_date = v.obs_date - 1
JOIN v n ON n.station IS NOT DISTINCT FROM v.station AND n.element = v.element AND n.obs_date = v.obs_date + 1
WHERE v.element <> 'PRCP' AND round(abs(v.value - p.value), 3) >= 25 AND round(abs(v.value - n.value), 3) >= 25
UNION ALL
SELECT station, obs_date, element, 'streak', value FROM streaks WHERE length >= 20
UNION ALL
SELECT v.station, v.obs_date, v.element, 'repeated_month', v.value FROM v
JOIN repeated r ON r.station IS NOT DISTINCT FROM v.station AND r.element = v.element
 AND r.month = date_trunc('month', v.obs_date) AND r.times > 1"""
