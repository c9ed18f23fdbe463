"""Publishing monthly temperatures: the table readers see, and what changed since the last one.

Deliveries correct days long past, so any published month can change.  An update
writes the figures anew from current values and lists each one that is new, revised or
withdrawn, which is what readers of the earlier table need to know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.operators.deliveries import LATEST_CTE
from wxledger.streaming.deliveries import MONTHLY_KEY, monthly_stats_of

#: Means closer than this are the same figure.
TOLERANCE = 1e-6


def monthly_figures(latest: DataFrame) -> DataFrame:
    """Mean temperature and number of days with one, per station and month."""
    return monthly_stats_of(latest).select(*MONTHLY_KEY, "temp_mean", "n_days")


def figure_changes(published: DataFrame, updated: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each station and month whose figure differs between both tables.

    ``change`` is 'new' where only ``updated`` has the month, 'withdrawn' where only
    ``published`` has it, and 'revised' where the number of days differs or the means
    differ by over ``tolerance``.  Rows without a station are compared like any other.
    """
    none = {"mean": F.lit(None).cast("double"), "days": F.lit(None).cast("bigint")}

    def side(figures: DataFrame, own: str, other: str) -> DataFrame:
        return figures.select(
            *MONTHLY_KEY,
            F.col("temp_mean").alias(f"{own}_mean"),
            F.col("n_days").alias(f"{own}_days"),
            *[value.alias(f"{other}_{name}") for name, value in none.items()],
        )

    values = ["old_mean", "new_mean", "old_days", "new_days"]
    both = side(published, "old", "new").unionByName(side(updated, "new", "old"))
    change = (
        F.when(F.col("old_days").isNull(), "new")
        .when(F.col("new_days").isNull(), "withdrawn")
        .when((F.col("old_days") != F.col("new_days")) | (F.abs(F.col("old_mean") - F.col("new_mean")) > tolerance), "revised")
    )
    return (
        both.groupBy(*MONTHLY_KEY)
        .agg(*[F.max(v).alias(v) for v in values])
        .select(*MONTHLY_KEY, change.alias("change"), *values)
        .where("change IS NOT NULL")
    )


def publish_update(latest: DataFrame, published_dir: str, updated_dir: str) -> DataFrame:
    """Write the monthly figures of ``latest`` to ``updated_dir``, which must be new, and
    return how they differ from those published in ``published_dir``."""
    monthly_figures(latest).write.parquet(updated_dir)
    read = latest.sparkSession.read
    return figure_changes(read.parquet(published_dir), read.parquet(updated_dir))


def _figures_sql(deliveries: str) -> str:
    dated = "FROM dl WHERE obs_date IS NOT NULL"
    return (
        f"WITH {LATEST_CTE.replace(dated, f'{dated} AND {deliveries}')} "
        "SELECT station, year(obs_date) AS y, month(obs_date) AS m, avg(temp_c) AS mean, count(*) AS days "
        "FROM latest WHERE temp_c IS NOT NULL GROUP BY ALL"
    )


#: Changes between the figures of fetches requested before July 2024 and those of all fetches.
MONTHLY_CHANGES_SQL = f"""
WITH o AS ({_figures_sql("requested_at < TIMESTAMP '2024-07-01'")}),
n AS ({_figures_sql("true")})
SELECT coalesce(o.station, n.station) AS station,
       CAST(coalesce(o.y, n.y) AS INTEGER) AS obs_year, CAST(coalesce(o.m, n.m) AS INTEGER) AS obs_month,
       CASE WHEN o.days IS NULL THEN 'new' WHEN n.days IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       o.mean AS old_mean, n.mean AS new_mean, CAST(o.days AS BIGINT) AS old_days, CAST(n.days AS BIGINT) AS new_days
FROM o FULL JOIN n ON o.station IS NOT DISTINCT FROM n.station AND o.y = n.y AND o.m = n.m
WHERE o.days IS DISTINCT FROM n.days OR abs(o.mean - n.mean) > 0.000001"""
