"""Rule checks of the observation table against the documented constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.operators.cleaning import OBS_CTE

# Names of the documented rules, in report order.
RULE_NAMES = [
    "tmax_range",
    "tmin_range",
    "temp_range",
    "prcp_negative",
    "tmax_below_tmin",
    "year_range",
    "duplicate_key",
]


def rules() -> dict:
    """Documented plausibility rules: name -> failing condition over obs columns
    (inclusive bounds).  The duplicate-key rule needs a window; see ``flag_rules``."""
    return {
        "tmax_range": ~F.col("tmax_c").between(-40, 60),
        "tmin_range": ~F.col("tmin_c").between(-50, 50),
        "temp_range": ~F.col("temp_c").between(-45, 55),
        "prcp_negative": F.col("prcp_mm") < 0,
        "tmax_below_tmin": F.col("tmax_c") < F.col("tmin_c"),
        "year_range": ~F.col("obs_year").between(2010, 2024),
    }


def flag_rules(obs: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the rules each row breaks, the duplicate-key
    rule included (a station-day present in more than one row).

    Repeated station-days are found by a count that combines map-side and joined
    back on the key (null stations matching each other), a join adaptive execution
    can split when one station-day holds very many copies.
    """
    repeated = (
        obs.groupBy("station", "obs_date")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .select(F.col("station").alias("_s"), F.col("obs_date").alias("_d"), F.lit(True).alias("_dup"))
    )
    keyed = obs.join(
        repeated, obs["station"].eqNullSafe(repeated["_s"]) & (obs["obs_date"] == repeated["_d"]), "left"
    )
    dup = F.coalesce(F.col("_dup"), F.lit(False))
    failed = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules().items()]
    failed.append(F.when(dup, F.lit("duplicate_key")))
    return keyed.select(*obs.columns, F.array_compact(F.array(*failed)).alias("failed_rules"))


def rule_violations(flagged: DataFrame) -> DataFrame:
    """One row per station, day and broken rule with the number of failing rows."""
    return (
        flagged.select("station", "obs_date", F.explode("failed_rules").alias("rule"))
        .groupBy("station", "obs_date", "rule")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def validate_observations(obs: DataFrame) -> DataFrame:
    """Every violation of the documented rules, per station-day and rule."""
    return rule_violations(flag_rules(obs))


# Reference SQL (DuckDB).
VALIDATE_OBSERVATIONS_SQL = (
    "WITH "
    + OBS_CTE
    + """,
d AS (SELECT *, count(*) OVER (PARTITION BY station, obs_date) AS n_same FROM obs),
r AS (
  SELECT station, obs_date, 'tmax_range' AS rule FROM d WHERE NOT (tmax_c BETWEEN -40 AND 60)
  UNION ALL SELECT station, obs_date, 'tmin_range' FROM d WHERE NOT (tmin_c BETWEEN -50 AND 50)
  UNION ALL SELECT station, obs_date, 'temp_range' FROM d WHERE NOT (temp_c BETWEEN -45 AND 55)
  UNION ALL SELECT station, obs_date, 'prcp_negative' FROM d WHERE prcp_mm < 0
  UNION ALL SELECT station, obs_date, 'tmax_below_tmin' FROM d WHERE tmax_c < tmin_c
  UNION ALL SELECT station, obs_date, 'year_range' FROM d WHERE NOT (obs_year BETWEEN 2010 AND 2024)
  UNION ALL SELECT station, obs_date, 'duplicate_key' FROM d WHERE n_same > 1
)
SELECT station, obs_date, rule, CAST(count(*) AS BIGINT) AS n_rows FROM r GROUP BY ALL"""
)
