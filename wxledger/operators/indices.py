"""Climate indices over the current table: network temperature, drought and climate type."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.stats import gamma_distribution, normal_quantile

#: Daily means outside this range are taken for errors.
TEMP_RANGE = (-45.0, 55.0)

#: The index of a drought is limited to this many standard deviations.
MOST_SPI = 3.09


def known_temperatures(latest: DataFrame) -> DataFrame:
    """station, obs_date and temp_c of the days with a plausible daily mean."""
    return latest.where(F.col("temp_c").between(*TEMP_RANGE)).select("station", "obs_date", "temp_c")


# ------------------------------------------------------------------ network temperature


def _year_equations(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each task's station-months add to the equations of the years.

    A station-month's own level is its mean over the years less their mean index, which
    leaves equations in the indices alone.
    """
    for batch in groups:
        years = np.unique(np.concatenate([*batch["years"]]))
        left, right = np.zeros((len(years), len(years))), np.zeros(len(years))
        for own, temps in zip(batch["years"], batch["temps"]):
            at = np.searchsorted(years, own)
            left[at, at] += 1
            left[np.ix_(at, at)] -= 1 / len(at)
            right[at] += temps - np.mean(temps)
        a, b = np.nonzero(left)
        pairs = pd.DataFrame({"a": years[a], "b": years[b], "value": left[a, b]})
        yield pairs.astype({"b": "Int32"})
        yield pd.DataFrame({"a": years, "b": pd.array([None] * len(years), "Int32"), "value": right})


def _solved(equations: list) -> list[tuple[int, int, float]]:
    """Year, first year of its group and index, from the summed equations."""
    years = sorted({row.a for row in equations})
    place = {year: i for i, year in enumerate(years)}
    left, right = np.zeros((len(years), len(years))), np.zeros(len(years))
    for row in equations:
        if row.b is None:
            right[place[row.a]] = row.value
        else:
            left[place[row.a], place[row.b]] = row.value
    group = np.arange(len(years))
    linked = {(place[row.a], place[row.b]) for row in equations if row.b is not None}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    out = []
    for first in np.unique(group):
        own = np.flatnonzero(group == first)
        # The smallest solution is the one that averages 0.
        index = np.linalg.lstsq(left[np.ix_(own, own)], right[own], rcond=1e-10)[0]
        out += [(years[i], years[first], float(b)) for i, b in zip(own, index - index.mean())]
    return out


def network_temperature_index(latest: DataFrame) -> DataFrame:
    """Yearly temperature of the whole network, whichever stations report.

    Each station and calendar month has a level of its own, and each year an index; the
    indices fit the monthly means of all stations best by least squares.  Within a group of
    years linked by common station-months they average 0.  Returns obs_year, group_start
    (the group's first year), index_c, n_stations and n_months.

    Tasks add up the equations of their station-months; what is solved in one place has one
    unknown per calendar year, however many stations there are.
    """
    year, month = F.year("obs_date").alias("obs_year"), F.month("obs_date").alias("obs_month")
    monthly = known_temperatures(latest).groupBy("station", year, month).agg(F.avg("temp_c").alias("t"))
    levels = (
        monthly.groupBy("station", "obs_month")
        .agg(F.collect_list(F.struct("obs_year", "t")).alias("rows"))
        .select(F.col("rows.obs_year").alias("years"), F.col("rows.t").alias("temps"))
    )
    parts = levels.mapInPandas(_year_equations, "a int, b int, value double")
    equations = parts.groupBy("a", "b").agg(F.sum("value").alias("value")).collect()
    index = latest.sparkSession.createDataFrame(_solved(equations), "obs_year int, group_start int, index_c double")
    counts = monthly.groupBy("obs_year").agg(
        F.count_distinct("station").alias("n_stations"), F.count(F.lit(1)).alias("n_months")
    )
    return index.join(counts, "obs_year")


# ------------------------------------------------------------------ drought


def drought_index(latest: DataFrame, min_years: int = 10) -> DataFrame:
    """Standardized precipitation index over three months, per station and month.

    The mean daily precipitation of a month and the two before it is placed within a gamma
    distribution fitted to the same calendar months of all years, and expressed in standard
    deviations of a normal one.  Null with under ``min_years`` years or without two
    different positive values.
    """
    months = (
        latest.where(F.col("prcp_mm") >= 0)
        .groupBy("station", F.trunc("obs_date", "month").alias("month"))
        .agg(F.sum("prcp_mm").alias("total"), F.count(F.lit(1)).alias("days"))
        .withColumn("at", F.year("month") * 12 + F.month("month"))
    )
    three = Window.partitionBy("station").orderBy("at").rangeBetween(-2, 0)
    x = months.select(
        "station",
        F.year("month").alias("obs_year"),
        F.month("month").alias("obs_month"),
        (F.sum("total").over(three) / F.sum("days").over(three)).alias("prcp_mean"),
        F.sum("days").over(three).alias("n_days"),
        F.count(F.lit(1)).over(three).alias("months"),
    ).where("months = 3")
    positive = F.when(F.col("prcp_mean") > 0, F.col("prcp_mean"))
    fitted = x.groupBy("station", "obs_month").agg(
        F.count(F.lit(1)).alias("n_years"),
        F.avg((F.col("prcp_mean") == 0).cast("double")).alias("q"),
        F.avg(positive).alias("m"),
        F.avg(F.log(positive)).alias("g"),
        (F.min(positive) < F.max(positive)).alias("varied"),
    )
    # Values that hardly differ may leave nothing but rounding.
    a = F.greatest(F.log("m") - F.col("g"), F.lit(1e-12))
    shape = (1 + F.sqrt(1 + 4 * a / 3)) / (4 * a)
    share = F.col("q") + (1 - F.col("q")) * gamma_distribution(F.col("prcp_mean") * shape / F.col("m"), shape)
    spi = F.greatest(F.least(normal_quantile(share), F.lit(MOST_SPI)), F.lit(-MOST_SPI))
    return x.join(fitted, ["station", "obs_month"]).select(
        "station",
        "obs_year",
        "obs_month",
        "prcp_mean",
        "n_days",
        "n_years",
        F.when((F.col("n_years") >= min_years) & F.col("varied"), spi).alias("spi"),
    )


# ------------------------------------------------------------------ climate type


def climate_type_classification(latest: DataFrame) -> DataFrame:
    """Köppen climate type of each station, from its mean year.

    E polar, BW desert, BS steppe, A tropical, C temperate, D continental; C and D with s
    for a dry summer, w for a dry winter and f for neither.  Summer is April to September.
    All null for a station that lacks temperature or precipitation in some month.
    """
    month = F.month("obs_date").alias("m")
    days = F.when(F.col("m") == 2, 28.25).when(F.col("m").isin(4, 6, 9, 11), 30.0).otherwise(31.0)
    known = F.when(F.col("temp_c").between(*TEMP_RANGE), F.col("temp_c"))
    monthly = (
        latest.groupBy("station", month)
        .agg(F.avg(known).alias("t"), F.avg(F.when(F.col("prcp_mm") >= 0, F.col("prcp_mm"))).alias("p"))
        .withColumn("p", F.col("p") * days)
    )
    summer = F.col("m").between(4, 9)

    def rain(how, warm: bool):
        return how(F.when(summer if warm else ~summer, F.col("p")))

    year = monthly.groupBy("station").agg(
        (F.count(F.col("t") + F.col("p")) == 12).alias("whole"),
        F.avg("t").alias("temp_mean"),
        F.sum("p").alias("prcp_year"),
        F.min("t").alias("coldest"),
        F.max("t").alias("warmest"),
        *[
            rain(how, warm).alias(f"{name}_{season}")
            for season, warm in (("summer", True), ("winter", False))
            for name, how in (("sum", F.sum), ("driest", F.min), ("wettest", F.max))
        ],
    )
    most = 0.7 * F.col("prcp_year")
    k = F.when(F.col("sum_summer") >= most, 280).when(F.col("sum_winter") >= most, 0).otherwise(140)
    dryness = 20 * F.col("temp_mean") + k
    letter = F.when(F.col("coldest") > 0, "C").otherwise("D")
    dry = (
        F.when((F.col("driest_summer") < 40) & (F.col("driest_summer") < F.col("wettest_winter") / 3), "s")
        .when(F.col("driest_winter") < F.col("wettest_summer") / 10, "w")
        .otherwise("f")
    )
    climate = (
        F.when(F.col("warmest") < 10, "E")
        .when(F.col("prcp_year") < dryness / 2, "BW")
        .when(F.col("prcp_year") < dryness, "BS")
        .when(F.col("coldest") >= 18, "A")
        .otherwise(F.concat(letter, dry))
    )
    return year.select(
        "station",
        *[F.when(F.col("whole"), c).alias(name) for name, c in
          (("temp_mean", F.col("temp_mean")), ("prcp_year", F.col("prcp_year")), ("climate", climate))],
    )


# ------------------------------------------------------------------ heavy rain


def return_levels(maxima: np.ndarray, periods: tuple[int, ...], min_years: int = 10) -> list[float | None]:
    """Values to expect once in so many years, given the largest of each year.

    They come from a generalised extreme value distribution, fitted by L-moments.  There
    are none for fewer than ``min_years`` years or for years that are all alike.
    """
    x = np.sort(maxima)
    n, rank = len(x), np.arange(len(x))
    if n < min_years or x[0] == x[-1]:
        return [None] * len(periods)
    b0, b1, b2 = x.mean(), (x * rank).mean() / (n - 1), (x * rank * (rank - 1)).mean() / ((n - 1) * (n - 2))
    spread = 2 * b1 - b0
    c = 2 / (3 + (6 * b2 - 6 * b1 + b0) / spread) - math.log(2) / math.log(3)
    shape = 7.859 * c + 2.9554 * c * c
    rarity = [-math.log(1 - 1 / years) for years in periods]
    if abs(shape) < 1e-9:  # the Gumbel distribution, to which the others tend
        scale = spread / math.log(2)
        return [b0 - scale * (np.euler_gamma + math.log(r)) for r in rarity]
    gamma = math.gamma(1 + shape)
    scale = spread * shape / ((1 - 2**-shape) * gamma)
    place = b0 - scale * (1 - gamma) / shape
    return [place + scale / shape * (1 - r**shape) for r in rarity]


def rain_return_levels(latest: DataFrame, periods: tuple[int, ...] = (10, 50, 100), max_missing: float = 0.05) -> DataFrame:
    """Daily rainfall (mm) that each station should expect once in so many years.

    A year counts when less than ``max_missing`` of its days lack a value of 0 or more.
    What reaches a Python worker is one number for each station and year.
    """
    names = [f"level_{years}" for years in periods]
    year_days = F.dayofyear(F.make_date("obs_year", F.lit(12), F.lit(31)))
    stations = (
        latest.where("prcp_mm >= 0")
        .groupBy("station", F.year("obs_date").alias("obs_year"))
        .agg(F.count(F.lit(1)).alias("days"), F.max("prcp_mm").alias("most"))
        .where(year_days - F.col("days") < year_days * max_missing)
        .groupBy("station")
        .agg(F.collect_list("most").alias("maxima"))
    )

    @F.pandas_udf(", ".join(f"{name} double" for name in names))
    def levels(maxima: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([return_levels(x, periods) for x in maxima], columns=names, dtype="float64")

    fitted = stations.select("station", F.size("maxima").cast("bigint").alias("n_years"), levels("maxima").alias("levels"))
    return fitted.select("station", "n_years", *[F.col(f"levels.{name}").alias(name) for name in names])
