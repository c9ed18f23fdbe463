"""Station geography: nearest neighbours, neighbour checks, bands and regions.

Nearest neighbours are found exactly without comparing every pair of stations.
Stations are bucketed into a latitude/longitude grid; each station is compared
only with stations in its own and the eight surrounding cells.  Its k nearest
candidates are final when the k-th is closer than any point outside that 3x3
block can be; stations not settled this way (sparse areas, near the poles) move
on to a coarser grid, and the coarsest grid is one block covering the globe, so
every station is settled.  Work per level follows local station density.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxledger.functions.geo import EARTH_RADIUS_KM, haversine_km
from wxledger.operators.deliveries import LATEST_CTE

# Grid cell sizes in degrees, finest first; each divides 360 so longitude wraps.
GRID_LEVELS = [1.0, 5.0, 15.0, 45.0, 180.0]


def _cells(stations: DataFrame, size: float) -> DataFrame:
    n_lon = int(round(360 / size))
    return stations.withColumns(
        {
            "ci": F.floor(F.col("latitude") / size).cast("int"),
            "cj": F.pmod(F.floor((F.col("longitude") + 180) / size).cast("int"), F.lit(n_lon)),
        }
    )


def _safe_radius_km(size: float) -> F.Column:
    """Distance from a station within which every station lies in its 3x3 block."""
    lat, lon = F.col("latitude"), F.col("longitude") + 180
    ci = F.floor(lat / size)
    cj = F.floor(lon / size)
    dlat = F.least(lat - (ci - 1) * size, (ci + 2) * size - lat)
    dlon = F.least(lon - (cj - 1) * size, (cj + 2) * size - lon, F.lit(180.0))
    phi_max = F.least(
        F.greatest(F.abs((ci - 1) * size), F.abs((ci + 2) * size)), F.lit(90.0)
    )
    lat_bound = F.radians(dlat)
    lon_bound = 2 * F.asin(F.least(F.cos(F.radians(phi_max)) * F.sin(F.radians(dlon) / 2), F.lit(1.0)))
    return EARTH_RADIUS_KM * F.least(lat_bound, lon_bound)


def nearest_neighbor_stations(stations: DataFrame, k: int = 3) -> DataFrame:
    """For every station, its ``k`` nearest other stations by great-circle distance
    (ties by neighbour id), as rows ``station, neighbor_rank, neighbor, distance_km``."""
    from wxledger.session import shared_dir

    shared_dir(stations.sparkSession)  # checkpoints below need the shared folder
    points = stations.select("station", "latitude", "longitude").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    pending = points
    results = []
    for level, size in enumerate(GRID_LEVELS):
        last = level == len(GRID_LEVELS) - 1
        n_lon = int(round(360 / size))
        probe = _cells(pending, size).withColumn("safe_km", _safe_radius_km(size))
        offsets = F.array(
            *[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"))
              for di in (-1, 0, 1) for dj in (-1, 0, 1)]
        )
        probe = (
            probe.select("*", F.inline(offsets))
            .select(
                "station", "latitude", "longitude", "safe_km",
                (F.col("ci") + F.col("di")).alias("ci"),
                F.pmod(F.col("cj") + F.col("dj"), F.lit(n_lon)).alias("cj"),
            )
            .dropDuplicates(["station", "ci", "cj"])
        )
        pool = _cells(points, size).select(
            F.col("station").alias("neighbor"),
            F.col("latitude").alias("n_lat"),
            F.col("longitude").alias("n_lon"),
            "ci",
            "cj",
        )
        pairs = probe.join(pool, ["ci", "cj"]).where(F.col("station") != F.col("neighbor"))
        dist = haversine_km(F.col("latitude"), F.col("longitude"), F.col("n_lat"), F.col("n_lon"))
        w = Window.partitionBy("station").orderBy("distance_km", "neighbor")
        ranked = (
            pairs.select("station", "safe_km", "neighbor", dist.alias("distance_km"))
            .withColumn("neighbor_rank", F.row_number().over(w))
            .where(F.col("neighbor_rank") <= k)
        )
        settled_flag = (
            F.max(F.when(F.col("neighbor_rank") == k, F.col("distance_km") < F.col("safe_km")))
            .over(Window.partitionBy("station"))
        )
        ranked = ranked.withColumn("settled", F.coalesce(settled_flag, F.lit(False)) | F.lit(last))
        ranked = ranked.checkpoint()
        results.append(
            ranked.where("settled").select(
                "station", F.col("neighbor_rank").cast("int"), "neighbor", "distance_km"
            )
        )
        if last:
            break
        settled = ranked.where("settled").select("station").distinct()
        pending = pending.join(settled, "station", "left_anti")
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def neighbor_consistency_check(
    latest: DataFrame, neighbors: DataFrame, max_diff_c: float = 10.0, min_neighbors: int = 2
) -> DataFrame:
    """Station-days whose daily maximum differs by more than ``max_diff_c`` from the
    mean maximum of its nearest neighbours reporting that day."""
    tmax = latest.where(F.col("tmax_c").isNotNull()).select("station", "obs_date", "tmax_c")
    links = neighbors.select("station", "neighbor")
    theirs = tmax.select(
        F.col("station").alias("neighbor"), "obs_date", F.col("tmax_c").alias("n_tmax")
    )
    pairs = tmax.join(links, "station").join(theirs, ["neighbor", "obs_date"])
    agg = pairs.groupBy("station", "obs_date").agg(
        F.max("tmax_c").alias("tmax_c"),
        F.avg("n_tmax").alias("neighbor_mean"),
        F.count(F.lit(1)).cast("int").alias("n_neighbors"),
    )
    diff = F.col("tmax_c") - F.col("neighbor_mean")
    return agg.where((F.col("n_neighbors") >= min_neighbors) & (F.abs(diff) > max_diff_c)).select(
        "station", "obs_date", "tmax_c", "neighbor_mean", "n_neighbors", diff.alias("diff")
    )


def elevation_band_summary(latest: DataFrame, stations: DataFrame, band_m: int = 500) -> DataFrame:
    """Per elevation band of ``band_m`` metres (unknown elevation -999.9 its own null
    band): stations, mean temperature and precipitation, joined days."""
    meta = stations.select(
        "station",
        F.when(
            F.col("elevation") != -999.9,
            (F.floor(F.col("elevation") / band_m) * band_m).cast("int"),
        ).alias("band_low"),
    )
    joined = latest.join(meta, "station")
    return joined.groupBy("band_low").agg(
        F.count_distinct("station").alias("n_stations"),
        F.avg("temp_c").alias("temp_mean"),
        F.avg("prcp_mm").alias("prcp_mean"),
        F.count(F.lit(1)).alias("n_days"),
    )


def regional_summary(latest: DataFrame, stations: DataFrame) -> DataFrame:
    """Per country, state and year: stations, mean temperature, the mean over stations
    of their yearly precipitation totals, and joined days."""
    meta = stations.select("station", "country", "state")
    per_station = (
        latest.join(meta, "station")
        .groupBy("country", "state", F.year("obs_date").alias("obs_year"), "station")
        .agg(
            F.sum("temp_c").alias("t_sum"),
            F.count("temp_c").alias("t_n"),
            F.sum("prcp_mm").alias("p_total"),
            F.count(F.lit(1)).alias("n_days"),
        )
    )
    return per_station.groupBy("country", "state", "obs_year").agg(
        F.count(F.lit(1)).alias("n_stations"),
        (F.sum("t_sum") / F.sum("t_n")).alias("temp_mean"),
        F.avg("p_total").alias("prcp_station_year_mean"),
        F.sum("n_days").alias("n_days"),
    )


def station_metadata_drift(deliveries: DataFrame, stations: DataFrame, tol: float = 1e-4) -> DataFrame:
    """Per delivered station id: whether the metadata knows it, how many positions
    and names its files give, and whether any differs from the metadata."""
    rows = deliveries.where(F.col("station") != "STATION")
    meta = stations.select(
        "station",
        F.col("latitude").alias("m_lat"),
        F.col("longitude").alias("m_lon"),
        F.col("elevation").alias("m_elev"),
        F.trim(F.col("name")).alias("m_name"),
        F.lit(True).alias("known"),
    )
    ids = rows.select("station").distinct()
    positions = (
        rows.where(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("elevation").isNotNull()
        )
        .select("station", "latitude", "longitude", "elevation")
        .distinct()
        .join(meta, "station", "left")
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_positions"),
            F.max(
                (F.abs(F.col("latitude") - F.col("m_lat")) > tol)
                | (F.abs(F.col("longitude") - F.col("m_lon")) > tol)
                | (F.abs(F.col("elevation") - F.col("m_elev")) > tol)
            ).alias("position_differs"),
        )
    )
    short_name = F.trim(F.regexp_replace(F.col("name"), ",[^,]*$", ""))
    names = (
        rows.where(F.col("name").isNotNull())
        .select("station", "name")
        .distinct()
        .join(meta, "station", "left")
        .groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.max(short_name != F.col("m_name")).alias("name_differs"),
        )
    )
    out = (
        ids.join(meta.select("station", "known"), "station", "left")
        .join(positions, "station", "left")
        .join(names, "station", "left")
    )
    known = F.coalesce(F.col("known"), F.lit(False))
    return out.select(
        "station",
        known.alias("in_stations"),
        F.coalesce("n_positions", F.lit(0)).cast("bigint").alias("n_positions"),
        F.when(known, F.col("position_differs")).alias("position_differs"),
        F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
        F.when(known, F.col("name_differs")).alias("name_differs"),
    )


# Reference SQL (DuckDB).
HAVERSINE_SQL = (
    "2 * 6371.0 * asin(sqrt(pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2) "
    "+ cos(radians({a}.latitude)) * cos(radians({b}.latitude)) "
    "* pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2)))"
)

NEAREST_NEIGHBOR_STATIONS_SQL = f"""
WITH p AS (
  SELECT a.station, b.station AS neighbor, {HAVERSINE_SQL.format(a="a", b="b")} AS distance_km
  FROM stations a JOIN stations b ON a.station <> b.station
),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, neighbor) AS rk FROM p)
SELECT station, CAST(rk AS INTEGER) AS neighbor_rank, neighbor, distance_km FROM r WHERE rk <= 3"""

NEIGHBOR_CONSISTENCY_CHECK_SQL = (
    "WITH "
    + LATEST_CTE
    + f""",
nn AS ({NEAREST_NEIGHBOR_STATIONS_SQL}),
t AS (SELECT station, obs_date, tmax_c FROM latest WHERE tmax_c IS NOT NULL),
j AS (SELECT t.station, t.obs_date, t.tmax_c, o.tmax_c AS n_tmax
      FROM t JOIN nn ON t.station = nn.station JOIN t o ON o.station = nn.neighbor AND o.obs_date = t.obs_date),
a AS (SELECT station, obs_date, max(tmax_c) AS tmax_c, avg(n_tmax) AS neighbor_mean,
             CAST(count(*) AS INTEGER) AS n_neighbors FROM j GROUP BY station, obs_date)
SELECT station, obs_date, tmax_c, neighbor_mean, n_neighbors, tmax_c - neighbor_mean AS diff
FROM a WHERE n_neighbors >= 2 AND abs(tmax_c - neighbor_mean) > 10"""
)

ELEVATION_BAND_SUMMARY_SQL = (
    "WITH "
    + LATEST_CTE
    + """
SELECT CASE WHEN s.elevation <> -999.9 THEN CAST(floor(s.elevation / 500) * 500 AS INTEGER) END AS band_low,
       CAST(count(DISTINCT l.station) AS BIGINT) AS n_stations, avg(l.temp_c) AS temp_mean,
       avg(l.prcp_mm) AS prcp_mean, CAST(count(*) AS BIGINT) AS n_days
FROM latest l JOIN stations s ON l.station = s.station
GROUP BY 1"""
)

REGIONAL_SUMMARY_SQL = (
    "WITH "
    + LATEST_CTE
    + """,
ps AS (SELECT s.country, s.state, CAST(year(l.obs_date) AS INTEGER) AS obs_year, l.station,
              sum(l.prcp_mm) AS p_total, count(*) AS n_days
       FROM latest l JOIN stations s ON l.station = s.station GROUP BY ALL),
t AS (SELECT s.country, s.state, CAST(year(l.obs_date) AS INTEGER) AS obs_year, avg(l.temp_c) AS temp_mean
      FROM latest l JOIN stations s ON l.station = s.station GROUP BY ALL)
SELECT ps.country, ps.state, ps.obs_year, CAST(count(*) AS BIGINT) AS n_stations, max(t.temp_mean) AS temp_mean,
       avg(ps.p_total) AS prcp_station_year_mean, CAST(sum(ps.n_days) AS BIGINT) AS n_days
FROM ps JOIN t ON ps.country = t.country AND ps.state IS NOT DISTINCT FROM t.state AND ps.obs_year = t.obs_year
GROUP BY ps.country, ps.state, ps.obs_year"""
)

STATION_METADATA_DRIFT_SQL = """
WITH r AS (SELECT * FROM station_daily WHERE station <> 'STATION'),
ids AS (SELECT DISTINCT station FROM r),
pos AS (SELECT DISTINCT station, latitude, longitude, elevation FROM r
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL),
nm AS (SELECT DISTINCT station, name FROM r WHERE name IS NOT NULL),
pa AS (SELECT pos.station, count(*) AS n_positions,
              bool_or(abs(pos.latitude - s.latitude) > 0.0001 OR abs(pos.longitude - s.longitude) > 0.0001
                      OR abs(pos.elevation - s.elevation) > 0.0001) AS position_differs
       FROM pos LEFT JOIN stations s ON pos.station = s.station GROUP BY pos.station),
na AS (SELECT nm.station, count(*) AS n_names,
              bool_or(trim(regexp_replace(nm.name, ',[^,]*$', '')) <> trim(s.name)) AS name_differs
       FROM nm LEFT JOIN stations s ON nm.station = s.station GROUP BY nm.station)
SELECT ids.station, s.station IS NOT NULL AS in_stations,
       CAST(coalesce(pa.n_positions, 0) AS BIGINT) AS n_positions,
       CASE WHEN s.station IS NOT NULL THEN pa.position_differs END AS position_differs,
       CAST(coalesce(na.n_names, 0) AS BIGINT) AS n_names,
       CASE WHEN s.station IS NOT NULL THEN na.name_differs END AS name_differs
FROM ids LEFT JOIN stations s ON ids.station = s.station
LEFT JOIN pa ON ids.station = pa.station LEFT JOIN na ON ids.station = na.station"""
