"""The stratified sample: exact stratum sizes, subset, repeatable under repartition."""

from collections import Counter

from pyspark.sql import functions as F

from wxledger.operators.cleaning import observations_from_deliveries
from wxledger.operators.sampling import sample_observations
from wxledger.session import read_table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sample_sizes_subset_and_repeatability(spark, odd_dir):
    obs = observations_from_deliveries(read_table(spark, odd_dir, "station_daily"))
    sample = sample_observations(obs, 0.05, 42)
    assert sample.columns == obs.columns
    counts = {r.station: r["count"] for r in obs.groupBy("station").count().collect()}
    got = {r.station: r["count"] for r in sample.groupBy("station").count().collect()}
    for station, n in counts.items():
        expected = round(0.05 * n)  # Python rounds half to even
        assert got.get(station, 0) == expected, station
    whole, drawn = rows(obs), rows(sample)
    assert all(drawn[k] <= whole[k] for k in drawn)
    shuffled = sample_observations(obs.repartition(7, "obs_day").sortWithinPartitions(F.rand(3)), 0.05, 42)
    assert rows(shuffled) == drawn
    assert rows(sample_observations(obs, 0.05, 43)) != drawn


def test_null_station_is_its_own_stratum(spark):
    import datetime as dt

    schema = ("station string, obs_date date, tmax_c double, tmin_c double, prcp_mm double, "
              "obs_year int, obs_month int, obs_day int, temp_c double")
    data = [(None, dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 0.0, float(i), 2020, 1, 1, 0.5)
            for i in range(40)]
    obs = spark.createDataFrame(data, schema)
    assert sample_observations(obs, 0.05, 42).count() == 2
