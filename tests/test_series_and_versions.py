"""Completed daily series and the history of versions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxledger import jobs
from wxledger.operators.deliveries import latest_observations, observation_version_history
from wxledger.operators.runs import complete_daily_series


def test_each_source_of_a_daily_value_occurs(spark):
    day = lambda d, m=1: dt.date(2001, m, d)
    # Made-up series: station a lacks days 2, 4 to 8 and 10; b and c are its neighbours.
    rows = [("a", day(1), 4.0), ("a", day(3), 8.0), ("a", day(9), 6.0), ("a", day(10), 99.0), ("a", day(11), 10.0)]
    rows += [("b", day(d), 20.0 + d) for d in (3, 4, 5, 9)] + [("c", day(5), -3.0), ("c", day(7), 1.0)]
    latest = spark.createDataFrame(rows, "station string, obs_date date, temp_c double")
    neighbors = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "x")], "station string, neighbor string")
    found = {(r.station, r.obs_date.day): (r.temp_c, r.source) for r in complete_daily_series(latest, neighbors).collect()}
    usual, of_b, of_c = 28 / 4, (23 + 24 + 25 + 29) / 4, -1.0
    expected = {
        1: (4.0, "observed"), 2: (6.0, "interpolated"), 3: (8.0, "observed"),
        4: (usual + 24 - of_b, "neighbors"),
        5: (usual + (25 - of_b + -3 - of_c) / 2, "neighbors"),
        6: (None, "missing"), 7: (usual + 1 - of_c, "neighbors"), 8: (None, "missing"),
        9: (6.0, "observed"), 10: (8.0, "interpolated"), 11: (10.0, "observed"),
    }
    assert {d: s for (station, d), (_, s) in found.items() if station == "a"} == {d: s for d, (_, s) in expected.items()}
    for d, (value, _) in expected.items():
        assert found["a", d][0] == pytest.approx(value)
    assert found["c", 6] == (-1.0, "interpolated") and len(found) == 11 + 7 + 3


def test_a_daily_series_resolves_the_current_table_once(spark, small_dir):
    series = jobs.complete_daily_series(spark, small_dir)
    assert "requested_at" not in series._jdf.queryExecution().toString()


def test_versions_of_a_day(spark):
    # Made-up deliveries of one day: the first value comes again after another.
    cells = [(1, "100"), (2, "100"), (3, "120"), (4, None), (5, None), (6, "100")]
    deliveries = spark.createDataFrame(
        [(i, "s", "2001-01-01", t, "0", "5") for i, t in cells] + [(1, "s", "2001-01-01", "90", "0", "5")],
        "fetch_id long, station string, date string, tmax string, tmin string, prcp string",
    )
    log = spark.createDataFrame([(i, dt.datetime(2020, 1, i)) for i in range(1, 7)], "fetch_id long, requested_at timestamp_ntz")
    found = observation_version_history(deliveries, log).orderBy("version_no").collect()
    assert [(r.version_no, r.fetch_id, r.tmax_c, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [
        (1, 1, 10.0, 1, 3), (2, 3, 12.0, 3, 4), (3, 4, None, 4, 6), (4, 6, 10.0, 6, None)
    ]


@pytest.mark.parametrize("share", [0.2, 0.7, 1.0])
def test_versions_valid_at_a_time_are_the_table_of_that_time(spark, odd_dir, share):
    deliveries, log = jobs.load_deliveries(spark, odd_dir), jobs.load_fetch_log(spark, odd_dir)
    times = sorted(r[0] for r in log.select("requested_at").where("requested_at IS NOT NULL").collect())
    at = F.lit(times[int(share * (len(times) - 1))])
    then = log.where(F.col("requested_at") <= at)
    columns = ["station", "obs_date", "tmax_c", "tmin_c", "prcp_mm"]
    expected = latest_observations(deliveries.join(then.select("fetch_id"), "fetch_id", "left_semi"), then).select(*columns)
    valid = observation_version_history(deliveries, log).where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    ).select(*columns)
    assert expected.count() > 0
    assert valid.exceptAll(expected).isEmpty() and expected.exceptAll(valid).isEmpty()
