"""Yearly export: old dates survive, and a rerun replaces only its own years."""

import datetime as dt
import os

from wxledger.plans.tables import export_observations_by_year

SCHEMA = ("station string, obs_date date, tmax_c double, tmin_c double, prcp_mm double, "
          "obs_year int, obs_month int, obs_day int, temp_c double")


def obs(spark, rows):
    return spark.createDataFrame(
        [(s, d, 1.0, 0.0, p, d.year, d.month, d.day, 0.5) for s, d, p in rows], SCHEMA
    )


def test_export_round_trip_and_partial_replace(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_year")
    first = obs(spark, [("S1", dt.date(1763, 1, 1), 1.0), ("S1", dt.date(2020, 5, 1), 2.0),
                        ("S2", dt.date(2020, 5, 1), 3.0), ("S2", dt.date(2020, 5, 1), 3.0)])
    result = export_observations_by_year(first, path)
    assert sorted(tuple(r) for r in result.report.collect()) == [(1763, 1, 1), (2020, 3, 2)]
    assert sorted(tuple(r) for r in result.table.collect()) == sorted(tuple(r) for r in first.collect())

    second = obs(spark, [("S3", dt.date(2020, 6, 1), 9.0)])
    again = export_observations_by_year(second, path)
    assert sorted(tuple(r) for r in again.report.collect()) == [(2020, 1, 1)]
    table = sorted((r.station, r.obs_date) for r in again.table.collect())
    assert table == [("S1", dt.date(1763, 1, 1)), ("S3", dt.date(2020, 6, 1))]
