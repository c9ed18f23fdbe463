"""Quality rules and rain levels on small made-up records."""

import datetime as dt

import numpy as np
import pytest

from wxledger.operators.indices import rain_return_levels, return_levels
from wxledger.operators.quality import faulty_values, without_faulty

SCHEMA = "station string, obs_date date, tmax_c double, tmin_c double, prcp_mm double, temp_c double"


def test_each_rule_and_the_cleaned_table(spark):
    def day(i):
        return dt.date(2021, 1, 1) + dt.timedelta(i)

    # Made up for the test: a spike, crossed temperatures, negative rain and a streak around a dry day.
    rows = [("A", day(0), 10.0, 1.0, 0.0, 5.5), ("A", day(1), 40.0, 2.0, 0.0, 21.0), ("A", day(2), 11.0, 3.0, -1.0, 7.0)]
    rows += [("B", day(0), 1.0, 2.0, None, 1.5), (None, day(0), 61.0, None, None, None)]
    rows += [("C", day(i), None, None, 0.0 if i == 7 else 2.5, None) for i in range(21)]
    # Two equal months, the values of each day different.
    rows += [("D", dt.date(2021, m, d), float(d), None, None, None) for m in (3, 5) for d in range(1, 21)]
    latest = spark.createDataFrame(rows, SCHEMA)
    faulty = faulty_values(latest)
    found = {(r.station, r.obs_date, r.element, r.rule) for r in faulty.collect()}
    assert {f for f in found if f[0] not in ("C", "D")} == {
        ("A", day(1), "TMAX", "spike"), ("A", day(2), "PRCP", "range"), (None, day(0), "TMAX", "range"),
        ("B", day(0), "TMAX", "order"), ("B", day(0), "TMIN", "order"),
    }
    assert {f for f in found if f[0] == "C"} == {("C", day(i), "PRCP", "streak") for i in range(21) if i != 7}
    assert {f[3] for f in found if f[0] == "D"} == {"repeated_month"} and sum(f[0] == "D" for f in found) == 40
    cleaned = {(r.station, r.obs_date): r for r in without_faulty(latest, faulty).collect()}
    assert len(cleaned) == len(rows)
    spike = cleaned["A", day(1)]
    assert (spike.tmax_c, spike.tmin_c, spike.temp_c, spike.prcp_mm) == (None, 2.0, None, 0.0)
    assert cleaned[None, day(0)].tmax_c is None and cleaned["A", day(0)].temp_c == 5.5


def test_return_levels_of_a_known_distribution():
    # Made-up maxima at the quantiles of a Gumbel distribution with place 50 and scale 10.
    share = (np.arange(20000) + 0.5) / 20000
    levels = return_levels(50 - 10 * np.log(-np.log(share)), (10, 50, 100))
    assert levels == pytest.approx([50 - 10 * np.log(-np.log(1 - 1 / t)) for t in (10, 50, 100)], rel=0.005)
    assert return_levels(np.arange(9.0), (10,)) == [None]
    assert return_levels(np.full(12, 3.0), (10,)) == [None]


def test_only_whole_years_count(spark):
    first = dt.date(2001, 1, 1)
    # Made-up rain: 2001 to 2012 are whole, and 2013 lacks half its days.
    rows = [("A", first + dt.timedelta(i), None, None, float(i * 7919 % 101), None) for i in range(12 * 365 + 3 + 180)]
    rows += [("B", first, None, None, 1.0, None)] + [("C", *row[1:]) for row in rows[:365]]
    levels = {row.station: row for row in rain_return_levels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {station: row.n_years for station, row in levels.items()} == {"A": 12, "C": 1}
    assert levels["C"].level_10 is None and levels["C"].level_100 is None
