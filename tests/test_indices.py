"""Climate indices against hand-computed values."""

import datetime as dt
import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from wxledger.functions.stats import inverse_normal, lower_gamma, normal_share
from wxledger.operators.indices import climate_type_classification, drought_index, network_temperature_index

SCHEMA = "station string, obs_date date, temp_c double, prcp_mm double"


def test_distribution_functions():
    # A gamma distribution with a whole shape k is that of the k-th event of a Poisson process.
    for k in (1, 2, 7, 40):
        for x in (0.0, 0.3, 2.5, float(k), 60.0):
            exact = 1 - math.exp(-x) * sum(x**i / math.factorial(i) for i in range(k))
            assert lower_gamma(np.array([x]), np.array([float(k)]))[0] == pytest.approx(exact, abs=1e-12)
    z = np.linspace(-5, 5, 41)
    assert normal_share(z) == pytest.approx([NormalDist().cdf(v) for v in z], abs=1e-12)
    shares = np.array([0.0, 1e-6, 0.001, 0.2, 0.5, 0.77, 0.999, 1.0])
    assert inverse_normal(shares)[1:-1] == pytest.approx([NormalDist().inv_cdf(v) for v in shares[1:-1]], abs=1e-9)
    assert inverse_normal(shares)[[0, -1]].tolist() == [-6.0, 6.0]
    # Across the border to the form for large shapes.
    assert lower_gamma(np.array([10_050.0]), np.array([1e4]))[0] == pytest.approx(
        lower_gamma(np.array([10_050.0]), np.array([1e4 + 1e-6]))[0], abs=1e-6
    )


def test_index_ignores_which_stations_report(spark):
    # Made-up stations with levels of their own; each year is warmer by its index.
    year_index = {2000: -1.0, 2001: 0.0, 2002: 1.0, 2010: 5.0, 2011: 5.5}
    years = {"a": [2000, 2001], "b": [2001, 2002], "c": [2010, 2011]}
    rows = [
        (s, dt.date(y, m, d), level + 2 * m + year_index[y] + (d - 2), None)
        for (s, own), level in zip(years.items(), (-10.0, 3.0, 20.0))
        for y in own for m in (1, 6) for d in (1, 2, 3)
    ]
    rows += [("a", dt.date(2001, 1, 4), 99.0, None), ("a", dt.date(2001, 1, 5), None, None)]
    found = {r.obs_year: r for r in network_temperature_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {y: (r.group_start, r.n_stations, r.n_months) for y, r in found.items()} == {
        2000: (2000, 1, 2), 2001: (2000, 2, 4), 2002: (2000, 1, 2), 2010: (2010, 1, 2), 2011: (2010, 1, 2)
    }
    expected = {2000: -1.0, 2001: 0.0, 2002: 1.0, 2010: -0.25, 2011: 0.25}
    assert {y: r.index_c for y, r in found.items()} == pytest.approx(expected, abs=1e-9)
    shifted = [(s, d, t + 7 if s == "b" and t is not None else t, p) for s, d, t, p in rows]
    again = {r.obs_year: r.index_c for r in network_temperature_index(spark.createDataFrame(shifted, SCHEMA)).collect()}
    assert again == pytest.approx(expected, abs=1e-9)
    assert network_temperature_index(spark.createDataFrame([], SCHEMA)).collect() == []


def test_index_is_the_least_squares_fit(spark):
    rng = random.Random(1)
    cells = [(s, y, m) for s in range(6) for y in range(1990, 2000) for m in (1, 7) if rng.random() < 0.6]
    temps = {cell: rng.uniform(-10, 30) for cell in cells}
    rows = [(str(s), dt.date(y, m, 1), t, None) for (s, y, m), t in temps.items()]
    levels = sorted({(s, m) for s, _, m in cells})
    years = sorted({y for _, y, _ in cells})
    design = np.array([[(s, m) == x for x in levels] + [y == x for x in years] for s, y, m in cells], float)
    fitted = np.linalg.lstsq(design, np.array(list(temps.values())), rcond=None)[0][len(levels) :]
    found = {r.obs_year: r.index_c for r in network_temperature_index(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[y] for y in years] == pytest.approx((fitted - fitted.mean()).tolist(), abs=1e-8)


def test_drought_index(spark):
    # Made-up rain: twelve years of January to March, one of them dry, and a station with few years.
    rain = {2000 + i: 0.0 if i == 3 else 1.0 + i for i in range(12)}
    rows = [("a", dt.date(y, m, 1), None, x) for y, x in rain.items() for m in (1, 2, 3)]
    rows += [("a", dt.date(2000, 4, 1), None, -1.0), ("b", dt.date(2000, 1, 1), None, 1.0)]
    rows += [("c", dt.date(2000 + i, m, 1), None, 2.0) for i in range(12) for m in (1, 2, 3)]
    found = drought_index(spark.createDataFrame(rows, SCHEMA)).collect()
    spi = {r.obs_year: r.spi for r in found if r.station == "a"}
    positive = [x for x in rain.values() if x]
    a = math.log(sum(positive) / 11) - sum(map(math.log, positive)) / 11
    shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
    scale = sum(positive) / 11 / shape
    # The gamma distribution function by adding up its density.
    steps = (np.arange(200_000) + 0.5) / 200_000
    for year, x in rain.items():
        density = (steps * x / scale) ** (shape - 1) * np.exp(-steps * x / scale) if x else np.zeros(1)
        share = density.mean() * (x / scale) / math.gamma(shape)
        assert spi[year] == pytest.approx(NormalDist().inv_cdf(1 / 12 + 11 / 12 * share), abs=1e-5)
    assert all((r.obs_month, r.n_days, r.n_years) == (3, 3, 12) for r in found)
    assert len(found) == 24 and all(r.spi is None for r in found if r.station == "c")


def test_each_climate_type_occurs(spark):
    warm = lambda low, high: [low + (high - low) * (1 - math.cos(math.pi * (m - 1) / 6)) / 2 for m in range(1, 13)]
    even = lambda mm: [mm] * 12
    summer = lambda wet, dry: [wet if 4 <= m <= 9 else dry for m in range(1, 13)]
    # Made-up mean years: temperature by month, and precipitation in millimetres a day.
    stations = {
        "E": (warm(-30, 5), even(2.0)),
        "BW": (warm(15, 35), even(0.1)),
        "BS": (warm(10, 30), even(1.0)),
        "A": (warm(24, 28), even(8.0)),
        "Cs": (warm(8, 24), summer(0.2, 5.0)),
        "Cw": (warm(8, 24), summer(9.0, 0.3)),
        "Cf": (warm(4, 20), even(3.0)),
        "Ds": (warm(-9, 18), summer(0.5, 4.0)),
        "Dw": (warm(-15, 20), summer(5.0, 0.2)),
        "Df": (warm(-12, 20), even(2.5)),
    }
    rows = [(s, dt.date(2001, m + 1, 3), t[m], p[m]) for s, (t, p) in stations.items() for m in range(12)]
    rows += [("part", dt.date(2001, 1, 3), 5.0, 1.0), ("E", dt.date(2001, 7, 4), 80.0, -5.0)]
    found = {r.station: r for r in climate_type_classification(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {s: r.climate for s, r in found.items()} == {s: s for s in stations} | {"part": None}
    assert tuple(found["part"])[1:] == (None, None, None)
    assert found["Cf"].temp_mean == pytest.approx(12.0)
    assert found["Cf"].prcp_year == pytest.approx(3 * 365.25)
