"""Property tests: Spark's cell and date parsing against plain-Python readings."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wxledger.functions.parsing import cell_class, measure_value, strict_date

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def python_measure(cell):
    if cell is None:
        return None
    t = cell.strip(" ")
    return float(t) if NUMBER.fullmatch(t) else None


def python_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


cells = st.one_of(
    st.none(),
    st.sampled_from(["", "   ", "NaN", "nan", "NA", " na ", "TMAX", "-9999", "285.0", "  -30", ".5", "5.", "1e5"]),
    st.integers(-100000, 100000).map(str),
    st.floats(-1e4, 1e4, allow_nan=False).map(lambda f: f"{f:.2f}"),
    st.tuples(st.integers(0, 3), st.integers(-999, 999), st.integers(0, 3)).map(
        lambda t: " " * t[0] + str(t[1]) + " " * t[2]
    ),
    st.text(alphabet="0123456789.-+ eE", max_size=6),
)

dates = st.one_of(
    st.none(),
    st.tuples(st.integers(1, 2100), st.integers(0, 14), st.integers(0, 32)).map(
        lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"
    ),
    st.sampled_from(["DATE", "20200315", "2020-1-05", "2020-02-29", "2019-02-29", " 2020-01-01"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(cells, min_size=1, max_size=40))
def test_measure_cells_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(measure_value("v")).collect()]
    assert got == [python_measure(v) for v in values]
    classes = [r[0] for r in df.select(cell_class("v")).collect()]
    for v, k in zip(values, classes):
        num = python_measure(v)
        if v is None:
            assert k == "absent"
        elif num == -9999.0:
            assert k == "sentinel"
        elif num is not None:
            assert k == "number"
        else:
            assert k in {"empty", "nan", "other"}


@settings(max_examples=20, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_dates_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_date("v")).collect()]
    assert got == [python_date(v) for v in values]
