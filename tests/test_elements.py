"""Snow, wind, degree-day and retry summaries on a few rows made up for the tests."""

from datetime import date, datetime

from wxledger.operators.climatology import growing_degree_days

LONG = "station string, obs_date date, element string, value double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_cold_days_add_no_degree_days(spark):
    days = [("a", date(2020, 5, 1), 12.5), ("a", date(2020, 5, 2), 4.0), ("a", date(2020, 5, 3), None)]
    latest = spark.createDataFrame(days, "station string, obs_date date, temp_c double")
    assert rows(growing_degree_days(latest)) == [("a", 2020, 2.5, 2)]
