"""Changes between two published tables of monthly temperatures."""

from wxledger.plans.publication import figure_changes

SCHEMA = "station string, obs_year int, obs_month int, temp_mean double, n_days bigint"


def test_each_kind_of_change(spark):
    published = [("A", 2020, 1, 5.0, 31), ("A", 2020, 2, 6.0, 28), ("A", 2020, 3, 7.0, 30), ("B", 2020, 1, 1.0, 3), (None, 2020, 1, 2.0, 2)]
    updated = [("A", 2020, 1, 5.0 + 1e-9, 31), ("A", 2020, 2, 6.1, 28), ("A", 2020, 3, 7.0, 31), ("C", 2020, 1, 4.0, 9), (None, 2020, 1, 2.0, 2)]
    changes = figure_changes(spark.createDataFrame(published, SCHEMA), spark.createDataFrame(updated, SCHEMA))
    assert {tuple(row) for row in changes.collect()} == {
        ("A", 2020, 2, "revised", 6.0, 6.1, 28, 28),
        ("A", 2020, 3, "revised", 7.0, 7.0, 30, 31),
        ("B", 2020, 1, "withdrawn", 1.0, None, 3, None),
        ("C", 2020, 1, "new", None, 4.0, None, 9),
    }


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert figure_changes(empty, empty).count() == 0
