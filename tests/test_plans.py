"""Physical plan shapes: shuffles where expected, pushdown, no Python on hot paths."""

from wxledger import jobs
from wxledger.operators import analyses, cleaning, deliveries
from wxledger.session import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_stage_with_pruned_scan(spark, small_dir):
    obs = cleaning.observations_from_deliveries(read_table(spark, small_dir, "station_daily"))
    text = plan(obs)
    assert "Exchange" not in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text
    assert "ReadSchema: struct<station:string,date:string,prcp:string,tmax:string,tmin:string>" in text


def test_monthly_analysis_has_partial_aggregation(spark, small_dir):
    monthly = jobs.monthly_temperature(spark, small_dir)
    text = plan(monthly)
    assert text.count("HashAggregate") >= 2 or "ObjectHashAggregate" in text
    assert "ArrowEvalPython" not in text


def test_current_values_combine_before_each_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        latest = deliveries.latest_observations(
            read_table(spark, small_dir, "station_daily"), read_table(spark, small_dir, "fetch_log")
        )
        text = plan(latest)
        # Two levels (delivery, then day) over rows that moved and were sorted once;
        # the fetch log arrives by broadcast.
        assert text.count("Exchange hashpartitioning") == 1
        assert text.count(" Sort [") == 1
        assert text.count("partial_max") >= 2
        assert "BroadcastHashJoin" in text
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    obs = cleaning.observations_from_deliveries(read_table(spark, small_dir, "station_daily"))
    a = sorted(tuple(r) for r in analyses.monthly_temperature(obs).collect())
    b = sorted(tuple(r) for r in analyses.monthly_temperature(obs.repartition(13, "obs_day")).collect())
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        assert ra[:3] == rb[:3] and ra[-1] == rb[-1]
        assert abs(ra[3] - rb[3]) < 1e-9


def test_group_counts_add_up(spark, small_dir):
    obs = cleaning.observations_from_deliveries(read_table(spark, small_dir, "station_daily"))
    n = obs.count()
    assert sum(r.n_obs for r in analyses.monthly_temperature(obs).collect()) == n
    assert sum(r.n_obs for r in analyses.seasonal_summary(obs).collect()) == n
    for r in analyses.monthly_temperature(obs).collect():
        assert r.temp_min <= r.temp_mean + 1e-9 and r.temp_mean <= r.temp_max + 1e-9


def test_station_days_are_dealt_into_more_parts_as_the_stored_tables_grow(spark, mid_dir, monkeypatch):
    tables = read_table(spark, mid_dir, "station_daily"), read_table(spark, mid_dir, "fetch_log")
    expected = deliveries.latest_observations(*tables)
    monkeypatch.setattr(deliveries, "PART_BYTES", 20_000)
    latest = deliveries.latest_observations(*tables)
    assert latest.rdd.getNumPartitions() > 40 > expected.rdd.getNumPartitions()
    assert latest.exceptAll(expected).isEmpty() and latest.count() == expected.count()


def test_large_parts_of_station_days_are_not_joined_again(spark, mid_dir, monkeypatch):
    tables = read_table(spark, mid_dir, "station_daily"), read_table(spark, mid_dir, "fetch_log")
    monkeypatch.setattr(deliveries, "PART_BYTES", 20_000)
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        assert 40 < deliveries.latest_observations(*tables).rdd.getNumPartitions() < 400
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_a_large_fetch_log_is_joined_in_parts_that_grow_in_number(spark, mid_dir, monkeypatch):
    tables = read_table(spark, mid_dir, "station_daily"), read_table(spark, mid_dir, "fetch_log")
    expected = deliveries.dated_deliveries(*tables)
    monkeypatch.setattr(deliveries, "PART_BYTES", 20_000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        dated = deliveries.dated_deliveries(*tables)
        assert dated.rdd.getNumPartitions() > 20
        assert dated.exceptAll(expected).isEmpty() and dated.count() == expected.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
