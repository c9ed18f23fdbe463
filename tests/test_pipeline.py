"""The workflow end to end through a file:// source with one station missing."""

import os

from wxledger.plans import pipeline


def test_missing_observation_table_is_an_error(spark, scratch_dir):
    import pytest

    with pytest.raises(FileNotFoundError):
        pipeline.analyse(spark, os.path.join(scratch_dir, "nowhere"), os.path.join(scratch_dir, "out"))


def test_no_arriving_file_is_an_error(spark, scratch_dir):
    import pytest

    watch = spark.createDataFrame([("USW00000001", True)], "station_ref string, enabled boolean")
    work = os.path.join(scratch_dir, "work")
    with pytest.raises(RuntimeError, match="no station file"):
        pipeline.download_and_prepare(spark, watch, f"file://{scratch_dir}/none/", work, retries=0)
