"""Quality control of the current table: faulty values, their number per rule, and a table without them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wxledger.operators.quality import faulty_values, without_faulty


def quality_control_run(latest: DataFrame, out_dir: str) -> DataFrame:
    """Write ``faulty``, ``faulty_per_rule`` and ``cleaned`` under ``out_dir``, which must
    be new, and return the faulty values.  The current table is resolved once, into ``current``."""
    read = latest.sparkSession.read
    latest.write.parquet(f"{out_dir}/current")
    current = read.parquet(f"{out_dir}/current")
    faulty_values(current).write.parquet(f"{out_dir}/faulty")
    faulty = read.parquet(f"{out_dir}/faulty")
    faulty.groupBy("element", "rule").count().write.parquet(f"{out_dir}/faulty_per_rule")
    without_faulty(current, faulty).write.parquet(f"{out_dir}/cleaned")
    return faulty
