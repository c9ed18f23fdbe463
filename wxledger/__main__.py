"""Run a named job and write its result: ``python -m wxledger JOB TABLES_DIR OUT``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master, memory
and ``spark.checkpoint.dir`` are set the usual way (spark-submit or defaults).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wxledger import jobs


def job_names() -> list[str]:
    """Public jobs of ``wxledger.jobs``: functions taking (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith(("_", "load_")) or fn.__module__ != jobs.__name__ or name == "report":
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wxledger", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder of Parquet tables (station_daily, fetch_log, ...)")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--overwrite", action="store_true", help="replace OUT if it exists")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wxledger {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
