"""The runs of the workflow as commands.

``python -m wxledger.workflow prepare WATCH_LIST BASE_URL WORK_DIR`` fetches the files of the
watched stations, merges them and writes the clean table to ``WORK_DIR/obs``.
``analyse OBS OUT`` and ``sample OBS OUT`` work on that table, and ``csv CSV OUT`` does both for
a table kept as headed CSV.  OUT and the folders in WORK_DIR must not exist yet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wxledger.plans import pipeline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m wxledger.workflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    commands = parser.add_subparsers(dest="command", required=True)
    prepare = commands.add_parser("prepare", help="fetch, merge and clean the watched stations' files")
    prepare.add_argument("watch_list", help="Parquet table with station_ref and enabled")
    prepare.add_argument("base_url", help="URL before each <station>.csv, with its last slash")
    prepare.add_argument("work_dir", help="folder that all executors share")
    for name, text in (("analyse", "all analyses of a clean table"), ("sample", "a seeded sample per station"),
                       ("csv", "analyses and sample of a clean table kept as CSV")):
        command = commands.add_parser(name, help=text)
        command.add_argument("obs")
        command.add_argument("out")
        if name != "analyse":
            command.add_argument("--fraction", type=float, default=0.05)
            command.add_argument("--seed", type=int, default=42)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wxledger {args.command}").getOrCreate()
    match args.command:
        case "prepare":
            pipeline.download_and_prepare(spark, spark.read.parquet(args.watch_list), args.base_url, args.work_dir)
        case "analyse":
            pipeline.analyse(spark, args.obs, args.out)
        case "sample":
            pipeline.sample(spark, args.obs, args.out, args.fraction, args.seed)
        case "csv":
            pipeline.analyse_and_sample_csv(spark, args.obs, args.out, args.fraction, args.seed)


if __name__ == "__main__":
    main()
