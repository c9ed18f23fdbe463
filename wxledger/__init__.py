"""wxledger: daily weather-station analytics on Apache Spark.

The package turns landed station files (one row per delivered data line) into
typed daily observations and runs the climate analyses over them.  Every public
function takes and returns DataFrames or Columns, so steps compose with
``DataFrame.transform`` and stay lazy until the caller acts.

Layout:

* ``functions``  - Column-level helpers (text parsing, calendar, labels, geodesy).
* ``sources``    - table loading, CSV discovery and scanning, fetching, sinks.
* ``operators``  - DataFrame -> DataFrame analyses and cleaning steps.
* ``plans``      - multi-step jobs that write tables (ingest, export, analysis run).
* ``streaming``  - Structured Streaming versions of the ingest and monitors.
* ``models``     - Spark ML models trained on the observation tables.
* ``jobs``       - one function per named job, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    # Python functions run on executors (Arrow UDFs, mapInPandas) are pickled by
    # value, so executors need no installed copy of this package.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
