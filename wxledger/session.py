"""Session helpers: table loading and the shared folder for job state."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def source_bytes(df: DataFrame) -> int:
    """Stored size of the tables that ``df`` reads, as Spark knows it from listing their files;
    sources of unknown size count nothing."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    unknown = int(df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes())
    return sum(size for size in sizes if size < unknown)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark expects ``df`` to be small enough to send to every task of a join."""
    expected = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return expected <= df.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    In local mode with no folder configured, a fresh temporary folder is created
    and registered as the checkpoint folder.  On a cluster the setting must be
    present, because executors cannot see a machine-local folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    master = sc.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder all executors share"
        )
    folder = tempfile.mkdtemp(prefix="wxledger-")
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back, for jobs that pass over it repeatedly."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
