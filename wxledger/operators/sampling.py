"""Repeatable stratified sampling without replacement.

Each station (a null station too) is a stratum and keeps exactly
``round_half_even(fraction * n)`` of its n rows.  Rows are ranked by a seeded
hash of their content, so the draw does not depend on partitioning or file
order, and identical rows are interchangeable.

A station may hold a large share of all rows, so the ranking never sorts a whole
stratum in one task: rows are first counted per (station, hash bucket), the
cumulative counts locate the bucket holding each stratum's cut-off, every row in
a lower bucket is taken, and only the rows of that one boundary bucket are
ranked exactly.  Cut-offs, one per station, go to every task, so other rows stay where
they are.  The boundary bucket holds about n / 1024 of a stratum's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets per stratum (top bits of the 64-bit row hash).
BUCKET_BITS = 10


def _row_hash(df: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_observations(
    obs: DataFrame, fraction: float = 0.05, seed: int = 42, by: str = "station"
) -> DataFrame:
    """A seeded sample of ``obs`` with exactly round-half-even(fraction * n) rows of
    each ``by`` stratum; the columns are unchanged."""
    cols = obs.columns
    hashed = obs.withColumn("_h", _row_hash(obs, seed)).withColumn(
        "_b", F.shiftrightunsigned("_h", 64 - BUCKET_BITS)
    )
    per_bucket = hashed.groupBy(by, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(by).orderBy("_b")
    cum = per_bucket.select(
        by,
        "_b",
        "_n",
        (F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("_upto"),
        F.sum("_n").over(Window.partitionBy(by)).alias("_total"),
    ).withColumn("_k", F.bround(F.col("_total") * F.lit(fraction), 0).cast("long"))
    # Boundary bucket per stratum: the first whose cumulative count reaches k.
    boundary = (
        cum.where((F.col("_upto") >= F.col("_k")) & (F.col("_k") > 0))
        .groupBy(by)
        .agg(F.min(F.struct("_b", "_upto", "_n", "_k")).alias("_cut"))
        .select(
            F.col(by).alias("_key"),
            F.col("_cut._b").alias("_cut_b"),
            (F.col("_cut._k") - (F.col("_cut._upto") - F.col("_cut._n"))).alias("_need"),
        )
    )
    joined = hashed.join(F.broadcast(boundary), hashed[by].eqNullSafe(boundary["_key"]))
    below = joined.where(F.col("_b") < F.col("_cut_b")).select(*cols)
    edge = joined.where(F.col("_b") == F.col("_cut_b"))
    rank = F.row_number().over(
        Window.partitionBy(by, "_b").orderBy("_h", *[F.col(c).asc_nulls_first() for c in cols])
    )
    at_edge = edge.withColumn("_r", rank).where(F.col("_r") <= F.col("_need")).select(*cols)
    return below.unionByName(at_edge)
