"""Balanced shards of documents, cut by a K-d tree over their metadata.

Documents that share a language, source or length end up in the same shards, and
all shards hold nearly the same number of bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from wxledger.llm.common import stored
from wxledger.session import read_table

#: Each coordinate holds the metadata value in its upper 16 bits and, to order ties,
#: a hash of the document in its lower 32.
VALUE_BITS, TIE_BITS, STEP_BITS = 16, 32, 16

#: A cut is precise enough when the values it can't tell apart hold this share of a shard.
PRECISION = 0.002

#: Rows numbered together in one task when slots are assigned.
SLOT_ROWS = 20_000


def _coordinate(value: Column) -> Column:
    tie = F.shiftright(F.xxhash64("doc_id", value), 64 - TIE_BITS).bitwiseAND((1 << TIE_BITS) - 1)
    return F.shiftleft(value.cast("long"), TIE_BITS).bitwiseOR(tie)


def _category(name: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))), F.lit(1 << VALUE_BITS))


def _weighted_cuts(rows: DataFrame, wanted: dict[int, tuple[str, float]], shard_bytes: float) -> dict[int, int]:
    """For each node, the coordinate below which the wanted share of its bytes lies.

    Each pass sums the bytes by the next 16 bits of the coordinate, distributed, and
    picks the value at which the sum reaches the share; the next pass looks only at
    rows with that value.  Nothing but one row for each node reaches the driver.
    """
    coordinate = F.lit(None).cast("long")
    for node, (dimension, _) in wanted.items():
        coordinate = F.when(F.col("node") == node, F.col(dimension)).otherwise(coordinate)
    rows = rows.filter(F.col("node").isin(list(wanted))).select("node", "size", coordinate.alias("at"))
    # By node: the leading bits found so far, and the bytes still to go below the cut.
    open_nodes, cuts = {node: (0, target) for node, (_, target) in wanted.items()}, {}
    for shift in range(VALUE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        goal, inside = F.lit(None).cast("double"), F.lit(False)
        for node, (prefix, target) in open_nodes.items():
            here = F.col("node") == node
            goal = F.when(here, F.lit(float(target))).otherwise(goal)
            inside = inside | (here & (F.shiftright("at", shift + STEP_BITS) == prefix))
        sums = rows.filter(inside).groupBy("node", F.shiftright("at", shift).alias("value")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("node").orderBy("value"))
        reached = (
            sums.withColumn("upto", upto)
            .filter(F.col("upto") >= goal)
            .groupBy("node")
            .agg(F.min(F.struct("value", "size", "upto")).alias("cut"))
        )
        for row in reached.collect():
            value, size, upto_value = row.cut
            rest = open_nodes[row.node][1] - (upto_value - size)
            if shift == 0 or size <= PRECISION * shard_bytes:
                cuts[row.node] = (value + (2 * rest >= size)) << shift  # whichever side is nearer
            else:
                open_nodes[row.node] = (value, rest)
        open_nodes = {node: x for node, x in open_nodes.items() if node not in cuts}
        if not open_nodes:
            break
    return cuts


def kd_shards(docs: DataFrame, shards: int = 40, categories: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size.

    The tree starts with all documents and all shards.  Each node is split along the
    dimension over which its documents are spread widest, among text length and the
    ``categories``, at the weighted median of their sizes (for an odd number of shards,
    at the nearest fraction), until a leaf is one shard.

    Returns doc_id, size (bytes of the UTF-8 text plus 16), text_crc32, law ('bytes':
    shard sizes are near equal), shard, slot (gapless from 0 in each shard, by doc_id)
    and grown_shard (null: adding a shard moves documents between all shards).

    A null text has no bytes; null metadata is a value of its own.  Repeated rows stay
    repeated.  With fewer documents than shards some shards are empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # 2^16 steps over the logarithm of the length.
    length = F.least(F.log2(F.octet_length(text) + 1.0) * 2048, F.lit(65535)).cast("long")
    dimensions = {"_length": length} | {f"_{name}": _category(name) for name in categories}
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            *[_coordinate(value).alias(name) for name, value in dimensions.items()],
        ),
        "sharding",
    )
    names = list(dimensions)
    tree = _Node(0, shards)
    open_nodes = [tree]
    while open_nodes:
        placed = rows.withColumn("node", tree.first_shard())
        spread = placed.groupBy("node").agg(
            F.sum("size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in names]
        )
        widths = {row.node: row for row in spread.collect()}
        open_nodes = [node for node in open_nodes if node.first in widths and node.shards > 1]
        if not open_nodes:
            break
        wanted = {}
        for node in open_nodes:
            row = widths[node.first]
            node.dimension = max(names, key=lambda d: row[d])
            wanted[node.first] = (node.dimension, row["size"] * (node.shards // 2) / node.shards)
        shard_bytes = sum(row["size"] for row in widths.values()) / shards
        cuts = _weighted_cuts(placed, wanted, shard_bytes)
        for node in open_nodes:
            node.split(cuts[node.first])
        open_nodes = [half for node in open_nodes for half in node.halves]
    return _with_slots(rows.select("doc_id", "size", "text_crc32", tree.first_shard().alias("shard")))


class _Node:
    """Part of the tree: its first shard, the number of its shards, and its cut if it has one."""

    def __init__(self, first: int, shards: int):
        self.first, self.shards = first, shards
        self.dimension, self.cut, self.halves = None, None, ()

    def split(self, cut: int) -> None:
        left = self.shards // 2
        self.cut = cut
        self.halves = (_Node(self.first, left), _Node(self.first + left, self.shards - left))

    def first_shard(self) -> Column:
        """The first shard of the leaf that a row belongs to."""
        if not self.halves:
            return F.lit(self.first)
        left, right = (half.first_shard() for half in self.halves)
        return F.when(F.col(self.dimension) < self.cut, left).otherwise(right)


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0, many groups of a shard at a time."""
    groups = 1 + rows.count() // SLOT_ROWS
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "_group")
        .count()
        .select("shard", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("doc_id")) - 1
    return (
        rows.withColumn("_within", within)
        .join(starts, ["shard", "_group"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("_start") + F.col("_within")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table in 40 shards."""
    return kd_shards(read_table(spark, tables_dir, "documents"))
