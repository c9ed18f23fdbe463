"""Documents that share most of their word n-grams, by prefixes of adaptive length.

The shingles of all documents are put in one order, rare ones first.  Two similar documents
share a shingle near the start of both, and with a start that is k longer they share k + 1.
So each document chooses how long its prefix is: the longer, the more of it must be shared
before full sets are compared, which pays where many documents share its rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.common import KeyFilter, stored
from wxledger.llm.similar import folded, set_classes, shingle_set, similar_groups, with_groups
from wxledger.session import read_table

RUN = 4  # words in a shingle
PERCENT = 85  # least similarity of linked documents

#: Most shared shingles that a prefix may ask for.
MOST = 8

#: What comparing two full sets costs, in looks at a shared shingle.
COMPARISON = 20

#: Counters that tell rare shingles from frequent ones.  Shingles that share a counter only
#: make the order less sharp.
COUNTERS, PARTS = 1 << 20, 64


def _frequencies(texts: DataFrame, run: int) -> np.ndarray:
    """How often the shingles of each counter occur in the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, (shingle_set(text.as_py(), run) & np.uint64(COUNTERS - 1)).astype(np.int64), 1)
        if counts.any():
            yield packed(dict(enumerate(counts.reshape(PARTS, -1))))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), np.int64)
        if sums:
            yield packed(sums)

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        columns = [pa.array(list(parts), pa.int32()), pa.array([c.tobytes() for c in parts.values()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "counts"])

    schema = "part int, counts binary"
    found = texts.select("text").mapInArrow(counted, schema).repartition("part").mapInArrow(summed, schema).collect()
    out = np.zeros((PARTS, COUNTERS // PARTS), np.int64)
    for row in found:
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return out.reshape(-1)


def _sharing(starts: np.ndarray, marks: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Which documents of a block share as many prefix shingles as the shorter prefix asks for.

    The marks of each are the number it asks for and its prefix.
    """
    asked = marks[starts[:-1]]
    holder = np.repeat(np.arange(len(asked)), np.diff(starts))
    prefix = np.ones(len(marks), bool)
    prefix[starts[:-1]] = False
    holder, shingles = holder[prefix], marks[prefix]
    own_starts = starts - np.arange(len(starts))
    order = np.argsort(shingles, kind="stable")
    numbers = np.unique(shingles, return_inverse=True)[1]
    ends = np.cumsum(np.bincount(numbers, minlength=1))
    counts = np.bincount(numbers, minlength=1)
    holders = holder[order]

    def alike(own: np.ndarray) -> np.ndarray:
        shared = np.zeros((len(own), len(asked)), np.int32)
        for row, i in enumerate(own.tolist()):
            for number in numbers[own_starts[i] : own_starts[i + 1]].tolist():
                shared[row, holders[ends[number] - counts[number] : ends[number]]] += 1
        return shared >= np.minimum(asked[own][:, None], asked[None])

    return alike


def ngram_groups(docs: DataFrame, run: int = RUN, percent: int = PERCENT) -> DataFrame:
    """Group documents by links between those that share most of their runs of words.

    ``docs`` has doc_id and text.  Two documents are linked when their sets of runs of
    ``run`` words have a similarity (intersection by union) of ``percent`` or more.  Words
    are separated by ASCII white space, and A to Z count as lower case.  Texts with fewer
    words are one run; null, empty and blank texts are linked with nothing.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    Rows with equal doc_id are each returned.  Other columns don't matter.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    frequencies = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, run))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = pa.list_(pa.int64())
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), run)
                counts = frequencies.value[(shingles & np.uint64(COUNTERS - 1)).astype(np.int64)]
                least = -(-len(shingles) * percent // 100)  # what a similar document shares with this one
                order = np.lexsort((shingles, counts))[: len(shingles) - least + min(MOST, least)]
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), folded(shingles),
                             shingles[order].view(np.int64)))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.binary(), lists, lists))]
            names = ["doc_id", "size", "digest", "fold", "prefix"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    schema = "doc_id long, size long, digest binary, fold array<long>, prefix array<long>"
    signatures = stored(texts.mapInArrow(prefixes, schema), "prefixes")
    classes = set_classes(signatures)
    standing = signatures.filter("size > 0").join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"
    )
    standing = stored(standing.drop("digest"), "standing_prefixes")

    # Only shingles that several prefixes hold can bring documents together.
    counts = standing.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
    counts = stored(counts.filter("n > 1"), "shared_shingles")
    maybe = KeyFilter(counts, "shingle")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [x.values.to_numpy() for x in batch["prefix"]]
            places = [np.flatnonzero(maybe(prefix)) for prefix in prefixes]
            columns = [np.repeat(batch[c].to_numpy(), list(map(len, places))) for c in ("doc_id", "size")]
            none = np.zeros(0, np.int64)
            columns += [np.concatenate([none, *places]), np.concatenate([none, *(p[at] for p, at in zip(prefixes, places))])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "size", "place", "shingle"])

    entries = standing.select("doc_id", "size", "prefix").mapInArrow(
        placed, "doc_id long, size long, place long, shingle long"
    )
    entries = stored(entries.join(counts, "shingle"), "prefix_entries")
    least = F.ceil(F.col("size") * percent / 100)

    # A prefix that asks for k shared shingles meets at most a k-th of its matches as candidates.
    def cost(asked: int):
        matches = F.sum(F.when(F.col("place") < F.col("size") - least + asked, F.col("n") - 1).otherwise(0))
        return F.when(F.first(least) >= asked, F.struct((matches * (1 + COMPARISON / asked)).alias("cost"), F.lit(asked).alias("asked")))

    asked = entries.groupBy("doc_id").agg(F.array_min(F.array(*[cost(k + 1) for k in range(MOST)]))["asked"].alias("asked"))
    chosen = entries.join(asked, "doc_id").filter(F.col("place") < F.col("size") - least + F.col("asked"))
    first = F.col("place") <= F.col("size") - least
    chosen = stored(chosen.select("doc_id", "size", "shingle", "asked", first.alias("first")), "chosen_prefixes")

    marks = chosen.groupBy("doc_id").agg(
        F.concat(F.array(F.first("asked").cast("long")), F.collect_list("shingle")).alias("marks")
    )

    # Similar documents share one of the shingles that a prefix asking for one has, and their
    # sizes lie in the same class or in neighbouring ones.
    step = math.log(100 / percent) * (1 + 1e-9)
    kind = F.floor(F.log("size") / step)
    meeting = chosen.withColumn("kind", F.explode(F.array(kind, kind + 1)))
    # Shingles with the same documents count as one key.
    own = F.when(F.col("first"), F.xxhash64("doc_id").cast("decimal(38,0)"))
    holders = meeting.groupBy("shingle", "kind").agg(
        F.count("*").alias("n"), F.min("asked").alias("least"), F.count(own).alias("n_first"), F.sum(own).alias("who")
    )
    # A document that shares fewer shingles than it asks for needs a partner that asks for less.
    key = F.struct(F.least("asked", "least").alias("needs"), F.xxhash64("n_first", "who").alias("key"))
    keyed = (
        meeting.join(holders.filter("n > 1"), ["shingle", "kind"])
        .groupBy("doc_id")
        .agg(F.size(F.collect_set("shingle")).alias("shared"), F.collect_set(F.when(F.expr("first AND n_first > 1"), key)).alias("keys"))
        .withColumn("keys", F.array_distinct(F.expr("transform(filter(keys, k -> k.needs <= shared), k -> k.key)")))
        .filter(F.size("keys") > 0)
        .select("doc_id", "keys")
    )
    together = standing.drop("prefix").join(keyed, "doc_id").join(marks, "doc_id")
    labels = similar_groups(together, texts, run, percent, _sharing)
    return with_groups(signatures, classes, labels)


def document_ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents in the documents table that share most of their runs of four words."""
    return ngram_groups(read_table(spark, tables_dir, "documents"))
