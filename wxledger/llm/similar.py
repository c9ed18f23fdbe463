"""Groups of similar documents, found without a look at every pair.

Documents that some key brings together are candidates.  One link joins two groups, so
members of a group need no further look at each other: each key first ties its documents to
the smallest of them, and what is still apart is then compared within tasks.  There a fold
of each set, one bit for the parity of all shingles that fall on it, bounds how similar two
sets can be, so that hardly any pair is confirmed in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxledger.llm.common import KeyFilter, kept_in_worker, stored
from wxledger.llm.components import components

#: 64-bit words of a fold.
FOLD = 32

#: Documents of other groups that one is confirmed with at first, and how many times as
#: many follow each time.
NEAREST, WIDER = 16, 256

#: Documents that one task compares with as many others.
BLOCK = 1 << 15

#: Pairs compared at a time.
PAIRS = 1 << 20

MAX_KNOWN = 200_000  # word hashes kept in a worker's table

_PLACE = np.random.default_rng(5).integers(1 << 62, size=16, dtype=np.uint64) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, A to Z in lower case."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits well spread."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, run: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``run`` words in a text.

    A text with fewer words is one run; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    known = kept_in_worker("word hashes", WordHashes)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if len(words) < run:
        return mixed((hashes * _PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    runs = len(words) - run + 1
    return np.unique(mixed(sum(hashes[k : k + runs] * _PLACE[k] for k in range(run))))


def folded(shingles: np.ndarray) -> np.ndarray:
    """The fold of a set: each differing bit of two folds needs a shingle that only one set has."""
    odd = np.bincount((shingles >> np.uint64(8) & np.uint64(FOLD * 64 - 1)).astype(np.int64), minlength=FOLD * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _possible(size_a, size_b, differing, percent: int):
    """Whether sets can be so similar when ``differing`` shingles at least are in one of them only."""
    return (size_a + size_b - differing) * (100 + percent) >= (size_a + size_b) * (2 * percent)


def _close(pairs: DataFrame, standing: DataFrame, percent: int, alike: Callable[[str, str], Column]) -> DataFrame:
    """The pairs (a, b) that may be similar enough."""
    facts = standing.select("doc_id", "size", "fold", "marks")
    differing = F.aggregate(
        F.zip_with("fold_a", "fold_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    differing = F.greatest(differing, F.abs(F.col("size_a") - F.col("size_b")))
    return (
        pairs.join(facts.toDF("a", "size_a", "fold_a", "marks_a"), "a")
        .join(facts.toDF("b", "size_b", "fold_b", "marks_b"), "b")
        .filter(alike("marks_a", "marks_b"))
        .filter(_possible(F.col("size_a"), F.col("size_b"), differing, percent))
        .select("a", "b")
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, run: int, percent: int) -> DataFrame:
    """The stored pairs (a, b) whose full sets are similar enough."""
    wanted = KeyFilter(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "doc_id")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted(batch["doc_id"].to_numpy())))
            sets = [shingle_set(text.as_py(), run).view(np.int64) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "set"])

    sets = stored(texts.mapInArrow(full_sets, "doc_id long, set array<long>"), "shingle_sets")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    links = (
        pairs.select("a", "b")
        .join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .filter(shared * 100 >= union * percent)
        .select("a", "b")
    )
    return stored(links, "links")


#: Given the marks of all rows of a block (where each row's begin, and their values),
#: returns a function that tells which of all rows some rows may be similar to.
Screen = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]]


def _nearest_apart(nearest: int, percent: int, screen: Screen):
    """Pairs each document outside its block's main group with the most similar ones of other groups.

    ``more`` tells that a document has further candidates than the ``nearest`` returned.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, outside, sizes, folds, marks in _blocks(batches):
            alike = screen(np.cumsum([0, *map(len, marks)]), np.concatenate(marks))
            asking, step = np.flatnonzero(outside), max(1, PAIRS // len(ids))
            for i in range(0, len(asking), step):
                own = asking[i : i + step]
                row, other = np.nonzero(alike(own) & (labels[own][:, None] != labels[None]))
                here = own[row]
                differing = np.abs(sizes[here] - sizes[other])
                close = _possible(sizes[here], sizes[other], differing, percent)
                row, other, here = row[close], other[close], here[close]
                differing = np.zeros(len(row), np.int64)
                for k in range(FOLD):
                    differing += np.bitwise_count(folds[here, k] ^ folds[other, k])
                close = _possible(sizes[here], sizes[other], differing, percent)
                row, other, here, differing = row[close], other[close], here[close], differing[close]
                # Of each document's candidates, the nearest.
                order = np.lexsort((differing / (sizes[here] + sizes[other]), row))
                row, other, here = row[order], other[order], here[order]
                counts = np.bincount(row, minlength=len(own))
                kept = np.arange(len(row)) - (np.cumsum(counts) - counts)[row] < nearest
                a, b, more = ids[here[kept]], ids[other[kept]], counts[row[kept]] > nearest
                columns = [np.minimum(a, b), np.maximum(a, b), more]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "more"])

    return pairs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Ids, groups, outside flags, sizes, folds and marks of each block; its rows come together."""
    block, parts = None, []

    def whole() -> tuple:
        *arrays, marks = zip(*parts)
        return *(np.concatenate(x) for x in arrays), [m for part in marks for m in part]

    for batch in batches:
        blocks = batch["block"].to_numpy()
        columns = (
            batch["doc_id"].to_numpy(),
            batch["component"].to_numpy(),
            batch["outside"].to_numpy(zero_copy_only=False),
            batch["size"].to_numpy(),
            batch["fold"].flatten().to_numpy().view(np.uint64).reshape(-1, FOLD),
            [marks.values.to_numpy() for marks in batch["marks"]],
        )
        cuts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        for first, end in zip(cuts, cuts[1:]):
            if first == end:
                continue
            if blocks[first] != block:
                if parts:
                    yield whole()
                block, parts = blocks[first], []
            parts.append(tuple(x[first:end] for x in columns))
    if parts:
        yield whole()


def _apart(placed: DataFrame) -> DataFrame:
    """Members of the keys that hold several groups, in blocks of bounded size.

    ``placed`` has doc_id, component and keys.  The documents of a larger key are cut into
    parts, and every two of them meet in a block.
    """
    members = placed.select("doc_id", "component", F.explode("keys").alias("key"))
    split = (
        members.groupBy("key", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(
            F.max_by("component", F.struct("n", "component")).alias("main"),
            F.sum("n").alias("n"),
            F.count("*").alias("kinds"),
        )
        .filter("kinds > 1")
        .select("key", "main", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    return (
        members.join(split, "key")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("parts = 1 OR part <> other")
        .select(
            "doc_id",
            "component",
            (F.col("component") != F.col("main")).alias("outside"),
            F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        )
    )


def shared_keys(standing: DataFrame) -> DataFrame:
    """The documents that share a key with others, and of their keys those that others may have."""
    keys = standing.select(F.explode("keys").alias("key")).groupBy("key").count().filter("count > 1")
    maybe = KeyFilter(stored(keys.select("key"), "shared_keys"), "key")

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [own[maybe(own)] for own in (x.values.to_numpy() for x in batch["keys"])]
            batch = batch.set_column(batch.schema.get_field_index("keys"), "keys", pa.array(lists, pa.list_(pa.int64())))
            yield batch.filter(pa.array([len(own) > 0 for own in lists], pa.bool_()))

    return standing.mapInArrow(passed, standing.schema)


def similar_groups(
    standing: DataFrame,
    texts: DataFrame,
    run: int,
    percent: int,
    screen: Screen,
    alike: Callable[[str, str], Column] = lambda a, b: F.lit(True),
    first_keys: int = 1 << 30,
) -> DataFrame:
    """Group documents whose sets of ``run`` words have a similarity of ``percent`` or more.

    ``standing`` has doc_id, size and fold of the set, keys (two similar enough documents
    share one) and marks (what ``screen`` and ``alike`` tell pairs by); ``texts`` has doc_id
    and text.  Returns doc_id and component, the smallest doc_id in the group, for documents
    that have links.
    """
    standing = stored(standing, "standing")
    members = standing.select("doc_id", F.explode(F.slice("keys", 1, first_keys)).alias("key"))
    smallest = members.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last"))
    pairs = members.join(smallest.filter("a < last"), "key").filter("a < doc_id")
    pairs = pairs.select("a", F.col("doc_id").alias("b")).distinct()
    links = _confirmed(stored(_close(pairs, standing, percent, alike), "close_pairs"), texts, run, percent)
    labels = stored(components(links), "labels")

    nearest = NEAREST
    while True:
        placed = standing.join(labels.toDF("doc_id", "component"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id")
        )
        apart = stored(_apart(placed), "apart")
        # Groups only grow together, so other documents need no further look.
        standing = stored(standing.join(apart.select("doc_id").distinct(), "doc_id", "left_semi"), "standing")
        blocks = apart.join(standing.drop("keys"), "doc_id").repartition("block").sortWithinPartitions("block")
        pairs = blocks.mapInArrow(_nearest_apart(nearest, percent, screen), "a long, b long, more boolean")
        pairs = stored(pairs.groupBy("a", "b").agg(F.bool_or("more").alias("more")), "close_pairs")
        if pairs.isEmpty():
            break
        links = _confirmed(pairs, texts, run, percent)
        if not links.isEmpty():
            # The groups so far are stars around their label.
            labels = stored(components(labels.toDF("a", "b").union(links)), "labels")
        if pairs.filter("more").isEmpty():
            break
        nearest *= WIDER
    return labels.toDF("doc_id", "component")


def set_classes(signatures: DataFrame) -> DataFrame:
    """digest and class_id: the smallest document of those with equal sets, which stands for all."""
    classes = signatures.filter(F.col("size") > 0).groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    return stored(classes, "set_classes")


def with_groups(signatures: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document."""
    return (
        signatures.select("doc_id", "size", "digest")
        .join(classes, "digest", "left")
        .join(labels.toDF("class_id", "component"), "class_id", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "class_id", "doc_id").alias("component_id"),
        )
    )
