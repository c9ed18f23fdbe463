"""Near-duplicate documents from b-bit MinHash signatures.

A document is the set of its runs of five words.  Documents that agree on some band of
minima are candidates.  Two low bits of each minimum, packed, give a first estimate of
their similarity by counting bits; what may be similar enough is confirmed on the full
sets.  Linked documents form components, in which the smallest doc_id stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.common import stored
from wxledger.llm.similar import (
    FOLD,
    folded,
    mixed,
    set_classes,
    shared_keys,
    shingle_set,
    similar_groups,
    with_groups,
)
from wxledger.session import read_table

RUN = 5  # words in a shingle
PERCENT = 75  # least similarity of linked documents

#: A pair at the least similarity shares none of the 48 bands of 5 minima in 2 of a
#: million cases; unrelated documents hardly ever share one.
BANDS, ROWS = 48, 5
MINIMA = BANDS * ROWS

#: Two bits of each minimum, 32 minima in a word.
WORDS = (MINIMA + 31) // 32

#: 4.75 standard errors of the estimate below the least similarity: of a million pairs at
#: that similarity, one is estimated lower.
LEAST_ESTIMATE = PERCENT / 100 - 4.75 * 0.034

#: Bands that link most copies at first; all bands then find those still apart.
FIRST_BANDS = 12

_RANDOM = np.random.default_rng(5)
_FLIP = _RANDOM.integers(1 << 32, size=(MINIMA, 1), dtype=np.uint32)
_TIMES = _RANDOM.integers(1 << 31, size=(MINIMA, 1), dtype=np.uint32) * 2 + 1
_JOIN = _RANDOM.integers(1 << 62, size=(BANDS, ROWS), dtype=np.uint64) * 2 + 1


def _minima(shingles: np.ndarray) -> np.ndarray:
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 1024):
        lowest = np.minimum(lowest, ((values[i : i + 1024] ^ _FLIP) * _TIMES).min(axis=1))
    return lowest


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, digest and fold of each text's set, its band keys and packed low bits."""
    lists = pa.list_(pa.int64())
    for batch in batches:
        sizes, digests, folds, bands, bits = [], [], [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py(), RUN)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            folds.append(folded(shingles))
            if len(shingles):
                lowest = _minima(shingles)
                keys = mixed((lowest.reshape(BANDS, ROWS) * _JOIN).sum(axis=1, dtype=np.uint64))
                low = np.zeros(WORDS * 32, np.uint64)
                low[:MINIMA] = (lowest ^ (lowest >> 15)) & 3
                packed = (low.reshape(WORDS, 32) << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
                bands.append(keys.view(np.int64))
                bits.append(packed.view(np.int64))
            else:
                bands.append([])
                bits.append([])
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
        columns += [pa.array(x, lists) for x in (folds, bands, bits)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "size", "digest", "fold", "keys", "marks"])


def _estimate(a: str, b: str) -> Column:
    """Similarity from the share of equal two-bit minima, a quarter of which agree by chance."""
    differing = F.lit(0)
    for i in range(WORDS):
        word = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        fields = word.bitwiseOR(F.shiftrightunsigned(word, 1)).bitwiseAND(0x5555555555555555)
        differing = differing + F.bit_count(fields)
    return ((1 - differing / MINIMA) - 0.25) / 0.75


def _likely(a: str, b: str) -> Column:
    return _estimate(a, b) >= LEAST_ESTIMATE


def _screen(starts: np.ndarray, bits: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The same estimate between some documents and all of a block."""
    bits = bits.view(np.uint64).reshape(-1, WORDS)

    def alike(own: np.ndarray) -> np.ndarray:
        differing = np.zeros((len(own), len(bits)), np.int64)
        for k in range(WORDS):
            word = bits[own, k][:, None] ^ bits[None, :, k]
            differing += np.bitwise_count((word | word >> np.uint64(1)) & np.uint64(0x5555555555555555))
        return (0.75 - differing / MINIMA) / 0.75 >= LEAST_ESTIMATE

    return alike


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Find groups of near-duplicate texts; ``docs`` has doc_id and text.

    Two documents are linked when their sets of five-word runs have a similarity
    (intersection by union) of 0.75 or more.  Words are separated by ASCII white space,
    and A to Z count as lower case.  Texts with fewer than five words are one run; null,
    empty and blank texts are linked with nothing.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and
    kept (whether the document is that one).  Rows with equal doc_id are each returned.

    In a large group of near copies not every pair is confirmed, as one link is enough to
    join two components.  A few bands first link each document with the smallest of its
    buckets.  Of the buckets that still hold several components, each document outside the
    main one is confirmed with the most similar documents of other components, then with
    more of them, until every candidate between components has been.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, size long, digest binary, fold array<long>, keys array<long>, marks array<long>"
    signatures = stored(texts.mapInArrow(_signed, schema), "signatures")
    classes = set_classes(signatures)
    standing = signatures.filter("size > 0").join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"
    )
    labels = similar_groups(
        shared_keys(standing.drop("digest")), texts, RUN, PERCENT, _screen, _likely, first_keys=FIRST_BANDS
    )
    return with_groups(signatures, classes, labels).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
