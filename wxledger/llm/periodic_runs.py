"""Periodic runs: stretches of text that repeat the same words over and over.

A run of period q holds some short block of words in its first q words, and the block
again q words on.  So blocks at regular distances, their lengths powers of two, are looked
up in the window behind them: a wavelet tree over the suffix array gives the next place of
a block from any position on.  Places that overlap much form a progression, of which only
a few can be periods.  Each period found is then extended as far as it holds.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.llm.suffixes import Extensions, WaveletTree, factor_ranks

#: Words of the texts searched together.
TOGETHER = 1 << 18

_PLACE = np.random.default_rng(12).integers(1 << 62, size=64, dtype=np.uint64) * 2 + 1


def _candidates(levels: list[np.ndarray], shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, among them one place in each run with the run's period."""
    n = len(levels[0])
    order = np.argsort(levels[-1]).astype(np.int64)
    tree, extensions = WaveletTree(order), Extensions(levels)
    places, periods = [], []

    def emit(at: np.ndarray, period: np.ndarray) -> None:
        places.append(at)
        periods.append(period)

    step = 1
    while 2 * step - 1 <= n // 2:
        low, high = 2 * step - 1, 4 * step - 2  # the periods looked for now
        # A run's first block comes again at least this many words long.
        again = min(max(shortest - q, q) for q in range(low, min(high, max(low, shortest)) + 1)) - step + 1
        level = min(max(1, again).bit_length() - 1, len(levels) - 1)
        size, ranks = 1 << level, levels[level]
        ends = np.cumsum(np.bincount(ranks))
        at = np.arange(0, n, step)
        end = ends[ranks[at]]
        begin = end - np.bincount(ranks)[ranks[at]]
        several = end - begin > 1
        at, begin, end = at[several], begin[several], end[several]
        found = tree.successor(begin, end, at + low)
        while True:
            near = (found >= 0) & (found <= at + high)
            at, begin, end, found = at[near], begin[near], end[near], found[near]
            if not len(at):
                break
            emit(at, found - at)
            after = tree.successor(begin, end, found + 1)
            gap = after - found
            dense = (after >= 0) & (gap <= size // 2)
            if dense.any():
                # Both the block and its places here lie in stretches of period ``gap``.
                i, o, g = at[dense], found[dense], gap[dense]
                begin1, end1 = i - extensions.behind(i, i + g), i + g + extensions.ahead(i, i + g)
                begin2, end2 = o - extensions.behind(o, o + g), o + g + extensions.ahead(o, o + g)
                emit(i, begin2 - begin1)
                emit(i, end2 - end1)
                # Where the stretches touch, each place between them can make a run.
                last = np.minimum(np.minimum(begin2 - begin1, end2 - end1) + g, high)
                count = np.where((begin1 != begin2) & (end1 >= begin2), (last - (o - i)) // g + 1, 0)
                count = np.maximum(count, 0)
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                emit(np.repeat(i, count), np.repeat(o - i, count) + number * np.repeat(g, count))
                after[dense] = tree.successor(begin[dense], end[dense], np.maximum(end2 - size, after[dense]) + 1)
            found = after
        step *= 2
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, period = np.concatenate(places), np.concatenate(periods)
    real = (period > 0) & (at + period < n)
    return at[real], period[real]


def find_runs(words: np.ndarray, shortest: int = 12) -> np.ndarray:
    """All runs of a sequence: rows of start, length and period, sorted by start, then period.

    A run's words equal those one period further on, for its smallest period; it has
    ``shortest`` words or more and two periods at least, and can't be extended.
    """
    if len(words) < shortest:
        return np.zeros((0, 3), np.int64)
    levels = factor_ranks(words)
    at, period = _candidates(levels, shortest)
    extensions = Extensions(levels)
    start = at - extensions.behind(at, at + period)
    length = at + period + extensions.ahead(at, at + period) - start
    long = length >= np.maximum(shortest, 2 * period)
    found = np.stack([start, length, period], axis=1)[long]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # Of several periods of one stretch, the smallest counts.
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _may_repeat(numbers: np.ndarray, size: int) -> bool:
    """Whether some ``size`` words in a row occur twice, as in every run."""
    runs = len(numbers) - size + 1
    if runs < 2:
        return False
    hashes = sum((numbers[k : k + runs] * _PLACE[k % 64] + np.uint64(k)) for k in range(size))
    hashes = np.sort((hashes ^ hashes >> np.uint64(29)) * _PLACE[0])
    return bool((hashes[1:] == hashes[:-1]).any())


def _runs_of_each(texts: list[list[bytes]], shortest: int) -> list[np.ndarray]:
    """The runs of each text; texts are searched together, with words of their own."""
    runs: list[np.ndarray] = [np.zeros((0, 3), np.int64)] * len(texts)
    waiting: list[tuple[int, np.ndarray]] = []

    def search() -> None:
        if not waiting:
            return
        starts = np.cumsum([0, *(len(numbers) for _, numbers in waiting)])
        tops = np.cumsum([0, *(int(numbers.max()) + 1 for _, numbers in waiting)])
        found = find_runs(np.concatenate([x.astype(np.int64) + t for (_, x), t in zip(waiting, tops)]), shortest)
        cuts = np.searchsorted(found[:, 0], starts)
        for (text, _), start, first, end in zip(waiting, starts, cuts, cuts[1:]):
            runs[text] = found[first:end] - np.array([start, 0, 0])
        waiting.clear()

    words = 0
    for i, text in enumerate(texts):
        known: dict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        numbers = np.fromiter(map(known.__getitem__, text), np.uint64, len(text))
        if len(text) < shortest or not _may_repeat(numbers, (shortest + 1) // 2):
            continue
        if words + len(text) > TOGETHER:
            search()
            words = 0
        waiting.append((i, numbers))
        words += len(text)
    search()
    return runs


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find the periodic runs of each text and shorten each to its first period.

    ``docs`` has doc_id and text.  Words are separated by ASCII white space and compared
    as they are.  Returns doc_id, runs (array of start, length and period in words, sorted
    by start, then period) and collapsed: the words that no run repeats, joined by spaces.

    A null, empty or blank text has no runs and an empty ``collapsed``.  Repeated rows are
    each returned.  Other columns don't matter.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            texts = [(text.as_py() or "").encode().split() for text in batch["text"]]
            found, collapsed = _runs_of_each(texts, shortest), []
            for words, runs in zip(texts, found):
                if len(runs):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                collapsed.append(b" ".join(words).decode())
            rows = np.concatenate([np.zeros((0, 3), np.int64), *found])
            offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            structs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(kind.value_type))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(offsets, structs), pa.array(collapsed, pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
