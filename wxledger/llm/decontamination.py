"""Benchmark items found in documents, also where words were changed.

Edit distance is costly to search by.  A random walk that reads a text and now and then
stays on a word (the CGK embedding) turns few edits into few differing positions.  Items
and windows of their size are embedded with the same random choices, and those that agree
on a few sampled positions are candidates.  Repeating this finds nearly every item within
the allowed edits; an exact edit distance then confirms each one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.session import read_table

#: Words of an item that may be inserted, deleted or changed.
MAX_EDITS = 0.2

#: Embeddings of each window, and the positions sampled from each.
REPEATS, SAMPLED = 40, 2

#: Items searched for in one pass over the documents, by bytes of their text.
BLOCK_BYTES = 8 << 20

RUN = 3  # words that an item and its copy must share in a row, at most

MATCH = "doc_id long, item_id long, first_word long, n_words long, edits long"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _run_codes(words: np.ndarray, run: int) -> np.ndarray:
    """A number for each run of word numbers, the same for the same run."""
    codes = np.zeros(max(0, len(words) - run + 1), np.uint64)
    for k in range(run):
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(codes)].astype(np.uint64)
    return codes


def edit_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between an item and any part of a text, and where that part lies."""
    steps = np.arange(len(text) + 1)
    # Costs and starts share a number, so that the smallest cost keeps its start.
    scale = len(text) + 1
    best = steps.copy()
    for i, word in enumerate(item, 1):
        changed = best[:-1] + scale * (text != word)
        row = np.concatenate([[i * scale], np.minimum(changed, best[1:] + scale)])
        best = np.minimum.accumulate(row - steps * scale) + steps * scale
    end = int(np.argmin(best // scale))
    return int(best[end] // scale), int(best[end] % scale), end


class ItemIndex:
    """Items by length, with the hash tables of their embeddings."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 7):
        self.numbers: dict[bytes, int] = {}
        by_length = defaultdict(list)
        for item_id, text in items:
            words = _words(text)
            if words:
                numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
                by_length[len(words)].append((item_id, numbers))
        random = np.random.default_rng(seed)
        self.salts = random.integers(1 << 62, size=REPEATS, dtype=np.uint64) * 2 + 1
        self.lengths = {}
        #: run size: sorted codes of the items' runs, and the item lengths for each code
        runs = defaultdict(lambda: defaultdict(set))
        for length, group in by_length.items():
            edits = int(length * MAX_EDITS)
            run = min(RUN, length // (edits + 1))
            for _, numbers in group:
                for code in _run_codes(numbers, run).tolist():
                    runs[run][code].add(length)
            # Sampled steps of the walk, which takes two steps for each word on average.
            sampled = np.sort(random.integers(0, 2 * length, size=(REPEATS, SAMPLED)), axis=1)
            tables = defaultdict(list)
            keys = self._keys(np.stack([numbers for _, numbers in group]), sampled)
            for i, own in enumerate(keys):
                for key in own.tolist():
                    tables[key].append(i)
            self.lengths[length] = (group, edits, run, sampled, tables)
        self.runs = {run: (np.array(sorted(codes), np.uint64), codes) for run, codes in runs.items()}

    def _keys(self, windows: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Keys of the windows' embeddings: a row for each window, a column for each repeat."""
        n, length = windows.shape
        padded = np.concatenate([windows, np.full((n, 1), -1)], axis=1).astype(np.uint64)
        at = np.zeros((n, REPEATS), np.int64)
        keys = np.zeros((n, REPEATS), np.uint64) + self.salts
        rows = np.arange(n)[:, None]
        for step in range(int(sampled.max()) + 1):
            word = padded[rows, at]
            for k in range(SAMPLED):
                here = sampled[:, k] == step
                if here.any():
                    keys[:, here] = (keys[:, here] ^ word[:, here]) * np.uint64(0xD6E8FEB86659FD93)
                    keys[:, here] ^= keys[:, here] >> np.uint64(32)
            # One random bit for each repeat, step and word: go on, or read the word again.
            coin = (word + np.uint64(step * 0x632BE5AB + 1)) * self.salts
            at = np.minimum(at + ((coin >> np.uint64(60)) & np.uint64(1)).astype(np.int64), length)
        return keys

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Items in a text: item_id, first word, number of words and edits."""
        words = _words(text)
        numbers = np.fromiter(map(self.numbers.get, words, [0] * len(words)), np.int64, len(words))
        found = []
        for run, (codes, lengths) in self.runs.items():
            own = _run_codes(numbers, run)
            at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
            hits = np.flatnonzero(codes[at] == own)
            by_length = defaultdict(list)
            for hit, code in zip(hits.tolist(), own[hits].tolist()):
                for length in lengths[code]:
                    by_length[length].append(hit)
            for length, places in by_length.items():
                found += self._search_length(numbers, length, np.array(places))
        return found

    def _search_length(self, numbers: np.ndarray, length: int, hits: np.ndarray) -> list[tuple[int, int, int, int]]:
        group, edits, run, sampled, tables = self.lengths[length]
        # Each edit breaks as many runs as a run has words: a window with fewer runs of
        # items than remain can't hold an item.
        least = max(1, length - run + 1 - edits * run)
        if len(hits) < least:
            return []
        near = np.unique((hits[:, None] - np.arange(length + edits - run + 1)).ravel())
        shared = np.searchsorted(hits, near + length + edits - run + 1) - np.searchsorted(hits, near)
        starts = near[shared >= least]
        if not len(starts):
            return []
        around = np.concatenate([np.zeros(length + edits, np.int64), numbers, np.zeros(length + edits, np.int64)])
        windows = np.lib.stride_tricks.sliding_window_view(around, length)[starts + length + edits]
        candidates = defaultdict(set)
        for start, keys in zip(starts.tolist(), self._keys(windows, sampled).tolist()):
            for key in keys:
                for i in tables.get(key, ()):
                    candidates[i].add(start)
        found = set()
        for i, places in candidates.items():
            item_id, item = group[i]
            done = free = 0
            for start in sorted(places):
                if start < done:
                    continue
                low = max(free, start - edits)
                done = start + length // 2
                cost, first, end = edit_distance(item, numbers[low : done + length + edits])
                if cost <= edits:
                    found.add((item_id, low + first, end - first, cost))
                    done = free = low + end
        return sorted(found)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").filter("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Find benchmark items in documents; ``docs`` has doc_id and text, ``items`` item_id and text.

    An item is found where a fifth of its words at most were inserted, deleted or changed;
    words are separated by white space, and A to Z count as lower case.  Returns a row for
    each place: doc_id, item_id, first_word, n_words and edits.

    Items are sent to the tasks in blocks of bounded size, with one pass over the
    documents for each, and documents aren't shuffled.  Null and empty texts hold no
    items, and null and empty items are in no text.  Repeated rows are searched one by one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in _blocks(items):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                rows = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for match in index.search(text.as_py())
                ]
                columns = list(zip(*rows)) or [[]] * 5
                names = ["doc_id", "item_id", "first_word", "n_words", "edits"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        matches = texts.mapInArrow(searched, MATCH)
        found = matches if found is None else found.unionByName(matches)
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the benchmark table in the documents table."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
