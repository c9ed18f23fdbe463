"""Long byte strings that occur more than once in a corpus, found and removed.

A suffix array of every position would be many times as large as the corpus.  This one
holds about one suffix in a hundred: in each stretch of text, the place whose next bytes
hash lowest.  Equal stretches choose equal places, so no repeat goes unseen.  Suffixes
that begin alike are sorted; a scan with a stack walks the tree of their common prefixes,
and in each node the text to the left tells which members repeat a string of full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.common import KeyFilter, stored
from wxledger.session import read_table

#: Positions looked at together; longer texts are read in overlapping parts.
PART = 1 << 16

#: Bits of a text's key that tell its places from those of other texts.
LOW = (1 << 32) - 1

_RANDOM = np.random.default_rng(11)
_BYTE = _RANDOM.integers(1 << 62, size=256, dtype=np.uint64) * 4 + 3
_BASE = 0x9E3779B97F4A7C15


NO_ANCHORS = (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Anchors:
    """The places of a text that stand for the strings of ``length`` bytes around them.

    An anchor is the start of the half-length string with the lowest hash among all in a
    string of full length.
    """

    def __init__(self, length: int):
        self.half = length // 2
        self.side = length - self.half  # how far a string of full length may reach beyond
        n = PART + 3 * length
        self.powers, self.inverse = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def _sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions, hashes of the half-length strings, and hashes of all that lies around them."""
        data, half, side = np.frombuffer(text, np.uint8), self.half, self.side
        found = []
        for begin in range(0, max(0, len(data) - half - side + 1), PART):
            # This part's strings start in the next PART bytes; the text around reaches further.
            low = max(0, begin - side)
            part = data[low : begin + PART + 2 * side + half]
            sums, first = self._sums(part), begin - low
            starts = np.arange(first, min(first + PART + side, len(part) - half + 1))
            hashes = _mixed((sums[starts + half] - sums[starts]) * self.inverse[starts])
            # The position in the low bits makes the leftmost of equal hashes the lowest.
            lowest = hashes >> np.uint64(20) << np.uint64(20) | np.arange(len(starts), dtype=np.uint64)
            width = 1
            while width * 2 <= side + 1:
                lowest = np.minimum(lowest[:-width], lowest[width:])
                width *= 2
            if width <= side:
                rest = side + 1 - width
                lowest = np.minimum(lowest[:-rest], lowest[rest:])
            chosen = np.unique(lowest & np.uint64((1 << 20) - 1)).astype(np.int64)
            at = starts[chosen]
            left, right = np.maximum(at - side, 0), np.minimum(at + half + side, len(part))
            around = (sums[right] - sums[left]) * self.inverse[left]
            # Where the text ends within reach, the distance to its ends counts too.
            around = _mixed(around + (at - left).astype(np.uint64) * self.powers[7] + (right - at).astype(np.uint64))
            found.append((at + low, hashes[chosen], around))
        if not found:
            return NO_ANCHORS
        at, hashes, around = (np.concatenate(x) for x in zip(*found))
        at, first = np.unique(at, return_index=True)
        return at, hashes[first], around[first]


def _matrix(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings as rows of equal width, and their lengths."""
    rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings), np.uint8).reshape(-1, width)
    return rows, np.fromiter(map(len, strings), np.int64, len(strings))


def _common(rows: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each pair of rows."""
    differ = rows[a] != rows[b]
    first = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return np.minimum(first, np.minimum(lengths[a], lengths[b]))


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """The nodes of the common-prefix tree of sorted strings: depth, first and last string.

    ``common`` holds the length of the prefix that each string shares with the one before.
    """
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate([*common, -1], 1):
        first = i - 1
        while stack and stack[-1][0] > depth:
            own, first = stack.pop()
            yield own, first, i - 1
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


#: Less than any length, also when another is added.
NOTHING = -(1 << 40)


def _reach_of_smaller(common: list[int], keys: list[int]) -> list[int]:
    """How much each of some sorted strings shares with the nearest before it that has a smaller key.

    ``common`` holds the length of the prefix that each string shares with the one before.
    Where no other has a smaller key, the result is NOTHING.
    """
    out, stack = [], []  # strings whose keys ascend, and what each shares with the one below
    for key, shared in zip(keys, [0, *common]):
        while stack and stack[-1][0] >= key:
            shared = min(shared, stack.pop()[1])
        out.append(shared if stack else NOTHING)
        stack.append((key, shared))
    return out


def _repeated_extents(
    lefts: list[bytes], rights: list[bytes], width: int, keys: list[int] | None = None
) -> Iterator[tuple[int, int, int]]:
    """For suffixes that begin alike: which repeat ``width`` more bytes, to the left and right together.

    ``rights`` are sorted; ``lefts`` are read backwards.  Given ``keys``, only what a suffix
    with a smaller key has counts as repeated.  Yields the number of a suffix and how far
    its repeated string reaches to both sides.
    """
    n = len(rights)
    right, right_lengths = _matrix(rights, width)
    left, left_lengths = _matrix(lefts, width)
    order = np.array(sorted(range(n), key=lefts.__getitem__))
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)

    def reach(members: np.ndarray) -> np.ndarray:
        """How far each of the members, sorted by the left, agrees with another there."""
        beside = _common(left, left_lengths, members[:-1], members[1:])
        if keys is None:
            return np.maximum(np.append(beside, 0), np.insert(beside, 0, 0))
        shared, own = beside.tolist(), [keys[i] for i in members.tolist()]
        after = _reach_of_smaller(shared[::-1], own[::-1])[::-1]
        return np.maximum(_reach_of_smaller(shared, own), after)

    most = np.empty(n, np.int64)
    most[order] = reach(order)
    common = _common(right, right_lengths, np.arange(n - 1), np.arange(1, n))
    for depth, first, last in prefix_intervals(common.tolist()):
        if most[first : last + 1].max() + depth < width:
            continue  # no two members share enough on the left, whatever the node
        members = first + np.argsort(rank[first : last + 1])
        reached = reach(members)
        for i in np.flatnonzero(reached + depth >= width).tolist():
            yield int(members[i]), int(reached[i]), depth


def repeated_spans(texts: DataFrame, length: int, keep_one: bool = False) -> DataFrame:
    """Spans of ``texts`` (key, text) that strings of ``length`` bytes found elsewhere cover.

    With ``keep_one``, only strings count that a text with a smaller key has too, so that
    each string stays somewhere.  Returns key, start and end in bytes; spans may overlap.
    """
    half, side = length // 2, length - length // 2

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            found = [anchors.find((text.as_py() or "").encode()) for text in batch["text"]]
            counts = [len(at) for at, _, _ in found]
            at, hashes, around = (np.concatenate(x) for x in zip(NO_ANCHORS, *found))
            keys = np.repeat(batch["key"].to_numpy(), counts)
            columns = [keys, at, hashes.view(np.int64), around.view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "at", "half", "around"])

    anchors = stored(texts.mapInArrow(anchored, "key long, at long, half long, around long"), "anchors")
    alike = anchors.groupBy("half").agg(
        F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high")
    )
    alike = stored(alike.filter("n > 1").select("half", (F.col("low") != F.col("high")).alias("varied")), "alike")

    # Where all around an anchor occurs twice, so does every string through it.
    maybe = KeyFilter(alike, "half")

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(maybe(batch["half"].to_numpy())))

    candidates = stored(anchors.mapInArrow(passed, anchors.schema), "repeat_candidates")
    whole = candidates.groupBy("half", "around").agg(F.count("*").alias("n"), F.min("key").alias("first"))
    covered = candidates.join(whole.filter("n > 1"), ["half", "around"])
    spans = (covered.filter("key > first") if keep_one else covered).select(
        "key", F.greatest(F.col("at") - side, F.lit(0)).alias("start"), (F.col("at") + length).alias("end")
    )

    # Elsewhere, compare the text on both sides of the anchors.  One anchor stands for all
    # with the same surroundings.
    varied = (
        candidates.join(alike.filter("varied").select("half"), "half", "left_semi")
        .groupBy("half", "around")
        .agg(F.min(F.struct("key", "at")).alias("one"))
        .select("half", "one.key", (F.col("one.key").bitwiseAND(LOW) + F.col("one.at")).alias("place"))
    )
    varied = stored(varied, "varied_anchors")
    in_text, in_half, in_place = (KeyFilter(varied, c) for c in ("key", "half", "place"))

    def with_sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            batch = batch.filter(pa.array(in_text(batch["key"].to_numpy())))
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                text = (text.as_py() or "").encode()
                at, hashes, around = anchors.find(text)
                first = np.unique(np.stack([hashes, around]), axis=1, return_index=True)[1]
                at, hashes, around = at[first], hashes[first].view(np.int64), around[first].view(np.int64)
                chosen = in_half(hashes) & in_place((key & LOW) + at)
                for i, own, about in zip(at[chosen].tolist(), hashes[chosen].tolist(), around[chosen].tolist()):
                    left = text[max(0, i - side) : i][::-1]
                    rows.append((key, i, own, about, left, text[i + half : i + half + side]))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 4 + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["key", "at", "half", "around", "left", "right"]
            )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, places, halves, arounds, lefts, rights in _groups(batches):
            rows = [
                (keys[i], places[i], halves[i], arounds[i], before, half + after)
                for i, before, after in _repeated_extents(lefts, rights, side, keys if keep_one else None)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*rows)], ["key", "at", "half", "around", "before", "after"]
                )

    suffixes = texts.mapInArrow(
        with_sides, "key long, at long, half long, around long, left binary, right binary"
    )
    partial = suffixes.repartition("half").sortWithinPartitions("half", "right").mapInArrow(
        scanned, "key long, at long, half long, around long, before long, after long"
    )
    if keep_one:
        # The same surroundings may come again in the text that keeps them.
        partial = partial.drop("at").join(candidates, ["key", "half", "around"])
    partial = partial.select(
        "key", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end")
    )
    return spans.unionByName(partial)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, ...]]:
    """Rows with the same ``half``, which come together, where there are two or more."""
    names = ("key", "at", "half", "around", "left", "right")
    own, group = None, tuple([] for _ in names)
    for batch in batches:
        halves = batch["half"].to_numpy()
        cuts = [0, *(np.flatnonzero(halves[1:] != halves[:-1]) + 1).tolist(), len(halves)]
        columns = [batch[c].to_pylist() for c in names]
        for first, end in zip(cuts, cuts[1:]):
            if first == end:
                continue
            if halves[first] != own:
                if len(group[0]) > 1:
                    yield group
                own, group = halves[first], tuple([] for _ in names)
            for column, values in zip(group, columns):
                column.extend(values[first:end])
    if len(group[0]) > 1:
        yield group


def text_without_repeats(docs: DataFrame, length: int, keep_one: bool = False) -> DataFrame:
    """doc_id and text after ``remove_repeats``, without characters that lost some bytes."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.as_py().decode("utf-8", "ignore") for kept in batch["kept"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return remove_repeats(docs, length, keep_one).select("doc_id", "kept").mapInArrow(decoded, "doc_id long, text string")


def remove_repeats(docs: DataFrame, length: int = 400, keep_one: bool = False) -> DataFrame:
    """Remove every byte of a text that a repeated string covers; ``docs`` has doc_id and text.

    A string of ``length`` bytes is repeated when it also starts anywhere else, in the same
    text or another.  All its occurrences go, also overlapping ones, and strings are judged
    on the texts as given.

    With ``keep_one``, a string counts as repeated only in texts other than the first that
    has it, in an order by hash: each string stays in one text, with all its occurrences
    there.

    Returns doc_id, n_bytes (of the text in UTF-8), n_removed, n_spans (runs of removed
    bytes) and kept (binary: what remains, which may end within a character).

    A null text counts as empty, and texts shorter than ``length`` stay whole.  Repeated
    rows are copies of each other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(texts.select("key", "text"), length, keep_one)
    spans = stored(
        spans.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeats"
    )
    touched = KeyFilter(spans, "key")

    def chosen(wanted: bool):
        def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(touched(batch["key"].to_numpy()) == wanted))

        return texts.mapInArrow(passed, texts.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], batch["spans"].to_pylist()):
                text, kept, end, runs = text.as_py().encode(), [], 0, 0
                for span in spans or ():
                    if span["start"] > end or not runs:
                        kept.append(text[end : span["start"]])
                        runs += 1
                    end = max(end, min(len(text), span["end"]))
                kept = b"".join([*kept, text[end:]])
                rows.append((doc_id, len(text), len(text) - len(kept), runs, kept))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    # Only texts that may have a span are shuffled to meet it.
    changed = (
        chosen(True)
        .join(spans, "key", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    none = F.lit(0).cast("long")
    whole = chosen(False).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        none.alias("n_removed"),
        none.alias("n_spans"),
        F.col("text").cast("binary").alias("kept"),
    )
    return changed.unionByName(whole)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated strings of 400 bytes take from each document of the documents table.

    ``text`` is what remains, without characters that lost some of their bytes.
    """
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        F.try_validate_utf8("kept").alias("text"),
    )
