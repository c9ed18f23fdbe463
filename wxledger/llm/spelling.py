"""Spelling variants: words one edit apart, grouped under the most frequent form.

Of two words that are one edit apart, one half of either is also found, unchanged, at the
same end of the other.  So words are dealt into blocks by their first and by their last
letters, and each block is searched through an index of its words that can be extended to
both sides: one half of a word is matched exactly, from its middle to its end, then the
match is extended across the other half, allowing one error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxledger.llm.common import stored
from wxledger.llm.suffixes import WaveletTree, factor_ranks

#: Letters: Latin ones with and without accents.  Only A to Z have a lower case here.
LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of one index.
BLOCK = 1 << 16


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word and n of the words with enough letters and occurrences; ``docs`` has text."""
    words = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))
    return (
        docs.select(F.explode(words).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


class WordIndex:
    """An index of different words that finds what stands around a match, on either side.

    A match is three arrays: where its occurrences begin among the sorted suffixes of the
    text, where they begin among those of the reversed text, and their number.  The text is
    all words in a circle, each after a zero.
    """

    def __init__(self, words: list[np.ndarray]):
        zero = np.zeros(1, np.int64)
        text = np.concatenate([part for word in words for part in (zero, word)])
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sides = []
        for symbols in (text, text[::-1]):
            order = np.argsort(factor_ranks(symbols, cyclic=True)[-1])
            self.sides.append(WaveletTree(symbols[order - 1]))
            if len(self.sides) == 1:
                self.word_at = (np.cumsum(text == 0) - 1)[order]

    def everywhere(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The empty match, ``n`` times."""
        return np.zeros(n, np.int64), np.zeros(n, np.int64), np.full(n, self.size)

    def extended(self, match: tuple, symbol: np.ndarray, right: bool) -> tuple:
        """The match with one more symbol on its right or its left."""
        own, other = (match[1], match[0]) if right else (match[0], match[1])
        tree, end = self.sides[right], own + match[2]
        known = symbol < len(self.first) - 1
        symbol = np.where(known, symbol, 0)
        before = tree.rank(symbol, own)
        size = np.where(known, tree.rank(symbol, end) - before, 0)
        other = other + tree.below(own, end, symbol)
        own = self.first[symbol] + before
        return (other, own, size) if right else (own, other, size)

    def next_symbol(self, match: tuple, least: np.ndarray, right: bool) -> np.ndarray:
        """The smallest symbol, ``least`` or more, that stands beside the match; -1 if there is none."""
        own = match[1] if right else match[0]
        return self.sides[right].successor(own, own + match[2], least)


def _chosen(match: tuple, rows: np.ndarray) -> tuple:
    return tuple(part[rows] for part in match)


def one_edit_apart(words: list[np.ndarray], asking: np.ndarray, index: WordIndex, right: bool) -> np.ndarray:
    """Pairs (number of an asking word, number of an indexed word) with one edit between them.

    With ``right`` the edit lies in the second half of the asking word, else in the first.
    """
    lengths = np.fromiter((len(words[i]) for i in asking), np.int64, len(asking))
    flat = np.concatenate([words[i] for i in asking])
    offsets = np.cumsum(lengths) - lengths
    half = lengths // 2
    exact = half if right else lengths - half

    def symbol(word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The letter at a distance from the end that is matched exactly; zero after the last."""
        at = place if right else lengths[word] - 1 - place
        inside = place < lengths[word]
        return np.where(inside, flat[np.where(inside, offsets[word] + at, 0)], 0)

    # From the middle of the word to its exact end, and the zero there.
    word, match = np.arange(len(asking)), index.everywhere(len(asking))
    finished = [(word[:0], _chosen(match, word[:0]))]
    place = exact - 1
    while len(word):
        done = place < 0
        following = index.extended(match, np.where(done, 0, symbol(word, np.maximum(place, 0))), not right)
        finished.append((word[done], _chosen(following, done)))
        on = ~done & (following[2] > 0)
        word, match, place = word[on], _chosen(following, on), place[on] - 1
    word = np.concatenate([part for part, _ in finished])
    match = tuple(np.concatenate(parts) for parts in zip(*(part for _, part in finished)))
    alive = match[2] > 0
    word, match = word[alive], _chosen(match, alive)
    place, errors = exact[word], np.zeros(len(word), np.int64)

    # Across the other half; each search goes on without an error and with each possible one.
    pairs = []
    while len(word):
        own, last = symbol(word, place), place == lengths[word]
        follow = [(word, index.extended(match, own, right), place + 1, errors)]
        fresh = np.flatnonzero(errors == 0)
        # A letter too many in the asking word; of equal ones in a row the first stands for all.
        repeated = (place > exact[word]) & (own == symbol(word, np.maximum(place - 1, 0)))
        left_out = fresh[~last[fresh] & ~repeated[fresh]]
        skipped = symbol(word[left_out], place[left_out] + 1)
        follow.append(
            (word[left_out], index.extended(_chosen(match, left_out), skipped, right), place[left_out] + 2,
             np.ones(len(left_out), np.int64))
        )
        # Another letter instead, or one more: try those that occur here.
        least = np.ones(len(fresh), np.int64)
        while len(fresh):
            other = index.next_symbol(_chosen(match, fresh), least, right)
            there = other > 0
            fresh, other = fresh[there], other[there]
            least = other + 1
            differs = other != own[fresh]
            rows, letters = fresh[differs], other[differs]
            longer = index.extended(_chosen(match, rows), letters, right)
            one = np.ones(len(rows), np.int64)
            follow.append((word[rows], longer, place[rows], one))
            inner = ~last[rows]
            follow.append((word[rows][inner], _chosen(longer, inner), place[rows][inner] + 1, one[inner]))
        word, place, errors = (np.concatenate([part[k] for part in follow]) for k in (0, 2, 3))
        match = tuple(np.concatenate(parts) for parts in zip(*(part[1] for part in follow)))
        ended = place > lengths[word]
        hits = ended & (match[2] > 0) & (errors == 1)
        # A word between two zeros occurs once, so its first suffix tells which it is.
        begin = match[0][hits]
        pairs.append(np.stack([asking[word[hits]], index.word_at[begin]], axis=1))
        on = ~ended & (match[2] > 0)
        word, match, place, errors = word[on], _chosen(match, on), place[on], errors[on]
    return np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each block; its rows come together."""
    block, words, roles = None, [], []

    def found() -> Iterator[pa.RecordBatch]:
        indexed = [i for i, (own, _, _) in enumerate(roles) if own]
        asking = np.array([i for i, (_, asks, _) in enumerate(roles) if asks], np.int64)
        if not indexed or not len(asking):
            return
        codes = [np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.int64) for word in words]
        letters = np.unique(np.concatenate(codes))
        codes = [np.searchsorted(letters, code) + 1 for code in codes]
        pairs = one_edit_apart(codes, asking, WordIndex([codes[i] for i in indexed]), right=roles[0][2])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([words[i] for i in pairs[:, 0].tolist()], pa.string()),
                pa.array([words[indexed[i]] for i in pairs[:, 1].tolist()], pa.string()),
            ],
            ["word", "near"],
        )

    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("block", "word", "indexed", "asking", "right"))
        for own_block, word, *role in zip(*columns):
            if own_block != block:
                yield from found()
                block, words, roles = own_block, [], []
            words.append(word)
            roles.append(role)
    yield from found()


def near_words(words: DataFrame, min_length: int = 6, block: int = BLOCK) -> DataFrame:
    """All pairs (word, near) of words that one inserted, deleted or replaced letter sets apart.

    ``words`` has the column word, without repeats, and no word shorter than ``min_length``.
    Of two such words either the first or the last ``min_length // 2`` letters agree.  Words
    ``words`` has the column word, without repeats, and no word shorter than ``min_length``.
    Of two such words either the first or the last ``min_length // 2`` letters agree.  Words
    that share these letters meet in a block.  Where they are more than ``block``, they are
    cut into parts, and each part is looked up in an index of every part.
    """
    size = min_length // 2
    ends = F.array(
        F.struct(F.lit(True).alias("right"), F.left("word", F.lit(size)).alias("letters")),
        F.struct(F.lit(False).alias("right"), F.right("word", F.lit(size)).alias("letters")),
    )
    placed = words.select("word", F.inline(ends))
    parts = placed.groupBy("right", "letters").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    blocks = max(1, -(-words.count() // block))
    own, other = F.pmod(F.xxhash64("word"), "parts").cast("int"), F.col("other")
    roles = F.array(
        F.struct(own.alias("index"), other.alias("asked"), F.lit(True).alias("indexed"), (own == other).alias("asking")),
        F.struct(other.alias("index"), own.alias("asked"), F.lit(False).alias("indexed"), (own != other).alias("asking")),
    )
    dealt = (
        placed.join(parts, ["right", "letters"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("word", "right", "letters", "parts", F.inline(roles))
        .filter("indexed OR asking")
        .select(
            "word", "right", "indexed", "asking",
            F.when(F.col("parts") > 1, F.xxhash64("right", "letters", "index", "asked"))
            .otherwise(F.xxhash64("right", F.pmod(F.xxhash64("letters"), F.lit(blocks))))
            .alias("block"),
        )
    )
    found = dealt.repartition(max(2, 2 * blocks), "block").sortWithinPartitions("block")
    return found.mapInArrow(_search, "word string, near string").distinct()


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of a corpus by spelling; ``docs`` has text.

    Words are runs of Latin letters, A to Z in lower case, with ``min_length`` letters and
    ``min_count`` occurrences at least.  The form of a word is the most frequent of the words
    one edit apart (of equally frequent ones the first), if that occurs ``ratio`` times as
    often; its root is the last word that forms lead to.

    Returns word, n, n_near (words one edit apart), form and form_n (null without a form)
    and root (the word itself without one).  Null and empty texts have no words; repeated
    rows count each time; other columns don't matter.
    """
    counts = stored(word_counts(docs, min_length, min_count), "word_counts")
    pairs = near_words(counts.select("word"), min_length)
    best = pairs.join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    usual = -F.col("best.n") >= F.col("n") * ratio
    words = stored(
        counts.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"),
            F.when(usual, -F.col("best.n")).alias("form_n"),
        ),
        "word_forms",
    )
    # Each pass doubles the steps taken; counts grow with each step, so there are few.
    steps = words.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(steps.join(ahead, "root", "left"), "word_roots")
        if longer.filter("further IS NOT NULL").isEmpty():
            break
        steps = longer.select("word", F.coalesce("further", "root").alias("root"))
    return words.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
