import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wxledger.llm.repeats import document_repeats, prefix_intervals, remove_repeats, text_without_repeats
from wxledger.session import read_table


def expected(rows, length):
    """Bytes, removed bytes, runs and the rest of each text, from every string of the length."""
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    seen = Counter()
    for text in texts.values():
        seen.update(hash(text[i : i + length]) for i in range(len(text) - length + 1))
    out = {}
    for doc_id, text in texts.items():
        gone, end = bytearray(len(text)), 0
        for i in range(len(text) - length + 1):
            if seen[hash(text[i : i + length])] > 1:
                first, end = max(i, end), i + length
                gone[first:end] = b"\1" * (end - first)
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(text)))
        out[doc_id] = (len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone) if not x))
    return out


def result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in df.collect()}


def test_documents_match_every_string(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()]
    wanted = expected(rows, 400)
    assert result(remove_repeats(read_table(spark, small_dir, "documents"))) == wanted
    digests = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in document_repeats(spark, small_dir).collect()}
    assert digests == {i: w[:3] for i, w in wanted.items()}


@pytest.mark.parametrize("length", [20, 31])
def test_made_up_texts(spark, length):
    # Passages of many lengths within random text, periodic texts and odd ones.
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choices("abcdé", k=n))
    passages = [noise(rng.randint(length // 2, 3 * length)) for _ in range(12)]
    rows = []
    for i in range(120):
        parts = [noise(rng.randint(0, 40))]
        for _ in range(rng.randint(0, 4)):
            passage = rng.choice(passages)
            cut = rng.randint(0, len(passage) // 3)
            parts += [passage[cut : len(passage) - rng.randint(0, cut + 1)], noise(rng.randint(0, 30))]
        rows.append((i, "".join(parts)))
    odd = [None, "", "x" * 500, "xy" * 200, "q" * (length - 1), "r" * length, "s" * (length + 1), noise(70_000) + passages[0]]
    rows += [(1000 + i, text) for i, text in enumerate(odd)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, key int, spans string")
    assert result(remove_repeats(docs, length)) == expected(rows, length)


def test_one_text_keeps_each_string(spark):
    # Made-up texts with shared passages, whose extents differ, and periodic ones.
    rng, length = random.Random(3), 20
    noise = lambda n: "".join(rng.choices("abcd", k=n))
    passages = [noise(rng.randint(15, 60)) for _ in range(8)]
    rows = [(i, "".join(noise(rng.randint(0, 9)) + rng.choice(passages)[rng.randint(0, 9) :] for _ in range(4))) for i in range(60)]
    rows += [(100, "x" * 300), (101, "x" * 200), (102, "xy" * 90), (103, passages[0] * 3), (104, rows[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keys = {r.doc_id: r.key for r in docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key")).collect()}
    first = {}
    for doc_id, text in rows:
        for i in range(len(text) - length + 1):
            own = text[i : i + length]
            first[own] = min(keys[doc_id], first.get(own, keys[doc_id]))
    wanted = {}
    for doc_id, text in rows:
        gone = {i + k for i in range(len(text) - length + 1) if first[text[i : i + length]] < keys[doc_id] for k in range(length)}
        wanted[doc_id] = "".join(c for i, c in enumerate(text) if i not in gone)
    assert {r.doc_id: r.text for r in text_without_repeats(docs, length, keep_one=True).collect()} == wanted


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same text " * 3)] * 2, "doc_id long, text string")
    rows = remove_repeats(docs, 20).collect()
    assert [(r.n_removed, bytes(r.kept)) for r in rows] == [(30, b"")] * 2
    assert remove_repeats(docs.limit(0), 20).collect() == []


def test_prefix_intervals():
    # Sorted strings a, ab, abc, abd, b share 1, 2, 2 and 0 characters.
    assert sorted(prefix_intervals([1, 2, 2, 0])) == [(0, 0, 4), (1, 0, 3), (2, 1, 3)]
