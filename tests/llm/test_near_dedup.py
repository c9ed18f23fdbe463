import random
import re
from itertools import combinations

import pytest

from wxledger.llm import similar
from wxledger.llm.components import components
from wxledger.llm.near_dedup import document_near_duplicates, near_duplicates
from wxledger.session import read_table


def expected(rows):
    """Set sizes and components from all pairs of sets."""
    sets = {}
    for doc_id, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []
        sets[doc_id] = set(runs)
    lowest = {i: i for i in sets}

    def find(i):
        while lowest[i] != i:
            i = lowest[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= 75 * large:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                lowest[y] = x
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_documents_match_all_pairs(spark, mid_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, mid_dir, "documents").collect()]
    assert result(document_near_duplicates(spark, mid_dir)) == expected(rows)


@pytest.mark.parametrize("edits, nearest, block", [(4, 8, 1 << 15), (9, 1, 20)])
def test_large_group_and_odd_texts(spark, monkeypatch, edits, nearest, block):
    monkeypatch.setattr(similar, "NEAREST", nearest)
    monkeypatch.setattr(similar, "WIDER", 2 * nearest)
    monkeypatch.setattr(similar, "BLOCK", block)
    # Texts made up for the test: near copies of one text, some close to each other only.
    rng = random.Random(1)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(100)] = f"x{rng.randrange(9)}"
        rows.append((i * 7, " ".join(words)))
    odd = [None, "", " \n", "One two", "one  TWO", "É", "é", "a b c d e", "a b c d e f", "z " * 50]
    rows += [(10_000 + i, text) for i, text in enumerate(odd)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, band int, bits string")
    assert result(near_duplicates(docs)) == expected(rows)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_chain(spark):
    ids = random.Random(2).sample(range(1000), 200)
    links = spark.createDataFrame([*zip(ids[:100], ids[1:100]), *zip(ids[100:], ids[101:]), (5000, 5000)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: min(part) for part in (ids[:100], ids[100:]) for i in part}
