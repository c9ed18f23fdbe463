import random
import re
from itertools import combinations

import pytest

from wxledger.llm import ngram_join, similar
from wxledger.llm.ngram_join import document_ngram_groups, ngram_groups
from wxledger.session import read_table


def expected(rows):
    """Set sizes and groups from all pairs of sets."""
    sets = {}
    for doc_id, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= 85 * large and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            group[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_documents_match_all_pairs(spark, mid_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, mid_dir, "documents").collect()]
    assert result(document_ngram_groups(spark, mid_dir)) == expected(rows)


@pytest.mark.parametrize("edits, comparison, nearest, block", [(3, 20, 8, 1 << 15), (5, 10_000, 1, 20), (6, 0, 1, 20)])
def test_large_group_and_odd_texts(spark, monkeypatch, edits, comparison, nearest, block):
    monkeypatch.setattr(similar, "NEAREST", nearest)
    monkeypatch.setattr(similar, "WIDER", 2 * nearest)
    monkeypatch.setattr(similar, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "COMPARISON", comparison)  # short prefixes, or long ones
    # Texts made up for the test: near copies of one text, some close to each other only.
    rng = random.Random(edits)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):
        words = list(base)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(150)] = f"x{rng.randrange(9)}"
        rows.append((i * 7, " ".join(words[: rng.choice([150, 145, 20, 12])])))
    odd = [None, "", " \n", "One two", "one  TWO", "É", "é", "a b c d", "a b c d e", "z " * 50]
    rows += [(10_000 + i, text) for i, text in enumerate(odd)]
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, size int, marks string")
    assert result(ngram_groups(docs)) == expected(rows)
    assert ngram_groups(docs.limit(0)).collect() == []
