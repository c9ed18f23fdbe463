import random
from collections import Counter

import pytest

from wxledger.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    shorter = min(len(a), len(b))
    head = next((i for i in range(shorter) if a[i] != b[i]), shorter)
    tail = next((i for i in range(shorter - head) if a[-1 - i] != b[-1 - i]), shorter - head)
    return max(len(a), len(b)) - head - tail <= 1


@pytest.mark.parametrize("block", [1 << 16, 10])  # in one index, and with every group of words cut up
def test_near_words_are_those_of_all_pairs(spark, block):
    # Words made up for the test, of few letters, so that many are alike.
    numbers = random.Random(block)
    words = {"".join(numbers.choices("abcé", [6, 3, 1, 1], k=numbers.randint(6, 9))) for _ in range(400)}
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string"), block=block).collect()
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_variants_lead_to_the_most_frequent_form(spark):
    # Misspellings made up for the test.
    counts = Counter(
        {"weather": 200, "wether": 6, "weathers": 30, "weathrs": 5, "station": 9, "stations": 9, "Station": 1, "rain": 50,
         "élevée": 5, "ÉLEVÉE": 5, "elevée": 30, "minimum": 4}
    )
    rows = [(i, f"{w}, " * n, "x", 1) for i, (w, n) in enumerate(counts.items())]
    rows += [(99, None, None, None), (100, "", "x", 1), (101, "z" * 3_000 + " 1 ", "x", 1)] + [(101, "z" * 2_999, "", 1)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n int")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert found == {
        "weather": (200, 2, None, None, "weather"),
        "wether": (6, 1, "weather", 200, "weather"),
        "weathers": (30, 2, "weather", 200, "weather"),
        "weathrs": (5, 1, "weathers", 30, "weather"),
        "station": (10, 1, None, None, "station"),
        "stations": (9, 1, None, None, "stations"),
        "élevée": (5, 1, "elevée", 30, "elevée"),
        "ÉlevÉe": (5, 0, None, None, "ÉlevÉe"),  # only A to Z have a lower case
        "elevée": (30, 1, None, None, "elevée"),
        "z" * 2_999: (5, 0, None, None, "z" * 2_999),
    }
    assert spelling_variants(docs.limit(0)).count() == 0
