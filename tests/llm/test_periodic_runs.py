import random

import numpy as np

from wxledger.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words, shortest):
    """Runs from every period and every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def sequences(random_numbers):
    few = [random_numbers.randrange(3) for _ in range(random_numbers.randrange(150))]
    nested = []
    while len(nested) < 100:
        block = [random_numbers.randrange(2) for _ in range(random_numbers.randint(1, 12))]
        for _ in range(3):
            block = block * random_numbers.randint(1, 3) if len(block) < 60 else block
        nested += block
    short, long = [0], [1, 0]
    while len(long) < 150:
        short, long = long, long + short
    return [few, nested, long[random_numbers.randrange(9) : 150], [7] * random_numbers.randrange(40)]


def test_finds_the_runs_that_a_full_search_finds():
    random_numbers = random.Random(4)
    for _ in range(150):
        for words in sequences(random_numbers):
            for shortest in (2, 12):
                found = [tuple(run) for run in find_runs(np.array(words, np.int64), shortest).tolist()]
                assert found == all_runs(words, shortest), words


def test_texts_are_searched_by_themselves_and_collapsed(spark):
    chorus = "we sing this line again "
    rows = [
        (1, chorus * 4 + "and stop"),
        (2, chorus * 2),  # ten words are too few
        (3, None),
        (4, " \t\n"),
        (5, "la " * 30_000),
        (1, chorus * 4 + "and stop"),
        (6, "x\x0cy z\x1f " * 6),  # only ASCII white space separates words
    ]
    docs = spark.createDataFrame([(i, t, 0, "r") for i, t in rows], "doc_id long, text string, start int, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).collect()]
    first = (1, [(0, 20, 5)], "we sing this line again and stop")
    assert sorted(found) == [
        first,
        first,
        (2, [], (chorus * 2).strip()),
        (3, [], ""),
        (4, [], ""),
        (5, [(0, 30_000, 1)], "la"),
        (6, [(0, 12, 2)], "x y z\x1f"),
    ]
    assert periodic_runs(docs.limit(0)).count() == 0
