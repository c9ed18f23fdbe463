import random

import numpy as np

from wxledger.llm.decontamination import ItemIndex, contaminated_documents, edit_distance, find_items
from wxledger.session import read_table


def distance(item, text):
    """Fewest edits between an item and any part of a text, by the textbook table."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for k, other in enumerate(text, 1):
            row.append(min(last[k - 1] + (word != other), last[k] + 1, row[-1] + 1))
    return min(row)


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        i = rng.randrange(len(words))
        kind = rng.randrange(3)
        words[i : i + (kind > 0)] = [f"new{rng.randrange(99)}"] * (kind < 2)
    return words


def test_edit_distance_matches_table():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ([rng.randrange(4) for _ in range(rng.randint(1, 9))] for _ in range(2))
        cost, first, end = edit_distance(np.array(item), np.array(text))
        assert cost == distance(item, text)
        assert distance(item, text[first:end]) == cost


def test_recall_on_edited_items():
    # Items and texts made up for the test.
    rng = random.Random(2)
    vocabulary = [f"v{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(15, 60)))) for i in range(200)]
    index, found = ItemIndex(items), 0
    for item_id, text in items:
        words = text.split()
        copy = edited(words, int(len(words) * 0.15), rng)
        around = rng.choices(vocabulary, k=300)
        found += item_id in {match[0] for match in index.search(" ".join([*around[:150], *copy, *around[150:]]))}
    assert found >= 0.95 * len(items)
    assert not index.search(" ".join(rng.choices(vocabulary, k=50_000)))


def test_documents_with_whole_items_are_found(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").collect()
    items = read_table(spark, small_dir, "benchmark").collect()
    whole = {(d.doc_id, i.item_id) for d in docs for i in items if i.text in (d.text or "")}
    found = contaminated_documents(spark, small_dir).collect()
    assert whole and whole <= {(r.doc_id, r.item_id) for r in found}
    texts, wanted = {d.doc_id: d.text for d in docs}, {i.item_id: i.text.lower().split() for i in items}
    for r in found:
        part = texts[r.doc_id].lower().split()[r.first_word : r.first_word + r.n_words]
        assert distance(wanted[r.item_id], part) == r.edits <= 0.2 * len(wanted[r.item_id])


def test_odd_rows(spark):
    # Rows made up for the test.
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, "x A b C d E y", 0), (3, "x A b C d E y", 0), (4, "solo", 0), (5, "a b x d e", 0)],
        "doc_id long, text string, item_id int",
    )
    items = spark.createDataFrame([(1, None), (2, " "), (3, "a b c d e"), (4, "SOLO"), (5, "a b c d e")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.edits) for r in find_items(docs, items).collect())
    assert found == [(3, 3, 0), (3, 3, 0), (3, 5, 0), (3, 5, 0), (4, 4, 0), (5, 3, 1), (5, 5, 1)]
    assert find_items(docs, items.limit(0)).collect() == []
    assert find_items(docs.limit(0), items).collect() == []
