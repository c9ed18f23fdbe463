import zlib
from collections import defaultdict

from wxledger.llm.sharding import document_shards, kd_shards
from wxledger.session import read_table

SCHEMA = "doc_id long, text string, source string, lang string, node string, slot string"


def by_shard(result):
    shards = defaultdict(list)
    for row in result.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return shards


def test_shards_are_near_equal_in_bytes(spark, mid_dir):
    shards = by_shard(document_shards(spark, mid_dir))
    texts = {r.doc_id: (r.text or "").encode() for r in read_table(spark, mid_dir, "documents").collect()}
    found = {r.doc_id: (r.size, r.text_crc32) for rows in shards.values() for r in rows}
    assert found == {i: (len(t) + 16, zlib.crc32(t)) for i, t in texts.items()}
    sizes = [sum(r.size for r in rows) for rows in shards.values()]
    largest = max(len(t) for t in texts.values())
    assert len(sizes) == 40
    assert max(sizes) <= sum(sizes) / 40 + largest


def test_hot_value_is_split(spark):
    # Made-up rows: most share all metadata and the text, a few have nulls.
    rows = [(i, "same text", "hot", "en", "x", "x") for i in range(3000)]
    rows += [(3000 + i, None, None, None, None, None) for i in range(500)]
    shards = by_shard(kd_shards(spark.createDataFrame(rows, SCHEMA), shards=7))
    sizes = [sum(r.size for r in shards[k]) for k in range(7)]
    assert max(sizes) - min(sizes) <= 0.02 * sum(sizes)


def test_few_repeated_and_no_rows(spark):
    few = kd_shards(spark.createDataFrame([(1, "a", None, "en", "", "")] * 3, SCHEMA), shards=5)
    assert few.count() == 3 and by_shard(few)
    assert kd_shards(spark.createDataFrame([], SCHEMA)).collect() == []
