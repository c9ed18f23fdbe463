import gzip
import hashlib
import os

from wxledger.llm import warc
from wxledger.llm.warc import page_archive, read_warc, write_warc
from wxledger.session import read_table


def expected(rows):
    payloads = {page_id: (html or "").encode() for page_id, html in rows}
    first, out = {}, {}
    for page_id in sorted(payloads):
        payload = payloads[page_id]
        digest = hashlib.sha256(payload).hexdigest()
        stored = first.setdefault(digest, page_id) if len(payload) >= 100 else page_id
        kind = ("response", None) if stored == page_id else ("revisit", stored)
        out[page_id] = (len(payload), digest, *kind)
    return out


def test_pages_come_back(spark, mid_dir):
    rows = [(r.page_id, r.html) for r in read_table(spark, mid_dir, "pages").collect()]
    found = {r.page_id: tuple(r)[1:] for r in page_archive(spark, mid_dir).collect()}
    assert found == expected(rows)


def test_archives_and_selected_records(spark, scratch_dir):
    # Pages made up for the test: copies, short payloads, line breaks in a url, nulls.
    long = "<p>é</p>\r\n\r\n" * 30
    rows = [(5, "u", long), (3, None, long), (9, "a\r\nb ü", long), (1, "s", "short"), (2, "s", "short"), (4, "n", None)]
    pages = spark.createDataFrame([(*r, "clash", 1) for r in rows], "page_id long, url string, html string, digest string, first int")
    index = write_warc(pages, scratch_dir)
    records = {r.page_id: r for r in read_warc(index, scratch_dir).collect()}
    found = {i: (r.payload_bytes, r.digest, r.record_type, r.refers_to) for i, r in records.items()}
    assert found == expected([(i, html) for i, _, html in rows])
    assert bytes(records[3].payload).decode() == long and records[5].payload is None
    assert records[9].url == "a%0D%0Ab%20%C3%BC"
    assert [r.page_id for r in read_warc(index.filter("page_id = 2"), scratch_dir).collect()] == [2]
    texts = [gzip.open(os.path.join(scratch_dir, name)).read() for name in os.listdir(scratch_dir) if name.endswith("gz")]
    assert sum(text.count(b"WARC/1.1\r\n") for text in texts) == len(rows)
    assert write_warc(pages.limit(0), scratch_dir).collect() == []


def test_read_tasks_follow_the_size_of_the_archives(spark, scratch_dir, monkeypatch):
    pages = spark.range(200).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(string(id), 256), 50) AS html")
    index = write_warc(pages, scratch_dir)
    monkeypatch.setattr(warc, "TASK_BYTES", index.selectExpr("sum(length)").first()[0] // 5)
    read = read_warc(index, scratch_dir).selectExpr("page_id", "spark_partition_id() AS task").collect()
    assert len(read) == 200 and len({r.task for r in read}) >= 5
