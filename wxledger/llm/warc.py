"""WARC archives of web pages, with an index of their records.

The index names each record's file, offset, length, URL and payload digest.  Reading
starts from it: the wanted records are sorted by place, neighbours are fetched in one
range read, and nothing else of an archive is touched.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wxledger.llm.common import stored
from wxledger.session import job_dir, read_table

#: Payloads below this size are stored each time.
MIN_REVISIT_BYTES = 100

#: An archive is closed, and a new one begun, at this size.
FILE_BYTES = 1 << 30

#: Records up to this far apart are read together, in reads of up to this size.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20

#: One task reads about this much.
TASK_BYTES = 32 << 20

INDEX = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "digest": pa.string()}
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORD = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}
    | {"digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}
)


def _printable(url: str) -> str:
    """The url with everything but printable ASCII escaped."""
    return quote(url, safe="".join(map(chr, range(33, 127))))


def _record(page_id: int, url: str, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit has the headers of the payload only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first is not None:
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        headers.append(f"WARC-Refers-To: <urn:page:{first}>")
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _parsed(member: bytes) -> dict:
    """The fields of a record, from its gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    response = headers["WARC-Type"] == "response"
    refers_to = headers.get("WARC-Refers-To")
    return {
        "page_id": int(headers["WARC-Record-ID"][len("<urn:page:") : -1]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to[len("<urn:page:") : -1]),
        "digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload": payload if response else None,
    }


def write_warc(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page to archives in ``folder``; returns their index.

    ``pages`` has page_id, url and html; other columns are ignored.  Of pages with the
    same payload of 100 bytes or more, the one with the smallest page_id is stored as a
    response and the others as revisits that refer to it.  A null html is an empty
    payload, a null url an empty one, and control characters in a url are escaped.

    ``folder`` is a path or URI that all executors can write to.  A task that runs
    twice writes another archive, and the index lists the records of one of them.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    large = pages.filter(F.octet_length("payload") >= MIN_REVISIT_BYTES).select("page_id", "digest")
    digests = stored(large, "warc_digests")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    revisits = (
        digests.join(shared.filter("first < last"), "digest")
        .filter(F.col("page_id") != F.col("first"))
        .select("page_id", "digest", "first")
        .distinct()
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                url = _printable(row["url"])
                member = _record(row["page_id"], url, row["payload"], row["digest"], row["first"], date)
                out.write(member)
                rows.append(
                    {"page_id": row["page_id"], "url": url, "digest": row["digest"], "file": name, "offset": offset, "length": len(member)}
                )
                offset += len(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX)
        if out is not None:
            out.close()

    return stored(pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(written, from_arrow_schema(INDEX)), "warc_index")


def _coalesced(places: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Runs of sorted places that one read each can fetch."""
    run: list[tuple[int, int]] = []
    name = ""
    for file, offset, length in places:
        if run and (file != name or offset > sum(run[-1]) + GAP_BYTES or offset + length > run[0][0] + READ_BYTES):
            yield name, run
            run = []
        name = file
        run.append((offset, length))
    if run:
        yield name, run


def read_warc(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, which may be any selection of its rows.

    The number of tasks follows the bytes to read: the index itself is tiny, and its
    size would put all archives into one task.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        places = (place for batch in batches for place in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
        opened, archive = "", None
        for name, run in _coalesced(places):
            if name != opened:
                opened, archive = name, store.open_input_file(f"{root}/{name}")
            begin = run[0][0]
            data = archive.read_at(sum(run[-1]) - begin, begin)
            records = [_parsed(data[offset - begin : offset - begin + length]) for offset, length in run]
            yield pa.RecordBatch.from_pylist(records, RECORD)

    places = index.select("file", "offset", "length")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    return places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, from_arrow_schema(RECORD))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the pages table and describe each record as read back."""
    folder = job_dir(spark, "warc")
    index = write_warc(read_table(spark, tables_dir, "pages"), folder)
    return read_warc(index, folder).select(
        "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    )
