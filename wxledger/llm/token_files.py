"""Token ids in files: frequent ids in one byte, lengths in control bytes of their own.

Ids are renumbered by how often the corpus uses them, so most fit in one byte.  Each id
takes as many bytes as it needs; two bits in a separate control string tell how many.  A
reader looks the lengths of four ids up in a table at once.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxledger.llm.common import kept_in_worker, stored
from wxledger.session import job_dir, read_table

#: Words, and pieces of words, kept in a worker's tables; a full table starts anew, which
#: changes no result.
MAX_KNOWN = 500_000

#: Texts whose words are looked up together.
TEXTS_AT_ONCE = 4096

#: The id that ends each document.
END_ID = 2

#: Byte lengths of the four ids that a control byte describes, lowest bits first.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _plain_pattern(content: str) -> str | None:
    """The pattern that cuts words of ASCII characters into the pieces that merges apply to.

    None unless the tokenizer does nothing else to such words than to put them in lower case.
    """
    settings = json.loads(content)
    normalizer, splitter = settings["normalizer"] or {}, settings["pre_tokenizer"] or {}
    white = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    match splitter.get("pretokenizers"):
        case [
            {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if normalizer.get("normalizers") == [{"type": "NFC"}, white, {"type": "Lowercase"}]:
            return pattern
    return None


#: The letter that stands for each byte in a byte-level vocabulary: printable ones for
#: themselves, the others for those from U+0100 on, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))}

#: Letters whose lower case and composed form every Unicode version agrees on.
COMMON = r"[!-~\u00C0-\u017E]"


class WordIds(dict):
    """The packed ids of each word, by a tokenizer whose pieces never cross white space."""

    def __init__(self, content: str, code: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer, self.code = Tokenizer.from_str(content), code
        self.merged, self.pieces = self.tokenizer.model.tokenize, {}
        pattern = _plain_pattern(content)
        self.cut = pattern and regex.compile(pattern).findall
        # Words in which an added token may begin are left to the tokenizer, as are rare letters.
        added = {token.content[0] for token in self.tokenizer.get_added_tokens_decoder().values()}
        others = "".join(f"--{regex.escape(letter)}" for letter in sorted(added))
        self.plain = regex.compile(f"(?V1)[{COMMON}{others}]*").fullmatch

    def _piece(self, piece: str) -> bytes:
        letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = array(self.code, [token.id for token in self.merged(letters)]).tobytes()
        if len(self.pieces) >= MAX_KNOWN:
            self.pieces.clear()
        self.pieces[piece] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if self.cut and self.plain(word):
            known = self.pieces
            ids = b"".join([known.get(piece) or self._piece(piece) for piece in self.cut(word.lower())])
        else:
            ids = array(self.code, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= MAX_KNOWN:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed ids of each text; each distinct word is looked up once."""
        lists = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        ids = pa.array([self[word] for word in words.dictionary.to_pylist()], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, ids.take(words.indices)), b"")


FILES = "part int, doc_id long, n_tokens long, control binary, data binary"


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit integers."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    fours = np.zeros((len(ranks) + 3) // 4 * 4, np.uint8)
    fours[: len(ranks)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``pack`` made these bytes of."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode each text and write its ids to files in ``folder``, by ascending doc_id.

    ``tokenizer`` is a tokenizer's JSON, sent to each executor once; its pieces must not
    cross white space.  Every document gets the end id.  A null text counts as empty;
    rows with equal doc_id are all written, next to each other.

    ``folder`` must be new, in storage that all executors share.  It gets two tables:
    ``files`` (part, doc_id, n_tokens, control, data), in which parts and, within them,
    doc_ids ascend; and ``ranks``, the id of each rank, most frequent first.
    """
    spark = docs.sparkSession
    vocabulary = Tokenizer.from_str(tokenizer).get_vocab_size(with_added_tokens=True)
    dtype, code = ("<u2", "H") if vocabulary <= 1 << 16 else ("<u4", "I")
    shared = spark.sparkContext.broadcast(tokenizer)
    end = np.array([END_ID], dtype).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_worker(("words", hash(shared.value)), lambda: WordIds(shared.value, code))
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                ids = pc.binary_join_element_wise(words.encode(part["text"]), end, b"")
                yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                counts += np.bincount(np.frombuffer(ids.as_py(), dtype), minlength=vocabulary)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    ids = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary"), "token_ids")
    # One row for each id of the vocabulary at most.
    counts = np.zeros(vocabulary, np.int64)
    for row in ids.select("ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    by_rank = np.argsort(-counts, kind="stable").astype("<u4")
    rank = np.empty(vocabulary, "<u4")
    rank[by_rank] = np.arange(vocabulary)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(ids.as_py(), dtype) for ids in batch["ids"]]
            both = [pack(rank[ids]) for ids in own]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(ids) for ids in own], pa.int64()),
                    pa.array([control for control, _ in both], pa.binary()),
                    pa.array([data for _, data in both], pa.binary()),
                ],
                ["doc_id", "n_tokens", "control", "data"],
            )

    files = (
        ids.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(packed, "doc_id long, n_tokens long, control binary, data binary")
        .select(F.spark_partition_id().alias("part"), "*")
    )
    files.write.parquet(f"{folder}/files")
    ranks = pa.table({"rank": np.arange(vocabulary), "id": by_rank.astype(np.int64)})
    spark.createDataFrame(ranks).write.parquet(f"{folder}/ranks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ids back; returns part, doc_id and ids (binary, little-endian unsigned 32-bit)."""
    # One row for each id of the vocabulary.
    ranks = spark.read.parquet(f"{folder}/ranks").toArrow()
    by_rank = np.empty(len(ranks), "<u4")
    by_rank[ranks["rank"].to_numpy()] = ranks["id"].to_numpy()
    shared = spark.sparkContext.broadcast(by_rank)

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["control"], batch["data"], batch["n_tokens"])
            ids = [shared.value[unpack(c.as_py(), d.as_py(), n.as_py())].tobytes() for c, d, n in rows]
            yield pa.RecordBatch.from_arrays(
                [batch["part"], batch["doc_id"], pa.array(ids, pa.binary())], ["part", "doc_id", "ids"]
            )

    return spark.read.schema(FILES).parquet(f"{folder}/files").mapInArrow(unpacked, "part int, doc_id long, ids binary")


def token_positions(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files, read them back and locate each document in them.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the end id)
    and ids_crc32 (of its ids as little-endian unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "token_files")
    write_token_files(docs, tokenizer, folder)
    rows = read_token_files(spark, folder).select(
        "part", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    rows = stored(rows, "token_positions")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    )
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("doc_id")), F.lit(0))
    return (
        rows.withColumn("within", within)
        .join(parts, "part")
        .select("doc_id", (F.col("part_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
    )


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the word tokenizer in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of the documents table, and where each document lies in them."""
    return token_positions(read_table(spark, tables_dir, "documents"), read_tokenizer())
