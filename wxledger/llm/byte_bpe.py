"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

The usual encoder joins pairs again and again, rank by rank.  The same result can be
read off from left to right: the last token of every prefix is fixed by the prefix
alone, and a token may follow another only if merging the bytes of both gives back
these two tokens.  A state of the transducer is the set of vocabulary prefixes that
the text may be in the middle of; states are made when a text first needs them.  A
token is certain once every token that may still be open builds on it, so output lags
behind the input by a few tokens at most.
"""

from __future__ import annotations

import base64
import codecs
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxledger.llm.common import kept_in_worker
from wxledger.session import read_table

#: How the vocabulary's texts are split before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space by Unicode's definition, which the pattern's \\s means.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words with what precedes them.  The split pattern never joins two of these, so their
#: ids can be looked up whole, and the slower pattern is only needed for new ones.
CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Entries kept in a worker's tables; a full table starts anew, which changes no result.
MAX_CHUNKS, MAX_PAIRS = 300_000, 1_000_000

#: Bytes of a long piece read before the tokens that are certain by then are emitted.
EMIT_BYTES = 4096

#: Longer chunks are encoded each time that they occur.
MAX_CHUNK_CHARS = 40

#: Ids decoded at once.
DECODE_IDS = 65_536


def parse_ranks(content: bytes) -> list[bytes]:
    """Token bytes by id, from a rank file: lines with a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, content.splitlines())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class MergeTransducer:
    """Encodes pieces of text by the merges of a byte-level BPE vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: i for i, token in enumerate(tokens) if token}
        self.lengths = [len(token) for token in tokens]
        # The prefixes of all tokens as a tree; node 0 is the empty prefix.
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        for token, rank in self.ranks.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self.edges: dict[tuple[int, int], list[tuple[int, bytes]]] = {}
        self.pairs: dict[int, bool] = {}
        # States by number: the open prefixes, longest first.  Steps lead by byte to the
        # next state and the tokens that end there.
        self.states: list[tuple[int, ...]] = [(0,)]
        self.numbers = {(0,): 0}
        self.steps: list[dict[int, tuple[int, list[int]]]] = [{}]

    def _edge(self, token: int, side: int) -> list[tuple[int, bytes]]:
        """How the first (side 0) or last (side -1) part of a token grows, by rank.

        Empty for a token that merging its own bytes doesn't produce.
        """
        if (token, side) not in self.edges:
            whole = self.tokens[token]
            edge = [(-1, whole[:1] if side == 0 else whole[-1:])]
            parts = [whole[i : i + 1] for i in range(len(whole))]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 60:
                    edge = []
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if parts[side] != edge[-1][1]:
                    edge.append((rank, parts[side]))
            self.edges[token, side] = edge
        return self.edges[token, side]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens gives back these tokens.

        Follows the parts on both sides of the border as they grow in rank order.  The
        border falls if at any time these two parts would be merged first; of equal
        ranks, the merge further left comes first.
        """
        if len(self.pairs) >= MAX_PAIRS:
            self.pairs.clear()
        holds = self.pairs[before << 32 | token] = self._border_holds(before, token)
        return holds

    def _border_holds(self, before: int, token: int) -> bool:
        right = self._edge(token, 0)
        if before == len(self.tokens) or not right:
            return bool(right)
        left, never = self._edge(before, -1), 1 << 60
        i = k = 0
        while True:
            next_left = left[i + 1][0] if i + 1 < len(left) else never
            next_right = right[k + 1][0] if k + 1 < len(right) else never
            across = self.ranks.get(left[i][1] + right[k][1], never)
            if across < next_left and across <= next_right and across != never:
                return False
            if next_left == next_right == never:
                return True
            if next_left <= next_right:
                i += 1
            else:
                k += 1

    def _step(self, state: int, byte: int) -> tuple[int, list[int]]:
        """Make the step from a state by one byte."""
        nodes = [self.children[node][byte] for node in self.states[state] if byte in self.children[node]]
        tokens = [self.token_at[node] for node in nodes if self.token_at[node] >= 0]
        after = (*(node for node in nodes if self.children[node]), 0)
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        step = self.steps[state][byte] = (self.numbers[after], tokens)
        return step

    def _certain(self, last: list[int]) -> int:
        """The position up to which no further text can change the tokens."""
        # An open token began at most as many bytes ago as the longest token has.
        starts = set(range(max(0, len(last) - max(self.lengths)), len(last)))
        while len(starts) > 1:
            latest = max(starts)
            starts.remove(latest)
            starts.add(latest - self.lengths[last[latest]])
        return starts.pop()

    def _read_back(self, last: list[int], end: int) -> list[int]:
        ids = []
        while end:
            ids.append(last[end])
            end -= self.lengths[last[end]]
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of one piece; a piece that is a token itself stays whole."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        lengths, pairs, steps = self.lengths, self.pairs, self.steps
        first = len(self.tokens)  # stands for the start of the piece
        state, ids, last = 0, [], [first]
        for byte in piece:
            state, tokens = steps[state].get(byte) or self._step(state, byte)
            for token in tokens:
                before = last[-lengths[token]]
                holds = pairs.get(before << 32 | token)
                if holds or holds is None and self.may_follow(before, token):
                    last.append(token)
                    break
            if len(last) > EMIT_BYTES:
                done = self._certain(last)
                ids += self._read_back(last, done)
                last = last[done:]
        return ids + self._read_back(last, len(last) - 1)


class ChunkIds(dict):
    """The ids of each chunk seen, as little-endian 32-bit integers."""

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer
        self.split = regex.compile(SPLIT).findall
        self.pieces: dict[str, list[int]] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = []
        for piece in self.split(chunk):
            known = self.pieces.get(piece)
            if known is None:
                known = self.transducer.encode(piece.encode())
                if len(piece) <= MAX_CHUNK_CHARS:
                    self.pieces[piece] = known
            ids += known
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= MAX_CHUNK_CHARS:
            if len(self) >= MAX_CHUNKS:
                self.clear()
                self.pieces.clear()
            self[chunk] = packed
        return packed


class StreamingDecoder:
    """Turns token ids into text as they arrive.

    A character may be spread over several tokens: an incremental UTF-8 decoder holds
    back the bytes of an unfinished one.  Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], final: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


def _built(content: bytes) -> tuple[list[bytes], ChunkIds]:
    def build() -> tuple[list[bytes], ChunkIds]:
        tokens = parse_ranks(content)
        return tokens, ChunkIds(MergeTransducer(tokens))

    return kept_in_worker(("ranks", hash(content)), build)


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the multilingual one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each text; returns doc_id and ids (binary, little-endian unsigned 32-bit).

    ``ranks`` is the content of a rank file, sent to each executor once.  Each match of
    the split pattern is encoded separately, and no special tokens are recognised.  A
    null text counts as empty and has no ids; repeated rows are encoded one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, chunk_ids = _built(shared.value)
        for batch in batches:
            ids = [b"".join([chunk_ids[c] for c in CHUNKS.findall(text.as_py() or "")]) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Decode ids as ``encode`` returns them; adds the text to doc_id and ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, _ = _built(shared.value)
        for batch in batches:
            texts = []
            for ids in batch["ids"]:
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                decoder = StreamingDecoder(tokens)
                parts = [decoder.feed(ids[i : i + DECODE_IDS].tolist()) for i in range(0, len(ids), DECODE_IDS)]
                texts.append("".join(parts) + decoder.feed([], final=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode each text; returns doc_id, n_tokens, ids_sha256 and decoded_sha256."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and text digests of every document of the documents table."""
    return token_digests(read_table(spark, tables_dir, "documents"), read_ranks())
