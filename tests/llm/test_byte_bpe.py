import hashlib
import random

import numpy as np
import pytest
import tiktoken

from wxledger.llm.byte_bpe import (
    SPLIT,
    MergeTransducer,
    StreamingDecoder,
    decode,
    document_tokens,
    encode,
    parse_ranks,
    read_ranks,
)
from wxledger.session import read_table


@pytest.fixture(scope="module")
def tokens():
    return parse_ranks(read_ranks())


@pytest.fixture(scope="module")
def library(tokens):
    ranks = {token: i for i, token in enumerate(tokens)}
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_library_on_random_pieces(tokens, library):
    transducer, rng = MergeTransducer(tokens), random.Random(3)
    for _ in range(3000):
        parts = rng.choices(["th", "er", "ou", "é", "ß", "ing", "x", "語", "0", "ation", "lly"], k=rng.randint(1, 12))
        piece = "".join(parts)
        assert transducer.encode(piece.encode()) == library._encode_single_piece(piece)


def test_documents_match_library(spark, small_dir, library):
    found = {r.doc_id: r for r in document_tokens(spark, small_dir).collect()}
    docs = read_table(spark, small_dir, "documents").collect()
    assert len(found) == len(docs)
    for doc in docs:
        ids = library.encode_ordinary(doc.text or "")
        row = found[doc.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_odd_texts_come_back(spark, library):
    # Texts made up for the test; the last is one piece without a break.
    texts = [None, "", " ", "\u0000​", "á 😀 \r\n\t x", "<|endoftext|>", "ab" * 30_000]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, ids binary")
    rows = decode(encode(docs, read_ranks()), read_ranks()).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.text == (texts[row.doc_id] or "")
        if row.doc_id < 6:
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text)
    assert encode(docs.limit(0), read_ranks()).collect() == []


def test_decoder_holds_back_unfinished_characters():
    decoder = StreamingDecoder([b"a\xf0\x9f", b"\x98", b"\x80b", b"\xff"])
    assert [decoder.feed([i]) for i in range(4)] == ["a", "", "😀b", "�"]
