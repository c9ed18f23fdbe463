import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wxledger.llm.token_files import (
    document_token_positions,
    pack,
    read_token_files,
    read_tokenizer,
    token_positions,
    unpack,
    write_token_files,
)
from wxledger.session import read_table


def expected(rows):
    """Positions and checksums by the tokenizers library, one document after another."""
    tokenizer, start, out = Tokenizer.from_str(read_tokenizer()), 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_documents_match_library(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()]
    assert result(document_token_positions(spark, small_dir)) == expected(rows)


def test_odd_texts(spark):
    # Texts made up for the test.
    texts = [None, "", "  \n ", "Don't. STOP, (now).\tI’ve é é. ΟΔΟΣ", "<|endoftext|> <|ENDOFTEXT|>", "x" * 20_000, "a.b,c ,. d.,"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data string")
    assert result(token_positions(docs, read_tokenizer())) == expected([r[:2] for r in rows])
    assert token_positions(docs.limit(0), read_tokenizer()).collect() == []


def test_another_session_reads_the_files(spark, scratch_dir):
    texts = {1: "the cat and the dog", 2: None, 7: "the end"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    write_token_files(docs, read_tokenizer(), f"{scratch_dir}/tokens")
    rows = read_token_files(spark.newSession(), f"{scratch_dir}/tokens").collect()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    found = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows}
    assert found == {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for i, text in texts.items()}


@given(st.lists(st.integers(0, 2**32 - 1), max_size=50))
def test_packed_integers_come_back(values):
    control, data = pack(np.array(values, "<u4"))
    assert len(control) == (len(values) + 3) // 4
    assert unpack(control, data, len(values)).tolist() == values
