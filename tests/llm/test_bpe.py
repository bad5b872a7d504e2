"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import bpe, queries
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCS,
    block,
    documents,
    get_sample_dir,
    read_sample_rows,
)

CODEC = bpe.load_codec()
REFERENCE_TOKENIZER = Tokenizer.from_file(
    f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
)
TEXT_FRAGMENTS = [
    *" \n\t\r.,'aA1é中🎞\x85\xa0 　\x1c࢏",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


def encode_with_reference(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none(),
        min_size=1,
    )
)
def test_encode_matches_reference_and_round_trips(texts):
    token_ids = CODEC.encode(block(*texts))
    assert token_ids.to_pylist() == [encode_with_reference(text) for text in texts]
    assert CODEC.decode(token_ids).to_pylist() == [text or "" for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 255) | st.integers(50_200, 50_300)))
def test_decode_matches_reference(token_ids):
    decoded = CODEC.decode(
        pa.array([[*token_ids, None, -1], None], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(token_ids, skip_special_tokens=False),
        "",
    ]


def test_encode_matches_reference_for_very_long_word():
    word = "ab" * 60_000 + "a" * 60_000
    assert CODEC.encode(block(word)).to_pylist() == [encode_with_reference(word)]


def test_load_codec_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.load_codec("word_bpe_49k.json")


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCS, []])
def test_edge_case_rows_round_trip(spark, rows):
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), CODEC), CODEC)
    assert set(CONFLICTING_COLUMNS) < set(decoded_df.columns)
    actual = [
        (row.doc_id, str(row.token_ids), row.n_tokens, row.decoded)
        for row in decoded_df.collect()
    ]
    assert_rows(
        actual,
        [
            (
                doc_id,
                str(encode_with_reference(text)),
                len(encode_with_reference(text)),
                text or "",
            )
            for doc_id, text in rows
        ],
    )


def test_sample_document_digests_match_reference(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", size="sf0.001"):
        token_ids = encode_with_reference(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows(queries.bpe_round_trip(spark, get_sample_dir("sf0.001")), expected)
