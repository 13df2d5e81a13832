from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pawledger.llm.double_array import DoubleArrayTrie
from pawledger.llm.tokenizer import (
    DEFAULT_VOCABULARY,
    decode,
    encode,
    encode_and_verify,
    load_vocabulary,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose
from tests.support.compare import assert_same_rows, collect_sorted_rows

TEXTS = [
    "Hello world, this is ordinary English.",
    "  two leading,  double and trailing spaces ",
    "tabs\tand\r\nline ends\n\n",
    "日本語のテキスト, ελληνικά and 😀🦜",
    "<s> <0x41> </s> are plain text",
    "a" * 333 + " " * 40 + "=" * 77,
    "",
    generate_prose(2000, 1),
]


@pytest.fixture(scope="module")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return load_vocabulary(model_file)


def test_trie_finds_all_matches_within_limits():
    rng = random.Random(1)
    keys = {
        bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 6))): value
        for value in range(200)
    }
    data = bytes(rng.choices(b"\x00abc\xff", k=500))
    limits = np.arange(len(data)) // 50 * 50 + 50
    matches = DoubleArrayTrie.build(keys).occurrences(
        np.frombuffer(data, np.uint8), limits
    )
    spans = [
        (start, end)
        for start in range(len(data))
        for end in range(start + 1, limits[start] + 1)
    ]
    assert sorted(zip(*matches)) == [
        (start, end, keys[data[start:end]])
        for start, end in spans
        if data[start:end] in keys
    ]


def test_token_ids_match_sentencepiece_unigram_encoding(
    vocabulary, model_file, tmp_path
):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    model.ParseFromString(
        SentencePieceProcessor(model_file=model_file).serialized_model_proto()
    )
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score if piece.type == piece.NORMAL else 0
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())

    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        TEXTS
    )
    assert vocabulary.encode(pa.array(TEXTS)).to_pylist() == expected
    assert (
        load_vocabulary(str(tmp_path / "unigram.model"))
        .encode(pa.array(TEXTS))
        .to_pylist()
        == expected
    )


def test_token_ids_are_compatible_with_sentencepiece(vocabulary, model_file):
    processor = SentencePieceProcessor(model_file=model_file)
    assert processor.decode(vocabulary.encode(pa.array(TEXTS)).to_pylist()) == TEXTS
    assert vocabulary.decode(pa.array(processor.encode(TEXTS))).to_pylist() == TEXTS


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁a\n")))
def test_round_trips_arbitrary_text(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decodes_special_and_invalid_token_ids(spark, vocabulary):
    bos_id, eos_id, lead_byte_id = 1, 2, 3 + 0xC3
    rows = [
        (0, [bos_id, eos_id]),
        (1, [lead_byte_id]),
        (2, [None, -1, 10**6]),
        (3, None),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "text") == [
        (0, ""),
        (1, "�"),
        (2, "⁇  ⁇  ⁇ "),
        (3, None),
    ]


def test_handles_edge_case_rows(odd_docs, vocabulary):
    decoded_df = decode(encode(odd_docs, vocabulary).drop("text"), vocabulary)
    assert_same_rows(
        collect_sorted_rows(decoded_df, "doc_id", "text"),
        [row[:2] for row in EDGE_CASE_ROWS],
    )
    assert collect_sorted_rows(
        encode_and_verify(odd_docs, vocabulary), "round_trip", "row"
    ) == [(True, "own")] * len(EDGE_CASE_ROWS)


def test_handles_empty_input(no_docs, vocabulary):
    assert encode_and_verify(no_docs, vocabulary).isEmpty()
