from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from pawledger.llm.tokenizer import decode, load_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_prose,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows, tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, table_of, tmp_path):
    clean_rows = [
        (seed, generate_prose(200, seed), "en", "abc"[seed % 3]) for seed in range(48)
    ]
    # Synthetic low-quality and duplicate texts.
    bad_texts = [
        "too short",
        None,
        generate_prose(200, 100).upper(),
        "spam " * 80,
        clean_rows[0][1],
        replace_random_words(clean_rows[3][1], 2, 1),
    ]
    rows = clean_rows + [(100 + i, text, "en", "a") for i, text in enumerate(bad_texts)]
    table_of(rows).write.parquet(str(tmp_path / "documents.parquet"))

    result_df = decode(corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary())
    actual = collect_sorted_rows(result_df, "doc_id", "text", "lang", "source")
    assert set(actual) <= set(clean_rows)
    assert Counter(source for *_, source in actual) == {"a": 30, "b": 12, "c": 6}


def run_stage_on_edge_cases(stage: str, docs: DataFrame) -> list[tuple]:
    result_df = STAGES[stage](docs.sparkSession, docs, "")
    assert result_df.dtypes == docs.dtypes
    rows = tuples(result_df)
    assert {value for row in rows for value in row[4:]} == {"own"}
    return [row[:4] for row in rows]


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", {0, 1, 2, 9, 10, 12, 13}),
        ("exact_dedup", {1, 4, 6, 9}),
        ("near_dedup", {6}),
    ],
)
def test_filter_stage_drops_only_expected_edge_case_rows(odd_docs, stage, dropped):
    expected = [row for i, row in enumerate(EDGE_CASE_ROWS) if i not in dropped]
    assert_same_rows(run_stage_on_edge_cases(stage, odd_docs), expected)


def test_source_mix_upsamples_small_edge_case_sources_to_the_cap(odd_docs):
    row_counts = Counter(run_stage_on_edge_cases("source_mix", odd_docs))
    small_source_counts = Counter(
        row for row in EDGE_CASE_ROWS * 3 if words(row[1]) and row[3] != "books"
    )
    assert {
        row: count for row, count in row_counts.items() if row[3] != "books"
    } == small_source_counts
    assert row_counts[
        EDGE_CASE_ROWS[11]
    ] == 1 and row_counts - small_source_counts <= Counter(EDGE_CASE_ROWS)


def test_edge_case_rows_round_trip_through_tokenizer(odd_docs):
    encoded_df = STAGES["sentencepiece"](odd_docs.sparkSession, odd_docs, "")
    decoded_rows = collect_sorted_rows(
        decode(encoded_df, load_vocabulary()), "doc_id", "text"
    )
    assert_same_rows(
        [(doc_id, text or "") for doc_id, text in decoded_rows],
        [(row[0], row[1] or "") for row in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("stage", STAGES)
def test_empty_input(spark, no_docs, stage):
    assert STAGES[stage](spark, no_docs, "").isEmpty()
