"""Tests for the built-in corpus queries on the sample documents."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from pawledger.llm import queries
from pawledger.llm.__main__ import main
from pawledger.plain_sql import statement
from tests.llm.corpora import generate_prose
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_personal_data import REFERENCE_PATTERNS, reference_spans
from tests.llm.test_quality_rules import (
    COUNT_COLUMNS,
    reference_counts,
    remove_function_words,
)
from tests.llm.test_secret_ledger import reference_findings
from tests.support.compare import assert_same_rows, collect_sorted_rows, tuples


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    return dict(
        tuples(pq.read_table(f"{data_dir}/{table}.parquet", columns=["doc_id", column]))
    )


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def quality(sample_dir) -> dict[int, int]:
    return read_column_by_id(sample_dir, "labels", "quality")


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
        queries.benchmark_matches,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
            )
        expected = connection.sql(statement(query.__name__)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(tuples(actual), tuples(expected))


def test_detects_every_license_notice(spark, sample_dir, texts):
    notices = {
        "the MIT License.": "MIT",
        "Apache License, Version 2.0.": "Apache-2.0",
        "CC BY-NC 4.0.": "CC-BY-NC-4.0",
    }
    actual = dict(
        collect_sorted_rows(
            queries.document_licenses(spark, sample_dir), "doc_id", "licenses"
        )
    )
    for notice, name in notices.items():
        assert {doc_id for doc_id, names in actual.items() if name in names} == {
            doc_id for doc_id, text in texts.items() if notice in text
        }


def test_source_mix_approximately_preserves_total_word_count(spark, sample_dir):
    source_sizes, sampled_sizes = zip(
        *collect_sorted_rows(queries.source_mix(spark, sample_dir), "size", "taken")
    )
    assert sum(sampled_sizes) == pytest.approx(sum(source_sizes), rel=0.02)


def test_quality_verdicts_match_reference_counts_and_labels(
    spark, sample_dir, texts, quality
):
    actual = collect_sorted_rows(
        queries.quality_verdicts(spark, sample_dir), "doc_id", *COUNT_COLUMNS, "kept"
    )
    assert [row[:-1] for row in actual] == [
        (doc_id, *reference_counts(text)) for doc_id, text in sorted(texts.items())
    ]
    correct = [
        kept == quality[doc_id]
        for doc_id, *_, failed, kept in actual
        if doc_id in quality and not failed
    ]
    assert sum(correct) > 0.99 * len(correct)


def test_quality_verdicts_compare_rare_language_to_its_own_reference(
    spark, table_of, tmp_path
):
    # Synthetic texts in which German accounts for less than 1% of the words.
    rows = [(seed, generate_prose(2000, seed), "en", "web") for seed in range(20)] + [
        (20, generate_prose(300, 20, "de"), "de", "web")
    ]
    table_of(rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(
        queries.quality_verdicts(spark, str(tmp_path)),
        "doc_id",
        "nearest_language",
        "kept",
    )
    assert actual == [(doc_id, language, True) for doc_id, _, language, _ in rows]


def test_quality_verdicts_reject_keyword_list(spark, table_of, tmp_path):
    # Synthetic texts. The last one resembles prose at the character level but has no function words.
    texts = [
        *(generate_prose(300, seed) for seed in range(40)),
        remove_function_words(generate_prose(2000, 40), 300),
    ]
    table_of(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        queries.quality_verdicts(spark, str(tmp_path)).filter("NOT kept"), "doc_id"
    ) == [(40,)]


def test_classifier_is_accurate_on_held_out_labels(spark, sample_dir, quality):
    actual = collect_sorted_rows(queries.quality_scores(spark, sample_dir))
    assert all(
        held_out == (assign_fold(doc_id) == 0) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in actual
    )
    correct = [
        predicted == quality[doc_id]
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in quality
    ]
    assert sum(correct) > 0.97 * len(correct)


def test_secret_findings_match_reference_scan(spark, sample_dir, texts):
    def summarize_findings(text: str) -> tuple:
        findings = reference_findings(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in findings).encode()
        ).hexdigest()
        return (
            *(
                sum(span[0] == kind for span in findings)
                for kind in ("assign", "access", "hex")
            ),
            digest,
        )

    actual = collect_sorted_rows(
        queries.secret_findings(spark, sample_dir),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
    )
    assert actual == [
        (doc_id, *summarize_findings(text)) for doc_id, text in sorted(texts.items())
    ]


def test_personal_data_findings_match_reference_scan(spark, sample_dir, texts):
    actual = collect_sorted_rows(queries.personal_data_findings(spark, sample_dir))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        expected_spans = reference_spans(texts[doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in expected_spans)
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert spans.startswith(serialized_spans)


def test_whitened_embeddings_match_numpy_eigendecomposition(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(1024 * np.array(table["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    count = len(points)
    centered = points - points.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centered.T @ centered / count)
    expected = (centered @ eigenvectors / np.sqrt(variances))[:, :-9:-1]

    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(count, 8) for name in actual.schema.names
    }
    assert (columns["component"] == np.arange(1, 9)).all() and (
        columns["n"] == count
    ).all()
    assert (
        columns["deviation"].T
        == ((count * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert columns["whitened"] * np.sign(
        columns["whitened"][0] * expected[0]
    ) == pytest.approx(expected, abs=1e-9)
    assert columns["explained"][0] == pytest.approx(
        variances[:-9:-1] / variances.sum(), rel=1e-12
    )
    assert columns["identity_error"].max() < 1e-12


def test_encoding_round_trips_every_document(spark, sample_dir, texts):
    assert collect_sorted_rows(
        queries.piece_encodings(spark, sample_dir), "doc_id", "round_trip"
    ) == [(doc_id, True) for doc_id in sorted(texts)]


def test_trigram_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    reference = ReferenceModel(
        text for doc_id, text in texts.items() if assign_fold(doc_id) != 1
    )
    actual = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    expected = [
        (
            doc_id,
            assign_fold(doc_id) == 1,
            reference.tokens,
            *reference.exact_figures(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        [
            (doc_id, is_held_out, total, tokens, known, baseline)
            for doc_id, is_held_out, tokens, known, total, baseline, _ in actual
        ],
        expected,
    )
    held_out = [
        (texts[doc_id], baseline, score)
        for doc_id, is_held_out, *_, baseline, score in actual
        if is_held_out
    ]
    total_score = sum(score for *_, score in held_out)
    assert total_score > 0.9 * sum(baseline for _, baseline, _ in held_out)
    assert total_score == pytest.approx(
        sum(reference.score(text) for text, *_ in held_out), rel=0.005
    )


def test_cli_writes_query_result(spark, sample_dir, texts, tmp_path):
    main(["exact_copies", "--data", sample_dir, "--output", f"{tmp_path}/copies"])
    assert spark.read.parquet(f"{tmp_path}/copies").count() == len(texts)
