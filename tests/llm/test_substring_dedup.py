from __future__ import annotations

import random
from collections import Counter

import pytest

from pawledger.llm.de_bruijn import MAX_LABELS
from pawledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_ROWS, words
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_substring_dedup(rows, window: int) -> list[tuple]:
    def build_ngrams(tokens: list[str]) -> list[tuple]:
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for row in rows for ngram in build_ngrams(words(row[1]))
    )
    results = []
    for doc_id, text, *_ in rows:
        tokens = words(text)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(build_ngrams(tokens))
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                tuple(
                    token
                    for i, token in enumerate(tokens)
                    if i not in removed_positions
                ),
            )
        )
    return results


def run_substring_dedup(docs_df, window: int, **options) -> list[tuple]:
    deduplicated_df = remove_repeated_passages(docs_df, window, **options)
    return [
        (*row[:3], tuple(words(row[3])))
        for row in collect_sorted_rows(
            deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
        )
    ]


@pytest.mark.parametrize(
    "window, alphabet, labels",
    [(2, 60, MAX_LABELS), (7, 3, MAX_LABELS), (7, 4, 2), (5, 6, 1)],
)
def test_branching_graph_matches_reference_despite_label_collisions(
    docs_of, window, alphabet, labels
):
    rng = random.Random(window)
    texts = [
        " ".join(f"w{rng.randrange(alphabet)}" for _ in range(rng.randrange(60)))
        for _ in range(80)
    ]
    texts += [texts[0], f"{texts[1]} {texts[2]}", "loop " * 1500, "to and fro " * 20]
    actual = run_substring_dedup(docs_of(texts), window, labels=labels, min_shards=7)
    assert actual == reference_substring_dedup(list(enumerate(texts)), window)


def test_multi_stage_shuffle_matches_single_stage(docs_of, monkeypatch):
    rng = random.Random(5)
    docs_df = docs_of([" ".join(rng.choices("abcd", k=60)) for _ in range(20)])
    expected = run_substring_dedup(docs_df, 6, min_shards=7)
    monkeypatch.setattr("pawledger.llm.sharding.FAN_OUT", 3)
    assert run_substring_dedup(docs_df, 6, min_shards=7) == expected


def test_merges_spans_and_preserves_remaining_whitespace(docs_of):
    texts = [" x\ta b c\nd e f  y\nz a b c", "a  b c", "d e f q", "A b c d", "a b"]
    assert collect_sorted_rows(
        remove_repeated_passages(docs_of(texts), 3),
        "doc_id",
        "removed_spans",
        "kept_text",
    ) == [
        (0, [{"start": 1, "end": 7}, {"start": 9, "end": 12}], " x\ty\nz "),
        (1, [{"start": 0, "end": 3}], ""),
        (2, [{"start": 0, "end": 3}], "q"),
        (3, [{"start": 1, "end": 4}], "A "),
        (4, [], "a b"),
    ]


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        run_substring_dedup(odd_docs, 35), reference_substring_dedup(EDGE_CASE_ROWS, 35)
    )


def test_handles_empty_input(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
