from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pawledger.llm import near_dedup
from pawledger.llm.hamming_join import BOTH, LEFT, RIGHT, confirmed_links
from pawledger.llm.minhash import MinHashScheme
from pawledger.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    replace_random_words,
    generate_prose,
    words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows

STRICT_SCHEME = MinHashScheme(shingle_words=3, min_percent=85)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_dedup(rows, scheme: MinHashScheme) -> list[tuple]:
    shingle_sets = [reference_shingles(row[1], scheme.shingle_words) for row in rows]
    labels = list(range(len(rows)))
    for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= scheme.min_percent * len(a | b):
            labels = [
                labels[left] if label == labels[right] else label for label in labels
            ]
    ids = [row[0] for row in rows]
    min_ids = [
        min(
            (i for i, other in zip(ids, labels) if other == label and i is not None),
            default=None,
        )
        for label in labels
    ]
    return [
        (doc_id, len(shingles), min_id, doc_id == min_id)
        for doc_id, shingles, min_id in zip(ids, shingle_sets, min_ids)
    ]


def generate_near_threshold_texts() -> list[str]:
    """Return a loose near-duplicate cluster, variants of its texts, a chain of edits, and short texts sharing a long prefix."""
    cluster = [
        replace_random_words(generate_prose(150, 1), seed % 9, seed)
        for seed in range(120)
    ]
    chain = [generate_prose(150, 2)]
    for seed in range(15):
        chain.append(replace_random_words(chain[-1], 3, 1000 + seed))
    prefixed = [
        f"{generate_prose(60, 3)} {generate_prose(seed % 20, 2000 + seed)}"
        for seed in range(60)
    ]
    return [
        *cluster,
        *(
            replace_random_words(text, 3, 3000 + seed)
            for seed, text in enumerate(cluster[:60])
        ),
        *chain[::-1],
        *prefixed,
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_max_distance_always_share_a_bucket(chunk_errors):
    scheme = MinHashScheme(chunk_errors=chunk_errors)
    rng = np.random.default_rng(1)
    signatures = rng.integers(0, 256, (300, scheme.symbols), np.uint8)
    perturbed = signatures.copy()
    evenly_spaced = (
        np.arange(scheme.max_distance) * scheme.symbols // scheme.max_distance
    )
    for i, signature in enumerate(perturbed):
        signature[
            (
                (evenly_spaced + i) % scheme.symbols
                if i % 2
                else rng.permutation(scheme.symbols)[evenly_spaced]
            )
        ] ^= 1
    assert (
        (scheme.probe_keys(signatures) == scheme.probe_keys(perturbed))
        .any(axis=0)
        .all()
    )


def test_signature_distance_estimates_jaccard_similarity():
    texts = [
        text
        for seed in range(200)
        for text in (
            generate_prose(120, seed),
            replace_random_words(generate_prose(120, seed), 3, seed),
        )
    ]
    signatures = STRICT_SCHEME.signatures(STRICT_SCHEME.hashed_sets(pa.array(texts))[0])
    shingle_sets = [reference_shingles(text, 3) for text in texts]
    similarity = np.array(
        [len(a & b) / len(a | b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])]
    )
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - similarity
    assert abs(errors.mean()) < 0.01
    assert errors.std() < 1.2 * np.sqrt(0.86 * 0.14 / STRICT_SCHEME.symbols)


@pytest.mark.parametrize(
    "scheme, block_weight",
    [(STRICT_SCHEME, 30_000), (MinHashScheme(), near_dedup.BLOCK_WEIGHT)],
)
def test_components_match_all_pairs_reference(
    docs_of, monkeypatch, scheme, block_weight
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", block_weight)
    texts = generate_near_threshold_texts()
    expected = reference_dedup(list(enumerate(texts)), scheme)
    assert 10 < sum(is_kept for *_, is_kept in expected) < len(texts) - 50
    assert collect_sorted_rows(find_near_duplicates(docs_of(texts), scheme)) == expected


def test_threshold_boundary_and_short_texts(docs_of):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
        "X  y",
        "x\ny",
        "x y y",
        "É",
        "é",
        "",
        "",
    ]
    actual = collect_sorted_rows(
        find_near_duplicates(docs_of(texts), STRICT_SCHEME),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert [row[1] for row in actual] == [100, 85, 100, 84, 1, 1, 1, 1, 1, 0, 0]
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9, 10]


def test_exact_set_intersection_sizes_match_reference():
    long_text = " ".join(f"w{i}" for i in range(7000))
    texts = [
        f" {long_text} {long_text}\n",
        long_text[5:],
        "",
        "A b",
        "a\x0bB",
        "a b\x1c",
        "a b a b a b a b",
        "É",
        "é",
        " ",
    ]
    encoded_sets = MinHashScheme().exact_sets(pa.array(texts))
    reference_sets = [reference_shingles(text, 5) for text in texts]
    assert [
        [len(np.intersect1d(a, b)) for b in encoded_sets] for a in encoded_sets
    ] == [[len(a & b) for b in reference_sets] for a in reference_sets]


def test_hash_collisions_are_not_treated_as_duplicates(docs_of):
    # Synthetic words crafted to have the same hash.
    word_a, word_b = "y[ж}5q", "d߅7Ļ9b"
    (hash_a, hash_b), _ = STRICT_SCHEME.hashed_sets(pa.array([word_a, word_b]))
    assert hash_a == hash_b
    result_df = find_near_duplicates(
        docs_of([word_a, word_b, f"a b {word_a} a b {word_b}"]), STRICT_SCHEME
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0, True),
        (1, 1, 1, True),
        (2, 4, 2, True),
    ]


def test_candidate_pairs_scale_linearly_with_template_pages_without_losing_matches(
    docs_of, monkeypatch
):
    pair_counts = []

    def count_and_confirm(assignments_df, nodes_df, scheme):
        left, both, right = (
            F.count_if(F.col("side") == side) for side in (LEFT, BOTH, RIGHT)
        )
        tile_pairs_df = assignments_df.groupBy("tile").agg(
            (left * right + both * (both - 1) / 2).alias("pairs")
        )
        pair_counts[-1] += tile_pairs_df.agg(F.sum("pairs")).first()[0] or 0
        return confirmed_links(assignments_df, nodes_df, scheme)

    monkeypatch.setattr(near_dedup, "confirmed_links", count_and_confirm)
    for n_pages in (400, 800):
        texts = [
            f"{generate_prose(150, 1)} {generate_prose(22, 100 + seed)}"
            for seed in range(n_pages)
        ]
        texts += [f"{text} again" for text in texts[::10]] + [
            generate_prose(140, 1),
            f"{generate_prose(150, 1)} {generate_prose(6, 2)}",
        ]
        pair_counts.append(0)
        assert collect_sorted_rows(
            find_near_duplicates(docs_of(texts), STRICT_SCHEME)
        ) == reference_dedup(list(enumerate(texts)), STRICT_SCHEME)
    assert pair_counts[1] / pair_counts[0] < 2.4


def test_edge_case_rows(odd_docs):
    expected = reference_dedup(EDGE_CASE_ROWS, MinHashScheme())
    assert_same_rows(collect_sorted_rows(find_near_duplicates(odd_docs)), expected)
    assert_same_rows(
        collect_sorted_rows(drop_near_duplicates(odd_docs), "doc_id", "kept"),
        [(row[0], "own") for row in expected if row[3]],
    )


def test_empty_input(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
