from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from pawledger.llm import lexical_search
from pawledger.llm.lexical_search import (
    Bm25,
    count_terms,
    ranked_search,
    build_term_automaton,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_search(
    docs, items, top_k: int, k1_tenths: int = 20, b_percent: int = 50
) -> list[tuple]:
    doc_term_freqs = [Counter(reference_terms(row[1])) for row in docs]
    num_docs = sum(map(bool, doc_term_freqs))
    total_terms = sum(term_freqs.total() for term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for term_freqs in doc_term_freqs for term in term_freqs)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(reference_terms(text))

    def bm25_score(term_freqs: Counter, query_terms: set[str]) -> int:
        length_norm = (
            100 - b_percent + b_percent * term_freqs.total() * num_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    hits = []
    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-bm25_score(term_freqs, query_terms), row[0] is None, row[0])
            for row, term_freqs in zip(docs, doc_term_freqs)
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(ranked[:top_k], 1)
            if neg_score
        ]
    return hits


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_automaton_counts_only_whole_terms():
    automaton = build_term_automaton([b"he", b"she", "é".encode()])
    term_counts = count_terms(
        automaton, pa.array(["She ushers he,HE he", "", "hé É é_é", "he"])
    )
    assert term_counts.lengths.tolist() == [5, 0, 4, 1]
    assert list(zip(term_counts.text, term_counts.term, term_counts.occurrences)) == [
        (0, 0, 3),
        (0, 1, 1),
        (2, 2, 2),
        (3, 0, 1),
    ]


@pytest.mark.parametrize(
    "items_per_block, scoring", [(1000, Bm25()), (11, Bm25(k1_tenths=12, b_percent=75))]
)
def test_ranking_matches_brute_force_reference(
    spark, docs_of, monkeypatch, items_per_block, scoring
):
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BLOCK", items_per_block)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 500)
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "ab",
        "É",
        "é",
        "7",
        "😀",
        " ",
        " ",
        " ",
        "-",
        "_",
        "\n",
        "\x7f",
        " ",
        "\u0085",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += texts[:1] * 150
    items = [
        (item_id, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for item_id in range(30)
    ]
    result_df = ranked_search(docs_of(texts), make_items_df(spark, items), 7, scoring)
    expected = reference_search(
        list(enumerate(texts)), items, 7, scoring.k1_tenths, scoring.b_percent
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_breaks_ties_by_doc_id_and_excludes_zero_scores(spark, docs_of):
    texts = ["common rare"] * 5 + ["common"] * 600
    result_df = ranked_search(
        docs_of(texts),
        make_items_df(spark, [(1, "rare"), (2, "common"), (3, "absent")]),
        top=3,
    )
    assert collect_sorted_rows(result_df, "item_id", "rank", "doc_id") == [
        (1, 1, 0),
        (1, 2, 1),
        (1, 3, 2),
    ]


def test_edge_case_rows(odd_docs):
    items = [
        (1, generate_prose(80, 1)),
        (1, "one"),
        (2, None),
        (3, ""),
        (None, "ONE the"),
        (4, "x" * 30_000),
        (5, "côdé ünï"),
    ]
    result_df = ranked_search(
        odd_docs,
        with_conflicting_columns(make_items_df(odd_docs.sparkSession, items * 2)),
    )
    assert_same_rows(
        collect_sorted_rows(result_df), reference_search(EDGE_CASE_ROWS, items, 50)
    )


def test_empty_inputs(spark, docs_of, no_docs):
    assert ranked_search(no_docs, make_items_df(spark, [(1, "a")])).isEmpty()
    assert ranked_search(
        docs_of([None, "..."]), make_items_df(spark, [(1, "a")])
    ).isEmpty()
    assert ranked_search(docs_of(["a"]), make_items_df(spark, [])).isEmpty()
