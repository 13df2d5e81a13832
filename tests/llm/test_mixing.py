from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pawledger.llm.mixing import (
    MixConfig,
    mix_sources,
    build_mixed_corpus,
    assign_cyclic_weights,
)
from tests.llm.corpora import EDGE_CASE_ROWS, words
from tests.support.compare import assert_same_rows, collect_sorted_rows

LARGEST = 40


@pytest.fixture(scope="module")
def docs(table_of):
    """Return documents from four sources of 100, 1,000, 20,000 and 8,900 words."""
    rng, rows = random.Random(1), []
    for source, remaining_words in (
        ("B", 100),
        ("a", 1000),
        ("é", 20_000),
        (None, 8900),
    ):
        while remaining_words:
            size = min(remaining_words, rng.randint(1, LARGEST))
            rows.append((len(rows), "w " * size, "en", source))
            remaining_words -= size
    return table_of(rows)


@pytest.fixture(scope="module")
def mixed(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    assert collect_sorted_rows(assign_cyclic_weights(docs, (5, 2, 1))) == [
        (None, 5.0),
        ("B", 5.0),
        ("a", 2.0),
        ("é", 1.0),
    ]


def test_targets_are_capped_at_three_copies_and_met_within_half_a_document(mixed):
    source_stats = collect_sorted_rows(
        mixed.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.min("copies"), F.max("copies")
        )
    )
    assert [(*row[:3], *row[4:]) for row in source_stats] == [
        (None, 8900, pytest.approx(22_250), 2, 3),
        ("B", 100, 300, 3, 3),
        ("a", 1000, 3000, 3, 3),
        ("é", 20_000, pytest.approx(4450), 0, 1),
    ]
    assert all(
        abs(sampled_words - target) <= LARGEST / 2
        for _, _, target, sampled_words, _, _ in source_stats
    )


def test_sample_matches_pareto_rank_order_with_duplicate_rows(docs):
    docs = docs.unionAll(
        docs.filter("doc_id % 50 = 0")
        .withColumn("n", F.explode(F.lit(list(range(30)))))
        .drop("n")
    )
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    counts_df = (
        mixed_df.withColumn("draw", F.xxhash64(F.lit(0), "doc_id", "text"))
        .groupBy(*mixed_df.columns, "draw")
        .count()
    )

    def pareto_rank(row) -> float:
        uniform = ((row.draw % 2**64 >> 12) + 0.5) / 2**52
        return uniform / (1 - uniform) / math.log2(row.size + 2)

    cumulative_size = Counter()
    for row in sorted(counts_df.collect(), key=pareto_rank):
        (full_copies, sample_size), group_size = (
            divmod(row.target, row.source_size),
            row.size * row["count"],
        )
        assert row.copies == full_copies + (
            cumulative_size[row.source] + group_size / 2 <= sample_size
        )
        cumulative_size[row.source] += group_size


def test_redistribution_can_cap_another_source(spark, table_of):
    docs = table_of(
        [
            (1, "w " * 10, "en", "a"),
            (2, "w " * 120, "en", "b"),
            (3, "w " * 870, "en", "c"),
            (4, "", "en", "d"),
        ]
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("c", 1), ("d", 1)], "source string, weight int"
    )
    assert collect_sorted_rows(mix_sources(docs, weights_df), "source", "target") == [
        ("a", 30),
        ("b", 360),
        ("c", 610),
        ("d", 0),
    ]


def test_targets_match_iterative_redistribution_for_thousands_of_sources(spark):
    cycle = (0.7, 0.1, 1e-3)
    sizes = [1 + i * i % 97 for i in range(3000)]
    docs = spark.createDataFrame(
        [(i, "w " * size, f"{i:04}.example") for i, size in enumerate(sizes)],
        "doc_id long, text string, source string",
    )
    weights, capped = [cycle[i % len(cycle)] for i in range(len(sizes))], set()
    while True:
        remaining_words = sum(sizes) - sum(3 * sizes[i] for i in capped)
        scale = remaining_words / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        over_cap = {i for i, size in enumerate(sizes) if scale * weights[i] > 3 * size}
        if over_cap == capped:
            break
        capped = over_cap

    def collect_targets(docs) -> list[float]:
        return [
            row.target
            for row in mix_sources(docs, assign_cyclic_weights(docs, cycle))
            .sort("doc_id")
            .collect()
        ]

    actual = collect_targets(docs)
    assert capped and actual == pytest.approx(
        [min(3 * size, scale * weight) for size, weight in zip(sizes, weights)]
    )
    assert collect_targets(docs.repartition(3)) == actual
    assert (
        "SinglePartition"
        not in assign_cyclic_weights(docs, cycle)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_samples_nothing_when_all_weights_are_zero(docs):
    assert collect_sorted_rows(
        mix_sources(docs, assign_cyclic_weights(docs, (0,)))
        .select("target", "taken")
        .distinct()
    ) == [(0, 0)]


def test_corpus_copy_counts_are_independent_of_partitioning(docs, mixed):
    corpus_df = build_mixed_corpus(
        docs.repartition(5), assign_cyclic_weights(docs, (5, 2, 1))
    )
    assert collect_sorted_rows(
        corpus_df.groupBy("doc_id").count()
    ) == collect_sorted_rows(mixed.filter("copies > 0"), "doc_id", "copies")


def test_sampling_follows_inclusion_odds(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'w' AS text", "if(id < 6000, 'a', 'unweighted') AS source"
    )
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    config = MixConfig(
        total_share=3 / 8,
        inclusion_odds=lambda row, size: F.when(row["doc_id"] < 3000, 9).otherwise(1),
    )
    totals = collect_sorted_rows(
        mix_sources(docs, weights_df, config)
        .groupBy(F.expr("doc_id div 3000"))
        .sum("taken")
    )
    # Odds of 3 and 1/3 have a 9:1 ratio and meet the target sample size, giving probabilities of 3/4 and 1/4.
    assert [total for _, total in totals] == [
        pytest.approx(2250, abs=75),
        pytest.approx(750, abs=75),
        0,
    ]
    assert sum(total for _, total in totals) == 3000


def test_edge_case_rows(odd_docs):
    mixed_df = mix_sources(odd_docs, assign_cyclic_weights(odd_docs, (5, 2, 1)))
    rows = collect_sorted_rows(mixed_df, "doc_id", "size", "rank", "copies", "taken")
    assert_same_rows(
        [row[:3] for row in rows],
        [(row[0], len(words(row[1])), "own") for row in EDGE_CASE_ROWS],
    )
    assert all(
        sampled_words == copies * size and 0 <= copies <= (3 if size else 0)
        for _, size, _, copies, sampled_words in rows
    )


def test_empty_input(no_docs):
    assert mix_sources(no_docs, assign_cyclic_weights(no_docs, (1,))).isEmpty()
