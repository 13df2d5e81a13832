"""Tests that joins optimized to avoid all-pairs comparisons or shuffles match brute-force results exactly."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from pawledger.operators import bloom, skew
from pawledger.operators.bloom import BloomFilter
from pawledger.operators.containment import sum_events_in_windows
from pawledger.operators.similarity import find_candidate_pairs, edit_distance_join
from pawledger.operators.skew import CohortFilter
from tests.support.compare import assert_same_rows, collect_sorted_rows, tuples
from tests.support.plans import assert_plan_scales, count_shuffled_rows


def reference_edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_edit_distance_join_matches_brute_force(spark_at_scale):
    rng = random.Random(1)
    texts, names = (
        ["".join(rng.choices("abé🐾\x00", k=rng.randrange(11))) for _ in range(n)]
        for n in (600, 120)
    )
    max_edits_by_entry = {name: rng.randint(0, len(name) // 2) for name in names}
    joined_df = edit_distance_join(
        spark_at_scale.createDataFrame(
            [(text,) for text in [*texts, None, "a" * 50_000]], "text string"
        ),
        spark_at_scale.createDataFrame(
            [*max_edits_by_entry.items(), (None, 0), ("b", None)],
            "entry string, max_edits int",
        ),
    )
    distances = [
        (text, entry, reference_edit_distance(text, entry))
        for text in set(texts)
        for entry in max_edits_by_entry
    ]
    assert_plan_scales(joined_df)
    assert_same_rows(
        tuples(joined_df),
        [pair for pair in distances if pair[2] <= max_edits_by_entry[pair[1]]],
    )


def test_candidate_generation_prunes_most_pairs(spark):
    names_df = spark.range(2000).selectExpr("left(md5(string(id)), 12) AS text")
    assert (
        2000
        <= find_candidate_pairs(
            names_df, names_df.selectExpr("text AS entry", "1 AS max_edits")
        ).count()
        < 2000**2 / 25
    )
    with pytest.raises(ValueError, match="half of its length"):
        find_candidate_pairs(
            names_df, names_df.selectExpr("text AS entry", "7 AS max_edits")
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(spark.range(0, 100_000, 5))
    passed_df, rejected_df = bloom_filter.split(
        spark.range(100_000).selectExpr("int(id) AS id")
    )
    assert passed_df.filter("id % 5 = 0").count() == 20_000
    assert passed_df.count() + rejected_df.count() == 100_000
    assert passed_df.count() < 20_000 + 0.02 * 80_000


def test_only_rows_passing_bloom_filter_are_shuffled(spark_at_scale):
    df = spark_at_scale.range(200_000)
    cohort_df = spark_at_scale.range(0, 200_000, 200)
    cohort_filter = CohortFilter.of(cohort_df, "id")
    for apply_filter, expected_count in (
        (cohort_filter.select_from, 1000),
        (cohort_filter.remove_from, 199_000),
    ):
        assert apply_filter(df).count() == expected_count
        assert count_shuffled_rows(lambda: apply_filter(df)) < 200_000 / 15


def test_cohort_above_member_limit_is_not_broadcast_regardless_of_file_size(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_MEMBERS", 100)
    assert (
        CohortFilter.of(spark.range(1000).selectExpr("id % 100 AS id"), "id").sieve
        is None
    )
    cohort_filter = CohortFilter.of(spark.range(101), "id")
    assert cohort_filter.sieve is not None
    assert collect_sorted_rows(cohort_filter.select_from(spark.range(99, 1000))) == [
        (99,),
        (100,),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_semi_and_anti_joins_are_exact_with_saturated_bloom_filter(
    request, monkeypatch, session
):
    monkeypatch.setattr(bloom, "MAX_BYTES", bloom.PAGE_BYTES)
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    keys = [
        (rng.choice([None, *range(900)]), rng.choice([None, "a", "b"]))
        for _ in range(5000)
    ]
    cohort = keys[:1500]
    rows = [(*key, i % 3) for i, key in enumerate(keys + keys[:1] * 2500)]
    cohort_filter = CohortFilter.of(
        spark.createDataFrame(cohort, "id long, kind string"), "id", "kind"
    )
    df = spark.createDataFrame(rows, "id long, kind string, value int")
    cohort_keys = set(cohort)
    assert session == "spark" or cohort_filter.sieve.pages == 1
    assert_same_rows(
        tuples(cohort_filter.select_from(df)),
        [row for row in rows if row[:2] in cohort_keys],
    )
    assert_same_rows(
        tuples(cohort_filter.remove_from(df)),
        [row for row in rows if row[:2] not in cohort_keys],
    )


@pytest.mark.parametrize("days", [1, 32, 45])
def test_sum_events_in_windows_matches_brute_force(spark_at_scale, days):
    rng = random.Random(days)
    first_day = date(2025, 3, 1)

    def make_random_interval(margin: int) -> tuple:
        start = datetime(2025, 3, 1) + timedelta(
            hours=12 * rng.randrange(-margin, 2 * days + margin)
        )
        return (
            rng.randrange(3),
            start,
            first_day + timedelta(rng.randrange(-margin, days + margin)),
        )

    events = [(*make_random_interval(0), rng.randint(-2, 5)) for _ in range(400)]
    windows = [(*make_random_interval(3), window_id) for window_id in range(300)]
    windows += [
        (0, None, first_day, 300),
        (1, datetime(2025, 3, 1), None, 301),
        (7, datetime(2020, 1, 1), None, 302),
    ]
    expected = []
    for key, start, last_day, window_id in windows:
        window_events = [
            e
            for e in events
            if e[0] == key and start and e[1] > start and e[2] <= (last_day or date.max)
        ]
        expected += (
            [
                (
                    window_id,
                    sum(e[3] for e in window_events),
                    str(min(e[1] for e in window_events)),
                )
            ]
            if window_events
            else []
        )

    base_schema = "key int, start timestamp_ntz, last_day date"
    windows_df = spark_at_scale.createDataFrame(windows, f"{base_schema}, number int")
    events_df = spark_at_scale.createDataFrame(events, f"{base_schema}, weight int")
    assert (
        collect_sorted_rows(
            sum_events_in_windows(windows_df, events_df, "key", "number", ["weight"])
        )
        == expected
    )
