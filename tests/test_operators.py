"""Check that the skew-resistant operators match the equivalent plain window functions and joins."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pawledger.operators import densify, graph, groups, intervals, skew
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.operators.timeline import RunningAggregate, Timeline
from tests.support import brute_force
from tests.support.compare import (
    assert_same_frames,
    assert_same_rows,
    collect_sorted_rows,
    tuples,
)
from tests.support.plans import measure_shuffle_sizes

START = datetime(2025, 2, 25)
TIMELINES = {
    "by day": lambda: Timeline.by_day(["key"], "time", "id"),
    "by range": lambda: Timeline(["key"], ["time", "id"]),
}


def generate_events(seed: int, count: int = 400) -> list[tuple]:
    """Generate (id, key, time, value) rows with a hot key, many tied timestamps and many null values."""
    rng = random.Random(seed)
    return [
        (
            rng.randrange(100) * 1000 + i,
            rng.choice([0, 0, 0, 0, 1, 1, rng.randrange(2, 25)]),
            START + timedelta(hours=6 * rng.randrange(120)),
            rng.choice([None, 1, 1, 2, 3]),
        )
        for i in range(count)
    ]


def generate_stays(seed: int, count: int) -> list[tuple]:
    """Generate (member, room, start, end) rows, including many adjacent and some zero-length intervals."""
    rng = random.Random(seed)
    starts = [START + timedelta(hours=12 * rng.randrange(80)) for _ in range(count)]
    return [
        (
            member,
            rng.choice([0, 0, 0, 1, 2]),
            start,
            start + timedelta(hours=12 * rng.choice([0, 1, 2, 9, 40])),
        )
        for member, start in enumerate(starts)
    ]


@pytest.fixture(scope="module")
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "id long, key long, time timestamp_ntz, value long"
    )


@pytest.fixture(scope="module")
def stays_frame(spark):
    schema = "member long, room long, start_time timestamp_ntz, end_time timestamp_ntz"
    return lambda rows: spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def events(frame):
    return frame(generate_events(1)).cache()


@pytest.fixture
def whole_key():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.mark.parametrize("timeline", TIMELINES)
def test_neighbours_match_lag_and_lead(events, whole_key, timeline):
    has_value = F.col("value").isNotNull()
    expected_df = events.filter(has_value).withColumns(
        {
            "previous_value": F.lag("value").over(whole_key),
            "next_value": F.lead("value").over(whole_key),
        }
    )
    assert_same_frames(
        TIMELINES[timeline]().neighbours(events, "value", "time").filter(has_value),
        expected_df,
    )


@pytest.mark.parametrize("timeline", TIMELINES)
def test_runs_start_at_each_value_change(events, whole_key, timeline):
    value_changed = ~F.struct("value").eqNullSafe(
        F.lag(F.struct("value")).over(whole_key)
    )
    run_starts_df = (
        events.withColumn("changes", value_changed).filter("changes").drop("changes")
    )
    actual_df = (
        TIMELINES[timeline]()
        .runs(events, ["value"])
        .withColumn("next_id", F.col("next_run.id"))
    )
    assert_same_frames(
        actual_df, run_starts_df.withColumn("next_id", F.lead("id").over(whole_key))
    )


@pytest.mark.parametrize("timeline", TIMELINES)
def test_running_aggregates_match_window_functions(events, whole_key, timeline):
    output_filter = F.col("id") % 3 == 0
    actual_df = TIMELINES[timeline]().running(
        events,
        output_filter,
        number=RunningAggregate.total(F.lit(1)),
        latest=RunningAggregate.latest("value"),
        before=RunningAggregate.latest("value", include_current=False),
    )
    expected_df = events.withColumns(
        {
            "number": F.row_number().over(whole_key),
            "latest": F.last("value", True).over(whole_key),
            "before": F.last("value", True).over(
                whole_key.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    assert_same_frames(actual_df, expected_df.filter(output_filter))


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force(frame, events, strict):
    probes = [*generate_events(2, 200), (-1, 0, None, 1), (-2, 99, START, 1)]
    actual_df = AsOfLookup(events, ["key"], "time", strict).join(
        frame(probes).drop("value"), "time", found=F.max("value")
    )

    def get_latest_value(key, time):
        prior_events = [
            (event_time, value)
            for _, event_key, event_time, value in generate_events(1)
            if event_key == key
            and time
            and value
            and (event_time < time or event_time == time and not strict)
        ]
        return max(prior_events)[1] if prior_events else None

    assert_same_rows(
        tuples(actual_df.select("id", "found")),
        [(id_, get_latest_value(key, time)) for id_, key, time, _ in probes],
    )


def test_range_join_matches_brute_force(frame, events):
    probes = [*generate_events(2, 200), (-1, 0, None, 1)]
    actual_df = RangeLookup(events, ["key"], "time").join(
        frame(probes),
        "time",
        after=RangeAggregate(F.sum, "value", 1, 3),
        until=RangeAggregate(F.min, "id"),
    )

    def build_expected_row(id_, key, time):
        matches = [
            ((ts.date() - time.date()).days, event_id, v)
            for event_id, k, ts, v in generate_events(1)
            if k == key and time
        ]
        sum_after = (
            sum(value or 0 for days, _, value in matches if 1 <= days <= 3) or None
        )
        return (
            id_,
            sum_after,
            min((event_id for days, event_id, _ in matches if days <= 0), default=None),
        )

    assert_same_rows(
        tuples(actual_df.select("id", "after", "until")),
        [build_expected_row(*probe[:3]) for probe in probes],
    )


def test_sessionizer_merges_at_exact_gap_and_handles_nested_intervals(stays_frame):
    hour_ranges = [(0, 200), (30, 31), (224, 224), (248.001, 250), (249, 249)]
    stays_df = stays_frame(
        [
            (n, 0, *(START + timedelta(hours=bound) for bound in bounds))
            for n, bounds in enumerate(hour_ranges)
        ]
    )
    sessionizer = intervals.Sessionizer(
        ["room"], "start_time", "end_time", timedelta(days=1)
    )
    assert collect_sorted_rows(
        sessionizer.merged(stays_df, size=(F.sum, F.lit(1))), "chain", "size"
    ) == [(1, 3), (2, 2)]
    assert collect_sorted_rows(
        sessionizer.labelled(stays_df, first=(F.min, "member")), "first"
    ) == [(0,), (0,), (0,), (3,), (3,)]


def test_sessionizer_rejects_gap_shorter_than_one_day():
    with pytest.raises(ValueError, match="at least one day"):
        intervals.Sessionizer(["key"], "time", "time", timedelta(hours=23))


def test_overlaps_returns_each_intersection_once(stays_frame):
    left_stays = generate_stays(1, 150)
    right_stays = generate_stays(2, 30)
    overlaps_df = intervals.overlaps(
        stays_frame(left_stays),
        stays_frame(right_stays).withColumnRenamed("member", "other"),
        ["room"],
        2,
    )
    intersections = [
        (a[0], b[0], max(a[2], b[2]), min(a[3], b[3]))
        for a in left_stays
        for b in right_stays
        if a[1] == b[1]
    ]
    actual_rows = tuples(
        overlaps_df.select("member", "other", "start_time", "end_time")
    )
    assert_same_rows(actual_rows, [row for row in intersections if row[2] < row[3]])


def test_hubs_encode_all_overlapping_pairs_in_fewer_rows(stays_frame):
    stays = generate_stays(3, 900)
    ranked_df = intervals.with_start_ranks(stays_frame(stays), "room", "member")
    hub_rows = intervals.build_overlap_hubs(ranked_df, "room", "member").collect()
    members_by_hub = brute_force.build_adjacency(
        (row.hub, row.member) for row in hub_rows if not row.side
    )
    actual_pairs = Counter(
        frozenset((row.member, other))
        for row in hub_rows
        if row.side
        for other in members_by_hub[row.hub]
    )
    expected_pairs = [
        frozenset((a[0], b[0]))
        for a, b in combinations(stays, 2)
        if a[1] == b[1] and max(a[2], b[2]) < min(a[3], b[3])
    ]
    assert actual_pairs == Counter(expected_pairs)
    assert len(hub_rows) < len(expected_pairs) / 4


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1300)]
        + [(5000, 5000), (7, 6)]
    )
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    root_by_node = brute_force.components(
        {node for edge in edges if edge[0] != edge[1] for node in edge}, edges
    )
    component_sizes = Counter(root_by_node.values())
    actual_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert_same_rows(
        tuples(actual_df),
        [(node, root, component_sizes[root]) for node, root in root_by_node.items()],
    )


def test_graph_with_only_self_loops_has_no_components(spark):
    assert (
        graph.connected_components(
            spark.createDataFrame([("a", "a")], "a string, b string")
        ).count()
        == 0
    )


def test_nearest_sources_breaks_ties_by_smallest_source(spark):
    path = [(node + side, node, bool(side)) for node in range(1, 7) for side in (0, 1)]
    hubs_df = spark.createDataFrame(
        [*path, (20, 9, True), (21, 9, False), (30, 1, False)],
        "n long, h long, s boolean",
    )
    actual_df = graph.find_nearest_sources(
        hubs_df, spark.createDataFrame([(7,), (1,), (1,), (40,)], "n long")
    )
    assert collect_sorted_rows(actual_df, "node", "distance", "source") == [
        *[(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 3, 1), (5, 2, 7), (6, 1, 7), (7, 0, 7)],
        *[(30, 2, 1), (40, 0, 40)],
    ]


def test_nearest_sources_traverses_entire_long_path(spark):
    path = [(node + side, node, bool(side)) for node in range(40) for side in (0, 1)]
    actual_df = graph.find_nearest_sources(
        spark.createDataFrame(path, "n long, h long, s boolean"), spark.range(1)
    )
    assert collect_sorted_rows(actual_df, "node", "distance") == [
        (node, node) for node in range(41)
    ]


def test_prepartitioned_join_shuffles_only_lookup_table(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    large_table = skew.PrepartitionedTable(
        session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key"), "key", 8
    )
    joined_df = large_table.join(session.range(3).toDF("key"))
    assert joined_df.count() == 10_002
    assert sum(map(sum, measure_shuffle_sizes(joined_df))) < 2000
    large_table.rows.unpersist()


def test_first_and_last_per_group(events, whole_key):
    numbered_df = events.withColumns(
        {
            "n": F.row_number().over(whole_key),
            "last": F.lead("id").over(whole_key).isNull(),
        }
    )
    assert_same_frames(
        numbered_df.filter("n = 1"),
        groups.first_per_group(events, ["key"], ["time", "id"]),
    )
    assert_same_frames(
        numbered_df.filter("last"),
        groups.last_per_group(events, ["key"], ["time", "id"]),
    )


def test_group_totals_and_ranks(events):
    key_window = Window.partitionBy("key")
    non_null_df = events.dropna()
    totals_df = groups.with_group_totals(events, ["key"], "id", total=(F.sum, "value"))
    assert_same_frames(
        totals_df, events.withColumn("total", F.sum("value").over(key_window))
    )
    ranks_df = groups.rank_by_count(non_null_df, ["key"], "value", "rank")
    assert_same_frames(
        ranks_df,
        non_null_df.withColumn(
            "rank", F.rank().over(key_window.orderBy(F.desc("value")))
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_joins_match_null_safe_join(spark, events, how, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none"), (9, "nine")], "value long, word string"
    )
    expected_df = events.join(
        lookup_df.toDF("other", "word"), F.col("value").eqNullSafe(F.col("other")), how
    )
    for join_fn in (skew.hot_key_join, skew.measured_join):
        assert_same_frames(
            join_fn(events, lookup_df, ["value"], how), expected_df.drop("other")
        )


@pytest.mark.parametrize("size", [1, 10, 11, 70])
def test_exact_quantiles(spark, size):
    values = sorted(n * n // 7 for n in range(size))
    histogram_df = spark.createDataFrame(
        [(0, *item) for item in Counter(values).items()], "key int, value int, n long"
    )
    actual_df = groups.with_exact_quantiles(
        histogram_df, ["key"], "value", "n", p90=Fraction(9, 10)
    )
    assert actual_df.first().p90 == values[math.ceil(Fraction(9, 10) * size) - 1]


def test_group_percentages_cover_all_combinations_of_observed_labels(spark):
    labels = [("a", "x", "yes"), ("a", "x", "no"), ("a", "x", "no"), ("b", "y", "no")]
    labels_df = spark.createDataFrame(labels, "g string, h string, k string")
    actual_rows = collect_sorted_rows(
        densify.compute_group_percentages(labels_df, ["g", "h"], "k", "n")
    )
    assert len(actual_rows) == 8
    assert [row for row in actual_rows if row[3:] != (0, 0.0)] == [
        ("a", "x", "no", 2, 66.7),
        ("a", "x", "yes", 1, 33.3),
        ("b", "y", "no", 1, 100.0),
    ]
