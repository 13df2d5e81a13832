"""Helpers for inspecting Spark query plans and shuffle metrics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

# Operators that scale poorly: Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)"


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_plan_scales(rows: DataFrame) -> None:
    assert not re.search(UNSCALABLE_PLAN_PATTERN, get_executed_plan(rows))


def intercept_writes(callback: Callable[[DataFrame], None]) -> AbstractContextManager:
    """Patch Parquet writes to pass each DataFrame to ``callback`` first, exposing a job's intermediate plans."""
    original_write = DataFrameWriter.parquet

    def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        callback(writer._df)
        original_write(writer, *args, **kwargs)

    return mock.patch.object(DataFrameWriter, "parquet", inspect_and_write)


def count_table_scans(rows: DataFrame) -> Counter:
    """Count the scans of each source table in the optimized plan."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return Counter(
        leaf.relation().location().rootPaths().head().getName().removesuffix(".parquet")
        for leaf in relations
    )


def measure_shuffle_sizes(rows: DataFrame) -> list[list[int]]:
    """Execute ``rows`` and return the partition sizes, in bytes, of each shuffle stage."""
    stage_stats = [
        node.mapStats()
        for node in get_executed_plan_nodes(rows)
        if node.nodeName() == "ShuffleQueryStage"
    ]
    return [
        list(stats.get().bytesByPartitionId())
        for stats in stage_stats
        if stats.isDefined()
    ]


def get_executed_plan_nodes(rows: DataFrame) -> list:
    """Execute ``rows`` and return every node of its physical plan."""
    plan = rows._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(_walk_plan(plan))


def sum_plan_metric(rows: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``rows`` and sum a Spark metric over the nodes with a name prefix, such as ``Scan`` or ``Exchange``."""
    nodes = [
        node
        for node in get_executed_plan_nodes(rows)
        if node.nodeName().startswith(node_prefix)
    ]
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if node.metrics().contains(metric)
    )


def count_shuffled_rows(job: Callable[[], DataFrame]) -> int:
    """Return the total number of rows a job shuffles, including for intermediate writes."""
    counts = []

    def record_shuffle_count(rows: DataFrame) -> None:
        counts.append(sum_plan_metric(rows, "Exchange", "shuffleRecordsWritten"))

    with intercept_writes(record_shuffle_count):
        record_shuffle_count(job())
    return sum(counts)


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for child_index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(child_index))
