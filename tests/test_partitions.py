"""Check that an incremental load avoids unnecessary work and replaces only the affected part of a table."""

from __future__ import annotations
from pawledger.sinks.stored import StoredTable
from tests.support.plans import intercept_writes, get_executed_plan

VISIT_SCHEMA = "visit bigint, month int"


def test_only_incremental_loads_are_diffed_against_stored_rows(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path / "visits"), VISIT_SCHEMA, "visit", keys=["visit"]
    )
    plans = []
    with intercept_writes(lambda df: plans.append(get_executed_plan(df))):
        table.apply(
            0,
            spark.createDataFrame([(1, 1), (2, 2), (3, 3)], VISIT_SCHEMA),
            replacing=table.read(),
        )
    assert [plan.count("Exchange") for plan in plans] == [1]
    table.apply(
        1, spark.createDataFrame([(1, 1), (2, 5)], VISIT_SCHEMA), replacing=table.read()
    )
    assert sorted(table.read().collect()) == [(1, 1), (2, 5)]
    assert table.read_batch(1).filter("visit = 1").isEmpty()
