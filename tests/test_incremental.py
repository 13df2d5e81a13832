"""Tests for stored tables and the incremental loads that update them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pawledger import plain_sql
from pawledger.incremental.diagnosis_counts import DiagnosisCounts
from pawledger.incremental.patients import ClinicPatients
from pawledger.incremental.status_intervals import (
    StatusIntervals,
    build_status_intervals,
)
from pawledger.sinks.stored import (
    RowSelection,
    StoredTable,
    select_matching,
    select_by_time_bound,
)
from tests.support.compare import (
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
)
from tests.support.failures import Stopped, corrupt_files, fail_on_marker
from tests.support.plans import sum_plan_metric, count_shuffled_rows
from tests.support.records import at

COLUMNS = "key string, value int"


def test_stored_table_supports_upsert_delete_and_time_travel(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), COLUMNS, "key", ["key"], compact_after=2)
    assert table.read().isEmpty()
    table.apply(0, spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], COLUMNS))
    table.apply(
        1,
        spark.createDataFrame([("a", 1), (None, 2), ("c", 2)], COLUMNS),
        replacing=table.read(),
    )
    table.apply(
        2,
        spark.createDataFrame([("b", 3), ("c", -1)], COLUMNS),
        delete_if=F.col("value") < 0,
    )
    table.apply(5, spark.createDataFrame([("a", 4)], COLUMNS))

    assert collect_sorted_rows(table.read()) == [(None, 2), ("a", 4), ("b", 3)]
    assert collect_sorted_rows(table.read(through=1)) == [(None, 2), ("a", 1), ("c", 2)]
    assert collect_sorted_rows(
        table.read(
            select_matching(
                spark.createDataFrame([(None,), ("c",)], "key string"), "key"
            )
        )
    ) == [(None, 2)]
    assert ("a", 1) not in collect_sorted_rows(table.read_batch(1))
    assert any("compacted-00000002" in path for path in table.read().inputFiles())
    with pytest.raises(ValueError, match="after batch 5"):
        table.apply(4, table.read())


def test_batch_and_compaction_skip_unaffected_partitions(spark, tmp_path, file_per_row):
    table = StoredTable(
        spark, str(tmp_path), "key bigint, value int", "key", ["key"], compact_after=2
    )
    table.apply(
        999, spark.createDataFrame([(1, 0), (2, 0), (50_000, 0)], table.columns)
    )
    (corrupted_file,) = corrupt_files(tmp_path.glob("changes-*/part-*"), "key", 50_000)
    with pytest.raises(Exception, match=corrupted_file):
        table.read().collect()

    for batch_id in (1000, 1001, 1002):
        changes_df = spark.createDataFrame([(1, batch_id)], table.columns)
        table.apply(
            batch_id,
            changes_df,
            replacing=table.read(select_matching(changes_df, "key")),
        )
    assert collect_sorted_rows(table.read(RowSelection(changes_df))) == [
        (1, 1002),
        (2, 0),
    ]
    assert collect_sorted_rows(table.read(RowSelection(changes_df), through=999)) == [
        (1, 0),
        (2, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/compacted-00001001"), "key"
    ) == [(1,), (2,)]
    assert {
        path.split("/")[-2]
        for path in table.read(RowSelection(changes_df)).inputFiles()
    } == {
        "compacted-00001001",
        "changes-00001002",
    }


def test_sparse_keys_avoid_small_files_and_point_lookup_skips_most_of_partition(
    spark, tmp_path
):
    table = StoredTable(spark, str(tmp_path), "key bigint, value bigint", "key")
    table.apply(0, spark.range(100_000).selectExpr("id % 4096 AS key", "id AS value"))
    table.apply(
        1, spark.range(7, 4_000_000, 4000).selectExpr("id AS key", "0 AS value")
    )
    assert (
        table.read_batch(1).count() == 1000
        and len(table.read_batch(1).inputFiles()) <= 2
    )
    lookup_df = spark.sql("SELECT 7L AS key")
    assert table.read(select_matching(lookup_df, "key")).count() == 26
    assert (
        sum_plan_metric(
            table.read(select_matching(lookup_df, "key")),
            "Scan parquet",
            "numOutputRows",
        )
        < 100_000 / 20
    )


def test_compacted_partition_is_not_reread_from_shared_file(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "key bigint", "key", compact_after=1)
    for batch_id, keys in enumerate([(1, 5000, 9000), (2, 5001), (3,)]):
        table.apply(
            batch_id, spark.createDataFrame([(key,) for key in keys], table.columns)
        )
    assert collect_sorted_rows(table.read()) == [
        (key,) for key in (1, 2, 3, 5000, 5001, 9000)
    ]
    assert collect_sorted_rows(
        table.read(RowSelection(spark.sql("SELECT 5000L AS key")))
    ) == [(5000,), (5001,)]


def test_late_diagnosis_merge_updates_only_its_month_and_is_idempotent(
    records, shelter_of, spark, tmp_path
):
    records.diagnosis(1, "Fleas", "2025-01-10")
    records.diagnosis(2, "Fleas", "2025-02-10")
    records.diagnosis(3, "Fleas", "2025-01-31", date_created=at("2025-03-01"))
    diagnoses_df = shelter_of(records).diagnoses()
    on_time_df = diagnoses_df.filter("animal_id < 3")
    late_df = diagnoses_df.filter("animal_id = 3")
    counts = DiagnosisCounts(spark, str(tmp_path))
    counts.merge(1, on_time_df)
    with fail_on_marker("changes-00000002"), pytest.raises(Stopped):
        counts.merge(2, late_df)
    assert collect_sorted_rows(counts.read(), "diagnoses") == [(1,), (1,)]

    counts.merge(2, late_df)
    mtimes_before_replay = get_file_mtimes(tmp_path)
    counts.merge(1, on_time_df)
    counts.merge(2, late_df)
    assert get_file_mtimes(tmp_path) == mtimes_before_replay
    assert collect_sorted_rows(counts.read()) == [
        ("2025-01-01", "Fleas", 2, 1, 2),
        ("2025-02-01", "Fleas", 1, 0, 1),
    ]
    assert collect_sorted_rows(counts.counts.read_batch(2), "diagnosis_month") == [
        ("2025-01-01",)
    ]


def test_late_status_splits_interval_or_moves_its_start(
    records, shelter_of, spark, tmp_path
):
    for day, stage, visit_id in (
        (2, "Evaluate", 1),
        (6, "Evaluate", 1),
        (4, "Available", 2),
        (1, "Evaluate", 2),
    ):
        records.status(1, stage, f"2025-03-0{day}", visit=visit_id)
    stages_df = shelter_of(records).stages()
    intervals = StatusIntervals(spark, str(tmp_path))
    intervals.merge(1, stages_df.filter("operation_primary_id = 1"))
    with fail_on_marker("intervals/"), pytest.raises(Stopped):
        intervals.merge(2, stages_df.filter("operation_primary_id = 2"))
    intervals.merge(2, stages_df.filter("operation_primary_id = 2"))
    actual_df = intervals.read().select(
        F.day("valid_from"), F.day("valid_to"), "stage", "is_current"
    )
    assert collect_sorted_rows(actual_df) == [
        (1, 4, "Evaluate", False),
        (4, 6, "Available", False),
        (6, None, "Evaluate", True),
    ]


def test_intervals_are_independent_of_how_rows_are_batched(
    awkward, awkward_dir, tmp_path
):
    intervals = StatusIntervals(awkward.spark, str(tmp_path))
    for batch_id in range(4):
        intervals.merge(
            batch_id,
            awkward.stages().filter(
                F.pmod(F.hash("last_updated", "stage", "status"), 4) == batch_id
            ),
        )
    assert_matches_sql(
        intervals.read(), plain_sql.statement("status_interval_merge"), awkward_dir
    )


def test_stale_or_duplicate_export_does_not_overwrite_patients(
    records, shelter_of, spark, tmp_path
):
    records.patient(
        "7", source_file="Animals-b.csv", animal_name="New", last_visit="2025-06-01"
    )
    records.patient(
        "7", source_file="Animals-a.csv", animal_name="Old", last_visit="2024-06-01"
    )
    records.patient(None, source_file="Animals-a.csv", animal_name="Nameless")
    export_df = shelter_of(records).table("clinic_animal")
    patients = ClinicPatients(spark, str(tmp_path))
    patients.merge(1, export_df.filter("source_file = 'Animals-b.csv'"))
    with fail_on_marker("seen/"), pytest.raises(Stopped):
        patients.merge(2, export_df)
    patients.merge(2, export_df)
    patients.merge(3, export_df)
    assert collect_sorted_rows(
        patients.read(), "animal_name", "first_file", "versions"
    ) == [("New", "Animals-a.csv", 2)]
    assert collect_sorted_rows(patients.quarantine.read(), "animal_name") == [
        ("Nameless",)
    ]


@pytest.mark.parametrize("catch_all", ["-1", "NULL"])
def test_only_statuses_of_skewed_key_are_shuffled_more_than_once(spark, catch_all):
    changes_df = spark.range(30_000).selectExpr(
        f"if(id < 1200, {catch_all}, id DIV 6) AS animal_id",
        "TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, int(id)) AS valid_from",
        "string(id DIV 2) AS stage",
        "'A' AS status",
    )
    assert (
        count_shuffled_rows(lambda: build_status_intervals(changes_df)) < 1.2 * 30_000
    )
    actual_df = build_status_intervals(changes_df).selectExpr(
        "int(stage)", "valid_to - valid_from = INTERVAL 2 HOURS", "is_current"
    )
    current_stages = range(599, 15_000, 3)
    assert collect_sorted_rows(actual_df) == [
        (n, None, True) if n in current_stages else (n, True, False)
        for n in range(15_000)
    ]


@pytest.mark.parametrize(("time", "first_reached"), [(98, 98), (None, 0)])
def test_rows_unaffected_by_changes_are_not_shuffled(
    spark_at_scale, tmp_path, time, first_reached
):
    table = StoredTable(spark_at_scale, str(tmp_path), "key bigint, time bigint", "key")
    table.apply(
        0,
        spark_at_scale.range(100_000).selectExpr(
            "id % 1000 AS key", "nullif(id DIV 1000, 99) AS time"
        ),
    )
    changes_df = spark_at_scale.createDataFrame([(0, 97), (999, time)], table.columns)
    affected_df = table.read(select_by_time_bound(changes_df, "key", "time", "time"))
    assert count_shuffled_rows(lambda: affected_df) < 1000
    assert collect_sorted_rows(affected_df) == [
        (0, None),
        (0, 97),
        (0, 98),
        (999, None),
        *((999, n) for n in range(first_reached, 99)),
    ]
