"""Tests that table layouts by animal, by animal and time, or by month preserve results while reducing I/O and shuffles."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pawledger import plain_sql
from pawledger.operators.zorder import RangeBuckets, interleave_bits
from pawledger.stores.by_animal import MEDICAL_TABLES, AnimalTables
from pawledger.stores.clustered import ClusteredHistory
from pawledger.stores.death_review import Histories, summarize_history_before_death
from pawledger.stores.queries import REVIEWED_QUARTER
from pawledger.stores.visit_care import care_by_visit
from tests.support.compare import (
    assert_matches_sql,
    assert_same_frames,
    collect_sorted_rows,
)
from tests.support.plans import sum_plan_metric, get_executed_plan, count_shuffled_rows

HISTORY_ROWS = 200_000


@pytest.fixture(scope="module")
def by_animal(awkward_at_scale, tmp_path_factory) -> AnimalTables:
    return AnimalTables.store(
        awkward_at_scale, str(tmp_path_factory.mktemp("by-animal")), prefix="awkward"
    )


def test_stored_tables_are_complete_and_queryable_by_name(by_animal, awkward_at_scale):
    for table in MEDICAL_TABLES:
        catalog_df = awkward_at_scale.spark.sql(f"SELECT * FROM awkward_{table}")
        assert catalog_df.dtypes == awkward_at_scale.table(table).dtypes
        assert_same_frames(catalog_df, awkward_at_scale.table(table))
    assert_same_frames(
        by_animal.within(awkward_at_scale).visits(), awkward_at_scale.visits()
    )
    assert by_animal.catch_all["txn_visit"].select("animal_id").distinct().count() == 1


def test_bucketed_join_has_no_exchange_and_matches_unbucketed_join(
    by_animal, awkward_at_scale
):
    def count_exams_after_intake(get_table):
        joined_df = get_table("txn_visit").join(
            get_table("exam_condition"), "animal_id"
        )
        return (
            joined_df.filter("date_created > tin_date_created")
            .groupBy("animal_id", "in_primary_key")
            .count()
        )

    ordinary_df = count_exams_after_intake(by_animal.ordinary.get)
    catch_all_df = count_exams_after_intake(by_animal.catch_all.get)
    assert "SortMergeJoin" in get_executed_plan(
        ordinary_df
    ) and "Exchange" not in get_executed_plan(ordinary_df)
    assert_same_frames(
        ordinary_df.union(catch_all_df),
        count_exams_after_intake(awkward_at_scale.table),
    )


def test_care_by_visit_aggregates_non_skewed_animals_without_shuffle(by_animal):
    empty_tables = {table: df.limit(0) for table, df in by_animal.catch_all.items()}
    assert (
        count_shuffled_rows(
            lambda: care_by_visit(AnimalTables(by_animal.ordinary, empty_tables))
        )
        == 0
    )


def test_care_by_visit_running_totals_match_sql_join(awkward, awkward_dir):
    full_tables = {table: awkward.table(table) for table in MEDICAL_TABLES}
    care_df = care_by_visit(
        AnimalTables(
            {table: df.limit(0) for table, df in full_tables.items()}, full_tables
        )
    )
    assert_matches_sql(care_df, plain_sql.statement("visit_care_summary"), awkward_dir)


def test_rerun_replaces_catalog_entries_without_deleting_data(
    spark, records, shelter_of, tmp_path
):
    records.visit(1, "2025-03-01")
    first_run = AnimalTables.store(
        shelter_of(records), str(tmp_path), ["txn_visit"], "rerun"
    )
    records.visit(1, "2025-04-01")
    AnimalTables.store(
        shelter_of(records), str(tmp_path), ["txn_visit"], "rerun", catch_all_rows=1
    )
    assert (
        spark.table("rerun_txn_visit").count(),
        first_run.ordinary["txn_visit"].count(),
    ) == (2, 1)
    assert spark.sql("SHOW TABLES LIKE 'rerun*'").count() == 3


def test_store_rejects_unowned_table_and_invalid_prefix(
    spark, records, shelter_of, tmp_path
):
    spark.range(3).write.saveAsTable("theirs_txn_visit_ordinary")
    with pytest.raises(FileExistsError, match="did not write"):
        AnimalTables.store(shelter_of(records), str(tmp_path), prefix="theirs")
    with pytest.raises(ValueError, match="cannot name a table"):
        AnimalTables.store(shelter_of(records), str(tmp_path), prefix="a; b")


def test_range_buckets_are_equal_sized_and_bits_interleave(spark):
    skewed_df = spark.range(8000).selectExpr("id * id AS value")
    (buckets,) = RangeBuckets.of_equal_size(skewed_df, [F.col("value")], bits=3)
    bucket_sizes = collect_sorted_rows(
        skewed_df.groupBy(buckets.number_of(F.col("value")).alias("band")).count()
    )
    assert bucket_sizes == [(bucket, pytest.approx(1000, abs=5)) for bucket in range(8)]
    assert (
        spark.sql("SELECT 5 AS x, 3 AS y")
        .select(interleave_bits(["x", "y"], 3))
        .first()[0]
        == 0b100111
    )


@pytest.fixture(scope="module")
def history(spark):
    """Generate uncorrelated animal IDs and timestamps, so sorting by one does not cluster the other."""
    timestamp_expr = "timestamp_ntz'2016-01-01' + make_dt_interval(0, int(pmod(xxhash64(id), 3650 * 24)))"
    columns = (
        "id % 9973 AS animal_id",
        f"if(id % 500 = 0, NULL, {timestamp_expr}) AS last_updated",
    )
    return spark.range(HISTORY_ROWS).selectExpr(*columns)


@pytest.fixture(scope="module")
def clustered(spark, history, tmp_path_factory) -> ClusteredHistory:
    return ClusteredHistory(spark, str(tmp_path_factory.mktemp("clustered"))).write(
        history, HISTORY_ROWS // 128
    )


@pytest.mark.parametrize(
    ("keys", "first", "last", "most_read"),
    [
        ([500, 501, 502], None, None, 0.2),
        (None, date(2020, 3, 1), datetime(2020, 3, 8, 0, 30), 0.2),
        ([4000, 4001], date(2021, 6, 1), date(2022, 6, 1), 0.05),
        (range(0, 9973, 7), date(2025, 1, 1), None, 0.3),
    ],
)
def test_lookup_skips_most_data_and_returns_all_matching_rows(
    clustered, history, keys, first, last, most_read
):
    expected_df = (
        history
        if keys is None
        else history.filter(f"animal_id IN ({', '.join(map(str, keys))})")
    )
    for bound, operator in ((first, ">="), (last, "<=")):
        expected_df = (
            expected_df.filter(f"last_updated {operator} timestamp_ntz'{bound}'")
            if bound
            else expected_df
        )
    result = clustered.lookup(keys, first, last)
    assert_same_frames(result.rows, expected_df)
    assert result.reading.rows_stored == HISTORY_ROWS
    assert result.reading.rows_read <= most_read * HISTORY_ROWS
    assert sum_plan_metric(
        result.rows, "Scan", "numOutputRows"
    ) <= result.reading.rows_read + len(keys or ())
    assert tuple(vars(result.reading).values()) in collect_sorted_rows(
        clustered.readings()
    )


def test_lookup_filters_are_pushed_down_to_parquet(spark, clustered):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    keys_df = session.sql(
        "VALUES (7, date'2020-01-01'), (8, date'2021-01-01'), (NULL, NULL) AS keys(animal_id, since)"
    )
    result = ClusteredHistory(session, clustered.folder).lookup(keys_df, F.col("since"))
    pushed_filters = re.search(
        r"PushedFilters: (.*last_updated.*)", get_executed_plan(result.rows)
    )[1]
    assert (
        "In(animal_id, [7,8])" in pushed_filters
        and "GreaterThanOrEqual(last_updated,2020-01-01" in pushed_filters
    )


def test_lookup_on_empty_table_or_unmatched_keys_reads_no_files(
    spark, clustered, history, tmp_path
):
    empty_store = ClusteredHistory(spark, str(tmp_path)).write(history.limit(0))
    assert empty_store.readings().isEmpty()
    for result in (
        empty_store.lookup([1]),
        clustered.lookup([]),
        clustered.lookup([-1, 10**12]),
    ):
        assert result.reading.files_read == 0 and result.rows.isEmpty()


def test_five_year_lookback_excludes_start_and_includes_time_of_death(
    records, shelter_of, tmp_path
):
    records.visit(1, "2025-06-01", "2025-07-01", "Died")
    records.visit(1, "2025-09-01", "2025-09-30 18:00", "PreEuthanasia")
    records.visit(2, "2025-09-01", "2025-10-01", "Died")
    for timestamp in (
        "2020-09-30 18:00",
        "2020-09-30 18:00:00.000001",
        "2025-09-30 18:00",
        "2025-09-30 18:00:01",
        None,
    ):
        records.status(1, "Evaluate", timestamp)
        records.move(1, "Ward" if timestamp and timestamp < "2021" else 404, timestamp)
    shelter = shelter_of(records)
    summary_df = summarize_history_before_death(
        shelter, Histories.store(shelter, str(tmp_path)), REVIEWED_QUARTER
    )
    assert collect_sorted_rows(summary_df) == [
        (1, "2025-09-30 18:00:00", 2, 2, "2025-09-30 18:00:00", None, 1, "Ward")
    ]
