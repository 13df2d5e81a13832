"""Tests for checksum verification of archive copies and for reading archives with schema evolution."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.types import DataType

from pawledger.analytics.outcome_history import build_outcome_crosstab
from pawledger.operators.crosstab import TooManyColumnsError, unpivot_table, pivot_table
from pawledger.sinks.archive import Archive
from pawledger.sinks.layouts import Layout, find_lossless_common_type
from pawledger.sinks.sealed import SealedArchive, verify
from pawledger.sources.schemas import SchemaError
from tests.support.compare import get_file_mtimes, collect_sorted_rows
from tests.support.records import at

ENTRIES = [
    (1, "2024-12-31 23:59:59", "a", "b"),
    (2, "2025-03-09 00:30", "a", None),
    (3, "2025-03-09 00:30", "ab", ""),
    (4, "2025-03-10 08:00:00.000001", None, None),
    (5, "2025-03-11", "a", "b"),
    (6, "2025-04-01", "a", "b"),
    (6, "2025-04-01", "a", "b"),
    (7, None, "a", "b"),
]


@pytest.fixture
def seal(spark, tmp_path):
    def write_archive(name: str, entries: list[tuple]) -> SealedArchive:
        rows = [(key, at(time), *values) for key, time, *values in entries]
        df = spark.createDataFrame(
            rows, "key long, time timestamp_ntz, one string, other string"
        )
        return SealedArchive(spark, f"{tmp_path}/{name}").write(df, "time")

    return write_archive


def corrupt_matching_files(base_dir, pattern: str) -> None:
    """Corrupt the data files in matching month partitions so that reading them fails."""
    for file in base_dir.glob(f"*/current/rows/archive_month={pattern}/part-*"):
        file.write_text("damaged")


def test_identical_copy_is_verified_from_checksums_only(seal, tmp_path):
    archive = seal("archive", ENTRIES)
    copy = seal("copy", ENTRIES[::-1])
    corrupt_matching_files(tmp_path, "*")
    result = verify(archive, copy, f"{tmp_path}/out")
    assert result.damaged_days == [] and result.differences.isEmpty()
    years = collect_sorted_rows(
        result.branches.filter("level = 'year'"), "branch", "copy_rows", "intact"
    )
    assert years == [("2024", 1, True), ("2025", 6, True), ("undated", 1, True)]


def test_verify_finds_all_differences_without_reading_intact_partitions(seal, tmp_path):
    # Synthetic corruption: values shifted between columns, a one-microsecond change, and missing or extra rows.
    shifted = [(2, "2025-03-09 00:30", None, "a"), (3, "2025-03-09 00:30", "a", "b")]
    others = [
        (4, "2025-03-10 08:00:00.000002", None, None),
        (8, "2026-01-01", "a", "b"),
    ]
    archive = seal("archive", ENTRIES)
    copy = seal("copy", [ENTRIES[0], *shifted, *others, *ENTRIES[5:], ENTRIES[7]])
    corrupt_matching_files(tmp_path, "2024-12")
    corrupt_matching_files(tmp_path, "2025-04")
    result = verify(archive, copy, f"{tmp_path}/out", key="key")
    assert result.damaged_days == [
        "2025-03-09",
        "2025-03-10",
        "2025-03-11",
        "2026-01-01",
        "undated",
    ]
    differences = collect_sorted_rows(
        archive.spark.read.parquet(f"{tmp_path}/out/differences"), "key", "fault"
    )
    assert differences == [
        *((key, "changed") for key in (2, 2, 3, 3, 4, 4)),
        (5, "lost"),
        (7, "doubled"),
        (8, "added"),
    ]
    assert collect_sorted_rows(
        result.branches.filter("intact AND level = 'month'"), "branch"
    ) == [("2024-12",), ("2025-04",)]


def test_recomputing_checksums_detects_duplicated_file(seal, tmp_path):
    archive = seal("archive", ENTRIES)
    copy = seal("copy", ENTRIES)
    file = next(tmp_path.glob("copy/current/rows/archive_month=2025-04/part-*"))
    file.with_name("part-again.parquet").write_bytes(file.read_bytes())
    result = verify(archive, copy.reseal(), f"{tmp_path}/out")
    assert collect_sorted_rows(
        result.differences, "key", "in_archive", "in_copy", "fault"
    ) == [(6, 2, 4, "doubled")]


def test_verify_reports_empty_copy_as_lost_rows_and_rejects_schema_mismatch(
    spark, seal, tmp_path
):
    archive = seal("archive", ENTRIES[:2])
    assert (
        collect_sorted_rows(
            verify(archive, seal("copy", []), f"{tmp_path}/out").differences, "fault"
        )
        == [("lost",)] * 2
    )
    other = SealedArchive(spark, f"{tmp_path}/other").write(
        spark.sql("SELECT date'2025-01-01' AS time"), "time"
    )
    with pytest.raises(SchemaError, match="different columns"):
        verify(archive, other, f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("one", "other", "common"),
    [
        ("int", "bigint", "bigint"),
        ("smallint", "float", "float"),
        ("int", "float", "double"),
        ("void", "date", "date"),
        ("date", "timestamp_ntz", "timestamp_ntz"),
        ("int", "decimal(5,2)", "decimal(12,2)"),
        ("array<int>", "array<bigint>", "array<bigint>"),
        ("bigint", "double", None),
        ("decimal(38,0)", "decimal(3,2)", None),
        ("decimal(3,2)", "double", None),
        ("timestamp", "timestamp_ntz", None),
        ("int", "string", None),
    ],
)
def test_type_widening_is_lossless(spark, one, other, common):
    one, other, common = (ddl and DataType.fromDDL(ddl) for ddl in (one, other, common))
    assert (
        find_lossless_common_type(one, other)
        == find_lossless_common_type(other, one)
        == common
    )


def test_read_history_merges_added_renamed_and_widened_columns(spark, tmp_path):
    archive = Archive(spark, str(tmp_path), "stays")
    read_schema = Layout("id bigint", {"LOS": "TotalLOS", "totallos": "days"})
    columns_by_year = {
        2021: "1 AS ID, 5Y AS LOS, 'x' AS dropped",
        2022: "2 AS id, 6 AS TotalLOS",
        2024: "'Stray' AS `intake.type`, 3000000000 AS days, 3 AS Id",
    }
    for year, columns in columns_by_year.items():
        archive.write(spark.sql(f"SELECT {columns}"), date(year, 12, 1))
    archive.write_months(
        spark.sql("SELECT 0 AS id, current_date AS archive_month LIMIT 0"),
        [date(2023, 12, 1)],
    )
    mtimes_before = get_file_mtimes(tmp_path)
    history_df = archive.read_history(read_schema)
    assert history_df.columns == [
        "id",
        "days",
        "dropped",
        "archive_month",
        "intake.type",
    ]
    assert collect_sorted_rows(history_df) == [
        (1, 5, "x", "2021-12-01", None),
        (2, 6, None, "2022-12-01", None),
        (3, 3_000_000_000, None, "2024-12-01", "Stray"),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before

    with pytest.raises(SchemaError, match="days both as bigint and as int"):
        archive.read_history(Layout("days int", read_schema.renamed))
    with pytest.raises(SchemaError, match="same name"):
        archive.read_history(Layout(renamed={"LOS": "id"}))
    archive.write(spark.sql("SELECT 0.5D AS days"), date(2025, 12, 1))
    with pytest.raises(SchemaError, match="would lose values"):
        archive.read_history(read_schema)


def test_pivot_disambiguates_colliding_column_names(spark, tmp_path):
    labels = [None, "", "Adoption", "Year", "a.b `c`", "adoption", "adoption "]
    counts = [(2024, label, 1) for label in labels] + [(2025, "Year", 2)] * 2
    long_df = spark.createDataFrame(counts, "year int, label string, n int")
    pivot_table(long_df, ["year"], "label", "n", max_columns=7).write.parquet(
        f"{tmp_path}/wide"
    )
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    pivot_columns = [
        "(blank)",
        "(blank) (2)",
        "Adoption",
        "Year (2)",
        "a.b `c`",
        "adoption (2)",
        "adoption ",
    ]
    assert wide_df.columns == ["year", *pivot_columns]
    expected = [(2024, label, 1) for label in labels] + [
        (2025, label, 4 * (label == "Year")) for label in labels
    ]
    assert collect_sorted_rows(unpivot_table(wide_df, "label", "n")) == expected
    with pytest.raises(TooManyColumnsError, match="more than 6"):
        pivot_table(long_df, ["year"], "label", "n", max_columns=6)


def test_empty_archive_produces_empty_crosstab(spark, tmp_path):
    crosstab_df = build_outcome_crosstab(
        Archive(spark, f"{tmp_path}/archive", "outcomes"), f"{tmp_path}/out"
    )
    assert crosstab_df.isEmpty() and "total_days" in crosstab_df.columns
