"""Tests for user-facing exports: the dashboard's CSV datasets, the vets' case lists and restatements."""

from __future__ import annotations

import csv
from pathlib import Path

from pawledger import plain_sql
from pawledger.plans.case_lists import (
    RESTATED_COHORTS,
    find_restatements,
    write_case_lists,
)
from pawledger.plans.handouts import export_length_of_stay
from tests.support.compare import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    tuples,
)
from tests.support.records import at

HEADER = (
    "animalid name species intakedate outcomedate days_in_foster total_los days_in_shelter OutcomeType Reportdate Type"
).split()


def csv_files(directory: Path) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.read_bytes().decode().splitlines(True)))
        for path in sorted(directory.glob("part-*"))
    ]


def test_csv_export_sorts_rows_writes_headers_archives_and_preserves_text(
    records, shelter_of, tmp_path
):
    # Names deliberately chosen to exercise CSV edge cases.
    names = {9: ' Mox, "Ü" ', 10: "two\r\nlines\n", 11: "lone\rreturn", 100: ""}
    for animal_id, name in names.items():
        records.visit(
            records.animal(animal_id=animal_id, name=name),
            "2025-03-01",
            "2025-03-05",
            "Adoption",
        )
    records.visit(9, "2025-03-01", "2025-03-05", "TransferOut")
    records.visit(100, "2025-02-01", "2025-02-02", "Adoption")
    export_length_of_stay(shelter_of(records), str(tmp_path), 2025, 2)
    february_mtimes = get_file_mtimes(tmp_path / "archive/2025/February")

    exported_df = export_length_of_stay(shelter_of(records), str(tmp_path), 2025, 3)
    expected = [
        (position, animal_id, names[animal_id] or None)
        for position, animal_id in enumerate([100, 9, 10, 11, 100], 1)
    ]
    assert (
        collect_sorted_rows(exported_df, "row_position", "animalid", "name") == expected
    )
    assert get_file_mtimes(tmp_path / "archive/2025/February") == february_mtimes
    for directory in (
        "current/los_outcome_data",
        "archive/2025/March/los_outcome_data_2025_03",
    ):
        files = csv_files(tmp_path / directory)
        assert all(rows[0] == HEADER for rows in files)
        assert [row[0] for rows in files for row in rows[1:]] == [
            "100",
            "9",
            "10",
            "11",
            "100",
        ]
    assert files[0][1][3:] == [
        "2025-02-01",
        "2025-02-02",
        "0",
        "1",
        "1",
        "Outcomed",
        "2025-02-28",
        "New Intake",
    ]
    assert csv_files(tmp_path / "current/los_nonoutcome_data") == [[HEADER]]


def test_case_lists_rank_surgery_occurrence_over_all_entries_in_month(
    records, shelter_of, tmp_path
):
    other_id = records.animal()
    cat_id = records.animal()
    records.treatment(other_id, "COHAT", "2025-03-01")
    records.diagnosis(other_id, "Ranula", "2025-03-02")
    for surgery_date in ("2025-03-20", "2025-03-03", "2025-03-03", "2025-02-20"):
        records.treatment(cat_id, "COHAT", surgery_date)
    records.treatment(cat_id, "COHAT", "2025-03-02", site=404)
    records.diagnosis(cat_id, "Surgical complication", "2025-03-21")
    case_lists_df = write_case_lists(shelter_of(records), str(tmp_path)).filter(
        f"animal_id = {cat_id}"
    )
    assert collect_sorted_rows(
        case_lists_df, "dataset", "surgery_date", "occurrence"
    ) == [
        ("dental_denominator", "2025-02-20", 1),
        ("dental_denominator", "2025-03-03", 1),
        ("dental_denominator", "2025-03-20", 3),
        ("dental_numerator", "2025-03-20", 3),
        ("surgery_numerator", "2025-03-20", 3),
    ]


def test_late_arriving_record_adds_withdraws_and_changes_rows(records, shelter_of):
    cat_id = records.animal()
    superseded_id = records.treatment(cat_id, "Biopsy", "2025-03-03 12:00")
    renumbered_id = records.treatment(
        cat_id, "Biopsy", "2025-03-10", date_created=at("2025-03-31 23:59")
    )
    late_id = records.treatment(
        cat_id, "Biopsy", "2025-03-03 09:00", date_created=at("2025-04-01")
    )
    records.treatment(cat_id, "Biopsy", "2025-04-03")
    assert collect_sorted_rows(
        find_restatements(shelter_of(records)),
        "dataset",
        "exam_treatment_id",
        "change",
        "changed_columns",
    ) == [
        ("surgeries_performed", superseded_id, "withdrawn", None),
        ("surgeries_performed", renumbered_id, "changed", "occurrence"),
        ("surgeries_performed", late_id, "added", None),
    ]


def test_restatements_match_diff_against_month_end_snapshots(awkward, awkward_dir):
    def fetch_rows_by_key(sql: str) -> dict[tuple, dict]:
        rows = run_sql(sql, awkward_dir).to_pylist()
        return {
            (row["exam_treatment_id"], row.get("exam_condition_id")): row
            for row in rows
        }

    def build_snapshot_sql(sql: str, month) -> str:
        as_of_filter = f"date_created < DATE '{month}' + INTERVAL 1 MONTH"
        ctes = ", ".join(
            f"{name} AS (FROM main.{name} WHERE {as_of_filter})"
            for name in ("exam_treatment", "exam_condition")
        )
        return f"WITH {ctes} FROM ({sql}) WHERE report_month = '{month}'"

    months = tuples(
        run_sql(
            f"SELECT DISTINCT report_month FROM ({plain_sql.statement('sited_treatments')})",
            awkward_dir,
        )
    )
    expected = []
    for name in RESTATED_COHORTS:
        current, published = fetch_rows_by_key(plain_sql.statement(name)), {}
        for (month,) in months:
            published |= fetch_rows_by_key(
                build_snapshot_sql(plain_sql.statement(name), month)
            )
        for key, row in (published | current).items():
            if published.get(key) != current.get(key):
                change_type = (
                    "added"
                    if key not in published
                    else "withdrawn" if key not in current else "changed"
                )
                changed_columns = ",".join(
                    sorted(
                        column
                        for column in row
                        if published.get(key, row)[column] != row[column]
                    )
                )
                expected.append(
                    (
                        name,
                        *key,
                        row["report_month"],
                        row["animal_id"],
                        row["surgery_type"],
                        change_type,
                        changed_columns or None,
                    )
                )
    assert {row[-2] for row in expected} == {"added", "withdrawn", "changed"}
    assert_same_rows(tuples(find_restatements(awkward)), expected)
