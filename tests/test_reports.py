"""Tests for report output, including reruns, backfills and restarts after a failure."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from pawledger import MonthRange, Rules, backfill, run_all, run_report
from pawledger.operators.months import ALL_MONTHS
from pawledger.plans import snapshots
from pawledger.plans.case_lists import write_case_lists
from pawledger.plans.monthly_run import SCHEDULED_REPORTS
from pawledger.plans.reports import run_euthanasia_report
from pawledger.plans.tables import DETAIL_TABLES, SUMMARY_TABLES
from pawledger.sinks.reports import ReportFolder
from tests.support.compare import (
    assert_same_frames,
    get_file_mtimes,
    collect_sorted_rows,
)
from tests.support.failures import Stopped, fail_on_marker

NOVEMBER = date(2025, 11, 1)
DECEMBER = date(2025, 12, 1)
RUN_DATE = date(2026, 1, 15)


@pytest.fixture(scope="module")
def restarted_run(awkward, tmp_path_factory):
    """Fail a January run before it commits the kitten report's summary table, then restart it."""
    output_dir = tmp_path_factory.mktemp("reports")
    with fail_on_marker(r"kitten/.*snapshot=summary_2025"), pytest.raises(Stopped):
        run_all(awkward, str(output_dir), RUN_DATE)
    mtimes_after_failure = {
        report: get_file_mtimes(output_dir / report) for report in SCHEDULED_REPORTS
    }
    return output_dir, mtimes_after_failure, run_all(awkward, str(output_dir), RUN_DATE)


def test_restart_runs_only_incomplete_report(restarted_run):
    output_dir, mtimes_after_failure, run_summary_df = restarted_run
    assert [
        report
        for report, mtimes in mtimes_after_failure.items()
        if mtimes != get_file_mtimes(output_dir / report)
    ] == ["kitten"]
    assert (
        run_summary_df.filter(
            (F.col("report_month") == DECEMBER) & (F.col("row_count") > 0)
        ).count()
        == 18
    )


def test_archived_tables_are_partitioned_by_year_and_month_name(restarted_run):
    output_dir = restarted_run[0]
    for report in SCHEDULED_REPORTS:
        tables = DETAIL_TABLES[report] + SUMMARY_TABLES.get(report, ())
        markers = (output_dir / report / "archive/year=2025/month=December").glob(
            "*/_revision_1"
        )
        assert {marker.parent.name for marker in markers} == {
            f"snapshot={table}_2025_12" for table in tables
        }


@pytest.mark.parametrize("report", ["surgery", "dental"])
@pytest.mark.parametrize("table", ["numerator", "denominator"])
def test_surgery_tables_include_animal_team_and_site_columns(
    spark, restarted_run, report, table
):
    columns = spark.read.parquet(f"{restarted_run[0]}/{report}/current/{table}").columns
    assert {
        "name",
        "species",
        "sex",
        "date_of_birth",
        "surgeon_name",
        "assistant_name",
        "site_group",
    } <= set(columns)


def test_surgery_occurrence_numbers_match_case_lists(awkward, restarted_run, tmp_path):
    case_lists_df = write_case_lists(
        awkward, str(tmp_path), MonthRange.year_to_date(DECEMBER)
    )
    for report, table in (
        ("surgery", "numerator"),
        ("dental", "numerator"),
        ("dental", "denominator"),
    ):
        report_df = awkward.spark.read.parquet(
            f"{restarted_run[0]}/{report}/current/{table}"
        )
        assert_same_frames(
            report_df,
            case_lists_df.filter(f"dataset = '{report}_{table}'").select(
                "exam_treatment_id", "occurrence"
            ),
        )


def test_summary_matches_aggregated_chart_weights(spark, restarted_run):
    chart_df, summary_df = (
        spark.read.parquet(f"{restarted_run[0]}/uri/current/{table}")
        for table in ("chart", "summary")
    )
    grouped_chart = chart_df.filter(F.col("report_month") < DECEMBER).groupBy(
        "report_month", "species", "age_group"
    )
    weights_df = (
        grouped_chart.pivot("outcome", ["Infected", "Healthy"]).sum("weight").fillna(0)
    )
    assert_same_frames(summary_df.filter(F.year("report_month") == 2025), weights_df)


def test_backfill_archive_matches_monthly_run(awkward, restarted_run, tmp_path):
    backfill(
        SCHEDULED_REPORTS,
        awkward,
        str(tmp_path),
        MonthRange(NOVEMBER, DECEMBER),
        RUN_DATE,
    )
    for report in SCHEDULED_REPORTS:
        backfill_folder, monthly_folder = (
            ReportFolder(awkward.spark, str(root), report)
            for root in (tmp_path, restarted_run[0])
        )
        for table in DETAIL_TABLES[report]:
            assert_same_frames(
                backfill_folder.archive(table).read(DECEMBER),
                monthly_folder.archive(table).read(DECEMBER),
            )


def test_backfill_skips_future_and_completed_months_and_retries_incomplete_months(
    awkward, tmp_path
):
    months = MonthRange(NOVEMBER, date(2026, 6, 1))
    archive = ReportFolder(awkward.spark, str(tmp_path), "wait").archive("detail")
    with fail_on_marker("month=December"), pytest.raises(Stopped):
        backfill(["wait"], awkward, str(tmp_path), months, RUN_DATE)
    with pytest.raises(FileNotFoundError):
        archive.read(DECEMBER)
    november_mtimes = get_file_mtimes(
        tmp_path / "wait/archive/year=2025/month=November"
    )

    backfill(["wait"], awkward, str(tmp_path), months, RUN_DATE)
    assert sorted(archive.revisions()) == [NOVEMBER, DECEMBER, date(2026, 1, 1)]
    assert (
        get_file_mtimes(tmp_path / "wait/archive/year=2025/month=November")
        == november_mtimes
    )
    assert_same_frames(
        archive.read(DECEMBER),
        run_report("wait", awkward, f"{tmp_path}/alone", 2025, 12)["detail"],
    )


def test_failed_rerun_leaves_published_report_readable(spark, tmp_path):
    folder = ReportFolder(spark, str(tmp_path), "uri").claimed()
    folder.publish(DECEMBER, {"chart": spark.range(3)})
    published_mtimes = get_file_mtimes(tmp_path)
    failing_df = spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull())
    with pytest.raises(Exception, match="is not true"):
        folder.publish(DECEMBER, {"chart": failing_df})
    with pytest.raises(Exception, match="is not true"):
        folder.publish(DECEMBER, {"chart": spark.range(4), "summary": failing_df})
    with fail_on_marker("_revision_"), pytest.raises(Stopped):
        folder.archive("chart").write(spark.range(5), DECEMBER)
    with fail_on_marker("_revision_"), pytest.raises(Stopped):
        folder.archive("chart").write_months(
            spark.range(5).withColumn("archive_month", F.lit(DECEMBER)), [DECEMBER]
        )
    assert get_file_mtimes(tmp_path) == published_mtimes
    assert folder.archive("chart").read(DECEMBER).count() == 3


def test_rerun_overwrites_only_target_month(records, shelter_of, spark, tmp_path):
    records.invoice("1", "Spay")
    for month in (3, 4):
        assert set(
            run_report(
                "clinic",
                shelter_of(records),
                str(tmp_path),
                2025,
                month,
                with_summary=False,
            )
        ) == {
            "numerator",
            "denominator",
        }
    march_mtimes = get_file_mtimes(tmp_path / "clinic/archive/year=2025/month=March")
    records.invoice("2", "Neuter")
    run_report("clinic", shelter_of(records), str(tmp_path), 2025, 4)
    assert (
        get_file_mtimes(tmp_path / "clinic/archive/year=2025/month=March")
        == march_mtimes
    )
    assert (
        ReportFolder(spark, str(tmp_path), "clinic")
        .archive("denominator")
        .read(date(2025, 4, 1))
        .count()
        == 2
    )


def test_summary_can_be_limited_to_report_year(records, shelter_of, tmp_path):
    tables = run_report(
        "kitten",
        shelter_of(records),
        str(tmp_path),
        2025,
        3,
        rules=Rules(summary_within_year=True),
    )
    assert set(collect_sorted_rows(tables["summary"], "report_month")) == {
        ("2025-01-01",),
        ("2025-02-01",),
    }
    assert set(collect_sorted_rows(tables["summary"], "deceased_pct")) == {(0.0,)}


def test_euthanasia_report_adds_titles_and_clears_corrected_month(
    records, shelter_of, tmp_path
):
    for month in ("08", "09"):
        cat = records.animal()
        records.visit(cat, f"2025-{month}-01")
        records.register(cat, "Euthanasia", f"2025-{month}-10")
    report_df = run_euthanasia_report(shelter_of(records), str(tmp_path), ALL_MONTHS)
    note = "Intake to Euthanasia: 4-21 days inclusive"
    captions = collect_sorted_rows(report_df, "report_title", "report_note")
    assert captions == [("Records for Aug-2025", note), ("Records for Sep-2025", note)]

    year_dir = tmp_path / "euthanasia/archive/year=2025"
    august_mtimes = get_file_mtimes(year_dir / "month=August")
    records.rows["outcome_record"].clear()
    assert run_euthanasia_report(
        shelter_of(records), str(tmp_path), MonthRange.single(date(2025, 9, 1))
    ).isEmpty()
    assert get_file_mtimes(year_dir / "month=August") == august_mtimes
    assert (
        next(year_dir.glob("month=September/*/_revision_1")).read_text()
        == f"Records for Sep-2025\n{note}\n"
    )


def test_reissue_adds_late_arriving_records_and_leaves_other_months_unchanged(
    records, shelter_of, tmp_path
):
    records.diagnosis(1, "Fleas", "2025-11-30 23:00")
    records.diagnosis(2, "Fleas", "2025-11-05", date_created=None)
    shelter = shelter_of(records)
    months = MonthRange(date(2025, 10, 1), DECEMBER)
    snapshots.archive_diagnoses(shelter, str(tmp_path), months)
    november_mtimes = get_file_mtimes(
        tmp_path / "diagnoses/archive/year=2025/month=November"
    )
    archive = snapshots.reissue_diagnoses(
        shelter, str(tmp_path), MonthRange.single(DECEMBER)
    )
    assert collect_sorted_rows(
        snapshots.describe_snapshots(archive, months),
        "snapshot_name",
        "folder",
        "revision",
        "row_count",
    ) == [
        ("diagnoses_2025_10", "2025/October", 1, 0),
        ("diagnoses_2025_11", "2025/November", 1, 1),
        ("diagnoses_2025_12", "2025/December", 2, 2),
    ]
    assert archive.read(date(2025, 10, 1)).columns == archive.read(DECEMBER).columns
    assert (
        get_file_mtimes(tmp_path / "diagnoses/archive/year=2025/month=November")
        == november_mtimes
    )
