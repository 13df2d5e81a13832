"""Test that each live table is updated by late-arriving data and recovers from a mid-batch failure."""

from __future__ import annotations

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from pawledger.sources.exports import INVOICE_EXPORT
from pawledger.streaming.aggregates import CurrentStatus, DailyDiagnoses
from pawledger.streaming.alerts import AcquiredInfections, ComplicationAlerts
from pawledger.streaming.clinic_counts import ClinicSurgeryCounts
from pawledger.streaming.courses import TreatmentCourses
from pawledger.streaming.foster import FosterDays
from pawledger.streaming.live_table import with_streaming_tables
from pawledger.streaming.overdue import OverdueSurgeries, stream_overdue_notices
from tests.support.compare import collect_sorted_rows
from tests.support.failures import corrupt_files, fail_on_marker


@pytest.fixture
def deliver(records, shelter_of, tmp_path):
    """Return a function that runs a job on the rows added since the previous call.

    Every call after the first injects a failure into the initial attempt, then restarts the job.
    """
    call_counter = count()

    def run_job(job_class):
        shelter = shelter_of(records)
        for table in job_class.STREAMS:
            shelter.table(table).write.mode("append").parquet(f"{tmp_path}/{table}")
            records.rows[table].clear()
        streaming_shelter = with_streaming_tables(
            shelter, **{table: f"{tmp_path}/{table}" for table in job_class.STREAMS}
        )
        if next(call_counter):
            with fail_on_marker("result/"), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job_class(streaming_shelter, f"{tmp_path}/live").catch_up()
        return job_class(streaming_shelter, f"{tmp_path}/live").catch_up()

    return run_job


def test_deduplicates_diagnoses_across_batches(records, deliver):
    records.diagnosis(1, "Fleas", "2025-03-04 10:00")
    assert collect_sorted_rows(deliver(DailyDiagnoses), "diagnoses") == [(1,)]
    records.diagnosis(1, "Fleas", "2025-03-04 10:00")
    records.diagnosis(2, "Fleas", "2025-03-04 08:00")
    assert collect_sorted_rows(deliver(DailyDiagnoses), "diagnoses", "first_time") == [
        (2, "2025-03-04 08:00:00")
    ]


def test_late_status_does_not_overwrite_newer_status(records, deliver):
    records.status(1, "Released", "2025-03-09", "I")
    deliver(CurrentStatus)
    records.status(1, "Evaluate", "2025-03-09", "A")
    records.status(1, "Available", "2025-03-01", "I")
    assert collect_sorted_rows(deliver(CurrentStatus)) == [
        (1, "Released", "I", "2025-03-09 00:00:00", "2025-03-01 00:00:00", 3)
    ]


def test_replaying_merged_but_uncommitted_batch_is_idempotent(records, deliver):
    class FailsAfterMerge(CurrentStatus):
        def merge(self, batch, rows):
            super().merge(batch, rows)
            raise ConnectionError

    records.status(1, "Evaluate", "2025-03-01")
    with pytest.raises(StreamingQueryException):
        deliver(FailsAfterMerge)
    records.status(1, "Available", "2025-03-02")
    assert collect_sorted_rows(deliver(CurrentStatus), "stage", "rows_seen") == [
        ("Available", 2)
    ]


def test_late_intake_creates_alert_or_reduces_days_after_intake(records, deliver):
    for animal_id in (1, 2):
        records.diagnosis(
            records.animal(animal_id=animal_id), "URI, feline", "2025-03-20"
        )
    records.visit(1, "2025-01-01")
    assert collect_sorted_rows(
        deliver(AcquiredInfections), "animal_id", "days_after_intake"
    ) == [(1, 78)]
    for animal_id, intake_date in (
        (1, "2025-03-16"),
        (1, "2025-03-17"),
        (2, "2024-03-20"),
    ):
        records.visit(animal_id, intake_date)
    assert collect_sorted_rows(
        deliver(AcquiredInfections), "animal_id", "days_after_intake"
    ) == [(1, 4), (2, 365)]


def test_late_surgery_is_matched_to_existing_complication(records, deliver):
    records.diagnosis(1, "Ranula", "2025-03-02 08:00")
    assert collect_sorted_rows(
        deliver(ComplicationAlerts), "exam_treatment_id", "days_after"
    ) == [(None, None)]
    surgery_id = records.treatment(1, "Biopsy", "2025-01-31 23:00")
    assert collect_sorted_rows(
        deliver(ComplicationAlerts), "exam_treatment_id", "days_after"
    ) == [(surgery_id, 30)]


def test_late_dose_merges_two_courses(records, deliver):
    records.treatment(1, "Dewormer", "2025-03-01")
    records.treatment(1, "Dewormer", "2025-03-07")
    assert collect_sorted_rows(deliver(TreatmentCourses), "doses") == [(1,), (1,)]
    records.treatment(1, "Dewormer", "2025-03-04")
    assert collect_sorted_rows(deliver(TreatmentCourses)) == [
        (1, "Dewormer", "2025-03-01 00:00:00", "2025-03-07 00:00:00", 3)
    ]


def test_late_move_shortens_or_removes_foster_placement(records, deliver):
    records.move(1, "Fosters", "2025-03-01")
    records.move(1, "Ward", "2025-03-21")
    records.move(2, "Fosters", "2025-03-01")
    assert collect_sorted_rows(deliver(FosterDays)) == [
        (1, 1, 20, None),
        (2, 1, 0, "2025-03-01 00:00:00"),
    ]
    records.move(1, "Ward", "2025-03-06")
    records.move(2, "Ward", "2025-03-01")
    assert collect_sorted_rows(deliver(FosterDays)) == [(1, 1, 5, None)]


def test_overdue_alerts_are_raised_by_watermark_and_corrected_by_late_rows(
    records, deliver, shelter_of, tmp_path
):
    class FixedDateOverdueSurgeries(OverdueSurgeries):
        def __init__(self, shelter, folder):
            super().__init__(shelter, folder, today=lambda: date(2025, 4, 20))

    def add_surgery_needed_status(
        animal_id: int, event_time: str | None = "2025-03-24"
    ) -> None:
        records.status(animal_id, "Surgery Needed", event_time, visit=animal_id)

    for animal_id, sex in enumerate(["M", "F", None, "M", "M"], 101):
        outcome_time = "2025-04-05 09:00" if animal_id == 104 else None
        records.visit(
            records.animal(animal_id=animal_id, sex=sex),
            "2025-03-24 10:00",
            outcome_time,
            in_primary_key=animal_id,
        )
    job = FixedDateOverdueSurgeries(shelter_of(records), f"{tmp_path}/live")
    for animal_id in (101, 101, 102, 103, 105):
        add_surgery_needed_status(animal_id)
    records.treatment(101, "Biopsy", "2025-03-24 10:00")
    assert collect_sorted_rows(deliver(FixedDateOverdueSurgeries), "days_overdue") == [
        (19,),
        (19,),
        (20,),
        (20,),
    ]
    assert job.result.read().filter("raised").isEmpty()

    # Rows for other animals advance the watermark, but future-dated rows do not.
    records.status(9, "Evaluate", "2031-01-01")
    records.status(9, "Evaluate", "2025-04-01")
    records.treatment(105, "Orchidectomy", "2025-03-31 23:00")
    deliver(FixedDateOverdueSurgeries)
    assert collect_sorted_rows(job.result.read(), "animal_id", "raised") == [
        (101, True),
        (102, False),
        (103, False),
    ]

    for animal_id, event_time in (
        (101, "2025-03-26"),
        (102, "2025-04-03"),
        (104, "2025-04-05 09:00"),
        (105, "2025-04-09"),
    ):
        records.treatment(animal_id, "COHAT", event_time)
    add_surgery_needed_status(104, None)
    add_surgery_needed_status(103)
    expected = [(102, "Operated", 2), (103, "Waiting", 19), (104, "Operated", 5)]
    assert (
        collect_sorted_rows(
            deliver(FixedDateOverdueSurgeries),
            "animal_id",
            "resolution",
            "days_overdue",
        )
        == expected
    )
    assert collect_sorted_rows(job.result.read(), "raised") == [(True,)] * 3
    assert collect_sorted_rows(
        job.arrivals.read().groupBy("batch").sum("rows", "late_rows")
    ) == [(0, 6, 0), (1, 3, 0), (2, 6, 2)]


def test_overdue_notice_is_emitted_once_and_state_is_evicted(
    records, shelter_of, spark, tmp_path
):
    def process_day(day: str, *animal_ids: int) -> list[dict]:
        for animal_id in animal_ids:
            records.status(
                animal_id,
                "Surgery Needed",
                day,
                visit=records.visit(records.animal(animal_id=animal_id), day),
            )
        records.treatment(animal_ids[0], "Biopsy", f"{day} 10:00")
        records.rows["history_status"] *= 2
        shelter = shelter_of(records)
        input_paths = {
            table: f"{tmp_path}/{table}" for table in OverdueSurgeries.STREAMS
        }
        for table, input_path in input_paths.items():
            shelter.table(table).write.mode("append").parquet(input_path)
            records.rows[table].clear()
        writer = stream_overdue_notices(
            with_streaming_tables(shelter, **input_paths)
        ).writeStream.trigger(availableNow=True)
        query = writer.start(
            f"{tmp_path}/notices", checkpointLocation=f"{tmp_path}/checkpoint"
        )
        query.awaitTermination()
        return [progress.stateOperators for progress in query.recentProgress]

    first_run_metrics = process_day("2025-03-01", 101, 102)[-1]
    second_run_metrics = process_day("2025-04-01", 103, 104)[-1]
    assert [state.numRowsTotal for state in second_run_metrics] == [
        state.numRowsTotal for state in first_run_metrics
    ]
    late_data_metrics = process_day("2025-03-02", 105, 106)[0]
    assert all(state.numRowsDroppedByWatermark for state in late_data_metrics)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/notices"), "animal_id", "due_date"
    ) == [(102, "2025-03-09")]


def test_earlier_invoice_line_replaces_previously_counted_line(
    records, shelter_of, spark, tmp_path, file_per_row
):
    header = "Invoice Date,Animal Code,Product Name,Staff Member"
    header += ",Department,Business Name,Patient Name,Species,Case Owner"
    job = ClinicSurgeryCounts(
        shelter_of(records),
        f"{tmp_path}/live",
        INVOICE_EXPORT.watch(spark, str(tmp_path)),
    )
    assert job.catch_up().isEmpty()

    def write_invoice_csv(file_name: str, *lines: str, step: int = 1) -> None:
        csv_rows = (
            line.split(",")[::step]
            for line in (header, *(f"{line},,,,," for line in lines))
        )
        (tmp_path / file_name).write_text("\n".join(map(",".join, csv_rows)))

    (tmp_path / "Notes.csv").write_text("not an export")
    later_lines = [
        "2025-06-02 10:00:00,1,Spay,Vole",
        "2025-06-03 10:00:00,2,Spay,Vole",
        "2025-05-03 10:00:00,3,Spay,Vole",
    ]
    write_invoice_csv("Invoice Lines-2025-06-30.csv", *later_lines)
    may_row = ("2025-05-01", "Vole", 1)
    june_row = ("2025-06-01", "Vole", 2)
    assert collect_sorted_rows(
        job.catch_up(), "surgery_month", "staff", "surgeries"
    ) == [may_row, june_row]

    # The next export does not affect May, so corrupt that month's surgery files to verify they are not needed.
    corrupt_files(
        tmp_path.glob("live/surgeries/*/part-*"), "surgery_month", date(2025, 5, 1)
    )
    earlier_lines = [
        "2025-03-02 10:00:00,1,Spay,Wren",
        "2025-03-03 10:00:00,2,Spay Pre-Anesthetic,Wren",
    ]
    write_invoice_csv("Invoice Lines-2025-03-31.csv", *earlier_lines, step=-1)
    with fail_on_marker("result/"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up()
    assert collect_sorted_rows(
        job.catch_up(), "surgery_month", "staff", "surgeries"
    ) == [("2025-03-01", "Wren", 1), may_row]


def test_export_part_file_order_is_preserved_across_batches(
    records, shelter_of, spark, tmp_path
):
    job = ClinicSurgeryCounts(
        shelter_of(records),
        f"{tmp_path}/live",
        INVOICE_EXPORT.watch(spark, str(tmp_path)),
    )
    partition_dir = tmp_path / "source_file=Invoice Lines-2025-06-30-2.csv"
    header = ",".join(INVOICE_EXPORT.headings.values())
    partition_dir.mkdir()
    for file_name, rows in (
        ("part-1", [(1, "Wren")]),
        ("part-0", [(2, "Vole"), (1, "Vole")]),
    ):
        csv_lines = (
            f"2025-06-02 10:00:00,,,{animal_code},,,Spay,{vet},"
            for animal_code, vet in rows
        )
        (partition_dir / file_name).write_text("\n".join([header, *csv_lines]))
        job.catch_up()
    assert collect_sorted_rows(job.read(), "staff", "surgeries") == [("Vole", 2)]


def test_malformed_streamed_export_records_are_quarantined_once(
    records, shelter_of, spark, tmp_path
):
    job = ClinicSurgeryCounts(
        shelter_of(records),
        f"{tmp_path}/live",
        INVOICE_EXPORT.watch(spark, str(tmp_path)),
    )

    # Deliberately malformed input: a name with an unquoted comma, and a file with only two header columns.
    valid_line = "2025-06-02 10:00:00,,,1,Moss,Cat,Spay,Vole,"
    malformed_line = '2025-06-03 10:00:00,,Smith, Jr,2,"Fern",Cat,Spay,Vole,'
    header = ",".join(INVOICE_EXPORT.headings.values())
    (tmp_path / "Invoice Lines-2025-06-30.csv").write_text(
        f"{header}\n{valid_line}\n{malformed_line}"
    )
    (tmp_path / "Invoice Lines-undated.csv").write_text(
        "Animal Code,Product Name\n3,Spay"
    )
    with fail_on_marker("result/"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.catch_up()

    assert collect_sorted_rows(job.catch_up(), "staff", "surgeries") == [("Vole", 1)]
    assert collect_sorted_rows(
        job.quarantine.read(), "fault", "export_date", "record_number", "faulty_record"
    ) == [
        ("bad_header", None, 1, "3,Spay"),
        ("ragged", "2025-06-30", 2, malformed_line),
    ]


def test_counts_invoice_lines_from_parquet_source(records, shelter_of, spark, tmp_path):
    invoice_row = (
        1,
        "Invoice Lines-2025-06-30.csv",
        "2025-06-02 10:00:00",
        None,
        None,
        "1",
        None,
        None,
        "Spay",
        "Vole",
        None,
    )
    spark.createDataFrame([invoice_row], INVOICE_EXPORT.table.schema).write.parquet(
        f"{tmp_path}/inbox"
    )
    job = ClinicSurgeryCounts(
        with_streaming_tables(shelter_of(records), clinic_invoice=f"{tmp_path}/inbox"),
        f"{tmp_path}/live",
    )
    assert collect_sorted_rows(job.catch_up(), "staff", "surgeries") == [("Vole", 1)]
    assert job.quarantine.read().isEmpty()
