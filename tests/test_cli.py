"""End-to-end CLI tests, from source table extracts to CSV export."""

from __future__ import annotations

import shlex

import pytest

from pawledger import storage
from pawledger.cli import main
from pawledger.incremental.diagnosis_counts import DiagnosisCounts
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def run(spark, records, tmp_path):
    for name, performed_at in (
        ("Mox", "2025-03-04"),
        (None, "2025-03-05"),
        ("Pip", "2025-03-31 09:00"),
    ):
        records.treatment(records.animal(name=name), "BIOPSY", performed_at)
    records.diagnosis(404, "Fleas", "2025-03-04")
    records.write(tmp_path / "data")
    return lambda command: main(shlex.split(command.format(dir=tmp_path)))


def test_land_report_and_export(run, spark, tmp_path):
    run("land --data {dir}/data --output {dir}/landed")
    flags = "--no-summary --ignore-case --whole-last-day"
    run(
        "report surgery --month 2025-03 --data {dir}/landed --output {dir}/out " + flags
    )
    run(
        "export {dir}/out/surgery/current/dashboard --output {dir}/csv --order-by name:desc --heading name Patient"
    )
    csv_rows = [
        line.split(",")
        for part in sorted(tmp_path.glob("csv/part-*"))
        for line in part.read_text().splitlines()
    ]
    assert [row[3] for row in csv_rows] == ["Patient", "Pip", "Mox", ""]
    assert not (tmp_path / "out/surgery/current/summary").exists()
    run(
        "history {dir}/out/surgery/archive dashboard --renamed name patient --output {dir}/history"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/history"), "patient")[
        1:
    ] == [("Mox",), ("Pip",)]


def test_ask_binds_parameters_and_applies_rules(run, spark, tmp_path):
    query = (
        "'SELECT count(*) AS n FROM surgeries_performed WHERE surgery_date >= :since'"
    )
    run(
        f"ask {query} --parameter since 2025-03-05 --correct-typos 0 --data {{dir}}/data --output {{dir}}/out"
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [(1,)]


def test_store_histories_and_look_up(run, records, tmp_path, capsys):
    for animal in range(40):
        records.move(animal, "Ward", "2025-03-04")
    records.write(tmp_path / "data")
    run("store-histories --data {dir}/data --output {dir}/store")
    run("look-up {dir}/store/history_location --animals 7 --since 2025-03-04")
    assert "Read 1 of 16 files." in capsys.readouterr().out


def test_verify_fails_for_mismatched_copy(run, records, tmp_path):
    records.rows["exam_treatment"].pop()
    records.write(tmp_path / "less")
    for name in ("data", "less"):
        run(
            f"seal {{dir}}/{name}/exam_treatment.parquet --time status_date_time --output {{dir}}/sealed-{name}"
        )
    with pytest.raises(SystemExit, match="differs on 1 days"):
        run("verify {dir}/sealed-data {dir}/sealed-less --output {dir}/out")


def test_backfill_stops_at_run_date(run, tmp_path):
    run(
        "backfill euthanasia --first 2025-02 --run-date 2025-03-15 --data {dir}/data --output {dir}/out"
    )
    partitions = {
        path.name for path in tmp_path.glob("out/euthanasia/archive/year=2025/*")
    }
    assert partitions == {"month=February", "month=March"}


def test_query_writes_result(run, spark, tmp_path):
    run("query month_end_cutoff_audit --data {dir}/data --output {dir}/out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "full_month", "through_midnight"
    ) == [(1, 1), (3, 2)]


def test_stream_processes_available_files(run, spark, tmp_path, capsys):
    spark.read.parquet(f"{tmp_path}/data/exam_treatment.parquet").write.parquet(
        f"{tmp_path}/inbox/exam_treatment"
    )
    run(
        "stream treatment-courses --data {dir}/data --inbox {dir}/inbox --output {dir}/out"
    )
    assert capsys.readouterr().out.count("BIOPSY") == 3


def test_merge_skips_already_processed_batch(run, spark, tmp_path):
    for batch_id in (1, 1, 2):
        run(
            "merge diagnosis-counts --data {dir}/data --output {dir}/out --load "
            + str(batch_id)
        )
    assert collect_sorted_rows(
        DiagnosisCounts(spark, f"{tmp_path}/out").read(), "diagnoses", "last_batch"
    ) == [(2, 2)]


def test_snapshot_lists_archived_tables(run, capsys):
    run("snapshot --first 2025-03 --data {dir}/data --output {dir}/out")
    assert "diagnoses_2025_03" in capsys.readouterr().out


def test_command_cleans_up_scratch_dir_and_keeps_output(run, spark, tmp_path):
    scratch_path = storage.new_scratch_path(spark, "probe")
    storage.leave_marker(spark, f"{scratch_path}/file")
    run("audit-keys --data {dir}/data --output {dir}/out")
    assert not storage.exists(spark, scratch_path)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/orphans"), "value"
    ) == [(404,)]


def test_invalid_month_prints_error_message(capsys):
    with pytest.raises(SystemExit):
        main("report uri --month 2025-13 --data in --output out".split())
    assert "is not a month like 2025-09" in capsys.readouterr().err
