"""Tests for reading and ingesting Parquet tables and CSV exports."""

from __future__ import annotations

import csv
import json
import random
import re
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pawledger import MonthRange, Shelter, run_report
from pawledger.audits.integrity import audit_foreign_keys
from pawledger.incremental.patients import ClinicPatients
from pawledger.sources import shelter as shelter_module
from pawledger.sources.csv_files import csv_records, read_file_lines
from pawledger.sources.exports import (
    INVOICE_EXPORT,
    PATIENT_EXPORT,
    with_clinic_exports,
    with_id_ranges,
)
from pawledger.sources.ingest import (
    ingest_invoices,
    ingest_invoices_with_format_detection,
    ingest_patients,
)
from pawledger.sources.schemas import SchemaError
from pawledger.sources.spellings import with_canonical_labels
from tests.support.compare import assert_same_frames, collect_sorted_rows
from tests.support.plans import get_executed_plan, count_shuffled_rows

MARCH = MonthRange.single(date(2025, 3, 1))
HEADINGS = [
    *(
        "Invoice #",
        "Invoice Date",
        "Department",
        "Business Name",
        "Animal Code",
        "Patient Name",
        "Species",
    ),
    *("Product Name", "Staff Member", "Case Owner", "Price (incl. tax)"),
]


def write_export(
    path: Path, *rows: dict, headings=HEADINGS, line_end: str = "\n"
) -> None:
    defaults = {
        "Invoice Date": "2025-03-03 10:00:00",
        "Product Name": "Spay",
        "Staff Member": "Dr. Vole",
    }
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        writer = csv.DictWriter(
            file, headings, extrasaction="ignore", lineterminator=line_end
        )
        writer.writeheader()
        writer.writerows(defaults | row for row in rows)


def test_lookups_too_large_to_broadcast_return_same_rows(
    spark, awkward, awkward_dir, monkeypatch
):
    moves_df = awkward.moves()
    surgeries_df = awkward.surgeries()
    monkeypatch.setattr(shelter_module, "BROADCAST_LIMIT_BYTES", 0)
    no_broadcast_shelter = Shelter.from_folder(spark, awkward_dir)
    assert not no_broadcast_shelter.is_small("ref_locations")
    assert_same_frames(no_broadcast_shelter.moves(), moves_df)
    assert_same_frames(no_broadcast_shelter.surgeries(), surgeries_df)


def test_missing_table_error_includes_table_name(spark, awkward):
    with pytest.raises(KeyError, match="ref_code"):
        Shelter.from_frames(spark, animal=awkward.table("animal")).animals()


def test_label_normalization_is_opt_in(records, shelter_of):
    for intake_type in ("Stray", "STRAY", "stray  ", " Stray", "SEIZED"):
        records.visit(1, "2025-03-01", kind=intake_type)
    shelter = shelter_of(records)
    assert shelter.intakes().count() == 1
    normalized_labels = collect_sorted_rows(
        with_canonical_labels(shelter).visits(), "intake_type"
    )
    assert normalized_labels == [
        (" Stray",),
        ("SEIZED",),
        ("Stray",),
        ("Stray",),
        ("Stray",),
    ]


def test_orphan_rows_are_written_with_violated_foreign_key(
    spark, records, shelter_of, tmp_path
):
    records.move(records.animal(), "Ward", "2025-03-01")
    records.move(404, 405, "2025-03-02")
    audit_foreign_keys(shelter_of(records), str(tmp_path))
    orphans = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/orphans"),
        "table_name",
        "column_name",
        "target",
        "value",
        "row",
    )
    assert [orphan[:4] for orphan in orphans] == [
        ("history_location", "animal_id", "animal", 404),
        ("history_location", "location_id", "ref_locations", 405),
    ]
    assert json.loads(orphans[0][4])["last_updated"].startswith("2025-03-02")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_export_read_preserves_text_and_assigns_ordered_line_ids(
    spark, tmp_path, line_end
):
    # Field values chosen to exercise CSV parsing edge cases.
    products = [
        " padded ",
        'Cone 10"',
        "a,b",
        "50\\100\\",
        '\\"',
        "two\nlines",
        "Ünï 小豆 🐾",
        "#1",
        "null",
    ]
    products += ["a\r\nb", "a\n\nb\r\n", "\ufffe", '""', "x" * 100_000 + ',"' * 20_000]
    rows = [{"Product Name": product} for product in products]
    write_export(
        tmp_path / "Invoice Lines-2025-06-30 50%+.csv", *rows[4:], line_end=line_end
    )
    write_export(
        tmp_path / "Invoice Lines-2025-03-31.csv", *rows[:4], line_end=line_end
    )
    (tmp_path / "Invoice (old copy).csv").write_text("another,header\n")
    actual = collect_sorted_rows(
        INVOICE_EXPORT.read(spark, str(tmp_path)),
        "line_id",
        "source_file",
        "product_name",
        "species",
    )
    file_names = ["Invoice Lines-2025-03-31.csv"] * 4 + [
        "Invoice Lines-2025-06-30 50%+.csv"
    ] * 10
    assert [row[1:] for row in actual] == [
        (file_name, product, None) for file_name, product in zip(file_names, products)
    ]
    assert len({row[0] for row in actual}) == len(products)


def reference_parse_csv(text: str) -> list[list[str]]:
    """Parse the full text of a CSV file and return the raw fields of each record."""
    field_pattern = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\Z)|(?:[^,\r\n]++|\r(?!\n))*+)'
    records = re.findall(
        f"{field_pattern}(?:,{field_pattern})*+", text.removeprefix("\ufeff")
    )
    return [
        re.findall(f"({field_pattern}),", f"{record},") for record in records if record
    ]


def test_csv_parsing_handles_arbitrary_quoting_across_partitions(spark, tmp_path):
    # Synthetic data with unbalanced quotes and multiline fields that span many partitions.
    rng = random.Random(1)
    fragments = [
        "a",
        "é",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\r\n",
        "\rb",
        '"\n',
        '\n"',
    ]
    bodies = ["".join(rng.choices(fragments, k=150)) for _ in range(20)]
    bodies += [
        '1,"' + "long\r\n\n" * 60 + '"\n2,x',
        '1,"never closed\n' + "2,x\n" * 100,
        "",
    ]
    texts = [
        rng.choice(["", "\ufeff", "\r\n" * 40]) + f'a,"b"\n{body}' for body in bodies
    ] + ["\n" * 200]
    expected = []
    for file_index, text in enumerate(texts):
        (tmp_path / str(file_index)).write_bytes(text.encode())
        records = reference_parse_csv(text)
        numbered_records = list(enumerate(records))[1:] or [(None, None)]
        expected += [
            (file_index, ["a", "b"] if records else [], *record)
            for record in numbered_records
        ]

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50)
    lines_df = read_file_lines(session.read, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() > 3 * len(texts)
    assert (
        sorted(
            (int(Path(path).name), *rest)
            for path, *rest in csv_records(lines_df).collect()
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_only_multiline_records_are_shuffled(spark, tmp_path, broadcast_limit):
    rows = [
        {"Product Name": "two\nlines" if number % 500 == 0 else f'"{number}"'}
        for number in range(20_000)
    ]
    write_export(tmp_path / "Invoice Lines-2025-03-31.csv", *rows)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    captured_dfs = []
    assert (
        count_shuffled_rows(
            lambda: captured_dfs.append(INVOICE_EXPORT.records(session, str(tmp_path)))
            or captured_dfs[0]
        )
        < 200
    )
    expected = [(number, row["Product Name"]) for number, row in enumerate(rows, 1)]
    assert (
        collect_sorted_rows(captured_dfs[0], "record_number", "product_name")
        == expected
    )


def test_records_plan_has_no_window_or_header_lookup(spark, tmp_path):
    names = ["plain", 'a "quoted", name', "two\nlines"]
    write_export(
        tmp_path / "Invoice Lines-2025-03-31.csv",
        *({"Product Name": name} for name in names),
    )
    products_df = INVOICE_EXPORT.records(spark, str(tmp_path)).select(
        "record_number", "product_name"
    )
    assert not re.search("Window|array_position", get_executed_plan(products_df))
    assert collect_sorted_rows(products_df) == list(enumerate(names, 1))


def test_export_parts_are_merged_once_regardless_of_batching(spark, tmp_path):
    patients = ClinicPatients(spark, f"{tmp_path}/patients")
    headers = list(PATIENT_EXPORT.headings.values())
    parts = [[("1", "Mox"), ("3", "Old")], [("3", "New"), ("2", "Pip")]]
    for load_id, part_indexes in enumerate([[1], [0], [0, 1]]):
        export_dir = tmp_path / f"load-{load_id}/source_file=Animals-2025-06-30-2.csv"
        export_dir.mkdir(parents=True)
        for part_index in part_indexes:
            write_export(
                export_dir / f"part-{part_index}",
                *(dict(zip(headers, row)) for row in parts[part_index]),
                headings=headers,
            )
        lines_df = PATIENT_EXPORT.read(spark, str(export_dir.parent))
        patients.merge(load_id, lines_df)
    assert [
        name for _, name in collect_sorted_rows(lines_df, "line_id", "animal_name")
    ] == ["Mox", "Old", "New", "Pip"]
    assert collect_sorted_rows(patients.read(), "animal_name", "versions") == [
        ("Mox", 1),
        ("New", 2),
        ("Pip", 1),
    ]


def test_ids_do_not_collide_for_many_parts_or_records(spark):
    file_names = ("Animals-2025-06-30.csv", "Animals-2025-06-30-7.csv")
    files = [
        (f"/in/source_file={file_name}/part-{part:05}", 1_000_000)
        for file_name in file_names
        for part in range(5000)
    ]
    files += [
        (f"/in/Animals-2025-06-30-{number}.csv", 2**24 + 5)
        for number in (0, 1, 1023, 1024, 999_999)
    ]
    files += [(f"/in/Animals-2025-06-30 ({copy}).csv", 9) for copy in range(3000)]
    files += [
        ("/in/Animals-9999-12-31.csv", 2**34),
        ("/in/Animals-1900-01-01.csv", 1),
        ("/in/Animals-x.csv", 1),
    ]
    id_ranges = collect_sorted_rows(
        with_id_ranges(spark.createDataFrame(files, "path string, records long")),
        "ids_after",
        "records",
    )
    assert len(id_ranges) == len(files)
    assert all(
        offset + record_count <= next_offset
        for (offset, record_count), (next_offset, _) in pairwise(id_ranges)
    )
    with pytest.raises(Exception, match="more records than line ids"):
        with_id_ranges(
            spark.createDataFrame(
                [("/in/Animals-1.csv", 2**35)], "path string, records long"
            )
        ).collect()


def test_line_ids_are_stable_when_files_are_added(spark, tmp_path):
    write_export(tmp_path / "Invoice Lines-2025-06-30.csv", {}, {})
    original_ids = collect_sorted_rows(
        INVOICE_EXPORT.read(spark, str(tmp_path)), "line_id"
    )
    write_export(tmp_path / "Invoice Lines-2025-03-31.csv", {})
    assert (
        collect_sorted_rows(INVOICE_EXPORT.read(spark, str(tmp_path)), "line_id")[1:]
        == original_ids
    )
    for suffix in (" (2)", "-10", "-9"):
        write_export(tmp_path / f"Invoice Lines-2025-03-31{suffix}.csv", {})
    ids, file_names = zip(
        *collect_sorted_rows(
            INVOICE_EXPORT.read(spark, str(tmp_path)), "line_id", "source_file"
        )
    )
    assert len(set(ids)) == 6 and list(zip(ids[4:])) == original_ids
    assert file_names[:2] == (
        "Invoice Lines-2025-03-31-9.csv",
        "Invoice Lines-2025-03-31-10.csv",
    )


def test_clinic_report_runs_directly_from_invoice_and_patient_exports(
    records, shelter_of, tmp_path
):
    write_export(
        tmp_path / "Invoice Lines-latest.csv",
        {"Animal Code": "1"},
        {"Animal Code": "2"},
    )
    with pytest.raises(FileNotFoundError, match="Animals-"):
        with_clinic_exports(shelter_of(records), str(tmp_path))
    headers = [
        "Animal Code",
        "Animal Name",
        "Species",
        "Owner First Name",
        "Owner Last Name",
        "Master Problems",
    ]
    patient_with_complications = {
        "Animal Code": "1",
        "Master Problems": "Vomiting,Anemia",
    }
    write_export(
        tmp_path / "Animals-latest.csv",
        patient_with_complications,
        headings=[*headers, "Last Visit"],
    )
    tables = run_report(
        "clinic",
        with_clinic_exports(shelter_of(records), str(tmp_path)),
        f"{tmp_path}/out",
        2025,
        4,
    )
    assert collect_sorted_rows(tables["numerator"], "animal_code", "comp") == [
        ("1", "Others")
    ]
    assert collect_sorted_rows(tables["summary"], "comp_type", "percentage") == [
        ("Comp", 50.0),
        ("No Comp", 50.0),
    ]


def test_export_missing_required_column_raises_schema_error(spark, tmp_path):
    write_export(tmp_path / "Invoice Lines-2025-03-31.csv", {}, headings=HEADINGS[:-2])
    with pytest.raises(SchemaError, match="missing columns Case Owner"):
        INVOICE_EXPORT.read(spark, str(tmp_path))


def test_column_order_is_resolved_per_export(spark, tmp_path):
    write_export(tmp_path / "Invoice Lines-2025-03-31.csv", {})
    write_export(tmp_path / "Invoice Lines-2025-06-30.csv", {}, headings=HEADINGS[::-1])
    assert (
        collect_sorted_rows(
            INVOICE_EXPORT.read(spark, str(tmp_path)), "product_name", "staff_member"
        )
        == [("Spay", "Dr. Vole")] * 2
    )


def test_invalid_patient_records_are_quarantined_without_shifting_columns(
    spark, tmp_path
):
    # Deliberately malformed exports.
    header = "Animal Code,Animal Name,Species,Owner First Name,Owner Last Name,Master Problems,Last Visit"
    lines = [
        '007,"",Cat,A,"Smith, Jr",,2025-03-01',
        "",
        "2,Mox,Cat,A,Smith, Jr,,2025-03-01",
        '"",Mox,Cat,A,B,,2025-02-30',
    ]
    (tmp_path / "Animals-1.csv").write_text(
        "\r\n".join([f"\ufeff{header}", *lines, "Total: 3"])
    )
    (tmp_path / "Animals-2.csv").write_text(
        f"{header.replace('Species', 'species')}\n{lines[0]}\n"
    )
    (tmp_path / "Animals-3.csv").write_text(header)
    (tmp_path / "Animals-4.csv").touch()
    for ignored_file in ("animals-5.csv", "Animals-6.csv.part"):
        (tmp_path / ignored_file).write_text(f"{header}\n{lines[0]}")
    for _ in range(2):
        ingested_df = ingest_patients(spark, str(tmp_path), f"{tmp_path}/patients")
    columns = (
        "source_file",
        "record_number",
        "animal_code",
        "animal_name",
        "owner_last_name",
        "last_visit_date",
    )
    assert collect_sorted_rows(ingested_df, *columns, "reject_reason") == [
        ("Animals-1.csv", 1, "007", None, "Smith, Jr", "2025-03-01", None),
        ("Animals-1.csv", 2, None, None, None, None, "ragged"),
        ("Animals-1.csv", 3, None, "Mox", "B", None, "no_code"),
        ("Animals-1.csv", 4, None, None, None, None, "ragged"),
        ("Animals-2.csv", 1, None, None, None, None, "bad_header"),
    ]
    assert spark.read.parquet(f"{tmp_path}/patients/table=accepted").count() == 1


def test_detects_best_matching_date_format_per_export(spark, tmp_path):
    def make_invoice_rows(*dates: str) -> list[dict]:
        return [{"Invoice Date": text} for text in dates]

    write_export(
        tmp_path / "Invoice Lines-1.csv",
        *make_invoice_rows("01/02/2025 10:00", "13/02/2025 10:00", "1/2/2025 10:00"),
    )
    write_export(tmp_path / "Invoice Lines-2.csv", *make_invoice_rows("01-02-2025"))
    write_export(
        tmp_path / "Invoice Lines-3 50%+.csv",
        *make_invoice_rows("2025-02-03"),
        headings=HEADINGS[:-2],
    )
    write_export(tmp_path / "Invoice Lines-4.csv", *make_invoice_rows("3 Feb"))
    (tmp_path / "Invoice Lines-5.csv").touch()
    report_df = ingest_invoices_with_format_detection(
        spark, str(tmp_path), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(report_df.drop("path", "last_time")) == [
        ("Invoice Lines-1.csv", 0, 3, 0, "dd/MM/yyyy HH:mm", 2, "2025-02-01 10:00:00"),
        ("Invoice Lines-2.csv", 0, 1, 0, "MM-dd-yyyy", 1, "2025-01-02 00:00:00"),
        ("Invoice Lines-3 50%+.csv", 1, 1, 0, "yyyy-MM-dd", 1, "2025-02-03 00:00:00"),
        ("Invoice Lines-4.csv", 0, 1, 0, None, 0, None),
        ("Invoice Lines-5.csv", 9, 0, 0, None, 0, None),
    ]
    parsed_times = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/lines/table=accepted"), "invoice_time"
    )
    assert parsed_times == [
        ("2025-01-02 00:00:00",),
        ("2025-02-01 10:00:00",),
        ("2025-02-13 10:00:00",),
    ]
    explicit_format_df = ingest_invoices(
        spark, str(tmp_path), f"{tmp_path}/given", date_format="dd-MM-yyyy"
    )
    assert collect_sorted_rows(
        explicit_format_df.filter("reject_reason IS NULL"), "invoice_time"
    ) == [("2025-02-01 00:00:00",)]


def test_reingesting_export_overwrites_its_accepted_and_rejected_rows(spark, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    output_dir = f"{tmp_path}/invoices"
    first_dir.mkdir()
    second_dir.mkdir()
    invalid_rows = [
        {"Invoice Date": "pending", "Product Name": ""},
        {"Product Name": ""},
        {"Staff Member": ""},
    ]
    write_export(
        first_dir / "Invoice Lines-2025-03-31.csv",
        {"Staff Member": "", "Case Owner": "Dr. Wren"},
    )
    write_export(first_dir / "Invoice Lines-2025-06-30 #2.csv", *invalid_rows)
    reject_reasons = collect_sorted_rows(
        ingest_invoices(spark, str(first_dir), output_dir), "reject_reason"
    )
    assert reject_reasons == [(None,), ("bad_date",), ("no_product",), ("no_staff",)]
    assert spark.read.parquet(f"{output_dir}/table=quarantine").count() == 3

    write_export(second_dir / "Invoice Lines-2025-06-30 #2.csv", {})
    assert collect_sorted_rows(
        ingest_invoices(spark, str(second_dir), output_dir),
        "source_file",
        "staff",
        "reject_reason",
    ) == [
        ("Invoice Lines-2025-03-31.csv", "Dr. Wren", None),
        ("Invoice Lines-2025-06-30 #2.csv", "Dr. Vole", None),
    ]
