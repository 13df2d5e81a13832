"""Explicit schemas for the source tables. No job relies on schema inference."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# Partition column of landed event tables. Its value is the month as yyyy-MM, or QUARANTINE.
BUCKET = "bucket"
QUARANTINE = "quarantine"


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has a different type."""


@dataclass(frozen=True)
class Table:
    """A source table definition.

    Attributes:
        name: The table name, used in file paths and in the database.
        schema: The columns that the jobs read.
        key: The primary key column, if there is one.
        event_time: For event tables, the timestamp column that determines a row's month partition.
    """

    name: str
    schema: StructType
    key: str | None = None
    event_time: str | None = None

    def path_in(self, folder: str) -> str:
        """Return the table's path within a folder of Parquet tables."""
        return f"{folder}/{self.name}.parquet"

    def check(self, actual_schema: StructType) -> None:
        """Raise ``SchemaError`` unless ``actual_schema`` has every declared column with its declared type."""
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHELTER_TABLES = (
    Table(
        "animal",
        build_schema(
            animal_id=ID, name=TEXT, species_id=ID, sex=TEXT, date_of_birth=TIME
        ),
        key="animal_id",
    ),
    Table(
        "txn_visit",
        build_schema(
            in_primary_key=ID,
            animal_id=ID,
            intake_type=TEXT,
            intake_sub_type=TEXT,
            intake_sub_type_id=ID,
            tin_date_created=TIME,
            tout_date_created=TIME,
            outcome_type=TEXT,
        ),
        key="in_primary_key",
        event_time="tin_date_created",
    ),
    Table(
        "intake_status_history",
        build_schema(operation_record_id=ID, status_id=ID, status_date_time=TIME),
        event_time="status_date_time",
    ),
    Table(
        "outcome_record",
        build_schema(animal_id=ID, record_type=TEXT, record_time=TIME),
        event_time="record_time",
    ),
    Table(
        "exam_condition",
        build_schema(
            exam_condition_id=ID,
            exam_id=ID,
            animal_id=ID,
            condition_id=ID,
            date_created=TIME,
            date_time_diagnosed=TIME,
        ),
        key="exam_condition_id",
        event_time="date_created",
    ),
    Table(
        "exam_treatment",
        build_schema(
            exam_treatment_id=ID,
            exam_id=ID,
            animal_id=ID,
            site_id=ID,
            treatment_id=ID,
            medication=TEXT,
            status_date_time=TIME,
            date_created=TIME,
            performed_by=ID,
            assistant_id=ID,
        ),
        key="exam_treatment_id",
        event_time="status_date_time",
    ),
    Table(
        "history_status",
        build_schema(
            animal_id=ID,
            operation_primary_id=ID,
            stage_id=ID,
            status=TEXT,
            last_updated=TIME,
        ),
        event_time="last_updated",
    ),
    Table(
        "history_location",
        build_schema(animal_id=ID, location_id=ID, last_updated=TIME),
        event_time="last_updated",
    ),
    Table(
        "ref_locations", build_schema(location_id=ID, location=TEXT), key="location_id"
    ),
    Table(
        "ref_code",
        build_schema(
            code_id=ID, kind=TEXT, label=TEXT, name_first=TEXT, name_last=TEXT
        ),
        key="code_id",
    ),
)

CLINIC_TABLES = (
    Table(
        "clinic_animal",
        build_schema(
            line_id=ID,
            source_file=TEXT,
            animal_code=TEXT,
            animal_name=TEXT,
            species=TEXT,
            owner_first_name=TEXT,
            owner_last_name=TEXT,
            master_problems=TEXT,
            last_visit=TEXT,
        ),
        key="line_id",
    ),
    Table(
        "clinic_invoice",
        build_schema(
            line_id=ID,
            source_file=TEXT,
            invoice_date=TEXT,
            department=TEXT,
            business_name=TEXT,
            animal_code=TEXT,
            patient_name=TEXT,
            species=TEXT,
            product_name=TEXT,
            staff_member=TEXT,
            case_owner=TEXT,
        ),
        key="line_id",
    ),
)

TABLES = {table.name: table for table in SHELTER_TABLES + CLINIC_TABLES}
