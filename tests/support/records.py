"""Builder for synthetic source tables. All names, codes and events in the tests are fictional."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pawledger.sources.schemas import TABLES

TimeLike = str | datetime | None

SURGERIES = (
    "Ovariohysterectomy",
    "Orchidectomy",
    "Orchidectomy, cryptorchid",
    "Orchidectomy Intra-Ab Crytorch",
    "Dental COHAT (Lv 1-3)",
    "Dental Extraction",
    "Dental Extraction, Difficult",
    "Dental Dehiscence Repair",
    "Biopsy",
)


def at(time: TimeLike) -> datetime | None:
    """Parse an ISO timestamp string. Datetimes and None are returned unchanged."""
    return datetime.fromisoformat(time) if isinstance(time, str) else time


class Records:
    """Builds the source tables row by row, generating ids and lookup table entries on demand."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self._ids = count(1)
        self._codes: dict[tuple[str, str], int] = {}
        self._places: dict[str, int] = {}
        for name in SURGERIES:
            self.code("surgery", name)

    def add(self, table: str, **row) -> int | None:
        """Add a row and return its primary key, which is auto-generated unless provided."""
        key_column = TABLES[table].key
        if key_column:
            row.setdefault(key_column, next(self._ids))
        self.rows[table].append(row)
        return row.get(key_column)

    def code(self, kind: str, label: str | int | None) -> int | None:
        """Get or create the id for a label. Ids and nulls pass through, so tests can use orphan or null foreign keys."""
        if not isinstance(label, str):
            return label
        if (kind, label) not in self._codes:
            self._codes[kind, label] = self.add("ref_code", kind=kind, label=label)
        return self._codes[kind, label]

    def place(self, name: str | int | None) -> int | None:
        if not isinstance(name, str):
            return name
        if name not in self._places:
            self._places[name] = self.add("ref_locations", location=name)
        return self._places[name]

    def person(self, first_name: str | None, last_name: str | None) -> int:
        return self.add(
            "ref_code",
            kind="person",
            label="Vet",
            name_first=first_name,
            name_last=last_name,
        )

    def animal(self, species="Cat", born: TimeLike = "2020-01-01", **row) -> int:
        return self.add(
            "animal",
            species_id=self.code("species", species),
            date_of_birth=at(born),
            **row,
        )

    def visit(
        self,
        animal,
        came: TimeLike,
        left: TimeLike = None,
        outcome=None,
        kind="Stray",
        step="Completed",
        **row,
    ):
        visit_id = self.add(
            "txn_visit",
            animal_id=animal,
            intake_type=kind,
            tin_date_created=at(came),
            tout_date_created=at(left),
            outcome_type=outcome,
            **row,
        )
        status_id = self.code("operation_status", step)
        self.add(
            "intake_status_history",
            operation_record_id=visit_id,
            status_id=status_id,
            status_date_time=at(came),
        )
        return visit_id

    def register(self, animal, record_type: str, time: TimeLike) -> None:
        self.add(
            "outcome_record",
            animal_id=animal,
            record_type=record_type,
            record_time=at(time),
        )

    def diagnosis(self, animal, condition, time: TimeLike, **row) -> int:
        row = {
            "exam_id": next(self._ids),
            "date_created": at(time),
            "date_time_diagnosed": at(time),
            **row,
        }
        return self.add(
            "exam_condition",
            animal_id=animal,
            condition_id=self.code("condition", condition),
            **row,
        )

    def treatment(
        self, animal, medication, time: TimeLike, site="Main Shelter", **row
    ) -> int:
        row = {
            "exam_id": next(self._ids),
            "date_created": at(time),
            "status_date_time": at(time),
            **row,
        }
        return self.add(
            "exam_treatment",
            animal_id=animal,
            medication=medication,
            site_id=self.code("site", site),
            **row,
        )

    def status(self, animal, stage, time: TimeLike, status="A", visit=None) -> None:
        row = {
            "operation_primary_id": visit,
            "stage_id": self.code("stage", stage),
            "status": status,
        }
        self.add("history_status", animal_id=animal, last_updated=at(time), **row)

    def move(self, animal, location, time: TimeLike) -> None:
        self.add(
            "history_location",
            animal_id=animal,
            location_id=self.place(location),
            last_updated=at(time),
        )

    def invoice(self, animal_code, product_name, **row) -> int:
        defaults = {
            "source_file": "Invoice Lines-2025-03-31.csv",
            "invoice_date": "2025-03-03 10:00:00",
        }
        row = {**defaults, "staff_member": "Dr. Vole", **row}
        return self.add(
            "clinic_invoice", animal_code=animal_code, product_name=product_name, **row
        )

    def patient(self, animal_code, **row) -> int:
        return self.add(
            "clinic_animal",
            animal_code=animal_code,
            **{"source_file": "Animals-2025-03-31.csv", **row},
        )

    def write(self, folder: Path) -> str:
        """Write all tables as Parquet, including empty ones, and return the directory path."""
        folder.mkdir(parents=True, exist_ok=True)
        for table in TABLES.values():
            arrow_table = pa.Table.from_pylist(
                self.rows[table.name], to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, table.path_in(str(folder)))
        return str(folder)
