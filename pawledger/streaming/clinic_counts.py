"""Surgery counts per vet at the public clinic, computed from a stream of invoice exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.cohorts import clinic
from pawledger.functions.dates import month_of
from pawledger.operators.groups import first_per_group, stack
from pawledger.sinks.stored import RowSelection, select_matching
from pawledger.sources.exports import (
    FAULT_DETAILS_SCHEMA,
    POSITION_TYPE,
    ExportStream,
    export_date,
    with_source_positions,
)
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize
from pawledger.streaming.live_table import LiveTable

SURGERY_SCHEMA = (
    "line_id bigint, invoice_time timestamp_ntz, department string, business_name string, animal_code string, "
    "patient_name string, species string, product_name string, staff string, surgery_type string"
)
FIRST_LINE_SCHEMA = f"{SURGERY_SCHEMA}, place {POSITION_TYPE}"
FAULTY_RECORD_SCHEMA = "export_date date, source_file string, path string, record_number bigint, fault string, faulty_record string"


class ClinicSurgeryCounts(LiveTable):
    """Surgery counts per month, type and vet, along with the underlying surgery records.

    The source is ``exports`` (from ``INVOICES.watch``) if given, otherwise the shelter's invoice line table.

    A late-arriving earlier line replaces the one stored for its patient, which can lower a count and invalidate
    its latest invoice time. First lines are therefore partitioned by patient and counted surgeries by month, and
    each batch recomputes the months in which it changed a surgery.

    Records with the wrong number of fields, or from a file missing a column header, are excluded from the counts.
    They are stored verbatim in ``quarantine`` so that the clinic can be asked to resend them.
    """

    STREAMS = ("clinic_invoice",)
    COLUMNS = "surgery_month date, surgery_type string, staff string, surgeries bigint, last_invoice_time timestamp_ntz"
    KEYS = ("surgery_month", "surgery_type", "staff")
    PARTITIONED_BY = "surgery_month"

    def __init__(
        self, shelter: Shelter, folder: str, exports: ExportStream | None = None
    ) -> None:
        super().__init__(shelter, folder)
        self.exports = exports
        self.first_lines = self._stored(
            "first-lines", FIRST_LINE_SCHEMA, "animal_code", clinic.PATIENT_SURGERY_KEYS
        )
        self.surgeries = self._stored(
            "surgeries",
            f"surgery_month date, {SURGERY_SCHEMA}",
            "surgery_month",
            ("surgery_month", *clinic.PATIENT_SURGERY_KEYS),
        )
        self.quarantine = self._stored(
            "quarantine", FAULTY_RECORD_SCHEMA, "export_date"
        )

    def stream(self) -> DataFrame:
        if self.exports:
            return self.exports.lines
        lines_df = self.shelter.load("clinic_invoice")
        # Parquet input cannot contain malformed records, so it lacks the fault detail columns.
        missing_fields = [
            field
            for field in FAULT_DETAILS_SCHEMA
            if field.name not in lines_df.columns
        ]
        return lines_df.withColumns(
            {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        lines_df = materialize(
            (
                self.exports.parse(batch_df)
                if self.exports
                else with_source_positions(batch_df)
            ),
            "lines",
        )
        self.quarantine.apply(
            batch_id,
            lines_df.dropna(subset="fault").withColumn("export_date", export_date()),
        )

        new_df = materialize(
            clinic.get_first_surgery_lines(lines_df, order="place"), "new-lines"
        )
        existing_df = materialize(
            self.first_lines.read(
                select_matching(new_df, *clinic.PATIENT_SURGERY_KEYS),
                through=batch_id - 1,
            ),
            "held",
        )
        first_lines_df = first_per_group(
            stack(existing_df, new_df), clinic.PATIENT_SURGERY_KEYS, ["place"]
        )
        self.first_lines.apply(batch_id, first_lines_df, replacing=existing_df)
        self.surgeries.apply(
            batch_id,
            _filter_reported_surgeries(first_lines_df),
            replacing=_filter_reported_surgeries(existing_df),
        )

        changed_months = RowSelection(self.surgeries.read_batch(batch_id))
        counts_df = (
            self.surgeries.read(changed_months)
            .groupBy(*self.KEYS)
            .agg(
                F.count("*").alias("surgeries"),
                F.max("invoice_time").alias("last_invoice_time"),
            )
        )
        self.result.apply(
            batch_id,
            counts_df.dropna(subset="surgery_month"),
            replacing=self.result.read(changed_months),
        )


def _filter_reported_surgeries(first_lines_df: DataFrame) -> DataFrame:
    return first_lines_df.filter(clinic.is_reported()).withColumn(
        "surgery_month", month_of("invoice_time")
    )
