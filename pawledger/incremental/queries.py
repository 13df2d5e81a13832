"""Predefined queries that build each incremental table from a series of loads in shared scratch space."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.incremental.diagnosis_counts import (
    DiagnosisCounts,
    split_loads_by_entry_date,
)
from pawledger.incremental.patients import ClinicPatients
from pawledger.incremental.status_intervals import StatusIntervals
from pawledger.sources.shelter import Shelter
from pawledger.storage import new_scratch_path

LOAD_DATES = (date(2025, 10, 1), date(2025, 11, 1), date(2025, 12, 1))
INITIAL_LOAD_CUTOFF = date(2025, 1, 1)
EXPORT_LOAD_BOUNDARIES = ("Animals-2024", "Animals-2025")


def late_diagnosis_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly diagnosis counts after an initial load and three monthly loads."""
    diagnoses_df = Shelter.from_folder(spark, data_dir).diagnoses()
    return _merge_loads(
        DiagnosisCounts(spark, new_scratch_path(spark, "counts")),
        split_loads_by_entry_date(diagnoses_df, LOAD_DATES),
    )


def status_interval_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status intervals after three loads: earlier years, recent rows, then all rows without a visit."""
    stages_df = Shelter.from_folder(spark, data_dir).stages()
    has_visit = F.col("operation_primary_id").isNotNull()
    is_old = F.col("last_updated") < INITIAL_LOAD_CUTOFF
    loads = [
        stages_df.filter(has_visit & is_old),
        stages_df.filter(has_visit & ~is_old),
        stages_df.filter(~has_visit),
    ]
    return _merge_loads(
        StatusIntervals(spark, new_scratch_path(spark, "intervals")), loads
    )


def clinic_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinic's patients after three out-of-order loads, with the oldest exports arriving last."""
    export_df = Shelter.from_folder(spark, data_dir).table("clinic_animal")
    is_oldest, is_older = (
        F.col("source_file") < boundary for boundary in EXPORT_LOAD_BOUNDARIES
    )
    loads = [
        export_df.filter(is_older & ~is_oldest),
        export_df.filter(~is_older),
        export_df.filter(is_oldest),
    ]
    return _merge_loads(
        ClinicPatients(spark, new_scratch_path(spark, "patients")), loads
    )


def _merge_loads(
    table: DiagnosisCounts | StatusIntervals | ClinicPatients, loads: list[DataFrame]
) -> DataFrame:
    for batch_id, load_df in enumerate(loads, start=1):
        table.merge(batch_id, load_df)
    return table.read()
