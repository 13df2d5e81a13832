"""Monthly diagnosis counts, updated incrementally to include late-arriving records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.columns import flag
from pawledger.functions.dates import month_of
from pawledger.operators.groups import stack
from pawledger.sinks.stored import RowSelection, StoredTable

KEYS = ("diagnosis_month", "condition")


class DiagnosisCounts:
    """Diagnosis counts per month and condition, with the number entered in a later month and the last contributing batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "diagnosis_month date, condition string, diagnoses bigint, late_diagnoses bigint, last_batch int"
        self.counts = StoredTable(spark, folder, schema, "diagnosis_month", KEYS)

    def merge(self, batch_id: int, diagnoses: DataFrame) -> None:
        """Merge a batch of ``Shelter.diagnoses`` into the counts, reading only the affected months."""
        increments = diagnoses.filter(F.col("date_time_diagnosed").isNotNull()).select(
            month_of("date_time_diagnosed").alias("diagnosis_month"),
            "condition",
            F.lit(1).alias("diagnoses"),
            flag(month_of("date_created") > month_of("date_time_diagnosed")).alias(
                "late_diagnoses"
            ),
            F.lit(batch_id).alias("last_batch"),
        )
        totals = (
            stack(self.counts.read(RowSelection(increments)), increments)
            .groupBy(*KEYS)
            .agg(
                F.sum("diagnoses").alias("diagnoses"),
                F.sum("late_diagnoses").alias("late_diagnoses"),
                F.max("last_batch").alias("last_batch"),
            )
        )
        self.counts.apply(batch_id, totals.filter(F.col("last_batch") == batch_id))

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self.counts.read()


def split_loads_by_entry_date(
    diagnoses: DataFrame, split_dates: Sequence[date]
) -> list[DataFrame]:
    """Split diagnoses into batches by entry date.

    The first batch holds rows with a null entry date or one before the first split date. Each split date starts a new batch.
    """
    created_at = F.col("date_created")
    batches = [diagnoses.filter(created_at.isNull() | (created_at < split_dates[0]))]
    batches += [
        diagnoses.filter((created_at >= start) & (created_at < end))
        for start, end in pairwise(split_dates)
    ]
    return [*batches, diagnoses.filter(created_at >= split_dates[-1])]
