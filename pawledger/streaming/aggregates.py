"""Live tables backed by streaming aggregations: Spark manages the state, and each batch upserts the changed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import descending_time_key
from pawledger.operators.groups import first_per_group
from pawledger.streaming.live_table import LiveTable


class DailyDiagnoses(LiveTable):
    """Diagnosis counts per day and condition. Records are deduplicated regardless of how late a duplicate arrives."""

    STREAMS = ("exam_condition",)
    COLUMNS = (
        "diagnosis_date date, condition string, diagnoses bigint, first_time timestamp_ntz, "
        "last_time timestamp_ntz"
    )
    KEYS = ("diagnosis_date", "condition")
    PARTITIONED_BY = "diagnosis_date"

    def stream(self) -> DataFrame:
        return (
            self.shelter.diagnoses()
            .select(
                "animal_id", "condition", F.col("date_time_diagnosed").alias("time")
            )
            .filter(F.col("time").isNotNull())
            .distinct()
            .groupBy(F.to_date("time").alias("diagnosis_date"), "condition")
            .agg(
                F.count("*").alias("diagnoses"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
        )


class CurrentStatus(LiveTable):
    """Each animal's latest stage and status. Timestamp ties prefer inactive status, then the stage that sorts first."""

    STREAMS = ("history_status",)
    COLUMNS = (
        "animal_id bigint, stage string, status string, last_updated timestamp_ntz, first_seen timestamp_ntz, "
        "rows_seen bigint"
    )
    KEYS = ("animal_id",)

    def stream(self) -> DataFrame:
        status_changes_df = self.shelter.stages().filter(
            F.col("status").isin(vocab.ACTIVE, vocab.INACTIVE)
        )
        return first_per_group(
            status_changes_df.select("animal_id", "stage", "status", "last_updated"),
            self.KEYS,
            [
                descending_time_key("last_updated"),
                F.col("status") == vocab.ACTIVE,
                "stage",
            ],
            first_seen=F.min("last_updated"),
            rows_seen=F.count("*"),
        )
