"""Track each animal's stage and status history as validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.operators.groups import first_per_group, stack
from pawledger.operators.skew import build_hot_id_predicate
from pawledger.operators.timeline import Timeline
from pawledger.sinks.stored import StoredTable, select_by_time_bound
from pawledger.storage import materialize_all


class StatusIntervals:
    """Incremental table of status intervals, with the change log they are derived from.

    The log is retained because a late-arriving row can split an interval, and only the log shows when it resumed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        change_schema = (
            "animal_id bigint, valid_from timestamp_ntz, stage string, status string"
        )
        self.changes = StoredTable(
            spark, f"{folder}/changes", change_schema, partitioned_by="animal_id"
        )
        self.intervals = StoredTable(
            spark,
            f"{folder}/intervals",
            "animal_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, stage string, status string, "
            "is_current boolean",
            partitioned_by="animal_id",
            keys=("animal_id", "valid_from"),
        )

    def merge(self, batch_id: int, stages_df: DataFrame) -> None:
        """Merge a batch of ``Shelter.stages`` and rebuild each animal's intervals from its earliest new row onward."""
        valid_df = stages_df.filter(F.col("status").isin(vocab.ACTIVE, vocab.INACTIVE))
        new_df = self.changes.append(
            batch_id, valid_df.withColumnRenamed("last_updated", "valid_from")
        )
        affected_df, later_changes_df = materialize_all(
            affected=self.intervals.read(
                select_by_time_bound(new_df, "animal_id", "valid_from", "valid_to")
            ),
            later=self.changes.read(
                select_by_time_bound(new_df, "animal_id", "valid_from", "valid_from"),
                through=batch_id - 1,
            ),
        )
        # The first affected interval may start before any of these rows, and it summarizes all earlier history.
        rebuilt_df = build_status_intervals(
            stack(new_df, later_changes_df, affected_df.select(*new_df.columns))
        )
        self.intervals.apply(batch_id, rebuilt_df, replacing=affected_df)

    def read(self) -> DataFrame:
        """Return all intervals as of the latest batch."""
        return self.intervals.read()


def build_status_intervals(changes_df: DataFrame) -> DataFrame:
    """Build one interval per run of equal stage and status. Timestamp ties prefer inactive, then the lowest stage.

    A regular animal's rows are shuffled and sorted once. Only hot keys (catch-all records) are split into time buckets.
    """

    def deduplicate_by_timestamp(df: DataFrame) -> DataFrame:
        return first_per_group(
            df, ["animal_id", "valid_from"], [F.col("status") == vocab.ACTIVE, "stage"]
        )

    timeline = Timeline.by_day(["animal_id"], "valid_from")
    state_cols = ["stage", "status"]
    is_hot = build_hot_id_predicate(changes_df, "animal_id")
    regular_df = changes_df if is_hot is None else changes_df.filter(~is_hot)
    runs_df = timeline.short_runs(
        deduplicate_by_timestamp(regular_df.repartition("animal_id")), state_cols
    )
    if is_hot is not None:
        runs_df = stack(
            runs_df,
            timeline.runs(
                deduplicate_by_timestamp(changes_df.filter(is_hot)), state_cols
            ),
        )
    return runs_df.withColumns(
        {"valid_to": F.col("next_run.valid_from"), "is_current": F.isnull("next_run")}
    )
