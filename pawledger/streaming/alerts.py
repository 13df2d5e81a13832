"""Live tables that match each diagnosis to an earlier event for the same animal, regardless of arrival order.

A stream-stream join would emit every pair of an animal's rows and could not retract a match when a closer event
arrives. Instead, both sides are appended to a persisted log, and each batch rematches the diagnoses it can affect.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.analytics.surgical_quality import FOLLOW_UP_DAYS
from pawledger.functions.dates import days_between
from pawledger.operators.groups import stack
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.operators.skew import hot_key_join
from pawledger.sinks.stored import select_by_time_bound
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize
from pawledger.streaming.live_table import LiveTable


class _DiagnosisAlerts(LiveTable):
    """Base class for alerts. ``stream`` unions diagnoses with events, which have a null ``exam_condition_id``."""

    KEYS = ("exam_condition_id",)
    LOG_COLUMNS: str
    REACH_DAYS: int

    def __init__(self, shelter: Shelter, folder: str) -> None:
        super().__init__(shelter, folder)
        base_schema = "animal_id bigint, time timestamp_ntz, exam_condition_id bigint"
        self.log = self._stored(
            "log", f"{base_schema}, {self.LOG_COLUMNS}", "animal_id"
        )

    @abstractmethod
    def match(self, diagnoses_df: DataFrame, event_lookup: RangeLookup) -> DataFrame:
        """Match the given diagnoses to events and return the resulting alerts."""

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        new_df = self.log.append(batch_id, batch_df.dropna(subset="time"))
        is_event = F.isnull("exam_condition_id")
        # A new row can affect diagnoses on or after its date, and those need all events in their lookback window.
        relevant_until = F.date_add(
            "time", F.when(is_event, self.REACH_DAYS + 2).otherwise(1)
        )
        logged_df = self.log.read(
            select_by_time_bound(new_df, "animal_id", "time", relevant_until),
            through=batch_id - 1,
        )
        recent_df = materialize(stack(new_df, logged_df), "recent")
        diagnoses_df = recent_df.filter(~is_event)
        events_df = recent_df.filter(is_event)
        self.result.apply(
            batch_id,
            self.match(diagnoses_df, RangeLookup(events_df, ["animal_id"], "time")),
        )


class AcquiredInfections(_DiagnosisAlerts):
    """One alert per shelter-acquired infection diagnosed in a cat or dog, with the latest qualifying intake."""

    STREAMS = ("exam_condition", "txn_visit")
    COLUMNS = (
        "exam_condition_id bigint, animal_id bigint, disease string, date_created timestamp_ntz, "
        "intake_time timestamp_ntz, days_after_intake int"
    )
    LOG_COLUMNS = "disease string, incubation_days int"
    REACH_DAYS = vocab.ACQUIRED_WITHIN_DAYS

    def stream(self) -> DataFrame:
        return stack(
            self.shelter.infections().select(
                "animal_id",
                F.col("date_created").alias("time"),
                "exam_condition_id",
                "disease",
                "incubation_days",
            ),
            self.shelter.intakes().select(
                "animal_id", F.col("intake_time").alias("time")
            ),
        )

    def match(self, diagnoses_df: DataFrame, event_lookup: RangeLookup) -> DataFrame:
        diagnoses_df = hot_key_join(
            diagnoses_df,
            self.shelter.animals(*vocab.CATS_AND_DOGS),
            ["animal_id"],
            "left_semi",
        )
        return (
            event_lookup.join(
                diagnoses_df,
                F.date_sub("time", "incubation_days"),
                intake_time=RangeAggregate(F.max, "time"),
            )
            .withColumns(
                {
                    "date_created": F.col("time"),
                    "days_after_intake": days_between("intake_time", "time"),
                }
            )
            .filter(F.col("days_after_intake") <= self.REACH_DAYS)
        )


class ComplicationAlerts(_DiagnosisAlerts):
    """One alert per complication, with the latest surgery in the preceding 30 days, or nulls if there was none."""

    STREAMS = ("exam_condition", "exam_treatment")
    COLUMNS = (
        "exam_condition_id bigint, animal_id bigint, complication string, exam_treatment_id bigint, "
        "days_after int, performed_by bigint"
    )
    LOG_COLUMNS = "complication string, exam_treatment_id bigint, performed_by bigint"
    REACH_DAYS = FOLLOW_UP_DAYS

    def stream(self) -> DataFrame:
        complications_df = self.shelter.diagnoses(
            vocab.ALL_COMPLICATIONS
        ).withColumnRenamed("condition", "complication")
        return stack(
            complications_df.select(
                "animal_id",
                F.col("date_time_diagnosed").alias("time"),
                "exam_condition_id",
                "complication",
            ),
            self.shelter.surgeries().select(
                "animal_id",
                F.col("status_date_time").alias("time"),
                "exam_treatment_id",
                "performed_by",
            ),
        )

    def match(self, diagnoses_df: DataFrame, event_lookup: RangeLookup) -> DataFrame:
        latest_surgery = RangeAggregate(
            F.max,
            F.struct("time", "exam_treatment_id", "performed_by"),
            -self.REACH_DAYS,
            0,
        )
        return event_lookup.join(
            diagnoses_df, "time", surgery=latest_surgery
        ).withColumns(
            {
                "exam_treatment_id": F.col("surgery.exam_treatment_id"),
                "performed_by": F.col("surgery.performed_by"),
                "days_after": days_between("surgery.time", "time"),
            }
        )
