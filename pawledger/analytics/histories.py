"""Per-animal histories built from the individual event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.columns import flag, translate
from pawledger.functions.dates import days_between
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.groups import stack
from pawledger.operators.timeline import RunningAggregate, Timeline
from pawledger.sources.shelter import Shelter


def timeline(shelter: Shelter) -> DataFrame:
    """Return each animal's timestamped events, deduplicated and numbered in chronological order."""
    moves = shelter.with_location(shelter.table("history_location"), "left")
    statuses = shelter.with_label(
        shelter.table("history_status"), "stage_id", "stage", "left"
    )
    diagnoses = shelter.with_label(
        shelter.table("exam_condition"), "condition_id", "condition", "left"
    )
    # The order of these entries breaks ties between events with the same timestamp.
    event_sources = {
        "intake": (shelter.visits(), "intake_time", "intake_type"),
        "move": (moves, "last_updated", "location"),
        "status": (statuses, "last_updated", "stage"),
        "diagnosis": (diagnoses, "date_time_diagnosed", "condition"),
        "treatment": (
            shelter.table("exam_treatment"),
            "status_date_time",
            "medication",
        ),
        "outcome": (shelter.visits(), "outcome_time", "outcome_type"),
    }
    events = stack(
        *(
            df.select("animal_id", time_col, F.lit(rank), detail_col).toDF(
                "animal_id", "event_time", "rank", "detail"
            )
            for rank, (df, time_col, detail_col) in enumerate(event_sources.values())
        )
    )
    event_kind = translate("rank", dict(enumerate(event_sources)))
    return (
        Timeline.by_day(["animal_id"], "event_time", "rank", F.asc_nulls_last("detail"))
        .running_distinct(
            events.filter(F.col("event_time").isNotNull()),
            event_number=RunningAggregate.total(F.lit(1)),
            intakes_so_far=RunningAggregate.total(flag(event_kind == "intake")),
            previous_time=RunningAggregate.latest("event_time", include_current=False),
        )
        .withColumns(
            {
                "event_kind": event_kind,
                "days_since_previous": days_between("previous_time", "event_time"),
            }
        )
        .select(
            "animal_id",
            "event_number",
            "event_time",
            "event_kind",
            "detail",
            "days_since_previous",
            "intakes_so_far",
        )
    )


def treatment_context(shelter: Shelter) -> DataFrame:
    """As-of join each treatment to the animal's latest intake, stage and location strictly before it."""
    events = stack(
        shelter.intakes().withColumn("last_updated", F.col("intake_time")),
        shelter.stages(),
        shelter.moves(),
    )
    return (
        AsOfLookup(events, ["animal_id"], "last_updated", strict=True)
        .join(
            shelter.table("exam_treatment"),
            "status_date_time",
            in_primary_key=F.max("in_primary_key"),
            intake_time=F.max("intake_time"),
            stage=F.min("stage"),
            location_id=F.max("location_id"),
        )
        .withColumn(
            "days_since_intake", days_between("intake_time", "status_date_time")
        )
        .select(
            "exam_treatment_id",
            "animal_id",
            "in_primary_key",
            "days_since_intake",
            "stage",
            "location_id",
        )
    )
