"""Per-visit medical care metrics, computed from tables bucketed by animal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.columns import named
from pawledger.functions.dates import days_between
from pawledger.operators.containment import sum_events_in_windows
from pawledger.operators.groups import stack
from pawledger.operators.timeline import Timeline
from pawledger.storage import materialize
from pawledger.stores.by_animal import AnimalTables

COUNT_COLUMNS = ("diagnoses", "treatments", "exams")


def care_by_visit(tables: AnimalTables) -> DataFrame:
    """Return each visit's diagnosis, treatment and distinct exam counts, and the days from intake to the first event.

    A diagnosis or treatment counts toward every visit of the same animal that started before it and ended on or after
    its date, or is still open. Ordinary animals use a bucketed join. Catch-all records have too many overlapping
    visits for a join, so they are aggregated with running totals.
    """
    days_to_first_exam = days_between("start", "first_start").alias(
        "days_to_first_exam"
    )
    visits_df = stack(
        _aggregate_by_join(tables.ordinary),
        _aggregate_by_running_totals(tables.catch_all),
    )
    return visits_df.fillna(0, list(COUNT_COLUMNS)).select(
        "in_primary_key", "animal_id", *COUNT_COLUMNS, days_to_first_exam
    )


def _aggregate_by_join(tables: Mapping[str, DataFrame]) -> DataFrame:
    during_visit = (F.col("time") > F.col("start")) & (
        F.isnull("last_day") | (F.to_date("time") <= F.col("last_day"))
    )
    events_df = _union_care_events(tables).withColumnRenamed("animal_id", "patient")
    return (
        _select_visits(tables)
        .join(
            events_df, (F.col("patient") == F.col("animal_id")) & during_visit, "left"
        )
        .groupBy("animal_id", "in_primary_key", "start")
        .agg(
            F.sum("diagnoses").alias("diagnoses"),
            F.sum("treatments").alias("treatments"),
            F.count_distinct("exam_id").alias("exams"),
            F.min("time").alias("first_start"),
        )
    )


def _aggregate_by_running_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate care events per visit without a range join.

    To count distinct exams with a sum, each exam emits +1 at each of its timestamps and -1 for each interval between
    consecutive timestamps. These net to 1 in any visit that contains at least one of the timestamps.
    """
    exam_keys = ["animal_id", "exam_id"]
    exam_times_df = (
        _union_care_events(tables)
        .groupBy(*exam_keys, "time")
        .agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS[:2]))
    )
    point_event = (F.col("time"), F.col("diagnoses"), F.col("treatments"), F.lit(1))
    interval_event = (F.col("previous_time"), F.lit(0), F.lit(0), F.lit(-1))
    event_structs = (
        F.struct(*named(dict(zip(("start", *COUNT_COLUMNS), values))))
        for values in (point_event, interval_event)
    )
    events_df = (
        Timeline.by_day(exam_keys, "time")
        .neighbours(exam_times_df, "time")
        .select(
            "animal_id",
            F.to_date("time").alias("last_day"),
            F.inline(F.array(*event_structs)),
        )
        .dropna(subset="start")
    )
    totals_df = sum_events_in_windows(
        _select_visits(tables),
        materialize(events_df, "care"),
        "animal_id",
        "in_primary_key",
        COUNT_COLUMNS,
    )
    return _select_visits(tables).join(totals_df, "in_primary_key", "left")


def _select_visits(tables: Mapping[str, DataFrame]) -> DataFrame:
    bounds = {
        "start": F.col("tin_date_created"),
        "last_day": F.to_date("tout_date_created"),
    }
    return tables["txn_visit"].select("animal_id", "in_primary_key", *named(bounds))


def _union_care_events(tables: Mapping[str, DataFrame]) -> DataFrame:
    def select_events(table: str, time_col: str, diagnosis_flag: int) -> DataFrame:
        event_cols = {
            "time": F.col(time_col),
            "diagnoses": F.lit(diagnosis_flag),
            "treatments": F.lit(1 - diagnosis_flag),
        }
        return (
            tables[table]
            .filter(F.isnotnull(time_col))
            .select("animal_id", "exam_id", *named(event_cols))
        )

    return stack(
        select_events("exam_condition", "date_created", 1),
        select_events("exam_treatment", "status_date_time", 0),
    )
