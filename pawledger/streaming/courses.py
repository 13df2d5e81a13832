"""Medication courses, built by sessionizing a stream of doses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.operators.groups import stack
from pawledger.operators.intervals import Sessionizer
from pawledger.sinks.stored import select_matching
from pawledger.storage import materialize
from pawledger.streaming.live_table import LiveTable

COURSE_SESSIONS = Sessionizer(
    ["animal_id", "medication"], "first_dose", "last_dose", gap=timedelta(hours=72)
)


class TreatmentCourses(LiveTable):
    """Courses per animal and medication, where consecutive doses in a course are at most 72 hours apart.

    Individual doses do not need to be stored. Each new dose is treated as a single-dose course and merged with the
    existing courses for its animal and medication, which may bridge two of them.
    """

    STREAMS = ("exam_treatment",)
    COLUMNS = "animal_id bigint, medication string, first_dose timestamp_ntz, last_dose timestamp_ntz, doses bigint"
    KEYS = ("animal_id", "medication", "first_dose")

    def stream(self) -> DataFrame:
        doses_df = self.shelter.table("exam_treatment").dropna(
            subset=["medication", "status_date_time"]
        )
        dose_time = F.col("status_date_time")
        return doses_df.select(
            *COURSE_SESSIONS.keys,
            dose_time.alias("first_dose"),
            dose_time.alias("last_dose"),
            F.lit(1).alias("doses"),
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "doses")
        existing_df = materialize(
            self.result.read(select_matching(batch_df, *COURSE_SESSIONS.keys)),
            "courses",
        )
        sessions_df = COURSE_SESSIONS.merged(
            stack(existing_df, batch_df), doses=(F.sum, "doses")
        )
        courses_df = sessions_df.withColumnsRenamed(
            {"chain_start": "first_dose", "chain_end": "last_dose"}
        )
        self.result.apply(batch_id, courses_df, replacing=existing_df)
