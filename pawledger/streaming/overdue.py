"""Alerts for overdue surgeries: an animal was listed for surgery and its target wait time has passed.

A missing surgery produces no event, so alerts are triggered by a watermark, the latest event date seen in the streams.
``OverdueSurgeries`` maintains an alert table that is corrected as late rows arrive. ``stream_overdue_notices`` is for
append-only sinks, such as a pager: it allows a grace period for late rows and then emits each alert once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import first_match
from pawledger.functions.dates import (
    days_between,
    date_sequence,
    reverse_time,
    weeks_between,
)
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.densify import build_grid
from pawledger.operators.groups import last_per_group, stack
from pawledger.operators.skew import hot_key_join, filter_by_cohort
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.session import run_concurrently
from pawledger.sinks.stored import RowSelection, select_by_time_bound
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize, materialize_all
from pawledger.streaming.live_table import LiveTable

SURGERY_NEEDED = "Surgery Needed"
MIN_SURGERY_AGE_WEEKS = 7
NEUTER_GOAL = vocab.WAIT_GOAL_DAYS[vocab.NEUTER]
SPAY_GOAL = vocab.WAIT_GOAL_DAYS[vocab.SPAY]

# A row is late if its event date is more than this many days behind the watermark.
GRACE_DAYS = 2

VISIT_KEYS = ("in_primary_key", "animal_id")
WAIT_COLUMNS = (*VISIT_KEYS, "intake_time", "outcome_time", "due_date")


class OverdueSurgeries(LiveTable):
    """Live table with one alert per listed visit that was, or still is, waiting for surgery after its due date.

    A wait ends at the animal's first surgery after intake, or when it leaves. A late-arriving listing adds an alert.
    A late-arriving surgery closes the alert, or retracts it if the surgery was on time. No Spark streaming state is
    used. Alerts, including those not yet due, are partitioned by due date, so a batch reads only the months that the
    watermark advances through.

    Attributes:
        surgeries: Surgery timestamps per animal.
        waits: Every listed visit, with its earliest known surgery.
        result: The alerts, with the date their wait ended and whether they have been ``raised``.
        arrivals: Row count, late row count and resulting watermark per batch and stream.
    """

    STREAMS = ("history_status", "exam_treatment")
    COLUMNS = "in_primary_key bigint, animal_id bigint, due_date date, resolution string, ended date, raised boolean"
    KEYS = ("in_primary_key",)
    PARTITIONED_BY = "due_date"

    def __init__(
        self,
        shelter: Shelter,
        folder: str,
        today: Callable[[], date] = date.today,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(shelter, folder)
        self.today, self.rules = today, rules
        wait_schema = "intake_time timestamp_ntz, outcome_time timestamp_ntz, due_date date, surgery_time timestamp_ntz"
        arrivals_schema = (
            "batch bigint, stream string, rows bigint, late_rows bigint, watermark date"
        )
        self.surgeries = self._stored(
            "surgeries", "animal_id bigint, time timestamp_ntz", "animal_id"
        )
        self.waits = self._stored(
            "waits",
            f"in_primary_key bigint, animal_id bigint, {wait_schema}",
            "animal_id",
            self.KEYS,
        )
        self.arrivals = self._stored("arrivals", arrivals_schema, "batch")

    def stream(self) -> DataFrame:
        """Return the unfiltered union of both streams, since any row can advance the watermark."""
        statuses, treatments = _get_status_and_treatment_events(self.shelter)
        return stack(
            statuses.withColumn("stream", F.lit("history_status")),
            treatments.withColumn("stream", F.lit("exam_treatment")),
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, "arrivals")
        steps = (self._advance, self._merge_waits)
        (prev_watermark, watermark), waits = run_concurrently(
            self.shelter.spark, lambda step: step(batch_id, batch_df), steps
        )

        changes = stack(
            _build_alerts(waits).withColumn("is_news", F.lit(True)),
            self._come_due(batch_id, prev_watermark, watermark),
        )
        is_overdue = F.coalesce(
            F.col("due_date") < F.coalesce("ended", F.lit(watermark)), F.lit(False)
        )
        alerts = last_per_group(changes, self.KEYS, ["is_news"]).withColumn(
            "raised", is_overdue
        )
        self.result.apply(
            batch_id, alerts, delete_if=F.isnotnull("ended") & ~F.col("raised")
        )

    def read(self) -> DataFrame:
        """Return the alerts as of today, with their ``days_overdue``.

        Includes waits that became overdue since the last batch, so an idle stream does not suppress alerts.
        """
        days_overdue = days_between(
            "due_date", F.coalesce("ended", F.lit(self.today()))
        )
        alerts = self.result.read().select(
            *VISIT_KEYS, "due_date", "resolution", days_overdue.alias("days_overdue")
        )
        return alerts.filter(F.col("days_overdue") > 0)

    def _advance(
        self, batch_id: int, batch_df: DataFrame
    ) -> tuple[date | None, date | None]:
        """Record the batch's row counts and return the previous and new watermark. Future dates do not advance it."""
        prev_watermark = (
            self.arrivals.read(through=batch_id - 1).agg(F.max("watermark")).first()[0]
        )
        event_date = F.to_date("time")
        counts = batch_df.groupBy("stream", F.lit(batch_id).alias("batch")).agg(
            F.count("*").alias("rows"),
            F.count_if(
                days_between(event_date, F.lit(prev_watermark)) > GRACE_DAYS
            ).alias("late_rows"),
            F.greatest(
                F.max(F.when(event_date <= self.today(), event_date)),
                F.lit(prev_watermark),
            ).alias("watermark"),
        )
        return (
            prev_watermark,
            self.arrivals.append(batch_id, counts).agg(F.max("watermark")).first()[0]
            or prev_watermark,
        )

    def _merge_waits(self, batch_id: int, batch_df: DataFrame) -> DataFrame:
        """Upsert newly listed visits, and existing waits that a new surgery may end, with their first surgery time."""
        new_surgeries = self.surgeries.append(
            batch_id, batch_df.filter("is_surgery").dropna(subset="time")
        )
        visits = filter_by_cohort(
            _get_recent_intakes(self.shelter, self.rules),
            batch_df.filter("is_listing"),
            *VISIT_KEYS,
        )
        patients = hot_key_join(
            visits, _get_eligible_animals(self.shelter), ["animal_id"]
        )
        open_wait_selection = select_by_time_bound(
            new_surgeries,
            "animal_id",
            "time",
            until=F.least("surgery_time", "outcome_time"),
        )
        existing_waits = self.waits.read(open_wait_selection, through=batch_id - 1)
        new_waits, existing_waits = materialize_all(
            listed=_with_due_dates(patients), known=existing_waits
        )

        prior_surgeries = self.surgeries.read(
            select_by_time_bound(new_waits, "animal_id", "intake_time", until="time"),
            through=batch_id - 1,
        )
        surgeries = stack(new_surgeries, prior_surgeries).withColumn(
            "backwards", reverse_time("time")
        )
        waits = materialize(
            AsOfLookup(surgeries, ["animal_id"], "backwards", strict=True)
            .join(
                stack(new_waits, existing_waits).withColumn(
                    "since", reverse_time("intake_time")
                ),
                "since",
                next_one=F.min("time"),
            )
            .groupBy(*WAIT_COLUMNS)
            .agg(F.min(F.least("surgery_time", "next_one")).alias("surgery_time")),
            "waits",
        )
        self.waits.apply(batch_id, waits, replacing=existing_waits)
        return waits

    def _come_due(
        self, batch_id: int, prev_watermark: date | None, watermark: date | None
    ) -> DataFrame:
        """Return the stored alerts whose due date the watermark passed in this batch."""
        due_date_selection = prev_watermark and RowSelection(
            build_grid(
                self.shelter.spark,
                due_date=date_sequence(F.lit(prev_watermark), F.lit(watermark)),
            )
        )
        stored_alerts = self.result.read(due_date_selection, through=batch_id - 1)
        return stored_alerts.filter(
            ~F.col("raised") & (F.col("due_date") < F.lit(watermark))
        )


def stream_overdue_notices(
    shelter: Shelter, grace_days: int = GRACE_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return an append-only stream with one row per listed visit that is still waiting at the end of its due date.

    Uses a stream-stream left outer join. A listing stays in the state store until both the listing and surgery streams
    are ``grace_days`` past its due date, so the state holds about two weeks of data. Rows that arrive after that are
    dropped and reported by Spark as ``numRowsDroppedByWatermark``; ``OverdueSurgeries`` does process them.
    """
    statuses, treatments = _get_status_and_treatment_events(shelter)
    patients = _with_due_dates(
        _get_recent_intakes(shelter, rules).join(
            _get_eligible_animals(shelter), "animal_id"
        )
    )
    in_care_past_due = patients.filter(
        F.isnull("outcome_time") | (F.to_date("outcome_time") > F.col("due_date"))
    )
    # A due date can be ahead of its source row's event time by up to the longest target wait.
    watermark_delay = f"{SPAY_GOAL + grace_days + 1} days"

    def to_utc_midnight(day: Column) -> Column:
        return F.timestamp_seconds(F.unix_date(day).cast("long") * 24 * 3600)

    listings = (
        statuses.filter("is_listing")
        .join(in_care_past_due, list(VISIT_KEYS))
        .select(*WAIT_COLUMNS, to_utc_midnight(F.col("due_date")).alias("due"))
        .withWatermark("due", watermark_delay)
        .dropDuplicates(["in_primary_key", "due"])
    )
    surgeries = (
        treatments.filter("is_surgery")
        .withColumn(
            "day",
            F.explode(date_sequence(F.to_date("time"), F.date_add("time", SPAY_GOAL))),
        )
        .select(
            F.col("animal_id").alias("patient"),
            "time",
            to_utc_midnight(F.col("day")).alias("meets"),
        )
        .withWatermark("meets", watermark_delay)
    )
    is_on_time = F.expr("patient = animal_id AND meets = due AND time > intake_time")
    return (
        listings.join(surgeries, is_on_time, "left")
        .filter(F.isnull("patient"))
        .select(*VISIT_KEYS, "due_date")
    )


def _get_status_and_treatment_events(shelter: Shelter) -> tuple[DataFrame, DataFrame]:
    """Return status changes with an ``is_listing`` flag and treatments with an ``is_surgery`` flag."""
    statuses = shelter.with_label(
        shelter.table("history_status"), "stage_id", "stage", "left"
    ).select(
        "animal_id",
        F.col("last_updated").alias("time"),
        F.col("operation_primary_id").alias("in_primary_key"),
        (F.col("stage") == SURGERY_NEEDED).alias("is_listing"),
    )
    treatments = shelter.with_surgery_flag(
        shelter.table("exam_treatment"), also=[vocab.COHAT]
    )
    return statuses, treatments.select(
        "animal_id", F.col("status_date_time").alias("time"), "is_surgery"
    )


def _get_recent_intakes(shelter: Shelter, rules: Rules) -> DataFrame:
    intakes = shelter.intakes().filter(F.col("intake_time") >= rules.wait_intakes_from)
    return intakes.select(*VISIT_KEYS, "intake_time", "outcome_time")


def _get_eligible_animals(shelter: Shelter) -> DataFrame:
    return shelter.animals(*vocab.CATS_AND_DOGS, vocab.RABBIT).select(
        "animal_id", "sex", "date_of_birth"
    )


def _with_due_dates(patients: DataFrame) -> DataFrame:
    """Filter to animals old enough for surgery and add ``due_date``: the neuter target for males, else the spay target."""
    goal_days = F.when(F.col("sex") == "M", NEUTER_GOAL).otherwise(SPAY_GOAL)
    eligible_patients = patients.filter(
        weeks_between("date_of_birth", "intake_time") >= MIN_SURGERY_AGE_WEEKS
    )
    return eligible_patients.withColumn(
        "due_date", F.date_add("intake_time", goal_days)
    ).select(*WAIT_COLUMNS)


def _build_alerts(waits: DataFrame) -> DataFrame:
    end_time = F.least("surgery_time", "outcome_time")
    resolution = first_match(
        [
            (end_time == F.col("surgery_time"), "Operated"),
            (end_time.isNotNull(), "Left"),
        ],
        "Waiting",
    )
    return waits.select(
        *VISIT_KEYS,
        "due_date",
        resolution.alias("resolution"),
        F.to_date(end_time).alias("ended"),
    )
