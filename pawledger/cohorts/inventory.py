"""Cats and dogs in care at the start of each month, reconstructed from the status history.

Each month uses a one-year lookback: status rows that are older, or that belong to a visit that started
earlier, are ignored. Every row is therefore valid for a span of months. The job computes these spans once
and explodes them into individual months only between an animal's first and last active month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import named, translate
from pawledger.functions.dates import midnight, month_of
from pawledger.operators.months import MonthRange
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter

LOOKBACK_MONTHS = 12

# Timestamp ties are broken by highest precedence, then by highest stage rank.
ACTIVE_PRECEDENCE = 1
STAGE_RANKS = {
    stage: rank
    for rank, stage in enumerate(sorted(vocab.INVENTORY_STAGES, reverse=True))
}


def inventory(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per month and cat or dog in care at the start of that month."""
    animals = shelter.animals_of_known_age(*vocab.CATS_AND_DOGS)
    return (
        get_in_care_at_month_start(shelter, months, rules)
        .join(animals, "animal_id")
        .select(
            "report_month", "animal_id", "species", "stage", "stage_time", "intake_time"
        )
    )


def get_in_care_at_month_start(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the month-start inventory for all species.

    An animal is in care if its latest status as of the month start is active and its intake precedes the month.
    """
    animal_window = Window.partitionBy("animal_id")
    is_active = F.col("state.precedence") == ACTIVE_PRECEDENCE
    active_bounds = {
        "first_active": F.min(F.when(is_active, F.col("first_month"))).over(
            animal_window
        ),
        "last_active": F.max(F.when(is_active, F.col("last_month"))).over(
            animal_window
        ),
    }
    clipped_span = (
        F.greatest("first_month", "first_active"),
        F.least("last_month", "last_active"),
    )
    stage = translate(
        "state.stage_rank", {rank: stage for stage, rank in STAGE_RANKS.items()}
    )
    return (
        _spans(_get_monthly_visit_states(shelter, months, rules))
        .withColumns(active_bounds)
        .filter(F.col("first_active").isNotNull())
        .transform(months.each_month, "report_month", *clipped_span)
        .groupBy("animal_id", "report_month")
        .agg(F.max("state").alias("state"), F.max("intake_time").alias("intake_time"))
        .filter(is_active & F.col("intake_time").isNotNull())
        .withColumns({"stage": stage, "stage_time": F.col("state.time")})
        .drop("state")
    )


def _get_monthly_visit_states(
    shelter: Shelter, months: MonthRange, rules: Rules
) -> DataFrame:
    """Return each visit's latest status as of each month start following a status change, joined to its intake."""
    precedence = {vocab.ACTIVE: ACTIVE_PRECEDENCE}
    if rules.inactive_wins:
        precedence[vocab.INACTIVE] = ACTIVE_PRECEDENCE + 1
    update_time = F.col("last_updated")
    update_month = month_of("last_updated")
    effective_month = F.when(
        update_time == midnight(update_month), update_month
    ).otherwise(F.add_months(update_month, 1))
    state = F.struct(
        update_time.alias("time"),
        translate("status", precedence, default=0).alias("precedence"),
        translate("stage", STAGE_RANKS).alias("stage_rank"),
    )
    return (
        shelter.stages(months.widened(before=LOOKBACK_MONTHS, after=None))
        .filter(F.col("stage").isin(*vocab.INVENTORY_STAGES))
        .withColumns(
            {
                "in_primary_key": F.col("operation_primary_id"),
                "known_from": effective_month,
            }
        )
        .groupBy("animal_id", "in_primary_key", "known_from")
        .agg(F.max(state).alias("state"))
        .join(shelter.visits(), ["animal_id", "in_primary_key"], "left")
        .filter(
            F.isnull("intake_type") | F.col("intake_type").isin(*vocab.SHELTER_INTAKES)
        )
    )


def _spans(states: DataFrame) -> DataFrame:
    """Return the highest-ranked ``state`` and latest ``intake_time`` per animal and validity span of months."""
    visit_window = Window.partitionBy("animal_id", "in_primary_key").orderBy(
        "known_from"
    )
    intake_month = month_of("intake_time")
    visit_valid_to = F.add_months(intake_month, LOOKBACK_MONTHS)
    state_valid_to = F.least(
        F.add_months("known_from", LOOKBACK_MONTHS - 1),
        F.add_months("replaced_from", -1),
        visit_valid_to,
    )
    # Intakes are joined through their visit's status rows, so an intake expires no later than the last of those rows.
    intake_valid_to = F.when(
        F.isnull("replaced_from"),
        F.least(F.add_months(month_of("state.time"), LOOKBACK_MONTHS), visit_valid_to),
    )

    def build_span(
        first_month: Column, last_month: Column, state: Column, intake_time: Column
    ) -> Column:
        fields = {
            "first_month": first_month,
            "last_month": last_month,
            "state": state,
            "intake_time": intake_time,
        }
        return F.struct(*named(fields))

    state_span = build_span(
        F.col("known_from"), state_valid_to, F.col("state"), F.lit(None)
    )
    intake_span = build_span(
        F.add_months(intake_month, 1),
        intake_valid_to,
        F.lit(None),
        F.col("intake_time"),
    )
    return (
        states.withColumn("replaced_from", F.lead("known_from").over(visit_window))
        .select("animal_id", F.inline(F.array(state_span, intake_span)))
        .filter(F.col("first_month") <= F.col("last_month"))
        .groupBy("animal_id", "first_month", "last_month")
        .agg(F.max("state").alias("state"), F.max("intake_time").alias("intake_time"))
    )
