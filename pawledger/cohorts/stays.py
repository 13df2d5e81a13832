"""Length of stay of cats and dogs, excluding days spent in foster care.

A visit ends at its outcome time. If that is null, the animal's adoption records are used as a fallback.

Both cohorts depend on visits, adoptions and statuses. Instead of joining the three sources, they are unioned
into one fact table and aggregated by animal and month. Each cohort then applies per-animal windows ordered by month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import named
from pawledger.functions.dates import (
    Cutoff,
    days_between,
    midnight,
    month_number,
    month_of,
)
from pawledger.operators.groups import last_per_group, stack
from pawledger.operators.months import MonthRange
from pawledger.operators.skew import filter_by_cohort
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize

OUTCOMED = "Outcomed"
NEW_INTAKE = "New Intake"
CARRIED_OVER = "Already in Shelter"
STATUS_LOOKBACK_MONTHS = 60

# Sentinel end date for open visits, so that an animal's latest end date can be computed with a plain max.
OPEN_END_DATE = date(9999, 1, 1)

STAY_COLUMNS = (
    "report_date",
    "cohort",
    "animal_id",
    "outcome",
    "name",
    "species",
    "intake_date",
    "outcome_date",
)
STAY_LENGTH_COLUMNS = ("total_days", "foster_days", "shelter_days", "stay_type")


def outcomed_stays(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per month, animal and outcome for cats and dogs that left in that month."""
    shelter = _exclude_departed_animals(shelter, months)
    facts = _build_monthly_facts(
        shelter, months, rules.cutoff(), F.col("status") == vocab.INACTIVE
    )
    return _add_stay_lengths(_get_completed_stays(facts, months), shelter, months)


def open_stays(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per month and animal for cats and dogs still in care at month end."""
    shelter = _exclude_departed_animals(shelter, months)
    facts = _build_monthly_facts(shelter, months, rules.cutoff())
    return _add_stay_lengths(_get_open_stays(facts, months, rules), shelter, months)


def all_stays(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the union of completed and open stays, computed in one pass over each history table."""
    shelter = _exclude_departed_animals(shelter, months)
    facts = materialize(
        _build_monthly_facts(shelter, months, rules.cutoff()), "stay-facts"
    )
    return _add_stay_lengths(
        stack(
            _get_completed_stays(facts, months), _get_open_stays(facts, months, rules)
        ),
        shelter,
        months,
    )


def _exclude_departed_animals(shelter: Shelter, months: MonthRange) -> Shelter:
    """Prefilter the source tables to skip animals whose visits all ended before ``months``, as they have no stay in range."""
    if not months.first:
        return shelter
    relevant_visits = shelter.visits().filter(
        F.isnull("outcome_time") | months.widened(after=None).covers("outcome_time")
    )
    return shelter.sieved(
        relevant_visits, "animal", "txn_visit", "outcome_record", "history_status"
    )


def _get_completed_stays(facts: DataFrame, months: MonthRange) -> DataFrame:
    """Return the latest intake and outcome dates of completed stays per month, animal and outcome.

    A stay qualifies if it started and ended in the same month, or if an animal marked inactive had a final
    outcome. The latter is measured from the animal's latest intake before that month, across all its visits.
    """
    month_window = Window.partitionBy("animal_id").orderBy("month_number")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "adopted_on": F.max("adopted_on").over(month_window.rangeBetween(0, 0)),
        "earlier_intake": F.max("intake").over(
            month_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "inactive_at": F.max("inactive_at").over(month_window),
        "undated_outcomes": F.collect_set(
            F.when(F.col("is_undated_final"), F.col("outcome_type"))
        ).over(unbounded_window),
    }

    def build_stay(
        outcome: Column, intake_date: Column, outcome_date_col: str
    ) -> Column:
        return F.struct(
            *named(
                {
                    "outcome": outcome,
                    "intake_date": intake_date,
                    "outcome_date": F.col(outcome_date_col),
                }
            )
        )

    outcome = F.coalesce("outcome_type", F.lit(vocab.NO_OUTCOME))
    carryover_intake = F.when(_is_recent_status("inactive_at"), F.col("earlier_intake"))
    visit_stays = F.array(
        build_stay(outcome, F.col("brief_intake"), "brief_end"),
        build_stay(outcome, F.col("unclosed_intake"), "adopted_on"),
        build_stay(outcome, carryover_intake, "final_end"),
    )
    adoption_stays = F.transform(
        "undated_outcomes",
        lambda x: build_stay(x, carryover_intake, "adopted_by_close"),
    )
    return (
        facts.withColumns(
            {"report_month": F.col("month"), "month_number": month_number("month")}
        )
        .withColumns(window_columns)
        .filter(months.covers("report_month"))
        .select(
            "animal_id", "report_month", F.inline(F.concat(visit_stays, adoption_stays))
        )
        .filter(F.col("intake_date") <= F.col("outcome_date"))
        .groupBy("animal_id", "report_month", "outcome")
        .agg(
            F.max("intake_date").alias("intake_date"),
            F.max("outcome_date").alias("outcome_date"),
        )
        .withColumn("cohort", F.lit(OUTCOMED))
    )


def _build_monthly_facts(
    shelter: Shelter,
    months: MonthRange,
    cutoff: Cutoff,
    status_filter: Column | bool = True,
) -> DataFrame:
    """Aggregate visits, adoptions and status changes matching ``status_filter`` into monthly facts per animal."""
    intake_date = _intake_day_within_cutoff(cutoff)
    outcome_date = F.to_date("outcome_time")
    adoption_date = F.to_date("record_time")
    ends_in_intake_month = outcome_date.between(intake_date, F.last_day(intake_date))
    is_final_outcome = F.col("outcome_type").isin(
        *vocab.LIVE_OUTCOMES, *vocab.FATAL_OUTCOMES
    )
    intake_facts = _select_facts(
        shelter.visits(),
        month_of("intake_time"),
        outcome_type=F.col("outcome_type"),
        intake=_intake_day(),
        brief_intake=F.when(ends_in_intake_month, intake_date),
        brief_end=F.when(ends_in_intake_month, outcome_date),
        unclosed_intake=F.when(outcome_date.isNull(), intake_date),
        is_undated_final=is_final_outcome & outcome_date.isNull(),
        outlasting_intake=F.when(
            month_of("outcome_time") > month_of("intake_time"), intake_date
        ),
        visit_end=F.col("outcome_time"),
        has_unclosed_visit=outcome_date.isNull(),
    )
    outcome_facts = _select_facts(
        shelter.visits().filter(
            is_final_outcome
            & months.covers("outcome_time")
            & cutoff.admits("outcome_time")
        ),
        month_of("outcome_time"),
        outcome_type=F.col("outcome_type"),
        final_end=outcome_date,
    )
    adoption_facts = _select_facts(
        shelter.register(vocab.ADOPTION_RECORD),
        month_of("record_time"),
        adopted_on=adoption_date,
        adopted_by_close=F.when(cutoff.admits("record_time"), adoption_date),
        adoption_end=F.coalesce("record_time", midnight(OPEN_END_DATE)),
    )
    status_facts = _select_facts(
        shelter.table(
            "history_status", months.widened(before=STATUS_LOOKBACK_MONTHS)
        ).filter(F.lit(status_filter)),
        cutoff.closing_month("last_updated"),
        status_time=F.col("last_updated"),
        active_time=F.when(F.col("status") == vocab.ACTIVE, F.col("last_updated")),
        inactive_at=F.when(F.col("status") == vocab.INACTIVE, F.col("last_updated")),
    )
    return _aggregate_latest_facts(
        intake_facts,
        outcome_facts,
        adoption_facts,
        status_facts,
        apart=["outcome_type", "unclosed_intake"],
    )


def _get_open_stays(facts: DataFrame, months: MonthRange, rules: Rules) -> DataFrame:
    """Return the animals in care at each month end, with their intake dates.

    An animal qualifies if it arrived that month on a visit that extends past month end. It also qualifies if it
    arrived earlier, has any visit that extends past month end, and its latest status is active.
    """
    cutoff = rules.cutoff()
    is_event_month = F.col("report_month") == F.col("month")
    last_month_in_care = F.add_months(cutoff.closing_month("last_end"), -1)
    valid_through = F.least(
        F.add_months("next_month", -1),
        last_month_in_care,
        F.add_months(month_of("active_since"), STATUS_LOOKBACK_MONTHS),
    )
    last_month = F.greatest(
        "month", F.when(F.col("active_since").isNotNull(), valid_through)
    )
    is_carryover = (F.col("report_month") <= last_month_in_care) & _is_recent_status(
        "active_since"
    )
    intake_date = F.coalesce(
        F.when(is_event_month, F.col("new_intake")),
        F.when(is_carryover & is_event_month, F.col("earlier_intake")).when(
            is_carryover, F.col("latest_intake")
        ),
    )
    labels = {
        "cohort": F.lit(vocab.NO_OUTCOME),
        "outcome": F.lit(rules.open_stay_label),
    }
    return (
        _build_monthly_states(_aggregate_latest_facts(facts))
        .transform(months.each_month, "report_month", "month", last_month)
        .select("animal_id", "report_month", intake_date.alias("intake_date"))
        .filter(F.col("intake_date").isNotNull())
        .withColumns({**labels, "outcome_date": F.last_day("report_month")})
    )


def _build_monthly_states(facts: DataFrame) -> DataFrame:
    """Compute each animal's state after every month with an event. The state is valid until ``next_month``."""
    month_window = Window.partitionBy("animal_id").orderBy("month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    open_visit_end = F.coalesce(
        F.max("adoption_end").over(unbounded_window), midnight(OPEN_END_DATE)
    )
    last_active_time = F.max("active_time").over(cumulative_window)
    state_columns = {
        "next_month": F.lead("month").over(month_window),
        "new_intake": F.greatest(
            "outlasting_intake",
            F.when(month_of(open_visit_end) > F.col("month"), F.col("unclosed_intake")),
        ),
        "earlier_intake": F.max("intake").over(
            month_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "latest_intake": F.max("intake").over(cumulative_window),
        "active_since": F.when(
            last_active_time == F.max("status_time").over(cumulative_window),
            last_active_time,
        ),
        "last_end": F.greatest(
            F.max("visit_end").over(unbounded_window),
            F.when(F.max("has_unclosed_visit").over(unbounded_window), open_visit_end),
        ),
    }
    return facts.select("animal_id", "month", *named(state_columns))


def _select_facts(df: DataFrame, month: Column, **fact_columns: Column) -> DataFrame:
    return df.select("animal_id", month.alias("month"), *named(fact_columns))


def _aggregate_latest_facts(
    *fact_dfs: DataFrame, apart: Sequence[str] = ()
) -> DataFrame:
    """Union the facts and take each column's max, grouped by animal, month and the extra keys in ``apart``."""
    unioned = stack(*fact_dfs)
    keys = ["animal_id", "month", *apart]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def _intake_day() -> Column:
    """Return the visit's start date if it is a shelter intake. Here a null intake type counts as a shelter intake."""
    is_intake = F.isnull("intake_type") | F.col("intake_type").isin(
        *vocab.SHELTER_INTAKES
    )
    return F.when(is_intake, F.to_date("intake_time"))


def _intake_day_within_cutoff(cutoff: Cutoff) -> Column:
    return F.when(cutoff.admits("intake_time"), _intake_day())


def _is_recent_status(time_col: str) -> Column:
    return F.col(time_col) > F.add_months(
        F.last_day("report_month"), -STATUS_LOOKBACK_MONTHS
    )


def _build_foster_intervals(
    shelter: Shelter, months: MonthRange, animals: DataFrame
) -> DataFrame:
    """Build foster intervals for ``animals``, from a day's last move into foster care to the next day with a move.

    Durations are in calendar days, so only the last move of each day matters. The cohort filter is approximate,
    so the result may include a few other animals.
    """
    moves = filter_by_cohort(
        shelter.moves(months.widened(before=None)), animals, "animal_id", exact=False
    ).select(
        "animal_id",
        "last_updated",
        "location_id",
        F.to_date("last_updated").alias("day"),
        (F.col("location") == vocab.FOSTERS).alias("to_foster"),
    )
    return (
        last_per_group(moves, ["animal_id", "day"], ["last_updated", "location_id"])
        .withColumn(
            "fostered_until",
            F.lead("day").over(Window.partitionBy("animal_id").orderBy("day")),
        )
        .filter("to_foster")
        .select("animal_id", "last_updated", "fostered_until")
        .toDF("fostered_animal", "fostered_from", "fostered_until")
    )


def _add_stay_lengths(
    stays: DataFrame, shelter: Shelter, months: MonthRange
) -> DataFrame:
    """Filter stays to cats and dogs, and split each length of stay into foster and shelter days.

    Per animal, stays have a monthly grain and foster intervals a daily grain, which bounds the join fan-out.
    """
    animals = shelter.animals(*vocab.CATS_AND_DOGS).select(
        "animal_id", "name", "species"
    )
    stays = materialize(stays.join(animals, "animal_id"), "stay-cohort")
    starts_during_stay = [
        F.col("fostered_animal") == F.col("animal_id"),
        F.col("fostered_from") > F.col("intake_date"),
        F.col("fostered_from") < F.col("outcome_date"),
    ]
    interval_days = days_between(
        "fostered_from", F.least("fostered_until", "outcome_date")
    )
    total_days = days_between("intake_date", "outcome_date")
    is_new_intake = F.col("intake_date") >= F.col("report_month")
    return (
        stays.join(
            _build_foster_intervals(shelter, months, stays), starts_during_stay, "left"
        )
        .groupBy(*stays.columns)
        .agg(
            F.coalesce(F.sum(interval_days), F.lit(0)).cast("int").alias("foster_days")
        )
        .withColumns(
            {
                "report_date": F.last_day("report_month"),
                "total_days": total_days,
                "shelter_days": total_days - F.col("foster_days"),
                "stay_type": F.when(is_new_intake, NEW_INTAKE).otherwise(CARRIED_OVER),
            }
        )
        .select(*STAY_COLUMNS, *STAY_LENGTH_COLUMNS)
    )
