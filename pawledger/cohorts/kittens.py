"""Kitten survival and mortality by month and age band.

Visits and the euthanasia register are aggregated into monthly facts per cat. Each fact is exploded into death
and check-day survival observations, which are then deduplicated to one per cat, month and age band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import classify, named, translate
from pawledger.functions.dates import days_between, month_of, week_start, weeks_between
from pawledger.functions.labels import kitten_band
from pawledger.functions.ratios import rounded_percent
from pawledger.operators.densify import (
    find_empty_cells,
    expand_dimensions,
    build_grid,
    zero_fill_counts,
)
from pawledger.operators.groups import last_per_group, stack
from pawledger.operators.months import MonthRange
from pawledger.operators.skew import measured_join, filter_by_cohort
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize, materialize_all

# Day offsets from month end at which the age of living kittens is evaluated.
CHECK_DAYS = (0, 7, 14, 21, 27)

# Maps each summary category to the age bands it aggregates.
SUMMARY_CATEGORIES = {"0-2 wks": ("0-2 wks",), "3-12 wks": ("3-6 wks", "7-12 wks")}

VISIT_COLUMNS = (
    "animal_id",
    "in_primary_key",
    "intake_time",
    "intake_type",
    "outcome_time",
    "outcome_type",
)
KITTEN_BAND_KEYS = ("report_month", "animal_id", "age_group")
STATE_COLUMNS = (
    "report_month",
    "animal_id",
    "name",
    "birth_date",
    "age_group",
    "outcome",
    "reference_date",
    "intake_type",
    "intake_date",
    "intake_age",
)


def deaths(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per month, kitten and age band in which it died or was euthanised."""
    return _resolve_kitten_states(
        shelter, months, rules, [_build_death_observation()]
    ).select(
        *KITTEN_BAND_KEYS,
        "outcome",
        F.col("reference_date").alias("outcome_date"),
        "intake_type",
        "intake_date",
    )


def alive_bands(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per month, kitten in care at month end, and age band in which it is alive on a check day."""
    alive = _resolve_kitten_states(
        shelter, months, rules, [*map(_build_alive_observation, CHECK_DAYS)]
    )
    return alive.select(*KITTEN_BAND_KEYS, "intake_type", "intake_date", "intake_age")


def mortality_rows(
    shelter: Shelter, months: MonthRange, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each kitten's state per month and age band. A death overrides an alive row in the same band."""
    return _resolve_kitten_states(
        shelter,
        months,
        rules,
        [_build_death_observation(), *map(_build_alive_observation, CHECK_DAYS)],
    ).withColumn("weight", F.lit(1))


def fill_age_band_gaps(mortality_df: DataFrame, months: MonthRange) -> DataFrame:
    """Filter ``mortality_rows`` to ``months`` and add a zero-weight row per outcome for each empty age band."""
    mortality_df = mortality_df.filter(months.covers("report_month"))
    grid = build_grid(
        mortality_df.sparkSession,
        report_month=months.as_array(),
        age_group=vocab.KITTEN_AGE_BANDS,
    )
    gaps = expand_dimensions(
        find_empty_cells(mortality_df, grid),
        outcome=(vocab.ALIVE, vocab.DIED, vocab.EUTHANISED),
    )
    return stack(
        mortality_df,
        gaps.withColumns({"reference_date": F.col("report_month"), "weight": F.lit(0)}),
    )


def summarize_mortality(mortality_df: DataFrame, months: MonthRange) -> DataFrame:
    """Compute monthly mortality percentages for newborn and older kittens from ``mortality_rows``."""
    is_alive = F.col("outcome") == vocab.ALIVE
    counts = mortality_df.groupBy(
        "report_month", classify("age_group", SUMMARY_CATEGORIES).alias("age_category")
    ).agg(
        F.sum(F.when(is_alive, F.col("weight"))).alias("alive"),
        F.sum(F.when(~is_alive, F.col("weight"))).alias("deceased"),
    )
    grid = build_grid(
        mortality_df.sparkSession,
        report_month=months.as_array(),
        age_category=SUMMARY_CATEGORIES,
    )
    deceased_pct = rounded_percent(
        "deceased", F.col("deceased") + F.col("alive"), decimals=2
    )
    return zero_fill_counts(counts, grid).withColumn(
        "deceased_pct", F.coalesce(deceased_pct, F.lit(0.0))
    )


def _resolve_kitten_states(
    shelter: Shelter, months: MonthRange, rules: Rules, observations: list[Column]
) -> DataFrame:
    """Evaluate ``observations`` on each cat's facts and deduplicate to one per cat, month and age band.

    Deaths take precedence, followed by the latest observation.
    """
    age_weeks = weeks_between("birth_date", "seen.day")
    cats = materialize(_get_kitten_candidates(shelter, months), "young-cats")
    return (
        _build_enriched_facts(shelter, cats.drop("name"), months, rules)
        .withColumn("seen", F.explode(F.array(*observations)))
        .filter(
            (age_weeks <= vocab.MAX_KITTEN_AGE_WEEKS) & F.col("seen.visit").isNotNull()
        )
        .select(
            "report_month",
            "animal_id",
            "birth_date",
            kitten_band(age_weeks).alias("age_group"),
            "seen.outcome",
            "seen.reference_date",
            "seen.visit",
        )
        .transform(
            last_per_group,
            KITTEN_BAND_KEYS,
            [F.col("outcome") != vocab.ALIVE, "reference_date", "visit"],
        )
        .withColumns(
            {
                "intake_type": F.col("visit.intake_type"),
                "intake_date": F.to_date("visit.intake_time"),
                "intake_age": weeks_between("birth_date", "visit.intake_time"),
            }
        )
        .join(cats.select("animal_id", "name"), "animal_id")
        .select(*STATE_COLUMNS)
    )


def _get_kitten_candidates(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Return cats young enough to be kittens in at least one of the given months."""
    cats = shelter.animals_of_known_age(vocab.CAT)
    if not months.first:
        return cats
    return cats.filter(
        weeks_between("birth_date", F.lit(months.first)) <= vocab.MAX_KITTEN_AGE_WEEKS
    )


def _build_observation(
    day: Column, outcome: Column, reference_date: Column, visit: Column
) -> Column:
    return F.struct(
        *named(
            {
                "day": day,
                "outcome": outcome,
                "reference_date": reference_date,
                "visit": visit,
            }
        )
    )


def _build_death_observation() -> Column:
    """Build the observation for a death in the fact's report month.

    The euthanasia register is used only as a fallback for cats without a recent fatal visit.
    """
    died_on = F.col("died_on")
    outcome = translate("visit.outcome_type", vocab.FATAL_OUTCOMES)
    is_visit_death = F.col("is_fatal") & (month_of(died_on) == F.col("report_month"))
    is_register_death = F.col("in_register") & ~F.col("has_fatal_visit")
    return F.when(
        is_visit_death, _build_observation(died_on, outcome, died_on, F.col("visit"))
    ).when(
        is_register_death,
        _build_observation(
            died_on, F.lit(vocab.EUTHANISED), died_on, F.col("latest_visit")
        ),
    )


def _build_alive_observation(days: int) -> Column:
    """Build the observation for a cat that was a kitten at intake and is alive ``days`` days after month end."""
    month_end = F.last_day("report_month")
    check_date = F.date_add(month_end, days)
    is_alive = F.isnull("first_death") | (F.col("first_death") >= check_date)
    is_eligible = is_alive & F.col("came_as_kitten") & (F.col("last_check") >= days)
    return F.when(
        is_eligible,
        _build_observation(check_date, F.lit(vocab.ALIVE), month_end, F.col("visit")),
    )


def _build_enriched_facts(
    shelter: Shelter, cats: DataFrame, months: MonthRange, rules: Rules
) -> DataFrame:
    """Enrich the ``_build_monthly_facts`` output for ``cats`` with each cat's monthly and full-history aggregates."""
    is_recent = months.widened(before=rules.kitten_lookback_months).covers(
        "intake_time"
    )
    is_register_eligible = F.col("intake_time") >= rules.register_intakes_from
    register_entries = shelter.register(
        vocab.EUTHANASIA_RECORD, months.widened(before=None, after=1)
    )
    visits = shelter.intakes().filter(is_recent | is_register_eligible)
    register, intakes = materialize_all(
        register=filter_by_cohort(
            register_entries.select("animal_id", "record_time"),
            cats,
            "animal_id",
            exact=False,
        ),
        intakes=filter_by_cohort(
            visits.select(*VISIT_COLUMNS), cats, "animal_id", exact=False
        ),
    )
    histories = (
        stack(
            register,
            intakes.filter(is_register_eligible).select(
                "animal_id", _build_visit_struct()
            ),
        )
        .groupBy("animal_id")
        .agg(
            F.max("visit").alias("latest_visit"),
            F.min(F.to_date("record_time")).alias("first_by_register"),
        )
        .dropna()
    )
    animal_month_window = Window.partitionBy("animal_id", "report_month")
    has_fatal_visit = F.count_if("is_fatal").over(animal_month_window) > 0
    first_visit_death = F.min(F.when(F.col("is_fatal"), F.col("died_on"))).over(
        animal_month_window
    )
    first_death = F.when(F.col("has_fatal_visit"), F.col("first_by_visit")).otherwise(
        F.col("first_by_register")
    )
    is_kitten_at_intake = weeks_between("birth_date", "intake_date").between(
        0, vocab.MAX_KITTEN_AGE_WEEKS
    )

    return (
        _build_monthly_facts(intakes.filter(is_recent), register, months, rules)
        .withColumns(
            {"has_fatal_visit": has_fatal_visit, "first_by_visit": first_visit_death}
        )
        .transform(
            measured_join, cats.join(histories, "animal_id", "left"), ["animal_id"]
        )
        .withColumns(
            {"first_death": first_death, "came_as_kitten": is_kitten_at_intake}
        )
    )


def _build_visit_struct() -> Column:
    return F.struct(
        "intake_time", "in_primary_key", "intake_type", "outcome_type"
    ).alias("visit")


def _build_monthly_facts(
    intakes: DataFrame, register: DataFrame, months: MonthRange, rules: Rules
) -> DataFrame:
    """Union recent visits and euthanasia register dates into facts per animal and month.

    Visits with identical derived dates are deduplicated into one fact, keeping the latest as ``visit``.
    """
    is_fatal = F.col("outcome_type").isin(*vocab.FATAL_OUTCOMES)
    visit_exprs = {
        "intake_date": F.to_date("intake_time"),
        "last_check": _last_check_offset_days(rules),
        "is_fatal": is_fatal,
        "died_on": F.when(is_fatal, F.to_date("outcome_time")),
    }
    recent_visits = (
        _explode_recent_intakes(intakes, months, rules)
        .filter(is_fatal | _outlasts_month(rules))
        .select("animal_id", "report_month", _build_visit_struct(), *named(visit_exprs))
    )
    register_exprs = {
        "report_month": month_of("record_time"),
        "died_on": F.to_date("record_time"),
        "in_register": F.lit(True),
    }
    facts = stack(
        recent_visits, register.select("animal_id", *named(register_exprs))
    ).filter(months.covers("report_month"))
    return facts.groupBy("animal_id", "report_month", "in_register", *visit_exprs).agg(
        F.max("visit").alias("visit")
    )


def _explode_recent_intakes(
    intakes: DataFrame, months: MonthRange, rules: Rules
) -> DataFrame:
    """Explode each intake into one row per report month whose month-end lookback period includes it."""
    lookback = rules.kitten_lookback_months
    first_month = rules.cutoff().closing_month("intake_time")
    last_month = F.add_months(month_of("intake_time"), lookback)
    monthly_intakes = months.each_month(
        intakes, "report_month", first_month, last_month
    )
    return monthly_intakes.filter(
        F.col("intake_time") >= F.add_months(F.last_day("report_month"), -lookback)
    )


def _outlasts_month(rules: Rules) -> Column:
    return F.coalesce(
        F.col("outcome_time") >= F.last_day("report_month"),
        F.lit(rules.count_open_kittens),
    )


def _last_check_offset_days(rules: Rules) -> Column:
    """Return the maximum day offset from month end at which a visit still counts.

    A visit counts through the end of its outcome week, capped at the last check day.
    """
    outcome_week_end = F.date_add(week_start("outcome_time"), 6)
    offset_days = F.least(
        days_between(F.last_day("report_month"), outcome_week_end),
        F.lit(CHECK_DAYS[-1]),
    )
    return F.when(_outlasts_month(rules), offset_days)
