"""Infections acquired in the shelter, and the population at risk of them.

The four diseases differ only in their entry in the vocabulary, so one pass serves any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.cohorts.inventory import get_in_care_at_month_start
from pawledger.functions.columns import named, translate
from pawledger.functions.dates import days_between, month_of
from pawledger.functions.labels import age_group
from pawledger.functions.ratios import rounded_percent
from pawledger.functions.text import collation_safe_min_max
from pawledger.operators.densify import (
    find_empty_cells,
    expand_dimensions,
    build_grid,
    zero_fill_counts,
)
from pawledger.operators.groups import stack
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.vocabulary import DISEASES, Disease

INFECTED = "Infected"
HEALTHY = "Healthy"
INTAKE_STAGE = "Intake"
POPULATION_INTAKE_TYPE = "Denominator"
CHART_KEYS = ("report_month", "species", "age_group")
AT_RISK_COLUMNS = (
    "report_month",
    "animal_id",
    "stage",
    "name",
    "species",
    "birth_date",
    "stage_date",
)


def cases(
    shelter: Shelter,
    months: MonthRange = ALL_MONTHS,
    diseases: Sequence[Disease] = DISEASES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per month, cat or dog, and shelter-acquired condition.

    A diagnosis qualifies if it was recorded at least an incubation period, and at most a year, after an intake.
    Each row has the earliest qualifying exam date, the latest qualifying intake date and the maximum intake type.
    """
    exams = (
        shelter.infections(diseases, months)
        .filter(rules.cutoff().admits("date_created"))
        .withColumn("exam_date", F.to_date("date_created"))
        .select("animal_id", "disease", "condition", "incubation_days", "exam_date")
    )
    intake_lookup = RangeLookup(
        shelter.intakes(months.widened(before=12)), ["animal_id"], "intake_time"
    )
    intake_type_by_column = {
        f"latest_intake_{i}": intake_type
        for i, intake_type in enumerate(vocab.SHELTER_INTAKES)
    }
    latest_intake_aggs = {
        column: RangeAggregate(
            F.max, F.when(F.col("intake_type") == intake_type, F.to_date("intake_time"))
        )
        for column, intake_type in intake_type_by_column.items()
    }
    # Cast the literals to the source column's type, because its collation determines which value is greatest.
    collated_type = intake_lookup.events.schema["intake_type"].dataType
    qualifying_types = [
        F.when(
            days_between(column, "exam_date") <= vocab.ACQUIRED_WITHIN_DAYS,
            F.lit(intake_type).cast(collated_type),
        )
        for column, intake_type in intake_type_by_column.items()
    ]
    return (
        intake_lookup.for_distinct(
            exams, F.date_sub("exam_date", "incubation_days"), **latest_intake_aggs
        )
        .withColumns(
            {
                "intake_type": F.greatest(*qualifying_types),
                "intake_date": F.greatest(*intake_type_by_column),
            }
        )
        .filter(F.col("intake_type").isNotNull())
        .groupBy(
            "animal_id",
            "disease",
            "condition",
            month_of("exam_date").alias("report_month"),
        )
        .agg(
            collation_safe_min_max(F.max, "intake_type").alias("intake_type"),
            F.max("intake_date").alias("intake_date"),
            F.min("exam_date").alias("exam_date"),
        )
        .transform(_join_animal_details, shelter)
        .select(
            "disease",
            "report_month",
            "animal_id",
            "condition",
            "name",
            "species",
            "birth_date",
            "intake_type",
            "intake_date",
            "exam_date",
            "age_group",
        )
    )


def intake_cohort(
    shelter: Shelter,
    months: MonthRange = ALL_MONTHS,
    diseases: Sequence[Disease] = DISEASES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per disease, month, and cat or dog admitted that month without the disease."""
    return (
        _get_at_risk_intakes(shelter, months, diseases, rules)
        .transform(_join_animal_details, shelter)
        .transform(_explode_by_disease, diseases)
        .select("disease", "report_month", "animal_id", "species", "intake_time")
    )


def get_completed_intakes(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Return the distinct visit keys and timestamps at which intake paperwork was ``completed``.

    A completion counts only if its timestamp exactly matches the intake time.
    """
    return (
        shelter.with_label(
            shelter.table("intake_status_history", months), "status_id", "step"
        )
        .filter(F.col("step") == vocab.COMPLETED)
        .select("operation_record_id", "status_date_time")
        .toDF("in_primary_key", "intake_time")
        .distinct()
        .withColumn("completed", F.lit(True))
    )


def population(
    shelter: Shelter,
    months: MonthRange,
    diseases: Sequence[Disease] = DISEASES,
    rules: Rules = DEFAULT_RULES,
    compact: bool = False,
) -> DataFrame:
    """The population at risk of each disease in each month: the opening inventory plus the intake cohort.

    In the ``compact`` form, which is the one to store, the diseases share their rows. ``at_risk_of`` parts them.
    """
    intake_times = {disease.name: F.col("intake_time") for disease in diseases}
    in_care = get_in_care_at_month_start(shelter, months, rules).withColumns(
        {"stage_date": F.to_date("stage_time"), **intake_times}
    )
    intakes = _get_at_risk_intakes(shelter, months, diseases, rules).withColumns(
        {"stage": F.lit(INTAKE_STAGE), "stage_date": F.col("report_month")}
    )
    at_risk = (
        stack(in_care, intakes)
        .transform(_join_animal_details, shelter)
        .select(*AT_RISK_COLUMNS, "age_group", *intake_times)
    )
    return at_risk if compact else expand_at_risk_population(at_risk, diseases)


def expand_at_risk_population(
    compact_population: DataFrame, diseases: Sequence[Disease]
) -> DataFrame:
    """Unpivot the compact ``population`` into separate rows for each of the given diseases."""
    return _explode_by_disease(compact_population, diseases).select(
        "disease",
        *AT_RISK_COLUMNS,
        F.to_date("intake_time").alias("intake_date"),
        "age_group",
    )


def build_chart_rows(case_rows: DataFrame, population_rows: DataFrame) -> DataFrame:
    """Union one disease's cases and population into the common schema that the dashboard pivots on."""
    healthy = population_rows.withColumns(
        {"outcome": F.lit(HEALTHY), "intake_type": F.lit(POPULATION_INTAKE_TYPE)}
    )
    return stack(healthy, case_rows.withColumn("outcome", F.lit(INFECTED))).select(
        "report_month", "animal_id", "species", "age_group", "outcome", "intake_type"
    )


def fill_chart_gaps(chart_rows: DataFrame, months: MonthRange) -> DataFrame:
    """Assign weight 1 to existing rows and add a zero-weight infected row for each month and group with no cases."""
    infected = chart_rows.filter(F.col("outcome") == INFECTED)
    gaps = find_empty_cells(infected, _build_chart_grid(chart_rows, months))
    return stack(
        chart_rows.withColumn("weight", F.lit(1)),
        gaps.withColumns({"outcome": F.lit(INFECTED), "weight": F.lit(0)}),
    )


def summarize_incidence(chart_rows: DataFrame, months: MonthRange) -> DataFrame:
    """Compute cases per 100 at-risk animals by month, species and age group from ``build_chart_rows`` output."""
    counts = chart_rows.groupBy(*CHART_KEYS).agg(
        F.count_if(F.col("outcome") == INFECTED).alias("infected"),
        F.count_if(F.col("outcome") == HEALTHY).alias("healthy"),
    )
    return zero_fill_counts(counts, _build_chart_grid(chart_rows, months)).withColumn(
        "infection_percent", rounded_percent("infected", "healthy", decimals=2)
    )


def _build_chart_grid(chart_rows: DataFrame, months: MonthRange) -> DataFrame:
    return build_grid(
        chart_rows.sparkSession,
        report_month=months.as_array(),
        species=vocab.CATS_AND_DOGS,
        age_group=F.array(
            F.lit(vocab.ADULT), translate("species", vocab.JUVENILE_LABELS)
        ),
    )


def _join_animal_details(rows: DataFrame, shelter: Shelter) -> DataFrame:
    """Inner join to cats and dogs of known age, adding their details and age group as of the report month."""
    return rows.join(
        shelter.animals_of_known_age(*vocab.CATS_AND_DOGS), "animal_id"
    ).withColumn("age_group", age_group("species", "birth_date", "report_month"))


def _explode_by_disease(rows: DataFrame, diseases: Sequence[Disease]) -> DataFrame:
    """Unpivot the per-disease columns into ``disease`` and ``intake_time``, dropping null intake times."""
    intake_times = {disease.name: F.col(disease.name) for disease in diseases}
    return (
        expand_dimensions(rows, disease=intake_times)
        .withColumn("intake_time", translate("disease", intake_times))
        .filter(F.col("intake_time").isNotNull())
    )


def _get_at_risk_intakes(
    shelter: Shelter, months: MonthRange, diseases: Sequence[Disease], rules: Rules
) -> DataFrame:
    """Return the latest completed intake time per animal and month, with one column per disease.

    A disease's column is null if the animal arrived infected, meaning that it was diagnosed that month
    within the incubation period after any intake.
    """
    prior_days_window = (
        Window.partitionBy("animal_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def get_at_risk_intake_time(disease: Disease) -> Column:
        diagnosis_time = F.col(f"{disease.name}_diagnosed")
        arrived_infected = (F.col("first_intake") < diagnosis_time) | (
            days_between("earlier_intake", diagnosis_time) < disease.incubation_days
        )
        return F.when(
            F.count_if(arrived_infected) == 0, F.max(f"{disease.name}_intake")
        ).alias(disease.name)

    return (
        _aggregate_daily_intakes_and_exams(shelter, months, diseases, rules)
        .withColumn("earlier_intake", F.max("first_intake").over(prior_days_window))
        .groupBy("animal_id", month_of("day").alias("report_month"))
        .agg(*map(get_at_risk_intake_time, diseases))
        .dropna("all", subset=[disease.name for disease in diseases])
    )


def _aggregate_daily_intakes_and_exams(
    shelter: Shelter, months: MonthRange, diseases: Sequence[Disease], rules: Rules
) -> DataFrame:
    """Return the first intake per animal and day, plus each disease's latest eligible intake and diagnosis."""
    completed_intakes = get_completed_intakes(shelter, months)
    intakes = shelter.intakes(months.widened(before=1)).join(
        completed_intakes, ["in_primary_key", "intake_time"], "left"
    )
    exams = shelter.infections(diseases, months).filter(
        rules.cutoff().admits("date_created")
    )
    agg_exprs = {"first_intake": F.min("intake_time")}
    for disease in diseases:
        is_eligible = F.col("completed") & rules.cutoff(disease.intake_cutoff).admits(
            "intake_time"
        )
        is_screened = F.col("condition").isin(*disease.screened_conditions)
        agg_exprs[f"{disease.name}_intake"] = F.max(
            F.when(is_eligible, F.col("intake_time"))
        )
        agg_exprs[f"{disease.name}_diagnosed"] = F.max(
            F.when(is_screened, F.col("date_created"))
        )
    event_date = F.to_date(F.coalesce("intake_time", "date_created"))
    return (
        stack(intakes, exams)
        .filter(event_date.isNotNull())
        .groupBy("animal_id", event_date.alias("day"))
        .agg(*named(agg_exprs))
    )
