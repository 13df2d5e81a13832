"""Treatment of shelter-acquired infections and their effect on length of stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.cohorts import infection
from pawledger.functions.columns import named
from pawledger.functions.dates import days_between, reverse_time, month_of
from pawledger.functions.labels import age_group
from pawledger.functions.ratios import percent
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.operators.skew import measured_join, filter_by_cohort
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize
from pawledger.vocabulary import DISEASES, Disease

TREATMENT_DAYS = 14
CASE_GROUP_COLUMNS = ("disease", "case_year", "species")
MATCHING_COLUMNS = ("species", "intake_month", "age_group")


def case_treatments(
    shelter: Shelter, months: MonthRange = ALL_MONTHS, days: int = TREATMENT_DAYS
) -> DataFrame:
    """Summarize treatments given within ``days`` of diagnosis, by disease, year, species and medication.

    A case is one animal, disease and month, dated by its first exam. Duplicate dose records are counted once.
    """
    cases = materialize(
        infection.cases(shelter, months)
        .groupBy("disease", "species", "animal_id", "report_month")
        .agg(F.min("exam_date").alias("case_date"))
        .withColumn("case_year", F.year("case_date")),
        "cases",
    )
    case_months = ALL_MONTHS.each_month(
        cases, "month", month_of("case_date"), month_of(F.date_add("case_date", days))
    )
    treatments = shelter.table("exam_treatment", months.widened(after=days // 28 + 1))
    # Most animals never become a case, so filter out their treatments before the shuffle.
    daily_doses = (
        filter_by_cohort(
            treatments.select("animal_id", "medication", "status_date_time").dropna(),
            cases,
            "animal_id",
        )
        .groupBy("animal_id", F.to_date("status_date_time").alias("day"), "medication")
        .agg(F.count_distinct("status_date_time").alias("doses"))
    )
    treatment_stats = (
        daily_doses.withColumn("month", month_of("day"))
        # Force a sort-merge join: the planner estimates the size of the cases from their compressed files
        # and ignores the per-month expansion, so it would broadcast millions of rows.
        .join(case_months.hint("merge"), ["animal_id", "month"])
        .withColumn("days_after", days_between("case_date", "day"))
        .filter(F.col("days_after").between(0, days))
        .groupBy(*CASE_GROUP_COLUMNS, "animal_id", "report_month", "medication")
        .agg(F.sum("doses").alias("doses"), F.min("days_after").alias("wait"))
        .groupBy(*CASE_GROUP_COLUMNS, "medication")
        .agg(
            F.count("*").alias("treated_cases"),
            F.sum("doses").alias("doses"),
            F.avg("wait").alias("wait"),
        )
    )
    return measured_join(
        treatment_stats,
        cases.groupBy(*CASE_GROUP_COLUMNS).agg(F.count("*").alias("cases")),
        CASE_GROUP_COLUMNS,
    ).select(
        *CASE_GROUP_COLUMNS,
        "medication",
        "cases",
        "treated_cases",
        "doses",
        percent("treated_cases", "cases").alias("treated_percent"),
        F.col("wait").alias("mean_days_to_first_dose"),
    )


def stay_comparison(
    shelter: Shelter,
    months: MonthRange = ALL_MONTHS,
    diseases: Sequence[Disease] = DISEASES,
) -> DataFrame:
    """Compare the mean length of stay of infected animals and their matched controls, by intake year.

    Longer stays leave more time to become infected, so comparing cases with all healthy animals would overstate the
    effect. A case's controls are the visits with the same species, age group and intake month that were still in
    care and free of the disease on the same day of stay as the case's onset (risk-set matching).

    Cases are not joined to individual controls. Visits are aggregated by the day they leave the risk set, and the
    control totals for each day are a cumulative sum over the later days.
    """
    onset = F.col("onset")
    stay = F.col("stay")
    visits = F.col("visits")
    is_case = onset.between(F.col("incubation_days"), vocab.ACQUIRED_WITHIN_DAYS)
    risk_set_window = (
        Window.partitionBy("disease", *MATCHING_COLUMNS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_controls = F.isnotnull("control_days")
    matched_cases = F.sum(F.when(has_controls, F.col("cases")).otherwise(0))
    return (
        _get_visits_with_onsets(shelter, months, diseases)
        .groupBy("disease", *MATCHING_COLUMNS, F.coalesce(onset, stay + 1).alias("day"))
        .agg(
            F.sum(visits).alias("visits"),
            F.sum(visits * stay).alias("days"),
            F.sum(F.when(is_case, visits)).alias("cases"),
            F.sum(F.when(is_case, visits * stay)).alias("case_days"),
        )
        .withColumn(
            "control_days",
            F.sum("days").over(risk_set_window) / F.sum("visits").over(risk_set_window),
        )
        .filter(F.col("cases") > 0)
        .groupBy("disease", F.year("intake_month").alias("intake_year"), "species")
        .agg(
            F.sum("cases").alias("cases"),
            matched_cases.alias("matched_cases"),
            F.try_divide(
                F.sum(F.when(has_controls, F.col("case_days"))), matched_cases
            ).alias("mean_case_days"),
            F.try_divide(
                F.sum(F.col("cases") * F.col("control_days")), matched_cases
            ).alias("mean_control_days"),
        )
    )


def _get_visits_with_onsets(
    shelter: Shelter, months: MonthRange, diseases: Sequence[Disease]
) -> DataFrame:
    """Count closed cat and dog ``visits`` by animal, intake date and ``stay``, with one row per disease.

    ``onset`` is the number of days from intake to diagnosis, or null if there was no diagnosis during the stay.
    """
    stays = (
        shelter.intakes(months)
        .withColumns(
            {
                "intake_date": F.to_date("intake_time"),
                "stay": days_between("intake_time", "outcome_time"),
            }
        )
        .filter(F.col("stay") >= 0)
        .groupBy("animal_id", "intake_date", "stay")
        .agg(F.count("*").alias("visits"))
    )
    exam_date = F.to_date("date_created")
    exams = shelter.infections(diseases, months.widened(after=None)).withColumn(
        "backwards", reverse_time(exam_date)
    )
    next_diagnosis_aggs = {
        d.name: RangeAggregate(F.min, F.when(F.col("disease") == d.name, exam_date))
        for d in diseases
    }
    intake_days = (
        RangeLookup(exams, ["animal_id"], "backwards")
        .for_distinct(
            stays.select("animal_id", "intake_date"),
            reverse_time("intake_date"),
            **next_diagnosis_aggs,
        )
        .join(shelter.animals_of_known_age(*vocab.CATS_AND_DOGS), "animal_id")
        .withColumn("intake_month", month_of("intake_date"))
        .withColumn("age_group", age_group("species", "birth_date", "intake_month"))
    )

    def build_onset_struct(disease: Disease) -> Column:
        days_to_onset = days_between("intake_date", disease.name)
        disease_fields = {
            "disease": F.lit(disease.name),
            "incubation_days": F.lit(disease.incubation_days),
        }
        return F.struct(
            *named(disease_fields),
            F.when(days_to_onset <= F.col("stay"), days_to_onset).alias("onset"),
        )

    exploded_onsets = F.inline(F.array(*map(build_onset_struct, diseases)))
    return stays.join(intake_days, ["animal_id", "intake_date"]).select(
        *MATCHING_COLUMNS, "stay", "visits", exploded_onsets
    )
