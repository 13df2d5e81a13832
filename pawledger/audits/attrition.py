"""Attrition audit that explains why visits are excluded from the infection reports' intake cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import storage
from pawledger import vocabulary as vocab
from pawledger.cohorts import infection
from pawledger.functions.columns import first_match
from pawledger.functions.dates import days_between, month_of
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.densify import expand_dimensions
from pawledger.operators.groups import stack
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.skew import (
    CohortFilter,
    hot_key_join,
    measured_join,
    filter_by_cohort,
)
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.vocabulary import DISEASES, Disease

COUNTED = "counted"
ANIMAL_MONTH_KEYS = ("disease", "report_month", "animal_id")
INTAKE_COLUMNS = ("intake_time", "in_primary_key")


def audit_attrition(
    shelter: Shelter,
    output_dir: str,
    months: MonthRange = ALL_MONTHS,
    diseases: Sequence[Disease] = DISEASES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write the output of ``visit_fates`` and return visit and animal counts by disease, month and reason.

    Excluded visits are written to the ``<output_dir>/visits/left_out=true`` partition.
    """
    spark = shelter.spark
    classified_visits = visit_fates(shelter, months, diseases, rules)
    storage.claim_output_folder(spark, output_dir)
    with storage.staging(spark, output_dir) as staging_dir:
        classified_visits.withColumn(
            "left_out", F.col("reason") != COUNTED
        ).write.partitionBy("left_out").parquet(staging_dir)
        storage.promote_staged_folder(
            spark, staging_dir, f"{output_dir}/visits", output_dir
        )
    return (
        storage.read_parquet_folders(
            spark, [f"{output_dir}/visits"], classified_visits.schema
        )
        .groupBy("disease", "report_month", "reason")
        .agg(
            F.count("*").alias("visits"), F.count_distinct("animal_id").alias("animals")
        )
    )


def visit_fates(
    shelter: Shelter,
    months: MonthRange = ALL_MONTHS,
    diseases: Sequence[Disease] = DISEASES,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per dated visit and disease, with the first matching exclusion ``reason`` or ``COUNTED``.

    The exclusion reasons are other_type, other_species, no_birth_date, month_end, not_completed, arrived_infected
    and repeat_intake. The last applies to all but an animal's latest remaining visit in each month.
    """
    is_within_cutoff = first_match(
        (
            F.col("disease") == disease.name,
            rules.cutoff(disease.intake_cutoff).admits("intake_time"),
        )
        for disease in diseases
    )
    reason = F.coalesce(
        "unfit",
        first_match(
            [(~is_within_cutoff, "month_end"), (F.isnull("completed"), "not_completed")]
        ),
    )
    visits = expand_dimensions(
        _get_visits_with_eligibility(shelter, months),
        disease=[disease.name for disease in diseases],
    )
    visits = visits.select(*ANIMAL_MONTH_KEYS, *INTAKE_COLUMNS, reason.alias("reason"))
    eligible_visits = visits.filter(F.isnull("reason"))

    infected_filter = CohortFilter.of(
        _find_infected_on_arrival(shelter, months, diseases, rules), *ANIMAL_MONTH_KEYS
    )
    at_risk = infected_filter.remove_from(eligible_visits)
    intake_sort_key = F.struct(*INTAKE_COLUMNS)
    intake_stats = at_risk.groupBy(*ANIMAL_MONTH_KEYS).agg(
        F.max(intake_sort_key).alias("latest"), F.count("*").alias("intakes")
    )
    at_risk_with_latest = measured_join(
        at_risk,
        intake_stats.filter("intakes > 1"),
        ANIMAL_MONTH_KEYS,
        "left",
        size="intakes",
    )
    return stack(
        visits.filter(F.isnotnull("reason")),
        infected_filter.select_from(eligible_visits).withColumn(
            "reason", F.lit("arrived_infected")
        ),
        at_risk_with_latest.withColumn(
            "reason",
            F.when(intake_sort_key < F.col("latest"), "repeat_intake").otherwise(
                COUNTED
            ),
        ),
    ).select(*visits.columns)


def _get_visits_with_eligibility(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Return dated visits with their disease-independent exclusion reason (``unfit``) and ``completed`` flag."""
    animals = shelter.animals(*vocab.CATS_AND_DOGS).select(
        "animal_id", "species", "date_of_birth"
    )
    animal_reason = first_match(
        [
            (F.isnull("species"), "other_species"),
            (F.isnull("date_of_birth"), "no_birth_date"),
        ]
    )
    exclusion_reason = F.when(
        F.col("intake_type").isin(*vocab.SHELTER_INTAKES), animal_reason
    ).otherwise("other_type")
    visits = (
        shelter.visits(months)
        .filter(F.isnotnull("intake_time"))
        .select("animal_id", *INTAKE_COLUMNS, "intake_type")
    )
    enriched_visits = (
        hot_key_join(visits, animals, ["animal_id"], "left")
        .join(
            infection.get_completed_intakes(shelter, months),
            list(INTAKE_COLUMNS),
            "left",
        )
        .select(
            "animal_id",
            *INTAKE_COLUMNS,
            month_of("intake_time").alias("report_month"),
            exclusion_reason.alias("unfit"),
            "completed",
        )
    )
    return storage.materialize(enriched_visits, "visits")


def _find_infected_on_arrival(
    shelter: Shelter, months: MonthRange, diseases: Sequence[Disease], rules: Rules
) -> DataFrame:
    """Find diagnoses made less than one incubation period after the animal's latest prior intake."""
    is_screened = F.col("condition").isin(
        [name for disease in diseases for name in disease.screened_conditions]
    )
    exams = shelter.infections(diseases, months).filter(
        is_screened & rules.cutoff().admits("date_created")
    )
    exams = storage.materialize(
        exams.select("animal_id", "disease", "incubation_days", "date_created"), "exams"
    )
    intakes = filter_by_cohort(
        shelter.intakes(months.widened(before=1)).select("animal_id", "intake_time"),
        exams,
        "animal_id",
    )
    early_diagnoses = (
        AsOfLookup(intakes, ["animal_id"], "intake_time", strict=True)
        .for_distinct(exams, "date_created", latest_intake=F.max("intake_time"))
        .filter(
            days_between("latest_intake", "date_created") < F.col("incubation_days")
        )
        .withColumn("report_month", month_of("date_created"))
    )
    return storage.materialize(
        early_diagnoses.select(*ANIMAL_MONTH_KEYS), "infected-on-arrival"
    )
