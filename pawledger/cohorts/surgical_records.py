"""Shared inputs for the surgery and dental cohorts, prepared once when several reports run together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import classify, named
from pawledger.functions.dates import Cutoff, month_of
from pawledger.operators.groups import first_per_group
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.skew import filter_by_cohort
from pawledger.operators.timeline import RunningAggregate, Timeline
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize, materialize_all

MONTHLY_SURGERY_KEYS = ("animal_id", "report_month", "surgery_type")
MONTHLY_COMPLICATION_KEYS = ("animal_id", "report_month", "complication")
SURGERY_SORT_COLUMNS = ("surgery_time", "exam_treatment_id")


@dataclass(frozen=True)
class SurgicalRecords:
    """Surgical records for a range of months, filtered by the counting ``rules``.

    Attributes:
        shelter: Source of the records.
        rules: Counting rules applied to the records.
        surgeries: Reported and dental surgeries at known sites, including duplicates.
        diagnoses: The diagnosis with the lowest ID per animal, month, complication and entry date.
        patients: Surgery patients of known species, excluding those only ever located at the off-site clinic.
    """

    shelter: Shelter
    rules: Rules
    surgeries: DataFrame
    diagnoses: DataFrame
    patients: DataFrame

    def with_details(self, df: DataFrame) -> DataFrame:
        """Inner join surgeries to ``patients``, then add the surgical team and the site group."""
        return with_team(df.join(self.patients, "animal_id"), self.shelter)

    def with_occurrence(self, df: DataFrame) -> DataFrame:
        """Add each surgery's ``occurrence`` number by joining on ``exam_treatment_id``."""
        cohort_surgeries = filter_by_cohort(self.surgeries, self.diagnoses, "animal_id")
        return df.join(
            add_occurrence_number(cohort_surgeries).select(
                "exam_treatment_id", "occurrence"
            ),
            "exam_treatment_id",
        )


def build_surgical_records(
    shelter: Shelter,
    months: MonthRange = ALL_MONTHS,
    rules: Rules = DEFAULT_RULES,
    dental_only: bool = False,
    shared: bool = False,
) -> SurgicalRecords:
    """Build the surgical records. If ``shared`` is true, materialize them eagerly for reuse across cohorts."""
    if dental_only:
        treatments = shelter.table("exam_treatment", months).filter(
            F.col("medication").isin(*vocab.DENTAL_SURGERIES)
        )
    else:
        treatments = shelter.surgeries(months, also=vocab.DENTAL_SURGERIES)
    surgeries = filter_known_site_treatments(shelter, treatments, rules.cutoff())
    diagnoses = _get_complication_diagnoses(shelter, months, rules)
    if not shared:
        return SurgicalRecords(
            shelter,
            rules,
            surgeries,
            diagnoses,
            _get_patient_details(shelter, treatments),
        )
    surgeries, diagnoses = materialize_all(surgeries=surgeries, diagnoses=diagnoses)
    return SurgicalRecords(
        shelter,
        rules,
        surgeries,
        diagnoses,
        materialize(_get_patient_details(shelter, surgeries), "patients"),
    )


def filter_known_site_treatments(
    shelter: Shelter, treatments: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Return treatments performed at a known site within the monthly cutoff, mapped to the surgery schema."""
    surgery_columns = {
        "surgery_type": F.col("medication"),
        "surgery_time": F.col("status_date_time"),
        "surgery_date": F.to_date("status_date_time"),
        "report_month": month_of("status_date_time"),
        "surgery_entered": F.to_date("date_created"),
    }
    return (
        shelter.with_label(treatments, "site_id", "site")
        .filter(cutoff.admits("status_date_time"))
        .select(
            "exam_treatment_id",
            "exam_id",
            "animal_id",
            "site",
            "performed_by",
            "assistant_id",
            *named(surgery_columns),
        )
    )


def add_occurrence_number(surgeries: DataFrame) -> DataFrame:
    """Add ``occurrence``, the surgery's sequence number within its animal, type and month."""
    numbered = Timeline(MONTHLY_SURGERY_KEYS, SURGERY_SORT_COLUMNS).running(
        surgeries, occurrence=RunningAggregate.total(F.lit(1))
    )
    return numbered.withColumn("occurrence", F.col("occurrence").cast("int"))


def with_team(surgeries: DataFrame, shelter: Shelter) -> DataFrame:
    """Add the surgeon name, assistant name and site group."""
    return (
        shelter.with_person(surgeries, "performed_by", "surgeon_name")
        .transform(shelter.with_person, "assistant_id", "assistant_name")
        .withColumn("site_group", classify("site", vocab.SITE_GROUPS))
    )


def _get_complication_diagnoses(
    shelter: Shelter, months: MonthRange, rules: Rules
) -> DataFrame:
    complication_columns = {
        "complication": F.col("condition"),
        "complication_time": F.col("date_time_diagnosed"),
        "report_month": month_of("date_time_diagnosed"),
        "complication_entered": F.to_date("date_created"),
    }
    return (
        shelter.diagnoses(vocab.ALL_COMPLICATIONS)
        .filter(
            months.covers("date_time_diagnosed")
            & rules.cutoff().admits("date_time_diagnosed")
        )
        .select("exam_condition_id", "animal_id", *named(complication_columns))
        .transform(
            first_per_group,
            [*MONTHLY_COMPLICATION_KEYS, "complication_entered"],
            ["exam_condition_id"],
        )
    )


def _get_patient_details(shelter: Shelter, surgeries: DataFrame) -> DataFrame:
    """Return each patient's details and first on-site location. Moves are prefiltered to patients before aggregation."""
    is_on_site = F.col("location") != vocab.OFF_SITE
    first_move = F.min(
        F.when(
            is_on_site, F.struct(F.isnull("last_updated"), "last_updated", "location")
        )
    )
    housing = (
        shelter.with_location(
            filter_by_cohort(
                shelter.table("history_location"), surgeries, "animal_id", exact=False
            )
        )
        .groupBy("animal_id")
        .agg(
            F.bool_or(is_on_site).alias("ever_on_site"),
            first_move["location"].alias("first_location"),
            first_move["last_updated"].alias("first_location_time"),
        )
    )
    animals = shelter.animals().join(
        surgeries.select("animal_id").distinct(), "animal_id", "left_semi"
    )
    animals_with_housing = animals.join(housing, "animal_id", "left")
    return animals_with_housing.filter(F.coalesce("ever_on_site", F.lit(True))).drop(
        "ever_on_site"
    )
