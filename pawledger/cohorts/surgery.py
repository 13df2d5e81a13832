"""Cohorts of shelter surgeries and their complications."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.cohorts.surgical_records import (
    MONTHLY_COMPLICATION_KEYS,
    SURGERY_SORT_COLUMNS,
    MONTHLY_SURGERY_KEYS,
    SurgicalRecords,
    filter_known_site_treatments,
    add_occurrence_number,
    with_team,
)
from pawledger.functions.dates import Cutoff, days_between
from pawledger.functions.labels import (
    impute_sex,
    species_bucket,
    species_group,
    surgery_category,
)
from pawledger.operators.densify import compute_group_percentages
from pawledger.operators.groups import first_per_group, last_per_group, stack
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.skew import hot_key_join
from pawledger.sources.shelter import Shelter

# A complication may be entered up to two days before its surgery is entered.
MIN_DAYS_AFTER_SURGERY = -2

HOUSING_COLUMNS = ("first_location", "first_location_time")

# Columns used to output and compare the cohorts.
PERFORMED_COLUMNS = (
    "exam_treatment_id",
    "report_month",
    "animal_id",
    "name",
    "species",
    "sex",
    "surgery_type",
    "surgery_date",
    "surgery_category",
    "refined_category",
    "site_group",
    "surgeon_name",
    "assistant_name",
    "occurrence",
    "surgeries_in_exam",
    "first_location",
)
COMPLICATION_COLUMNS = (
    "exam_treatment_id",
    "exam_condition_id",
    "report_month",
    "animal_id",
    "surgery_type",
    "surgery_date",
    "complication",
    "complication_date",
    "days_after",
    "surgery_category",
    "refined_category",
)


def register(shelter: Shelter, months: MonthRange = ALL_MONTHS) -> DataFrame:
    """Return all reported surgeries, including duplicates, numbered per animal, type and month."""
    surgeries = filter_known_site_treatments(
        shelter, shelter.surgeries(months), Cutoff.WHOLE_MONTH
    )
    counts_by_animal = surgeries.groupBy("animal_id").count()
    return (
        hot_key_join(
            add_occurrence_number(surgeries),
            shelter.animals(),
            ["animal_id"],
            sizes=counts_by_animal,
        )
        .withColumn("surgery_category", surgery_category("surgery_type"))
        .transform(with_team, shelter)
        .transform(_normalize_species_and_sex)
    )


def performed(records: SurgicalRecords) -> DataFrame:
    """Return the surgeries that could have had a complication, with one row per animal, type and day."""
    return (
        deduplicate_surgeries(
            records.shelter.reported(records.surgeries, "surgery_type")
        )
        .transform(records.with_details)
        .transform(with_counts)
        .withColumn("surgery_category", surgery_category("surgery_type"))
        .withColumn(
            "refined_category", _label_multiple_if(F.col("surgeries_in_exam") > 1)
        )
        .transform(_normalize_species_and_sex)
    )


def complications(records: SurgicalRecords) -> DataFrame:
    """Return wound and anesthetic complications, each matched to the animal's closest surgery in the same month.

    Unlike ``performed``, this accepts the legacy name COHAT and classifies abdominal neuters as Other.
    """
    surgeries = records.shelter.reported(
        records.surgeries, "surgery_type", also=[vocab.COHAT]
    )
    is_abdominal = F.col("surgery_type") == vocab.ABDOMINAL_ORCHIDECTOMY
    category = F.when(is_abdominal, vocab.OTHER).otherwise(
        surgery_category("surgery_type")
    )
    return (
        match_complications(records, surgeries, vocab.SURGICAL_COMPLICATIONS)
        .withColumn("surgery_category", category)
        .transform(closest_surgeries)
        .transform(_normalize_species_and_sex)
    )


def build_dashboard_rows(
    surgeries_df: DataFrame, complications_df: DataFrame
) -> DataFrame:
    """Return one row per month, animal and surgery category, preferring a surgery with a complication."""
    keys = ("report_month", "animal_id", "surgery_category")
    candidates = stack(
        surgeries_df.withColumn("comp_type", F.lit(vocab.NO_COMP)),
        complications_df.withColumn("comp_type", F.lit(vocab.COMP)),
    ).select(
        *keys,
        "name",
        "species",
        "sex",
        "exam_treatment_id",
        "surgery_type",
        "surgery_date",
        "refined_category",
        "performed_by",
        "surgeon_name",
        "comp_type",
    )
    priority_order = (
        F.col("comp_type") == vocab.COMP,
        "surgery_date",
        "exam_treatment_id",
        F.col("refined_category") == vocab.MULTIPLE,
    )
    return last_per_group(candidates, keys, priority_order)


def complication_shares(dashboard_df: DataFrame) -> DataFrame:
    """Compute the percentage of spays and of neuters with and without a complication, by species group and month."""
    sterilisations = dashboard_df.filter(
        F.col("refined_category").isin(vocab.SPAY, vocab.NEUTER)
    )
    return compute_group_percentages(
        sterilisations.withColumn("species_group", species_group("species")),
        group=["species_group", "refined_category", "report_month"],
        kind="comp_type",
        count="surgeries",
    )


def deduplicate_surgeries(surgeries: DataFrame) -> DataFrame:
    """Keep the first record per animal, surgery type and day, with the original row count in ``entries``."""
    return first_per_group(
        surgeries,
        [*MONTHLY_SURGERY_KEYS, "surgery_date"],
        SURGERY_SORT_COLUMNS,
        entries=F.count("*"),
    )


def with_counts(surgeries: DataFrame) -> DataFrame:
    """Add ``occurrence`` and ``surgeries_in_exam`` to the output of ``deduplicate_surgeries``."""
    exam_window = Window.partitionBy("animal_id", "surgery_date", "exam_id")
    prior_days_window = (
        Window.partitionBy(*MONTHLY_SURGERY_KEYS)
        .orderBy("surgery_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return surgeries.withColumns(
        {
            "surgeries_in_exam": F.count("*").over(exam_window).cast("int"),
            "occurrence": (
                1 + F.coalesce(F.sum("entries").over(prior_days_window), F.lit(0))
            ).cast("int"),
        }
    )


def match_complications(
    records: SurgicalRecords, surgeries: DataFrame, conditions: Collection[str]
) -> DataFrame:
    """Return the surgery-diagnosis pair with the lowest IDs per month, animal, surgery type and complication.

    This avoids joining every surgery to every diagnosis. A surgery has a match if and only if the complication's
    latest entry matches, so the surgery is selected first and then joined to its first matching diagnosis.
    """
    diagnoses = records.diagnoses.filter(F.col("complication").isin(*conditions))
    latest_entries = diagnoses.groupBy(*MONTHLY_COMPLICATION_KEYS).agg(
        F.max("complication_entered").alias("last_entry")
    )
    pair_keys = [*MONTHLY_SURGERY_KEYS, "complication"]
    return (
        first_per_group(
            surgeries, [*MONTHLY_SURGERY_KEYS, "surgery_entered"], ["exam_treatment_id"]
        )
        .join(latest_entries, ["animal_id", "report_month"])
        .filter(days_between("surgery_entered", "last_entry") >= MIN_DAYS_AFTER_SURGERY)
        .transform(first_per_group, pair_keys, ["exam_treatment_id"])
        .join(diagnoses, list(MONTHLY_COMPLICATION_KEYS))
        .withColumn(
            "days_after", days_between("surgery_entered", "complication_entered")
        )
        .filter(F.col("days_after") >= MIN_DAYS_AFTER_SURGERY)
        .transform(first_per_group, pair_keys, ["exam_condition_id"])
        .transform(records.with_details)
        .withColumn("complication_date", F.to_date("complication_time"))
        .drop("last_entry", *HOUSING_COLUMNS)
    )


def closest_surgeries(pairs: DataFrame) -> DataFrame:
    """Keep the surgeries with the smallest ``days_after`` per complication, labeling same-day ties as Multiple."""
    min_days_after = F.min("days_after").over(
        Window.partitionBy(*MONTHLY_COMPLICATION_KEYS)
    )
    day_window = Window.partitionBy(*MONTHLY_COMPLICATION_KEYS, "surgery_date")
    return (
        pairs.withColumn("is_closest", F.col("days_after") == min_days_after)
        .filter("is_closest")
        .withColumn(
            "refined_category", _label_multiple_if(F.count("*").over(day_window) > 1)
        )
        .drop("is_closest")
    )


def _normalize_species_and_sex(surgeries: DataFrame) -> DataFrame:
    return surgeries.withColumns(
        {"species": species_bucket("species"), "sex": impute_sex("sex", "surgery_type")}
    )


def _label_multiple_if(condition: Column) -> Column:
    return F.when(condition, vocab.MULTIPLE).otherwise(F.col("surgery_category"))
