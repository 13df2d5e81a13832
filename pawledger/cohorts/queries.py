"""Predefined cohort queries over a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.cohorts import (
    clinic,
    dental,
    infection,
    inventory,
    kittens,
    stays,
    surgery,
    waits,
)
from pawledger.cohorts.surgical_records import SurgicalRecords, build_surgical_records
from pawledger.defaults import HISTORY_MONTHS
from pawledger.rules import Rules
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize


def infection_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shelter-acquired cases of the four reported diseases for all months."""
    return infection.cases(Shelter.from_folder(spark, data_dir))


def month_start_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cats and dogs in care at the start of each month."""
    return inventory.inventory(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)


def infection_intake_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed intakes at risk of each disease, by month."""
    return infection.intake_cohort(Shelter.from_folder(spark, data_dir))


def infection_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """The population at risk of each disease in each month, by age group."""
    return infection.population(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)


def kitten_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kitten deaths and euthanasias by month and age band."""
    return kittens.deaths(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)


def kitten_alive_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age bands of living kittens during the four weeks after each month end."""
    return kittens.alive_bands(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)


def kitten_mortality_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kitten's state per month and age band, with zero-weight rows for empty bands."""
    mortality_df = kittens.mortality_rows(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )
    return kittens.fill_age_band_gaps(
        materialize(mortality_df, "kittens"), HISTORY_MONTHS
    )


def stays_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of stay to date for cats and dogs in care at each month end."""
    stays_df = stays.open_stays(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)
    return stays_df.select(
        "report_date", "animal_id", "intake_date", *stays.STAY_LENGTH_COLUMNS
    )


def stays_outcomed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of stay for cats and dogs with an outcome in each month."""
    stays_df = stays.outcomed_stays(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )
    return stays_df.select(
        "report_date",
        "animal_id",
        "outcome",
        "intake_date",
        "outcome_date",
        *stays.STAY_LENGTH_COLUMNS,
    )


def surgery_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reported surgery with its category, patient, team, site group and occurrence number."""
    return surgery.register(Shelter.from_folder(spark, data_dir)).select(
        "exam_treatment_id",
        "exam_id",
        "animal_id",
        "name",
        "date_of_birth",
        "species",
        "sex",
        "surgery_type",
        "surgery_category",
        "surgery_time",
        "site_group",
        "surgeon_name",
        "assistant_name",
        "occurrence",
    )


def surgeries_performed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's surgeries, excluding off-site animals and duplicate records."""
    return surgery.performed(_load_surgical_records(spark, data_dir)).select(
        *surgery.PERFORMED_COLUMNS
    )


def surgery_complications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complications matched to the same animal's closest surgery in the same month."""
    return surgery.complications(_load_surgical_records(spark, data_dir)).select(
        *surgery.COMPLICATION_COLUMNS
    )


def surgery_dashboard_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per animal, month and surgery category, indicating whether a complication followed."""
    records = _load_surgical_records(spark, data_dir, shared=True)
    return surgery.build_dashboard_rows(
        surgery.performed(records), surgery.complications(records)
    ).drop("performed_by")


def dental_surgeries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's dental surgeries, deduplicated to one procedure per exam."""
    return dental.surgeries(
        _load_surgical_records(spark, data_dir, dental_only=True)
    ).select(*dental.SURGERY_COLUMNS)


def dental_complications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complications matched to dental surgeries in the same month."""
    return dental.complications(
        _load_surgical_records(spark, data_dir, dental_only=True)
    ).select(*dental.COMPLICATION_COLUMNS)


def dental_complications_per_animal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dental complications deduplicated per animal, so one animal's case cannot suppress another's."""
    records = _load_surgical_records(
        spark, data_dir, dental_only=True, rules=Rules(dental_gaps_per_animal=True)
    )
    return dental.complications(records).select(*dental.COMPLICATION_COLUMNS)


def surgery_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from the latest intake to each spay, neuter or dental surgery, compared with the goal."""
    return waits.waits(Shelter.from_folder(spark, data_dir)).drop("name", "birth_date")


def clinic_surgeries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic patient's first spay, neuter and dental invoice line."""
    return clinic.surgeries(
        Shelter.from_folder(spark, data_dir).table("clinic_invoice")
    )


def clinic_complications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clinic surgeries with the patient's recorded problems, classified by complication type."""
    shelter = Shelter.from_folder(spark, data_dir)
    surgeries = clinic.surgeries(shelter.table("clinic_invoice"))
    return clinic.complications(surgeries, shelter.table("clinic_animal"))


def _load_surgical_records(
    spark: SparkSession, data_dir: str, **options
) -> SurgicalRecords:
    return build_surgical_records(Shelter.from_folder(spark, data_dir), **options)
