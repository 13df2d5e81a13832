"""Entry points that run each analysis on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.analytics import (
    census,
    clinic_patients,
    contacts,
    dashboards,
    diagnoses,
    estimates,
    histories,
    housing,
    infection_care,
    stages,
    surgical_quality,
    surveillance,
    survival,
)
from pawledger.cohorts import stays, surgery, waits
from pawledger.cohorts.surgical_records import build_surgical_records
from pawledger.defaults import HISTORY_MONTHS, RUN_DATE
from pawledger.sources.shelter import Shelter


def animal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each animal's intakes, moves, stages, diagnoses, treatments and outcomes as a numbered event sequence."""
    return histories.timeline(Shelter.from_folder(spark, data_dir))


def treatment_context_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each treatment to the intake, stage and location in effect just before it."""
    return histories.treatment_context(Shelter.from_folder(spark, data_dir))


def location_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the location history into stays with start and end times."""
    return housing.location_stays(Shelter.from_folder(spark, data_dir))


def location_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent occupancy by location and year."""
    return housing.peak_occupancy(Shelter.from_folder(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each transition between care stages and the mean days before it."""
    return stages.transitions(Shelter.from_folder(spark, data_dir))


def stage_time_to_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the expected days and number of transitions from each stage to release."""
    return stages.estimate_time_to_release(stage_transitions(spark, data_dir))


def diagnosis_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repeated diagnoses of a condition into episodes."""
    return diagnoses.episodes(Shelter.from_folder(spark, data_dir))


def incident_cases_washout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify new infections, using a 21-day washout period to exclude rechecks."""
    return diagnoses.find_incident_cases(Shelter.from_folder(spark, data_dir))


def condition_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conditions that co-occur in the same animals."""
    return diagnoses.compute_condition_cooccurrence(
        Shelter.from_folder(spark, data_dir)
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count animals in care, arrivals and departures for each day."""
    return census.daily_census(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)


def monthly_intake_outcome_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly intakes, outcomes and the live release rate."""
    return census.compute_monthly_flow(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )


def adoption_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of adopted animals."""
    return census.adoption_returns(Shelter.from_folder(spark, data_dir))


def infection_incidence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly incidence of the four diseases over seven years."""
    return surveillance.compute_incidence_history(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )


def infection_rate_per_care_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of shelter-acquired infections per 1,000 care days."""
    return surveillance.compute_rate_per_care_days(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )


def infection_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize live releases, deaths and time to outcome for shelter-acquired infections from 2019 to 2025."""
    return surveillance.summarize_case_outcomes(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )


def infection_case_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize treatments given within two weeks of the diagnosis of a shelter-acquired infection."""
    return infection_care.case_treatments(Shelter.from_folder(spark, data_dir))


def infection_stay_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare length of stay between infected animals and matched controls still healthy on the same day of stay."""
    return infection_care.stay_comparison(Shelter.from_folder(spark, data_dir))


def infection_weekly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which the number of infected animals is well above the trailing eight-week baseline."""
    return surveillance.compute_weekly_alerts(
        Shelter.from_folder(spark, data_dir), HISTORY_MONTHS
    )


def infection_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by the number of animals presumed to have been infected there."""
    return surveillance.count_infections_by_location(
        Shelter.from_folder(spark, data_dir)
    )


def parvo_exposed_animals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find animals that shared a room with an infectious parvovirus case."""
    return contacts.find_parvo_exposures(Shelter.from_folder(spark, data_dir))


def ringworm_contact_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances from ringworm cases in the room contact graph."""
    return contacts.compute_ringworm_contact_distances(
        Shelter.from_folder(spark, data_dir)
    )


def outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster diagnoses into outbreaks."""
    return contacts.cluster_outbreaks(Shelter.from_folder(spark, data_dir))


def kitten_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate kitten survival by days in care and age at intake."""
    return survival.estimate_kitten_survival(
        Shelter.from_folder(spark, data_dir), RUN_DATE
    )


def complication_followup_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surgery with the complications diagnosed in the following 30 days."""
    return surgical_quality.follow_up(Shelter.from_folder(spark, data_dir))


def surgeon_complication_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and expected complications by surgeon and year."""
    records = build_surgical_records(Shelter.from_folder(spark, data_dir), shared=True)
    dashboard = surgery.build_dashboard_rows(
        surgery.performed(records), surgery.complications(records)
    )
    return surgical_quality.compute_surgeon_complication_rates(dashboard)


def length_of_stay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 90th percentile of shelter days by month, cohort and species."""
    return dashboards.summarize_stays(
        stays.all_stays(Shelter.from_folder(spark, data_dir), HISTORY_MONTHS)
    )


def surgery_wait_goal_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean surgery wait times with their goals, by month, category and species."""
    return dashboards.compute_wait_goal_attainment(
        waits.waits(Shelter.from_folder(spark, data_dir))
    )


def clinic_problem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the problem lists and count clinic patients per problem."""
    return clinic_patients.count_problems(
        Shelter.from_folder(spark, data_dir).table("clinic_animal")
    )


def clinic_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link clinic codes that belong to the same patient."""
    return clinic_patients.resolve_patient_codes(
        Shelter.from_folder(spark, data_dir).table("clinic_animal")
    )


def approx_animals_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of animals in each stage, per month and per rolling year."""
    return estimates.estimate_animals_by_stage(Shelter.from_folder(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of hours in care, by species and outcome."""
    return estimates.stay_quantiles(Shelter.from_folder(spark, data_dir))
