"""Query entry points for the models. Each trains on earlier years and scores the latest year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.defaults import HISTORY_MONTHS
from pawledger.models import forecast, risks
from pawledger.operators.months import MonthRange
from pawledger.sources.shelter import Shelter

LATEST_YEAR = MonthRange.year_to_date(HISTORY_MONTHS.last)

# Exclude the last month for labels that need a 30-day follow-up period.
FULL_FOLLOW_UP_MONTHS = LATEST_YEAR.widened(after=-1)


def uri_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each intake's risk of a respiratory infection in care."""
    return risks.predict_respiratory_risk(
        Shelter.from_folder(spark, data_dir), FULL_FOLLOW_UP_MONTHS
    )


def kitten_mortality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each kitten's risk of dying in care."""
    return risks.predict_kitten_mortality_risk(
        Shelter.from_folder(spark, data_dir), LATEST_YEAR
    )


def complication_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each surgery's risk of a complication."""
    return risks.predict_complication_risk(
        Shelter.from_folder(spark, data_dir), FULL_FOLLOW_UP_MONTHS
    )


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each intake's length of stay."""
    return risks.predict_length_of_stay(
        Shelter.from_folder(spark, data_dir), LATEST_YEAR
    )


def intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a year of monthly cat and dog intakes from trend and seasonality."""
    return forecast.intake_forecast(
        Shelter.from_folder(spark, data_dir), LATEST_YEAR.first.year
    )
