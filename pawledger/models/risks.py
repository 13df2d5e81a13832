"""Models that score an intake or a surgery using point-in-time features.

Each model trains on the examples whose label was known before the first scored month, and returns the rows
of the scored months with both the prediction and the actual outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.analytics.surgical_quality import (
    FOLLOW_UP_DAYS,
    add_follow_up_complications,
)
from pawledger.functions.columns import first_match, flag
from pawledger.functions.dates import days_between, weeks_between
from pawledger.functions.labels import kitten_band, surgery_category
from pawledger.models.additive import fit_predict
from pawledger.operators.months import MonthRange, shift_month
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.operators.skew import hot_key_join
from pawledger.sources.shelter import Shelter

# Inclusive lower bound of each age class, in weeks.
AGE_CLASS_START_WEEKS = (0, 3, 7, 13, 21, 52, 156, 364, 520)

INTAKE_FEATURES = (
    "species",
    "age_class",
    "species_and_age",
    "intake_type",
    "intake_sub_type",
    "season",
)


def predict_respiratory_risk(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Predict the probability that a cat or dog acquires a respiratory infection within 30 days of intake."""
    diagnosis_lookup = RangeLookup(
        shelter.infections([vocab.URI]), ["animal_id"], "date_created"
    )
    infected_agg = RangeAggregate(
        F.max, F.lit(1), vocab.URI.incubation_days, FOLLOW_UP_DAYS
    )
    labeled_df = diagnosis_lookup.join(
        shelter.intakes(), "intake_time", infected=infected_agg
    ).fillna({"infected": 0})
    examples_df = _with_intake_features(
        labeled_df, shelter.animals(*vocab.CATS_AND_DOGS)
    )
    train_df = examples_df.filter(F.col("intake_time") < shift_month(months.first, -1))
    predictions_df = fit_predict(
        train_df,
        examples_df.filter(months.covers("intake_time")),
        INTAKE_FEATURES,
        "infected",
        binary=True,
    )
    return predictions_df.select(
        "in_primary_key", "animal_id", "infected", F.col("prediction").alias("risk")
    )


def predict_kitten_mortality_risk(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Predict the probability that a kitten's visit ends in death."""
    examples_df = (
        _with_intake_features(
            _get_completed_visits(shelter), shelter.animals(vocab.CAT)
        )
        .withColumns(
            {
                "band": kitten_band("age"),
                "died": flag(F.col("outcome_type").isin(*vocab.FATAL_OUTCOMES)),
            }
        )
        .filter(F.col("band").isNotNull() & F.col("outcome_type").isNotNull())
    )
    feature_cols = ("age", "band", "intake_type", "intake_sub_type")
    train_df = examples_df.filter(F.col("outcome_time") < months.first)
    predictions_df = fit_predict(
        train_df,
        examples_df.filter(months.covers("intake_time")),
        feature_cols,
        "died",
        binary=True,
    )
    return predictions_df.select(
        "in_primary_key", "animal_id", "died", F.col("prediction").alias("risk")
    )


def predict_complication_risk(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Predict the probability of a complication within 30 days of a surgery."""
    surgeries_df = shelter.surgeries()
    examples_df = (
        add_follow_up_complications(surgeries_df, shelter)
        .transform(
            hot_key_join,
            shelter.animals(),
            ["animal_id"],
            "left",
            surgeries_df.groupBy("animal_id").count(),
        )
        .withColumns(
            {
                "complicated": flag(F.col("complications") > 0),
                "category": surgery_category("medication"),
                "age_class": _age_class(
                    weeks_between("date_of_birth", "status_date_time")
                ),
            }
        )
    )
    feature_cols = ("medication", "category", "performed_by", "species", "age_class")
    train_df = examples_df.filter(
        F.col("status_date_time") < shift_month(months.first, -1)
    )
    predictions_df = fit_predict(
        train_df,
        examples_df.filter(months.covers("status_date_time")),
        feature_cols,
        "complicated",
        binary=True,
    )
    return predictions_df.select(
        "exam_treatment_id",
        "animal_id",
        "complicated",
        F.col("prediction").alias("risk"),
    )


def predict_length_of_stay(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Predict length of stay in days. The label is log-transformed so that a few very long stays do not skew the fit."""
    stay_days = days_between("intake_time", "outcome_time")
    examples_df = _with_intake_features(
        _get_completed_visits(shelter), shelter.animals()
    ).withColumns({"stay_days": stay_days, "log_days": F.log1p(stay_days)})
    train_df = examples_df.filter(F.col("outcome_time") < months.first)
    predictions_df = fit_predict(
        train_df,
        examples_df.filter(months.covers("intake_time")),
        INTAKE_FEATURES,
        "log_days",
        binary=False,
    )
    predicted_days = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias(
        "predicted_days"
    )
    return predictions_df.select(
        "in_primary_key", "animal_id", "stay_days", predicted_days
    )


def _get_completed_visits(shelter: Shelter) -> DataFrame:
    return shelter.intakes().filter(F.col("outcome_time") >= F.col("intake_time"))


def _with_intake_features(intakes_df: DataFrame, animals_df: DataFrame) -> DataFrame:
    age_weeks = weeks_between("date_of_birth", "intake_time")
    features = {
        "age": age_weeks,
        "age_class": _age_class(age_weeks),
        "species_and_age": F.concat_ws("/", "species", _age_class(age_weeks)),
        "season": F.month("intake_time"),
    }
    return hot_key_join(intakes_df, animals_df, ["animal_id"]).withColumns(features)


def _age_class(age_weeks: Column) -> Column:
    return first_match(
        (age_weeks >= start, start) for start in reversed(AGE_CLASS_START_WEEKS)
    )
