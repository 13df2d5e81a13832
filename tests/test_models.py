"""Tests that the models score the expected examples, beat baselines on the holdout year, and have no data leakage."""

from __future__ import annotations

import os
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pawledger import MonthRange, Shelter, plain_sql
from pawledger.catalog import QUERIES
from pawledger.models import forecast, risks
from tests.support.compare import (
    assert_same_frames,
    assert_same_rows,
    collect_sorted_rows,
    run_queries,
    run_sql,
    tuples,
)

HOLDOUT_MONTHS = MonthRange.of_years(2025, 2025)
EXAMPLE_QUERY_BY_MODEL = {
    "uri_risk_model": "respiratory_examples",
    "kitten_mortality_model": "kitten_examples",
    "complication_risk_model": "complication_examples",
    "stay_length_model": "stay_examples",
}


@pytest.fixture(scope="module")
def awkward_scores(spark, awkward_dir):
    return run_queries(spark, awkward_dir, *EXAMPLE_QUERY_BY_MODEL)


@pytest.fixture(scope="module")
def large_scores(spark):
    return run_queries(
        spark,
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"),
        *EXAMPLE_QUERY_BY_MODEL,
    )


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("name", EXAMPLE_QUERY_BY_MODEL)
def test_every_example_is_scored_despite_missing_features(
    awkward_scores, awkward_dir, name
):
    scored_rows = tuples(awkward_scores[name])
    assert_same_rows(
        [row[:3] for row in scored_rows],
        tuples(run_sql(plain_sql.statement(EXAMPLE_QUERY_BY_MODEL[name]), awkward_dir)),
    )
    assert all(
        0 <= row[3] <= (10_000 if name == "stay_length_model" else 1)
        for row in scored_rows
    )


@pytest.mark.parametrize(
    ("name", "label", "least_area"),
    [
        ("uri_risk_model", "infected", 0.62),
        ("kitten_mortality_model", "died", 0.7),
        ("complication_risk_model", "complicated", 0.63),
    ],
)
def test_risk_models_meet_auc_and_calibration_thresholds_on_holdout(
    large_scores, name, label, least_area
):
    scored_pdf = large_scores[name].to_pandas()
    assert compute_roc_auc(scored_pdf[label], scored_pdf["risk"]) >= least_area
    assert scored_pdf["risk"].mean() == pytest.approx(
        scored_pdf[label].mean(), abs=0.03
    )


def test_stay_length_model_beats_constant_baseline(large_scores):
    scored_pdf = large_scores["stay_length_model"].to_pandas()
    actual = np.log1p(scored_pdf["stay_days"])
    predicted = np.log1p(scored_pdf["predicted_days"])
    assert np.sqrt(((predicted - actual) ** 2).mean()) <= 0.95 * actual.std()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    forecast_table = QUERIES["intake_forecast"](spark, sample_dir).toArrow()
    expected_counts = run_sql(plain_sql.statement("forecast_counts"), sample_dir)
    assert_same_rows(
        tuples(forecast_table.drop_columns("forecast_intakes")), tuples(expected_counts)
    )
    actual, last_year, predicted = (
        forecast_table[name].to_numpy() for name in forecast_table.column_names[2:]
    )
    assert abs(predicted - actual).sum() <= 0.8 * abs(last_year - actual).sum()


def test_forecast_has_no_leakage_from_target_year(spark, sample_dir):
    shelter = Shelter.from_folder(spark, sample_dir)
    truncated_shelter = shelter.with_tables(
        txn_visit=shelter.table("txn_visit", MonthRange(last=date(2024, 12, 1)))
    )
    expected_df = forecast.intake_forecast(truncated_shelter, 2025).drop(
        "actual_intakes"
    )
    assert_same_frames(forecast.intake_forecast(shelter, 2025), expected_df)


def test_risk_predictions_have_no_label_leakage(awkward):
    outcome_override = F.when(
        HOLDOUT_MONTHS.covers("tin_date_created") & F.isnotnull("outcome_type"), "Died"
    )
    all_died_df = awkward.table("txn_visit").withColumn(
        "outcome_type", outcome_override.otherwise(F.col("outcome_type"))
    )
    expected_df = risks.predict_kitten_mortality_risk(awkward, HOLDOUT_MONTHS).drop(
        "died"
    )
    assert_same_frames(
        risks.predict_kitten_mortality_risk(
            awkward.with_tables(txn_visit=all_died_df), HOLDOUT_MONTHS
        ),
        expected_df,
    )


def test_model_predicts_without_training_data(records, shelter_of):
    records.visit(records.animal(), "2025-03-01")
    assert collect_sorted_rows(
        risks.predict_respiratory_risk(shelter_of(records), HOLDOUT_MONTHS),
        "infected",
        "risk",
    ) == [(0, 0.0)]
