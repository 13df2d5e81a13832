"""Approximate metrics from fixed-size sketches, for cases where an exact result would shuffle an entire table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.dates import month_of, seconds_between
from pawledger.operators.densify import expand_dimensions
from pawledger.operators.skew import hot_key_join
from pawledger.sources.shelter import Shelter

# HyperLogLog sketches with 2**14 registers have a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
HOUR_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def estimate_animals_by_stage(shelter: Shelter) -> DataFrame:
    """Estimate distinct animals per stage for each month and its trailing 12 months by merging HLL sketches."""
    monthly_sketches = (
        shelter.stages()
        .groupBy("stage", month_of("last_updated").alias("month"))
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("animal_id", SKETCH_REGISTER_BITS).alias("sketch"),
        )
    )
    is_report_month = F.col("months_later") == 0
    return (
        expand_dimensions(monthly_sketches, months_later=range(12))
        .groupBy("stage", F.add_months("month", "months_later").alias("report_month"))
        .agg(
            F.max(F.when(is_report_month, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_report_month, F.hll_sketch_estimate("sketch"))).alias(
                "animals"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("animals_12_months"),
        )
        .filter(F.col("row_count").isNotNull())
    )


def stay_quantiles(shelter: Shelter) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of visit duration in hours, by species and outcome type."""
    hours = seconds_between("intake_time", "outcome_time").cast("double") / 3600
    quantiles = F.percentile_approx(
        "hours", list(HOUR_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        shelter.visits()
        .filter(
            F.col("outcome_type").isNotNull()
            & (F.col("outcome_time") >= F.col("intake_time"))
        )
        .select("animal_id", "outcome_type", hours.alias("hours"))
        .transform(hot_key_join, shelter.animals(), ["animal_id"])
        .groupBy("species", "outcome_type")
        .agg(
            F.count("*").alias("visits"),
            *(quantiles[i].alias(name) for i, name in enumerate(HOUR_QUANTILES)),
        )
    )
