"""Survival analysis of kittens in care."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import days_between, weeks_between
from pawledger.functions.labels import kitten_band
from pawledger.operators.groups import first_per_group
from pawledger.sources.shelter import Shelter


def estimate_kitten_survival(shelter: Shelter, as_of: date) -> DataFrame:
    """Estimate a Kaplan-Meier curve for each intake age band, over days in care during a kitten's first visit.

    Kittens that left alive, or are still in care on ``as_of``, are right-censored.
    """
    visits = shelter.intakes().filter(F.col("intake_time").isNotNull())
    visits = visits.select(
        "animal_id", "in_primary_key", "intake_time", "outcome_time", "outcome_type"
    )
    is_open = F.isnull("outcome_time") & F.isnull("outcome_type")
    group_columns = {
        "age_group": kitten_band(weeks_between("birth_date", "intake_time")),
        "days_in_care": days_between(
            "intake_time", F.when(is_open, as_of).otherwise(F.to_date("outcome_time"))
        ),
    }
    survival_window = Window.partitionBy("age_group").orderBy("days_in_care")
    at_risk_window = Window.partitionBy("age_group").orderBy(F.desc("days_in_care"))
    return (
        first_per_group(visits, ["animal_id"], ["intake_time", "in_primary_key"])
        .join(shelter.animals_of_known_age(vocab.CAT), "animal_id")
        .withColumns(group_columns)
        .filter(F.col("age_group").isNotNull() & (F.col("days_in_care") >= 0))
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("ended"),
            F.count_if(F.col("outcome_type").isin(*vocab.FATAL_OUTCOMES)).alias(
                "deaths"
            ),
        )
        .withColumn("at_risk", F.sum("ended").over(at_risk_window))
        .select(
            *group_columns,
            "at_risk",
            "deaths",
            (F.col("ended") - F.col("deaths")).alias("censored"),
            F.product(1 - F.col("deaths") / F.col("at_risk"))
            .over(survival_window)
            .alias("survival"),
        )
    )
