"""Episodes, incident cases and condition co-occurrence derived from diagnoses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.functions.columns import named
from pawledger.functions.dates import days_between
from pawledger.operators.groups import first_per_group
from pawledger.operators.intervals import Sessionizer
from pawledger.sources.shelter import Shelter

EPISODE_GAP = timedelta(hours=72)
WASHOUT_DAYS = 21


def episodes(shelter: Shelter, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize diagnoses by animal and condition into episodes that end after ``gap`` without a diagnosis."""
    sessionizer = Sessionizer(
        ["animal_id", "condition"], "date_time_diagnosed", "date_time_diagnosed", gap
    )
    return (
        sessionizer.labelled(shelter.diagnoses())
        .groupBy(*sessionizer.keys, F.col("chain").alias("episode_number"))
        .agg(
            F.min("date_time_diagnosed").alias("first_time"),
            F.max("date_time_diagnosed").alias("last_time"),
            F.count("*").alias("diagnoses"),
            F.count_distinct("exam_id").alias("exams"),
        )
    )


def find_incident_cases(
    shelter: Shelter, washout_days: int = WASHOUT_DAYS
) -> DataFrame:
    """Return the diagnoses that start a new case of a disease, each with its number of subsequent rechecks.

    Whether a diagnosis is incident depends on the previous incident case, so each animal's diagnoses are folded in
    date order. Only a day's first diagnosis can be incident, which bounds the array to one element per day.
    """
    diagnoses = shelter.infections().filter(F.col("date_time_diagnosed").isNotNull())
    diagnoses = diagnoses.select(
        "animal_id",
        "disease",
        "exam_condition_id",
        "date_time_diagnosed",
        F.to_date("date_time_diagnosed").alias("case_date"),
    )
    daily_diagnoses = first_per_group(
        diagnoses,
        ["animal_id", "disease", "case_date"],
        ["date_time_diagnosed", "exam_condition_id"],
        diagnoses=F.count("*"),
    )

    def accumulate_cases(acc: Column, day: Column) -> Column:
        last_case = F.element_at(acc, -1)
        updated_case = last_case.withField(
            "diagnoses", last_case["diagnoses"] + day["diagnoses"]
        )
        return F.when(
            days_between(last_case["case_date"], day["case_date"]) >= washout_days,
            F.array_append(acc, day),
        ).otherwise(F.array_append(F.slice(acc, 1, F.size(acc) - 1), updated_case))

    cases = F.aggregate(
        F.slice("days", 2, F.size("days")), F.array(F.get("days", 0)), accumulate_cases
    )
    return (
        daily_diagnoses.groupBy("animal_id", "disease")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("case_date", "exam_condition_id", "diagnoses"))
            ).alias("days")
        )
        .select(
            "animal_id", "disease", F.posexplode(cases).alias("earlier_cases", "case")
        )
        .select(
            "case.exam_condition_id",
            "animal_id",
            "disease",
            "case.case_date",
            (F.col("earlier_cases") + 1).alias("case_number"),
            (F.col("case.diagnoses") - 1).alias("rechecks"),
        )
    )


def compute_condition_cooccurrence(shelter: Shelter) -> DataFrame:
    """Compute lift and Jaccard similarity for each pair of conditions diagnosed in the same animal.

    Conditions are labels from the lookup table, so its size bounds each animal's set and pairs regardless of the
    number of diagnoses. Animals with identical sets are pre-aggregated before the sets are exploded into pairs.
    """
    condition_sets = (
        shelter.diagnoses()
        .groupBy("animal_id")
        .agg(F.sort_array(F.collect_set("condition")).alias("conditions"))
        .groupBy("conditions")
        .agg(F.count("*").alias("animals"))
    )
    total_animals = condition_sets.agg(F.sum("animals")).scalar()
    # Pairing a condition with itself gives its marginal count: the number of animals that have it.
    self_pair_count = F.when(
        F.col("condition_a") == F.col("condition_b"), F.col("animals_both")
    )
    marginals = {
        f"animals_{side}": F.max(self_pair_count).over(
            Window.partitionBy(f"condition_{side}")
        )
        for side in "ab"
    }
    n_both, n_a, n_b = (
        F.col(name).cast("double")
        for name in ("animals_both", "animals_a", "animals_b")
    )
    scores = {
        "lift": n_both * total_animals / (n_a * n_b),
        "jaccard": n_both / (n_a + n_b - n_both),
    }
    return (
        condition_sets.select(
            "*", F.posexplode("conditions").alias("position", "condition_a")
        )
        .withColumn(
            "condition_b",
            F.explode(
                F.slice("conditions", F.col("position") + 1, F.size("conditions"))
            ),
        )
        .groupBy("condition_a", "condition_b")
        .agg(F.sum("animals").alias("animals_both"))
        .withColumns(marginals)
        .filter(F.col("condition_a") != F.col("condition_b"))
        .select("*", *named(scores))
    )
