"""Problem frequencies and entity resolution for public clinic patients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.functions.text import folded
from pawledger.operators.graph import connected_components
from pawledger.operators.groups import with_group_totals

# Problems are comma-delimited, but a comma followed by a space is part of the problem name.
PROBLEM_SEPARATOR = ",(?! )"
PATIENT_IDENTITY_COLUMNS = (
    "animal_name",
    "species",
    "owner_first_name",
    "owner_last_name",
)


def count_problems(patient_lines: DataFrame) -> DataFrame:
    """Count the rows and distinct patients that list each problem, and the rows where it is the only problem."""
    normalized_problems = F.transform(
        F.split("master_problems", PROBLEM_SEPARATOR), folded
    )
    return (
        patient_lines.dropna(subset=["animal_code", "master_problems"])
        .withColumn(
            "problems", F.array_remove(F.array_distinct(normalized_problems), "")
        )
        .withColumn("problem", F.explode("problems"))
        .groupBy("problem")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.size("problems") == 1).alias("sole_line_count"),
            F.count_distinct("animal_code").alias("patients"),
        )
    )


def resolve_patient_codes(patient_lines: DataFrame) -> DataFrame:
    """Map each animal code to a canonical patient code: the smallest code linked to it by pet and owner identity.

    Codes that share an identity are linked only to its smallest code, so a common name adds just one edge per code.
    """
    valid_lines = patient_lines.dropna(subset="animal_code")
    identity_cols = (
        F.nullif(folded(name), F.lit("")).alias(name)
        for name in PATIENT_IDENTITY_COLUMNS
    )
    identities = valid_lines.select("animal_code", *identity_cols).dropna().distinct()
    edges = with_group_totals(
        identities,
        PATIENT_IDENTITY_COLUMNS,
        "animal_code",
        least_code=(F.min, "animal_code"),
    )
    components = connected_components(edges.select("animal_code", "least_code"))
    return (
        valid_lines.select("animal_code")
        .distinct()
        .join(
            components.withColumnRenamed("node", "animal_code"), "animal_code", "left"
        )
        .select(
            "animal_code",
            F.coalesce("component", "animal_code").alias("patient_code"),
            F.coalesce("component_size", F.lit(1)).alias("codes_in_group"),
        )
    )
