"""Fuzzy matching for surgeries that the reports miss because of a typo in the name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.text import folded
from pawledger.operators.groups import first_per_group
from pawledger.operators.similarity import edit_distance_join
from pawledger.operators.skew import measured_join
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize

CHARACTERS_PER_EDIT = 3


def find_nearest_surgery_names(
    shelter: Shelter, characters_per_edit: int = CHARACTERS_PER_EDIT
) -> DataFrame:
    """Return each treatment name not recognized as a surgery, with its row and animal counts and nearest match.

    Names are lowercased and trimmed before comparison, and any note after a colon is removed. A surgery matches
    within one edit per ``characters_per_edit`` characters of its name. Ties go to the name that sorts first.
    """
    treatments = shelter.with_surgery_flag(
        shelter.table("exam_treatment"), also=[vocab.COHAT]
    )
    unmatched = materialize(
        treatments.filter(F.isnotnull("medication") & ~F.col("is_surgery"))
        .groupBy("medication")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("animal_id").alias("animals"),
        )
        .withColumn("text", folded(F.substring_index("medication", ":", 1))),
        "unmatched-names",
    )
    surgery_names = shelter.surgery_names(also=[vocab.COHAT]).withColumn(
        "entry", folded("label")
    )
    match_targets = surgery_names.withColumn(
        "max_edits", F.floor(F.length("entry") / characters_per_edit)
    )
    candidates = measured_join(
        edit_distance_join(unmatched, match_targets), surgery_names, ["entry"]
    )
    best_matches = first_per_group(candidates, ["text"], ["distance", "label"]).select(
        "text",
        F.col("label").alias("nearest_surgery"),
        F.col("distance").alias("edit_distance"),
    )
    return measured_join(unmatched, best_matches, ["text"], "left").drop("text")


def correct_surgery_names(shelter: Shelter, max_edits: int) -> Shelter:
    """Return a copy of ``shelter`` with treatment names replaced by their nearest surgery within ``max_edits``."""
    corrections = find_nearest_surgery_names(shelter).filter(
        F.col("edit_distance") <= max_edits
    )
    treatments = shelter.load("exam_treatment")
    corrected = (
        measured_join(
            treatments,
            corrections.select("medication", "nearest_surgery"),
            ["medication"],
            "left",
        )
        .withColumn("medication", F.coalesce("nearest_surgery", "medication"))
        .drop("nearest_surgery")
    )
    return replace(
        shelter,
        load=lambda table: (
            corrected if table == "exam_treatment" else shelter.load(table)
        ),
    )
