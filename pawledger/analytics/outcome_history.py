"""Yearly outcome statistics from visit archives whose schema has changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger import storage
from pawledger.operators.crosstab import MAX_COLUMNS, unpivot_table, pivot_table
from pawledger.sinks.archive import Archive
from pawledger.sinks.layouts import Layout

NOT_RECORDED = "Not Recorded"
CROSSTAB_ROW_KEYS = ("archive_year", "intake_type")

OUTCOME_LAYOUT = Layout(
    "animal_id bigint, intake_type string, outcome string, total_los bigint",
    renamed={
        "AnimalID": "animal_id",
        "OutcomeType": "outcome",
        "TotalLOS": "total_los",
    },
)


def build_outcome_crosstab(
    archive: Archive, output_dir: str, max_outcomes: int = MAX_COLUMNS
) -> DataFrame:
    """Count visits, animals and days in care by archive year and intake type, for every outcome seen in any year.

    Also writes the visit counts to ``<output_dir>/visits_by_outcome``, pivoted to one column per outcome. Raises
    ``TooManyColumnsError`` if there are more than ``max_outcomes`` distinct outcomes. Outcomes are matched exactly,
    so a misspelled one shows up as a separate column.
    """
    storage.claim_output_folder(archive.spark, output_dir)
    outcome_counts = storage.materialize(
        archive.read_history(OUTCOME_LAYOUT)
        .withColumn("archive_year", F.year("archive_month"))
        .fillna(NOT_RECORDED, ["intake_type", "outcome"])
        .groupBy(*CROSSTAB_ROW_KEYS, "outcome")
        .agg(
            F.count("*").alias("visits"),
            F.count_distinct("animal_id").alias("animals"),
            F.sum("total_los").alias("total_days"),
        ),
        "outcome-cells",
    )
    pivoted_df = pivot_table(
        outcome_counts, CROSSTAB_ROW_KEYS, "outcome", "visits", max_outcomes
    )
    written_df = storage.replace_parquet(
        pivoted_df, f"{output_dir}/visits_by_outcome", output_dir
    )
    return (
        unpivot_table(written_df, "outcome", "visits")
        .join(outcome_counts.drop("visits"), [*CROSSTAB_ROW_KEYS, "outcome"], "left")
        .fillna(0)
    )
