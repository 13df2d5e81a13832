"""Dental surgeries and their complications, built on the general surgery report's transformations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.cohorts import surgery
from pawledger.cohorts.surgical_records import SURGERY_SORT_COLUMNS, SurgicalRecords
from pawledger.functions.columns import differs
from pawledger.functions.dates import days_between, to_interval
from pawledger.operators.timeline import Timeline
from pawledger.rules import Rules

# A surgery-complication pair is a new event if its gap from the previous pair exceeds either threshold.
SURGERY_GAP_DAYS = 1
COMPLICATION_GAP = timedelta(hours=72)

# Output columns used when exporting and comparing the cohorts.
SURGERY_COLUMNS = (
    "exam_treatment_id",
    "report_month",
    "animal_id",
    "exam_id",
    "species",
    "surgery_type",
    "surgery_date",
    "combined",
)
COMPLICATION_COLUMNS = tuple(
    name for name in surgery.COMPLICATION_COLUMNS if name != "surgery_category"
)


def surgeries(records: SurgicalRecords) -> DataFrame:
    """Return dental surgeries, deduplicating procedures ``combined`` in one exam to one row per animal and day."""
    dedup_window = Window.partitionBy("animal_id", "surgery_date", "combined").orderBy(
        "exam_id", *SURGERY_SORT_COLUMNS
    )
    return (
        surgery.deduplicate_surgeries(_filter_dental_surgeries(records))
        .transform(records.with_details)
        .transform(surgery.with_counts)
        .withColumn("combined", F.col("surgeries_in_exam") > 1)
        .withColumn("is_first", F.row_number().over(dedup_window) == 1)
        .filter(~F.col("combined") | F.col("is_first"))
        .withColumns(
            {
                "surgery_category": F.lit(vocab.DENTAL),
                "refined_category": F.lit(vocab.DENTAL),
            }
        )
        .drop("is_first", *surgery.HOUSING_COLUMNS)
    )


def complications(records: SurgicalRecords) -> DataFrame:
    """Match each oral or wound complication to the animal's closest dental surgery in the same month."""
    return (
        surgery.match_complications(
            records, _filter_dental_surgeries(records), vocab.DENTAL_COMPLICATIONS
        )
        .transform(_filter_new_events, records.rules)
        .withColumn("surgery_category", F.lit(vocab.DENTAL))
        .transform(surgery.closest_surgeries)
    )


def _filter_dental_surgeries(records: SurgicalRecords) -> DataFrame:
    return records.surgeries.filter(F.col("surgery_type").isin(*vocab.DENTAL_SURGERIES))


def _filter_new_events(pairs: DataFrame, rules: Rules) -> DataFrame:
    """Keep pairs whose gap from the previous row in the same month exceeds either threshold.

    The default matches the existing reports, which compare across animals and drop each month's first pair.
    ``Rules.dental_gaps_per_animal`` keeps the first pair of every animal instead.
    """
    timeline = Timeline(["report_month"], ["animal_id", "surgery_type", "complication"])
    is_new = (
        days_between("previous_pair.surgery_date", "surgery_date") > SURGERY_GAP_DAYS
    ) | (
        F.col("complication_time") - F.col("previous_pair.complication_time")
        > to_interval(COMPLICATION_GAP)
    )
    if rules.dental_gaps_per_animal:
        is_new |= differs("animal_id", F.col("previous_pair.animal_id"))
    with_pair_struct = pairs.withColumn(
        "pair", F.struct("animal_id", "surgery_date", "complication_time")
    )
    return (
        timeline.neighbours(with_pair_struct, "pair")
        .filter(is_new)
        .select(*pairs.columns)
    )
