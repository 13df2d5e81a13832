"""Deterministic stratified sampling of surgeries for chart review, which an auditor can reproduce by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.sources.shelter import Shelter

STRATUM_COLUMNS = ("performed_by", "surgery_year")


def draw_review_sample(
    shelter: Shelter, size: int = 5, seed: str = "audit:"
) -> DataFrame:
    """Sample up to ``size`` surgeries per surgeon and year, taking the lowest SHA-256 hashes of ``seed`` + id.

    ``weight`` is the sampling weight: the number of surgeries that the row represents. Spark applies the rank
    filter in each task before the shuffle, so a large stratum is never sorted in full.
    """
    surgeries = (
        shelter.surgeries()
        .filter(F.col("performed_by").isNotNull())
        .select(
            "exam_treatment_id",
            "performed_by",
            F.year("status_date_time").alias("surgery_year"),
        )
    )
    sample_hash = F.sha2(
        F.concat(F.lit(seed), F.col("exam_treatment_id").cast("string")), 256
    )
    stratum_sizes = surgeries.groupBy(*STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    return (
        surgeries.withColumn(
            "draw_order",
            F.row_number().over(
                Window.partitionBy(*STRATUM_COLUMNS).orderBy(sample_hash)
            ),
        )
        .filter(F.col("draw_order") <= size)
        .join(stratum_sizes, list(STRATUM_COLUMNS))
        .withColumn(
            "weight", F.col("stratum_size") / F.least("stratum_size", F.lit(size))
        )
        .select(*surgeries.columns, "draw_order", "stratum_size", "weight")
    )
