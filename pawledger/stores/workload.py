"""Medical workload metrics for months selected dynamically from the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.functions.dates import month_of
from pawledger.sources.shelter import Shelter

UNKNOWN_SITE = "Unknown"


def peak_intake_months(shelter: Shelter) -> DataFrame:
    """Return the ``month`` with the most ``intakes`` in each year, breaking ties by the earliest month."""
    intakes_df = shelter.intakes().filter(F.isnotnull("intake_time"))
    return (
        intakes_df.groupBy(month_of("intake_time").alias("month"))
        .count()
        .groupBy(F.year("month"))
        .agg(_busiest_day("month").alias("month"), F.max("count").alias("intakes"))
        .select("month", "intakes")
    )


def site_workload(shelter: Shelter, months: DataFrame) -> DataFrame:
    """Return treatment, surgery, patient and staff counts and the busiest day, per site and ``month`` in ``months``.

    If the treatments table has been landed, partition pruning skips all other months.
    """
    treatments_df = shelter.with_label(
        shelter.table_of_months("exam_treatment", months), "site_id", "site", "left"
    )
    treatments_df = shelter.with_surgery_flag(treatments_df).withColumns(
        {
            "month": month_of("status_date_time"),
            "day": F.to_date("status_date_time"),
            "site": F.coalesce("site", F.lit(UNKNOWN_SITE)),
        }
    )
    totals_df = treatments_df.groupBy("month", "site").agg(
        F.count("*").alias("treatments"),
        F.count_if("is_surgery").alias("surgeries"),
        F.count_distinct("animal_id").alias("animals"),
        F.count_distinct("performed_by").alias("staff"),
    )
    daily_counts_df = treatments_df.groupBy("month", "site", "day").count()
    return totals_df.join(
        daily_counts_df.groupBy("month", "site").agg(
            _busiest_day("day").alias("busiest_day")
        ),
        ["month", "site"],
    )


def _busiest_day(date_col: str) -> Column:
    return F.min_by(date_col, F.struct(-F.col("count"), date_col))
