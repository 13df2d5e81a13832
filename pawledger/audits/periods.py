"""Audits of the rows included and excluded by reporting periods and month-end cutoffs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pawledger.functions.dates import Cutoff, month_number, month_of
from pawledger.functions.ratios import percent
from pawledger.operators.densify import expand_dimensions, build_grid
from pawledger.operators.groups import stack
from pawledger.operators.months import MonthRange
from pawledger.sources.shelter import Shelter

# Source table and timestamp column for each event type that the reports filter by month.
EVENT_TIMES = {
    "intake": ("txn_visit", "tin_date_created"),
    "outcome": ("txn_visit", "tout_date_created"),
    "diagnosis": ("exam_condition", "date_created"),
    "treatment": ("exam_treatment", "status_date_time"),
    "status": ("history_status", "last_updated"),
}


def count_intakes_by_due_month(
    shelter: Shelter, years: MonthRange, run_dates: Iterable[date]
) -> DataFrame:
    """Count intakes for each report month due on each run date, under both the plain and January rules."""
    month_grid = stack(
        *(
            build_grid(
                shelter.spark,
                as_of=[as_of],
                month_rule=[rule],
                report_month=years.due(
                    as_of, january_rule=rule == "january"
                ).as_array(),
            )
            for as_of in run_dates
            for rule in ("plain", "january")
        )
    )
    counts = (
        shelter.intakes(years.widened(before=12))
        .groupBy(month_of("intake_time").alias("report_month"))
        .agg(
            F.count("*").alias("intakes"),
            F.count_distinct("animal_id").alias("animals"),
        )
    )
    return (
        month_grid.join(counts, "report_month", "left")
        .fillna(0)
        .select(*month_grid.columns, "intakes", "animals")
    )


def count_surgeries_by_period(shelter: Shelter, months: MonthRange) -> DataFrame:
    """Count surgeries by type over the trailing twelve months, the year to date and the full year.

    The year-to-date cutoff is 00:00 on the last day of the report month, matching the reports.
    """
    counts = (
        shelter.surgeries()
        .groupBy(
            F.col("medication").alias("surgery_type"),
            month_of("status_date_time").alias("report_month"),
        )
        .agg(
            F.count("*").alias("surgeries"),
            F.count_if(~Cutoff.LAST_MIDNIGHT.admits("status_date_time")).alias(
                "after_close"
            ),
        )
    )
    month_grid = expand_dimensions(
        counts.select("surgery_type").distinct(), report_month=months.as_array()
    )
    month_window = Window.partitionBy("surgery_type").orderBy(
        month_number("report_month")
    )
    year_window = Window.partitionBy("surgery_type", F.year("report_month"))

    def sum_surgeries(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("surgeries").over(window), F.lit(0))

    return (
        counts.join(month_grid, month_grid.columns, "full")
        .fillna(0)
        .select(
            "report_month",
            "surgery_type",
            sum_surgeries(month_window.rangeBetween(-12, -1)).alias("trailing_12"),
            (
                sum_surgeries(year_window.orderBy("report_month"))
                - F.col("after_close")
            ).alias("year_to_date"),
            sum_surgeries(year_window).alias("whole_year"),
        )
        .filter(months.covers("report_month"))
    )


def compute_month_end_losses(shelter: Shelter) -> DataFrame:
    """Count events by type and month under the three month-end cutoffs.

    ``lost_percent`` is the percentage of events excluded by the midnight cutoff.
    """
    events = stack(
        *(
            shelter.table(table).select(
                F.lit(event_kind).alias("event_kind"),
                F.col(time_col).alias("event_time"),
            )
            for event_kind, (table, time_col) in EVENT_TIMES.items()
        )
    )
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy("event_kind", month_of("event_time").alias("report_month"))
        .agg(
            F.count("*").alias("full_month"),
            F.count_if(Cutoff.LAST_MIDNIGHT.admits("event_time")).alias(
                "through_midnight"
            ),
            F.count_if(Cutoff.BEFORE_LAST_DAY.admits("event_time")).alias(
                "before_last_day"
            ),
        )
        .withColumn(
            "lost_percent",
            percent(F.col("full_month") - F.col("through_midnight"), "full_month"),
        )
    )
