"""Year-to-date diagnosis snapshots, archived at month end and rewritten as needed for late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger.functions.columns import translate
from pawledger.functions.dates import month_of
from pawledger.operators.densify import build_grid, zero_fill_counts
from pawledger.operators.months import MonthRange
from pawledger.sinks.archive import Archive
from pawledger.sinks.reports import ReportFolder
from pawledger.sources.shelter import Shelter

DIAGNOSES_TABLE = "diagnoses"


def expand_to_year_to_date_snapshots(
    df: DataFrame, time_col: str, months: MonthRange
) -> DataFrame:
    """Explode each row into one per ``archive_month`` in ``months`` whose year-to-date range contains ``time_col``."""
    december = F.add_months(F.trunc(time_col, "year"), 11)
    in_range_df = df.filter(
        MonthRange(months.first.replace(month=1), months.last).covers(time_col)
    )
    return months.each_month(in_range_df, "archive_month", month_of(time_col), december)


def archive_diagnoses(shelter: Shelter, output_dir: str, months: MonthRange) -> Archive:
    """Archive the first revision of each month's snapshot: the year-to-date diagnoses as of month end."""
    archive = (
        ReportFolder(shelter.spark, output_dir, DIAGNOSES_TABLE)
        .claimed()
        .archive(DIAGNOSES_TABLE)
    )
    created_by_month_end = F.col("date_created") < F.add_months("archive_month", 1)
    archive.write_months(
        _build_diagnosis_snapshots(shelter, months).filter(created_by_month_end), months
    )
    return archive


def reissue_diagnoses(shelter: Shelter, output_dir: str, months: MonthRange) -> Archive:
    """Overwrite the snapshots for ``months`` with a new revision that includes late-arriving records."""
    archive = (
        ReportFolder(shelter.spark, output_dir, DIAGNOSES_TABLE)
        .claimed()
        .archive(DIAGNOSES_TABLE)
    )
    existing_revisions = [
        revision for month, revision in archive.revisions().items() if month in months
    ]
    archive.write_months(
        _build_diagnosis_snapshots(shelter, months),
        months,
        revision=max(existing_revisions, default=1) + 1,
    )
    return archive


def describe_snapshots(archive: Archive, months: MonthRange) -> DataFrame:
    """Return the location, revision and counts of each month's snapshot. The revision is null if there is no snapshot."""
    counts_df = (
        archive.read_months(
            months, StructType.fromDDL("archive_month date, animal_id bigint")
        )
        .groupBy("archive_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("animal_id").alias("animals"),
        )
    )
    partition_cols = archive.labels()
    revisions = archive.revisions()
    return zero_fill_counts(
        counts_df, build_grid(archive.spark, archive_month=months.as_array())
    ).select(
        "archive_month",
        F.concat_ws("/", partition_cols["year"], partition_cols["month"]).alias(
            "folder"
        ),
        partition_cols["snapshot"].alias("snapshot_name"),
        translate("archive_month", {month: revisions.get(month) for month in months})
        .cast("int")
        .alias("revision"),
        "row_count",
        "animals",
    )


def _build_diagnosis_snapshots(shelter: Shelter, months: MonthRange) -> DataFrame:
    return expand_to_year_to_date_snapshots(
        shelter.table("exam_condition"), "date_time_diagnosed", months
    )
