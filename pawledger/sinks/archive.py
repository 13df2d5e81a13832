"""Monthly snapshots of a table, stored as originally published.

Each snapshot is stored in ``year=2025/month=September/snapshot=<table>_2025_09`` with a ``_revision_<n>`` marker
file. A new version is written to a staging directory and replaces the old one only once it is complete.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Container
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pawledger import storage
from pawledger.functions.columns import exactly_named
from pawledger.functions.dates import MONTH_NAMES, format_month
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.session import run_concurrently
from pawledger.sinks.layouts import Layout

REVISION_MARKER = "_revision_"

# An empty snapshot has no data files, so its schema is stored in this marker file.
COLUMNS_MARKER = "_columns"


@dataclass(frozen=True)
class Archive:
    """The monthly snapshots of one ``table``. Several tables may share a ``folder``."""

    spark: SparkSession
    folder: str
    table: str

    def write(self, rows: DataFrame, month: date, revision: int = 1) -> None:
        """Write ``rows`` as the snapshot for ``month``, overwriting any existing version."""
        with storage.staging(self.spark, self.folder) as staging_dir:
            staged = replace(self, folder=staging_dir)
            rows.write.parquet(staged.snapshot_folder(month))
            self._issue(staged, month, revision)

    def write_months(
        self,
        rows: DataFrame,
        months: MonthRange | list[date],
        revision: int = 1,
        caption: Callable[[date], str] = lambda month: "",
    ) -> None:
        """Overwrite the snapshots for ``months`` in one job, partitioning the rows by ``archive_month``.

        A month with no rows gets an empty snapshot; for an open-ended range, only if it already had a snapshot.
        ``caption`` returns the contents of a month's revision marker.
        """
        partition_cols = self.labels()
        schema_ddl = rows.drop("archive_month").schema.toDDL()
        with storage.staging(self.spark, self.folder) as staging_dir:
            output_df = rows.withColumns(partition_cols).drop("archive_month")
            output_df.hint("rebalance", *partition_cols).write.partitionBy(
                *partition_cols
            ).parquet(staging_dir)
            staged = replace(self, folder=staging_dir)
            months_with_data = staged._present(months)

            def commit_month(month: date) -> None:
                if month not in months_with_data:
                    storage.leave_marker(
                        self.spark,
                        f"{staged.snapshot_folder(month)}/{COLUMNS_MARKER}",
                        schema_ddl,
                    )
                self._issue(staged, month, revision, caption(month))

            is_open_ended = isinstance(months, MonthRange) and months.is_open
            run_concurrently(
                self.spark,
                commit_month,
                (
                    {*months_with_data, *self._present(months)}
                    if is_open_ended
                    else months
                ),
            )

    def revisions(self) -> dict[date, int]:
        """Return the revision of every committed snapshot, keyed by month."""
        markers = storage.find(self.spark, f"{self._any_snapshot()}/{REVISION_MARKER}*")
        parts = (marker.rpartition(f"/{REVISION_MARKER}") for marker in markers)
        return {
            _parse_folder_month(folder): int(revision) for folder, _, revision in parts
        }

    def read(self, month: date) -> DataFrame:
        """Read the snapshot for one month."""
        if month not in self.revisions():
            raise FileNotFoundError(
                f"{self.snapshot_folder(month)} has not been archived."
            )
        if storage.exists(
            self.spark, schema_path := f"{self.snapshot_folder(month)}/{COLUMNS_MARKER}"
        ):
            return storage.empty_dataframe(
                self.spark,
                StructType.fromDDL(storage.read_marker(self.spark, schema_path)),
            )
        return self.spark.read.parquet(self.snapshot_folder(month), mergeSchema=True)

    def read_months(self, months: Container[date], schema: StructType) -> DataFrame:
        """Read the archived snapshots in ``months``, using the ``schema`` of the rows passed to ``write_months``."""
        folders = [
            self.snapshot_folder(month) for month in self.revisions() if month in months
        ]
        data_fields = [field for field in schema if field.name != "archive_month"]
        scan_schema = StructType([*data_fields, StructField("snapshot", StringType())])
        rows = storage.read_parquet_folders(
            self.spark, folders, scan_schema, basePath=self.folder
        )
        month = F.to_date(
            F.substring("snapshot", -len("yyyy_MM"), len("yyyy_MM")), "yyyy_MM"
        )
        return rows.withColumn("archive_month", month).select(
            *map(exactly_named, schema.names)
        )

    def read_history(
        self, read_schema: Layout = Layout(), months: Container[date] = ALL_MONTHS
    ) -> DataFrame:
        """Read the snapshots for ``months`` as one DataFrame with ``archive_month``, reconciling their schemas.

        No data is rewritten, and snapshots with the same schema share one scan.
        """
        archived_months = sorted(month for month in self.revisions() if month in months)
        months_by_schema = {}
        for month, schema in zip(
            archived_months,
            run_concurrently(
                self.spark, lambda month: self.read(month).schema, archived_months
            ),
        ):
            months_by_schema[schema] = [*months_by_schema.pop(schema, []), month]
        month_field = StructField("archive_month", DateType())
        dfs = [
            self.read_months(schema_months, StructType([*schema, month_field]))
            for schema, schema_months in months_by_schema.items()
        ]
        return read_schema.as_one_table(
            dfs or [storage.empty_dataframe(self.spark, StructType([month_field]))]
        )

    def labels(self) -> dict[str, Column]:
        """Return the partition columns derived from ``archive_month``: year, month name and snapshot name."""
        return {
            "year": format_month("archive_month", "yyyy"),
            "month": format_month("archive_month", "MMMM"),
            "snapshot": F.concat(
                F.lit(f"{self.table}_"), format_month("archive_month", "yyyy_MM")
            ),
        }

    def snapshot_folder(self, month: date) -> str:
        """Return the path of a month's snapshot."""
        return f"{self.folder}/{month_folder(month)}/snapshot={self.table}_{month.year:04}_{month.month:02}"

    def _any_snapshot(self) -> str:
        return f"{self.folder}/year=*/month=*/snapshot={self.table}_????_??"

    def _present(self, months: Container[date]) -> list[date]:
        """Return the subset of ``months`` that have a snapshot directory."""
        existing_months = map(
            _parse_folder_month, storage.find(self.spark, self._any_snapshot())
        )
        return [month for month in existing_months if month in months]

    def _issue(
        self, staged: Archive, month: date, revision: int, caption: str = ""
    ) -> None:
        storage.leave_marker(
            self.spark,
            f"{staged.snapshot_folder(month)}/{REVISION_MARKER}{revision}",
            caption,
        )
        storage.promote_staged_folder(
            self.spark,
            staged.snapshot_folder(month),
            self.snapshot_folder(month),
            self.folder,
        )


def month_folder(month: date) -> str:
    """Return a month's partition path, relative to the archive root."""
    return f"year={month.year:04}/month={MONTH_NAMES[month.month - 1]}"


def _parse_folder_month(folder: str) -> date:
    year, month = re.search(r"_(\d{4})_(\d\d)$", folder).groups()
    return date(int(year), int(month), 1)
