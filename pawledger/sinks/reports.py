"""A report's output directory, containing the current tables that dashboards read and the monthly archive."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger.session import run_concurrently
from pawledger.sinks.archive import Archive, month_folder

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class ReportFolder:
    """The ``<output_dir>/<report>`` directory, containing ``current/<table>`` and ``archive``."""

    spark: SparkSession
    output_dir: str
    report: str

    @property
    def root(self) -> str:
        """The path of the report directory."""
        return f"{self.output_dir}/{self.report}"

    def claimed(self) -> ReportFolder:
        """Ensure that this library owns the directory before writing to it, and return ``self``."""
        storage.claim_output_folder(self.spark, self.root)
        return self

    def publish(self, month: date, tables: Mapping[str, DataFrame]) -> Tables:
        """Publish ``tables`` as the current version, archive them under ``month`` and return the written tables.

        All tables are staged first and replace the published ones together, so an interrupted run never leaves a new
        numerator with an old denominator.
        """
        with storage.staging(self.spark, self.root) as staging_dir:
            staged = replace(self, output_dir=staging_dir)

            def stage_table(name: str) -> None:
                tables[name].write.parquet(f"{staged.root}/current/{name}")
                staged.archive(name).write(
                    staged._current(name, tables[name].schema), month
                )

            run_concurrently(self.spark, stage_table, tables)
            # Promote the archive last, because a restarted run treats an archived month as complete.
            for subdir in ("current", f"archive/{month_folder(month)}"):
                storage.promote_staged_folder(
                    self.spark,
                    f"{staged.root}/{subdir}",
                    f"{self.root}/{subdir}",
                    self.root,
                )
        return {name: self._current(name, df.schema) for name, df in tables.items()}

    def archive(self, table: str) -> Archive:
        """Return the monthly snapshot archive for one of the report's tables."""
        return Archive(self.spark, f"{self.root}/archive", table)

    def archived_months(self, tables: Iterable[str]) -> set[date]:
        """Return the months for which all of ``tables`` have a committed snapshot."""
        return set.intersection(
            *(set(self.archive(table).revisions()) for table in tables)
        )

    def _current(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/current/{table}")
