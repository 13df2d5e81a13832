"""Catalog tables bucketed and sorted by ``animal_id``, so joins and aggregations on it need no shuffle.

Each bucket is read by one task, so hot keys (catch-all animal records) are kept out. Each table has two parts:

- ``<prefix>_<table>_ordinary`` is bucketed. It holds animals with at most ``catch_all_rows`` rows across all tables.
- ``<prefix>_<table>_catch_all`` holds the remaining animals, in unbucketed files that can be split across tasks.
- ``<prefix>_<table>`` is a view over the union of both, with the same rows and columns as the source.

An animal is in the same part of every table, so a join on ``animal_id`` is the union of the join of the ordinary parts
and the join of the catch-all parts. The tables are registered in the session catalog and share its lifetime.
"""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger import storage
from pawledger.operators.groups import stack
from pawledger.operators.skew import CohortFilter
from pawledger.session import run_concurrently
from pawledger.sources.shelter import Shelter

MEDICAL_TABLES = ("txn_visit", "exam_condition", "exam_treatment")
TABLE_PREFIX = "by_animal"
ORDINARY = "ordinary"
CATCH_ALL = "catch_all"

CATCH_ALL_ROWS = 200
ROWS_PER_BUCKET = 8_000_000

_catalog_lock = threading.RLock()


@dataclass(frozen=True)
class AnimalTables:
    """The bucketed (``ordinary``) and hot-key (``catch_all``) parts of the stored tables, keyed by table name."""

    ordinary: dict[str, DataFrame]
    catch_all: dict[str, DataFrame]

    @classmethod
    def store(
        cls,
        shelter: Shelter,
        folder: str,
        tables: Sequence[str] = MEDICAL_TABLES,
        prefix: str = TABLE_PREFIX,
        catch_all_rows: int = CATCH_ALL_ROWS,
        buckets: int | None = None,
    ) -> AnimalTables:
        """Write ``tables`` to a new subfolder of ``folder``, and publish them under their final names once all finish.

        If ``buckets`` is not given, it is derived from the total row count. A rerun replaces the catalog entries but
        deletes no files, so queries still reading the previous tables can finish.
        """
        spark, run_id = shelter.spark, uuid.uuid4().hex
        table_names = {
            (table, part): _build_table_name(prefix, table, part)
            for table in tables
            for part in (ORDINARY, CATCH_ALL)
        }
        _reject_managed_tables(spark, list(table_names.values()))
        storage.claim_output_folder(spark, folder)

        animal_ids_df = stack(
            *(shelter.table(table).select("animal_id") for table in tables)
        )
        hot_keys_df = (
            animal_ids_df.groupBy("animal_id")
            .count()
            .filter(F.col("count") > catch_all_rows)
        )
        hot_key_filter = CohortFilter.of(
            storage.materialize(hot_keys_df, "catch-alls"), "animal_id"
        )
        if buckets is None:
            target_buckets = max(
                math.ceil(animal_ids_df.count() / ROWS_PER_BUCKET),
                spark.sparkContext.defaultParallelism,
            )
            buckets = min(target_buckets, storage.MAX_BUCKETS)

        def write_part(table_and_part: tuple[str, str]) -> None:
            table, part = table_and_part
            if part == ORDINARY:
                # Repartition to one task per bucket, so each bucket is written as a single file.
                ordinary_df = hot_key_filter.remove_from(
                    shelter.table(table)
                ).repartition(buckets, "animal_id")
                writer = ordinary_df.write.bucketBy(buckets, "animal_id").sortBy(
                    "animal_id"
                )
            else:
                writer = hot_key_filter.select_from(shelter.table(table)).write
            path = storage.qualify_path(spark, f"{folder}/{run_id}/{table}/{part}")
            writer.saveAsTable(
                f"{table_names[table, part]}_{run_id}", "parquet", path=path
            )

        run_concurrently(spark, write_part, table_names)
        with _catalog_lock:
            for name in table_names.values():
                spark.sql(f"DROP TABLE IF EXISTS {name}")
                spark.sql(f"ALTER TABLE {name}_{run_id} RENAME TO {name}")
            for table in tables:
                union_sql = f"TABLE {table_names[table, ORDINARY]} UNION ALL TABLE {table_names[table, CATCH_ALL]}"
                spark.sql(
                    f"CREATE OR REPLACE VIEW {_build_table_name(prefix, table)} AS {union_sql}"
                )
            return cls.open(spark, tables, prefix)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        tables: Sequence[str] = MEDICAL_TABLES,
        prefix: str = TABLE_PREFIX,
    ) -> AnimalTables:
        """Load the current tables from the catalog. Only tables from one ``store`` call share the same hot keys."""

        def read_table(name: str) -> DataFrame:
            spark.catalog.refreshTable(name)
            return spark.table(name)

        with _catalog_lock:
            parts = (
                {
                    table: read_table(_build_table_name(prefix, table, part))
                    for table in tables
                }
                for part in (ORDINARY, CATCH_ALL)
            )
            return cls(*parts)

    def within(self, shelter: Shelter) -> Shelter:
        """Return a copy of ``shelter`` that reads these tables from the store, for use by any other job."""
        full_tables = {
            table: ordinary_df.unionByName(self.catch_all[table])
            for table, ordinary_df in self.ordinary.items()
        }
        return shelter.with_tables(**full_tables)


def _build_table_name(*name_parts: str) -> str:
    name = "_".join(name_parts)
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(
            f"{name!r} cannot name a table; use letters, digits and underscores."
        )
    return name


def _reject_managed_tables(spark: SparkSession, table_names: Sequence[str]) -> None:
    """Raise if a name belongs to a managed table. The store never creates those, and dropping one deletes its files."""
    with _catalog_lock:
        for name in table_names:
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).tableType != "EXTERNAL"
            ):
                raise FileExistsError(
                    f"{name} is a table that pawledger did not write; choose another prefix."
                )
