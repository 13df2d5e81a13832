"""Referential integrity audit. The reports' inner joins silently drop rows with orphaned foreign keys."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.operators.densify import build_grid, zero_fill_counts
from pawledger.operators.groups import stack
from pawledger.sinks.partitions import replace_table
from pawledger.sources.schemas import TABLES
from pawledger.sources.shelter import Shelter
from pawledger.storage import claim_output_folder, materialize


class ForeignKey(NamedTuple):
    """A column that references the primary key of the ``target`` table."""

    table_name: str
    column_name: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("animal", "species_id", "ref_code"),
    ForeignKey("txn_visit", "animal_id", "animal"),
    ForeignKey("intake_status_history", "operation_record_id", "txn_visit"),
    ForeignKey("intake_status_history", "status_id", "ref_code"),
    ForeignKey("outcome_record", "animal_id", "animal"),
    ForeignKey("exam_condition", "animal_id", "animal"),
    ForeignKey("exam_condition", "condition_id", "ref_code"),
    ForeignKey("exam_treatment", "animal_id", "animal"),
    ForeignKey("exam_treatment", "site_id", "ref_code"),
    ForeignKey("exam_treatment", "treatment_id", "ref_code"),
    ForeignKey("exam_treatment", "performed_by", "ref_code"),
    ForeignKey("exam_treatment", "assistant_id", "ref_code"),
    ForeignKey("history_status", "animal_id", "animal"),
    ForeignKey("history_status", "operation_primary_id", "txn_visit"),
    ForeignKey("history_status", "stage_id", "ref_code"),
    ForeignKey("history_location", "animal_id", "animal"),
    ForeignKey("history_location", "location_id", "ref_locations"),
)
AUDITED_TABLES = list(dict.fromkeys(fk.table_name for fk in FOREIGN_KEYS))
REFERENCED_TABLES = list(dict.fromkeys(fk.target for fk in FOREIGN_KEYS))


def audit_foreign_keys(shelter: Shelter, output_dir: str) -> DataFrame:
    """Count the null and orphaned values of each foreign key, and write out the orphaned rows.

    ``<output_dir>/orphans`` is partitioned by table. Each record holds the foreign key column, the referenced
    table, the unmatched value and the full source row as JSON.
    """
    claim_output_folder(shelter.spark, output_dir)
    key_usage = materialize(_findings(shelter), "foreign-keys")
    orphans = stack(
        *(_get_orphan_rows(shelter, table, key_usage) for table in AUDITED_TABLES)
    )
    orphan_details = orphans.select(
        *_lookup_foreign_key_fields(*ForeignKey._fields), "value", "row"
    )
    replace_table(orphan_details, f"{output_dir}/orphans", ["table_name"])
    counts = key_usage.groupBy("link").agg(
        F.sum("uses").alias("row_count"),
        F.sum(F.when(F.col("is_null"), F.col("uses"))).alias("null_rows"),
        F.sum(F.when(F.col("orphan").isNotNull(), F.col("uses"))).alias("orphan_rows"),
        F.count("orphan").alias("orphan_values"),
    )
    dense_counts = zero_fill_counts(
        counts, build_grid(shelter.spark, link=range(len(FOREIGN_KEYS)))
    )
    return dense_counts.select(
        *_lookup_foreign_key_fields("table_name", "column_name"), *counts.columns[1:]
    )


def _findings(shelter: Shelter) -> DataFrame:
    """Return row counts per foreign key: one row for nulls, one for valid IDs, and one per ``orphan`` ID.

    IDs are aggregated before the join, so a frequent ID is looked up only once.
    """
    primary_keys = stack(
        *(
            shelter.table(name)
            .select(F.lit(index), TABLES[name].key, F.lit(True))
            .toDF("target", "value", "found")
            for index, name in enumerate(REFERENCED_TABLES)
        )
    )
    return (
        stack(
            *(
                shelter.table(table).select(_explode_foreign_keys(table))
                for table in AUDITED_TABLES
            )
        )
        .groupBy("link", "target", "value")
        .agg(F.count("*").alias("uses"))
        .join(primary_keys, ["target", "value"], "left")
        .groupBy(
            "link",
            F.isnull("value").alias("is_null"),
            F.when(F.isnull("found"), F.col("value")).alias("orphan"),
        )
        .agg(F.sum("uses").alias("uses"))
    )


def _explode_foreign_keys(table: str) -> Column:
    """Explode each row of ``table`` into one row per foreign key.

    Foreign keys and target tables are encoded as integer indexes to keep rows small.
    """
    fk_structs = (
        F.struct(
            F.lit(index).alias("link"),
            F.lit(REFERENCED_TABLES.index(fk.target)).alias("target"),
            F.col(fk.column_name).alias("value"),
        )
        for index, fk in enumerate(FOREIGN_KEYS)
        if fk.table_name == table
    )
    return F.inline(F.array(*fk_structs))


def _lookup_foreign_key_fields(*fields: str) -> list[Column]:
    """Return columns that resolve a row's ``link`` index to the given ``ForeignKey`` fields."""
    return [
        F.get(F.lit([getattr(fk, field) for fk in FOREIGN_KEYS]), "link").alias(field)
        for field in fields
    ]


def _get_orphan_rows(shelter: Shelter, table: str, key_usage: DataFrame) -> DataFrame:
    df = shelter.table(table)
    row_json = F.to_json(
        F.struct(*df.columns), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return (
        df.select("*", _explode_foreign_keys(table))
        .join(
            key_usage.select("link", F.col("orphan").alias("value")),
            ["link", "value"],
            "left_semi",
        )
        .select("link", "value", row_json.alias("row"))
    )
