"""Upsert successive exports from the public clinic into one current record per patient."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.functions.dates import parse_date
from pawledger.operators.groups import last_per_group, stack
from pawledger.sinks.stored import RowSelection, StoredTable, select_matching
from pawledger.sources.exports import POSITION_TYPE, with_source_positions
from pawledger.sources.schemas import QUARANTINE, TABLES
from pawledger.storage import materialize


class ClinicPatients:
    """Incremental patient table, with a quarantine for rows without a code and a log of ingested source positions.

    The row with the latest visit is a patient's current record, so a stale export never overwrites a newer one.
    Source positions ensure each row is counted once, even if an export is redelivered or split across loads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        source_schema = TABLES["clinic_animal"].schema.toDDL()
        self.seen = StoredTable(
            spark,
            f"{folder}/seen",
            f"source_file string, place {POSITION_TYPE}, serial bigint",
            "serial",
        )
        self.quarantine = StoredTable(
            spark, f"{folder}/{QUARANTINE}", source_schema, partitioned_by="line_id"
        )
        self.patients = StoredTable(
            spark,
            f"{folder}/patients",
            "animal_code string, line_id bigint, source_file string, animal_name string, species string, "
            "owner_last_name string, master_problems string, last_visit_date date, first_file string, "
            f"versions bigint, place {POSITION_TYPE}",
            partitioned_by="animal_code",
            keys=("animal_code",),
        )

    def merge(self, batch_id: int, export_df: DataFrame) -> None:
        """Upsert a batch of export rows by ``animal_code``."""
        incoming_df = with_source_positions(export_df).withColumn(
            "serial", F.col("place.export") + F.col("place.record")
        )
        seen_df = self.seen.read(RowSelection(incoming_df))
        new_df = materialize(
            incoming_df.join(seen_df, ["source_file", "place"], "left_anti"),
            "new-lines",
        )
        self.quarantine.apply(batch_id, new_df.filter(F.isnull("animal_code")))
        updates_df = new_df.filter(F.col("animal_code").isNotNull()).withColumns(
            {
                "last_visit_date": parse_date("last_visit"),
                "first_file": F.col("source_file"),
                "versions": F.lit(1),
            }
        )
        existing_df = self.patients.read(select_matching(updates_df, "animal_code"))
        latest_df = last_per_group(
            stack(existing_df, updates_df.select(*existing_df.columns)),
            ["animal_code"],
            ["last_visit_date", "place"],
            first_file=F.min("first_file"),
            versions=F.sum("versions"),
        )
        self.patients.apply(batch_id, latest_df)
        self.seen.apply(batch_id, new_df)

    def read(self) -> DataFrame:
        """Return the current record for each patient."""
        return self.patients.read().drop("place")
