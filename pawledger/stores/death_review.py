"""Death review: each animal's status and location history in the years before its death."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.operators.months import MonthRange
from pawledger.session import run_concurrently
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize
from pawledger.stores.clustered import ClusteredHistory

HISTORY_TABLES = ("history_status", "history_location")
LOOKBACK_YEARS = 5


@dataclass(frozen=True)
class Histories:
    """The status and location histories, each clustered by animal and time."""

    statuses: ClusteredHistory
    moves: ClusteredHistory

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Histories:
        """Open the history tables previously written to ``folder``."""
        return cls(
            *(ClusteredHistory(spark, f"{folder}/{table}") for table in HISTORY_TABLES)
        )

    @classmethod
    def store(cls, shelter: Shelter, folder: str) -> Histories:
        """Write both history tables in full, each to a subfolder named after the table."""
        histories = cls.open(shelter.spark, folder)
        stores = dict(zip(HISTORY_TABLES, (histories.statuses, histories.moves)))
        run_concurrently(
            shelter.spark,
            lambda table: stores[table].write(shelter.table(table)),
            stores,
        )
        return histories


def summarize_history_before_death(
    shelter: Shelter,
    histories: Histories,
    months: MonthRange,
    years: int = LOOKBACK_YEARS,
) -> DataFrame:
    """Summarize the prior history of each animal that died or was euthanised in ``months``, one row per animal.

    The lookback window ends at the animal's latest fatal outcome in those months (inclusive) and starts ``years``
    earlier (exclusive). Ties for the last move are broken by the highest location ID.
    """
    is_fatal_in_period = F.col("outcome_type").isin(
        *vocab.FATAL_OUTCOMES
    ) & months.covers("outcome_time")
    deaths_df = (
        shelter.visits()
        .filter(is_fatal_in_period)
        .groupBy("animal_id")
        .agg(F.max("outcome_time").alias("death_time"))
    )
    deaths_df, death_time = materialize(deaths_df, "deaths"), F.col("death_time")
    lookback_start = (
        death_time - F.make_ym_interval(F.lit(years)) + F.expr("INTERVAL 1 MICROSECOND")
    )
    statuses_df, moves_df = run_concurrently(
        shelter.spark,
        lambda store: store.lookup(deaths_df, lookback_start, death_time).rows,
        (histories.statuses, histories.moves),
    )

    time = F.col("last_updated")
    status = F.col("status")
    status_summary_df = statuses_df.groupBy("animal_id").agg(
        F.count("*").alias("status_rows"),
        F.max(F.when(status == vocab.ACTIVE, time)).alias("last_active"),
        F.max(F.when(status == vocab.INACTIVE, time)).alias("last_inactive"),
    )
    move_with_location = F.when(
        F.isnotnull("location"), F.struct(time, "location_id", "location")
    )
    location_summary_df = (
        shelter.with_location(moves_df, "left")
        .groupBy("animal_id")
        .agg(
            F.count("*").alias("location_rows"),
            F.count_distinct("location").alias("places"),
            F.max(move_with_location)["location"].alias("last_location"),
        )
    )
    return (
        deaths_df.join(status_summary_df, "animal_id", "left")
        .join(location_summary_df, "animal_id", "left")
        .fillna(0, ["status_rows", "location_rows", "places"])
        .select(
            "animal_id",
            "death_time",
            "status_rows",
            "location_rows",
            "last_active",
            "last_inactive",
            "places",
            "last_location",
        )
    )
