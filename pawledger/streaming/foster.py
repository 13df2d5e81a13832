"""Days in foster care, computed from a stream of location moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import days_between
from pawledger.operators.groups import last_per_group, stack
from pawledger.sinks.stored import select_matching
from pawledger.sources.shelter import Shelter
from pawledger.streaming.live_table import LiveTable

ANIMAL_DAY_KEYS = ("animal_id", "day")


class FosterDays(LiveTable):
    """Per fostered animal: moves into foster care, total days in closed placements and the start of any open one.

    A late-arriving move can shorten a placement or supersede a move with the same timestamp, so all moves are stored.
    Durations are in calendar days, so the totals need only each day's foster move count and last move. Each batch
    recomputes the affected daily aggregates, then the totals for the affected animals.
    """

    STREAMS = ("history_location",)
    COLUMNS = "animal_id bigint, foster_moves bigint, closed_foster_days bigint, in_foster_since timestamp_ntz"
    KEYS = ("animal_id",)

    def __init__(self, shelter: Shelter, folder: str) -> None:
        super().__init__(shelter, folder)
        move_schema = "animal_id bigint, day date, time timestamp_ntz, location_id bigint, to_foster boolean"
        self.moves = self._stored("moves", move_schema, "animal_id")
        self.days = self._stored(
            "days", f"{move_schema}, foster_moves bigint", "animal_id", ANIMAL_DAY_KEYS
        )

    def stream(self) -> DataFrame:
        return self.shelter.moves().select(
            "animal_id",
            F.to_date("last_updated").alias("day"),
            F.col("last_updated").alias("time"),
            "location_id",
            (F.col("location") == vocab.FOSTERS).alias("to_foster"),
        )

    def merge(self, batch_id: int, batch_df: DataFrame) -> None:
        new_df = self.moves.append(batch_id, batch_df)
        affected_moves_df = stack(
            new_df,
            self.moves.read(
                select_matching(new_df, *ANIMAL_DAY_KEYS), through=batch_id - 1
            ),
        )
        deduplicated_df = last_per_group(
            affected_moves_df, ["animal_id", "time"], ["location_id"]
        )
        self.days.apply(
            batch_id,
            last_per_group(
                deduplicated_df,
                ANIMAL_DAY_KEYS,
                ["time"],
                foster_moves=F.count_if("to_foster"),
            ),
        )
        affected_animals = select_matching(new_df, "animal_id")
        self.result.apply(
            batch_id,
            _aggregate_foster_totals(self.days.read(affected_animals)),
            replacing=self.result.read(affected_animals),
        )


def _aggregate_foster_totals(daily_df: DataFrame) -> DataFrame:
    is_fostered = F.col("to_foster")
    closed_days = F.sum(F.when(is_fostered, days_between("day", "next_day")))
    return (
        daily_df.withColumn(
            "next_day",
            F.lead("day").over(Window.partitionBy("animal_id").orderBy("day")),
        )
        .groupBy("animal_id")
        .agg(
            F.sum("foster_moves").alias("foster_moves"),
            F.coalesce(closed_days, F.lit(0)).alias("closed_foster_days"),
            F.max(F.when(is_fostered & F.isnull("next_day"), F.col("time"))).alias(
                "in_foster_since"
            ),
        )
        .filter(F.col("foster_moves") > 0)
    )
