"""Animal housing history and occupancy by location."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.dates import days_between, to_interval, midnight
from pawledger.operators.groups import first_per_group, stack
from pawledger.operators.timeline import RunningAggregate, Timeline
from pawledger.sources.shelter import Shelter


def location_stays(shelter: Shelter) -> DataFrame:
    """Return one stay per move, ending at the animal's next move or next outcome, whichever comes first.

    Moves with the same timestamp are deduplicated to the highest ``location_id``. Leaving the shelter is not
    recorded as a move, so visit outcomes are unioned with the moves.
    """
    moves = shelter.moves().select(
        "animal_id", F.col("last_updated").alias("start_time"), "location_id"
    )
    outcomes = shelter.visits().select(
        "animal_id", F.col("outcome_time").alias("start_time"), "outcome_time"
    )
    events = (
        stack(moves, outcomes.dropna())
        .groupBy("animal_id", "start_time")
        .agg(
            F.max("location_id").alias("location_id"),
            F.max("outcome_time").alias("outcome_time"),
        )
    )
    return (
        Timeline.by_day(["animal_id"], "start_time")
        .neighbours(events, "start_time", "location_id")
        .transform(shelter.with_location)
        .withColumn("end_time", F.coalesce("outcome_time", "next_start_time"))
        .withColumn("stay_days", days_between("start_time", "end_time"))
        .select(
            "animal_id",
            "start_time",
            "location_id",
            "location",
            "end_time",
            "stay_days",
            "next_location_id",
        )
    )


def room_stays(shelter: Shelter) -> DataFrame:
    """Return completed stays in shelter rooms, where animals can infect each other."""
    stays = location_stays(shelter).filter(
        ~F.col("location").isin(*vocab.NON_ROOM_LOCATIONS)
    )
    return stays.filter(F.col("start_time") < F.col("end_time")).select(
        "animal_id", "location_id", "start_time", "end_time"
    )


def peak_occupancy(shelter: Shelter) -> DataFrame:
    """Compute peak occupancy, the time it was first reached and the distinct animal count per location and year."""
    group_keys = ["location_id", "occupancy_year"]
    inclusive_end = F.col("end_time") - to_interval(timedelta(microseconds=1))
    stays = (
        location_stays(shelter)
        .filter(F.col("start_time") < F.col("end_time"))
        .withColumn(
            "occupancy_year",
            F.explode(F.sequence(F.year("start_time"), F.year(inclusive_end))),
        )
    )

    def build_event(time: Column, delta: int) -> Column:
        return F.struct(time.alias("time"), F.lit(delta).alias("step"))

    year_start = midnight(F.make_date("occupancy_year", F.lit(1), F.lit(1)))
    arrival = build_event(F.greatest("start_time", year_start), 1)
    departure = build_event(F.col("end_time"), -1)
    deltas = (
        stays.select(*group_keys, F.inline(F.array(arrival, departure)))
        .groupBy(*group_keys, "time")
        .agg(F.sum("step").alias("step"))
    )
    occupancy = Timeline.by_day(group_keys, "time").running(
        deltas, present=RunningAggregate.total("step")
    )
    peaks = first_per_group(occupancy, group_keys, [-F.col("present"), "time"])
    animal_counts = stays.groupBy(*group_keys).agg(
        F.count_distinct("animal_id").alias("animals")
    )
    return shelter.with_location(peaks.join(animal_counts, group_keys)).select(
        *group_keys,
        "location",
        F.col("present").alias("peak_animals"),
        F.col("time").alias("peak_time"),
        "animals",
    )
