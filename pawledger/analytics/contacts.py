"""Contact tracing through shared rooms."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.analytics.housing import room_stays
from pawledger.functions.dates import to_interval
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.graph import connected_components, find_nearest_sources
from pawledger.operators.groups import stack
from pawledger.operators.intervals import (
    Sessionizer,
    build_overlap_hubs,
    overlaps,
    with_start_ranks,
)
from pawledger.operators.skew import hot_key_join
from pawledger.operators.timeline import RunningAggregate, Timeline
from pawledger.sources.shelter import Shelter
from pawledger.storage import materialize, materialize_all

# Parvovirus is shed both before and after diagnosis; secondary cases appear within two weeks of exposure.
SHEDDING_BEFORE_DIAGNOSIS = timedelta(hours=96)
SHEDDING_AFTER_DIAGNOSIS = timedelta(hours=336)
SECONDARY_CASE_WINDOW = timedelta(hours=336)

# Maximum number of 64-bit words per bitset row. Each bit represents one source animal.
BITSET_WORDS_PER_ROW = 1024

OUTBREAK_GAP = timedelta(days=14)


def find_parvo_exposures(shelter: Shelter) -> DataFrame:
    """Find animals that shared a room with an animal shedding parvovirus, and flag the secondary cases.

    Each room's timeline is split into segment tree blocks, and each block stores its source animals as a bitset.
    A stay takes the union of O(log n) blocks, which avoids a pairwise join between stays and sources.
    """
    diagnoses = (
        shelter.infections([vocab.PARVO])
        .filter(F.col("date_time_diagnosed").isNotNull())
        .groupBy("animal_id", F.to_date("date_time_diagnosed").alias("day"))
        .agg(
            F.min("date_time_diagnosed").alias("first_of_day"),
            F.max("date_time_diagnosed").alias("last_of_day"),
        )
    )
    stays, periods = materialize_all(
        rooms=room_stays(shelter), infectious=_build_infectious_periods(diagnoses)
    )
    member = F.struct("animal_id", "start_time", "word", "bit")
    intervals = stack(stays, overlaps(stays, periods, ["animal_id"])).withColumn(
        "member", member
    )
    ranked = materialize(
        with_start_ranks(intervals, "location_id", "member"), "room-intervals"
    )
    hubs = materialize(
        build_overlap_hubs(ranked, "location_id", "member").select(
            "member.*", "hub", "side"
        ),
        "hubs",
    )
    exposures = _aggregate_exposures(
        aggregate_contacts_by_block(hubs),
        periods.select("animal_id", "word", "bit").distinct(),
    )

    # The follow-up window is longer than a day, so checking each day's first and last diagnosis is sufficient.
    first_exposure = F.col("first_exposure")
    in_follow_up = F.exists(
        F.array("first_of_day", "last_of_day"),
        lambda time: (time > first_exposure)
        & (time <= first_exposure + to_interval(SECONDARY_CASE_WINDOW)),
    )
    return (
        exposures.join(diagnoses, "animal_id", "left")
        .groupBy(*exposures.columns)
        .agg((F.count_if(in_follow_up) > 0).alias("fell_ill"))
    )


def aggregate_contacts_by_block(hubs: DataFrame) -> DataFrame:
    """Return the ``sources`` bitset and first contact time per stay and block where another animal was shedding."""

    def take_earliest_two(onsets: Column) -> Column:
        return F.slice(F.sort_array(onsets), 1, 2).alias("earliest")

    blocks = (
        hubs.filter(F.col("word").isNotNull())
        .groupBy("hub", (~F.col("side")).alias("side"), "word", "bit", "animal_id")
        .agg(F.min("start_time").alias("start_time"))
        .groupBy("hub", "side", "word")
        .agg(
            F.bit_or("bit").alias("bits"),
            take_earliest_two(F.collect_list(F.struct("start_time", "animal_id"))),
        )
        .groupBy(
            "hub", "side", F.expr(f"word div {BITSET_WORDS_PER_ROW}").alias("page")
        )
        .agg(
            F.collect_list(F.struct("word", "bits")).alias("sources"),
            take_earliest_two(F.flatten(F.collect_list("earliest"))),
        )
    )
    # Keeping the two earliest sources is enough, since at most one of them is the animal itself.
    first_source = F.get(
        F.filter("earliest", lambda source: source["animal_id"] != F.col("animal_id")),
        0,
    )
    return (
        hot_key_join(hubs.filter(F.isnull("word")), blocks, ["hub", "side"])
        .filter(first_source.isNotNull())
        .select(
            "animal_id",
            "hub.location_id",
            "sources",
            F.greatest("start_time", first_source["start_time"]).alias("time"),
        )
    )


def compute_ringworm_contact_distances(shelter: Shelter) -> DataFrame:
    """Return each animal's nearest confirmed ringworm case and its distance in hops in the room-sharing graph."""
    ranked = materialize(
        with_start_ranks(room_stays(shelter), "location_id", "animal_id"), "room-stays"
    )
    cases = shelter.infections([vocab.RINGWORM]).select("animal_id")
    distances = find_nearest_sources(
        build_overlap_hubs(ranked, "location_id", "animal_id"), cases
    )
    return distances.select("node", "distance", "source").toDF(
        "animal_id", "ring", "nearest_case_id"
    )


def cluster_outbreaks(shelter: Shelter) -> DataFrame:
    """Cluster diagnoses of the same disease that are linked by animal or room within two weeks.

    Diagnoses are sessionized once by animal and once by room. Each diagnosis links its animal session to its room
    session, so the graph has one edge per diagnosis regardless of room occupancy.
    """
    diagnoses = materialize(_get_diagnoses_with_rooms(shelter), "diagnoses")
    by_animal, by_room = (
        Sessionizer(["disease", key], "day", "day", OUTBREAK_GAP)
        for key in ("animal_id", "room")
    )
    sessionized = by_animal.labelled(
        diagnoses, node=(F.min, "exam_condition_id")
    ).select(*diagnoses.columns, "node")
    sessionized = materialize(sessionized, "chains")
    edges = by_room.labelled(
        sessionized.dropna(subset="room"), room_node=(F.min, "node")
    ).select("node", "room_node")
    clustered = (
        sessionized.join(connected_components(edges), "node", "left")
        .withColumn("cluster_id", F.coalesce("component", "node"))
        .select(
            "exam_condition_id",
            "animal_id",
            "disease",
            "date_time_diagnosed",
            "cluster_id",
        )
    )
    cluster_stats = clustered.groupBy("cluster_id").agg(
        F.count_distinct("animal_id").alias("cluster_animals"),
        F.min("date_time_diagnosed").alias("cluster_start"),
    )
    return hot_key_join(clustered, cluster_stats, ["cluster_id"]).drop(
        "date_time_diagnosed"
    )


def _get_diagnoses_with_rooms(shelter: Shelter) -> DataFrame:
    """Return timestamped infection diagnoses with the animal's ``room`` as of the diagnosis, or null if none."""
    diagnoses = shelter.infections().filter(F.col("date_time_diagnosed").isNotNull())
    room = F.when(
        ~F.col("location").isin(*vocab.NON_ROOM_LOCATIONS), F.col("location_id")
    )
    return (
        AsOfLookup(shelter.moves(), ["animal_id"], "last_updated")
        .join(diagnoses, "date_time_diagnosed", location_id=F.max("location_id"))
        .transform(shelter.with_location, "left")
        .withColumns({"room": room, "day": F.to_date("date_time_diagnosed")})
        .select(
            "exam_condition_id",
            "animal_id",
            "disease",
            "date_time_diagnosed",
            "day",
            "room",
        )
    )


def _build_infectious_periods(diagnoses: DataFrame) -> DataFrame:
    """Return each animal's shedding periods, with its ``word`` index and ``bit`` mask in the source bitset.

    Bits are assigned in order of onset, so the sources that any one animal is exposed to span few words.
    """
    periods = Sessionizer(
        ["animal_id"],
        "first_of_day",
        "last_of_day",
        SHEDDING_BEFORE_DIAGNOSIS + SHEDDING_AFTER_DIAGNOSIS,
    ).merged(diagnoses)
    onsets = diagnoses.groupBy("animal_id").agg(F.min("first_of_day").alias("onset"))
    ranked_onsets = Timeline.by_day([], "onset", "animal_id").running(
        onsets, number=RunningAggregate.total(F.lit(1))
    )
    return periods.join(ranked_onsets, "animal_id").select(
        "animal_id",
        F.expr("number div 64").alias("word"),
        F.expr("shiftleft(1L, int(number & 63))").alias("bit"),
        (F.col("chain_start") - to_interval(SHEDDING_BEFORE_DIAGNOSIS)).alias(
            "start_time"
        ),
        (F.col("chain_end") + to_interval(SHEDDING_AFTER_DIAGNOSIS)).alias("end_time"),
    )


def _aggregate_exposures(contacts: DataFrame, animal_bits: DataFrame) -> DataFrame:
    """Return each animal's first exposure time and distinct counts of source animals (excluding itself) and rooms."""
    agg_exprs = (F.bit_or("bits").alias("bits"), F.min("time").alias("time"))
    other_source_bits = F.col("bits").bitwiseAND(
        F.bitwise_not(F.coalesce("bit", F.lit(0)))
    )
    return (
        contacts.select("animal_id", "location_id", "time", F.inline("sources"))
        .groupBy("animal_id", "word", "location_id")
        .agg(*agg_exprs)
        .groupingSets(
            [["animal_id", "word"], ["animal_id", "location_id"]],
            "animal_id",
            "word",
            "location_id",
        )
        .agg(*agg_exprs)
        .join(animal_bits, ["animal_id", "word"], "left")
        .groupBy("animal_id")
        .agg(
            F.min("time").alias("first_exposure"),
            F.sum(
                F.when(F.col("word").isNotNull(), F.bit_count(other_source_bits))
            ).alias("source_animals"),
            F.count("location_id").alias("rooms"),
        )
    )
