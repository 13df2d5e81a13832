"""Check that a hot key with a third of all rows is spread across tasks and that scans read only the required data."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from pawledger import MonthRange, Shelter, plain_sql
from pawledger.analytics import (
    census,
    contacts,
    diagnoses,
    estimates,
    histories,
    housing,
    stages,
    surgical_quality,
)
from pawledger.analytics.infection_care import case_treatments, stay_comparison
from pawledger.audits import attrition, chart_review, entries
from pawledger.cohorts import clinic, infection, kittens, stays, surgery, waits
from pawledger.cohorts.surgical_records import build_surgical_records
from pawledger.models import risks
from pawledger.operators.asof import AsOfLookup
from pawledger.operators.graph import connected_components
from pawledger.operators.intervals import build_overlap_hubs, with_start_ranks
from pawledger.operators.nearby import RangeLookup, RangeAggregate
from pawledger.operators.skew import ROWS_PER_SALT, hot_key_join, filter_by_cohort
from pawledger.operators.timeline import Timeline
from pawledger.plans.reports import run_reports
from pawledger.sources.schemas import TABLES
from pawledger.storage import new_scratch_path
from pawledger.stores.by_animal import AnimalTables
from pawledger.stores.visit_care import care_by_visit
from pawledger.vocabulary import DISEASES
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.plans import (
    intercept_writes,
    get_executed_plan,
    count_shuffled_rows,
    count_table_scans,
    measure_shuffle_sizes,
)
from tests.support.records import Records

NUM_ROWS = 30_000
NUM_PARTITIONS = 16
SPRING = MonthRange(date(2025, 3, 1), date(2025, 5, 1))

JOBS = {
    "infection cases": infection.cases,
    "population at risk": lambda shelter: infection.population(shelter, SPRING),
    "kittens": lambda shelter: kittens.mortality_rows(shelter, SPRING),
    "stays": lambda shelter: stays.all_stays(shelter, SPRING),
    "surgeries": lambda shelter: surgery.performed(build_surgical_records(shelter)),
    "surgery register": surgery.register,
    "stay quantiles": estimates.stay_quantiles,
    "stay length": lambda shelter: risks.predict_length_of_stay(
        shelter, MonthRange.single(SPRING.last)
    ),
    "complication risk": lambda shelter: risks.predict_complication_risk(
        shelter, MonthRange.single(SPRING.last)
    ),
    "clinic": lambda shelter: clinic.complications(
        clinic.surgeries(shelter.table("clinic_invoice")),
        shelter.table("clinic_animal"),
    ),
    "waits": waits.waits,
    "timeline": histories.timeline,
    "treatment context": histories.treatment_context,
    "occupancy": housing.peak_occupancy,
    "transitions": stages.transitions,
    "episodes": diagnoses.episodes,
    "follow-up": surgical_quality.follow_up,
    "census": lambda shelter: census.daily_census(shelter, SPRING),
    "repeat intakes": entries.repeat_intakes,
    "attrition": attrition.visit_fates,
    "case treatments": case_treatments,
    "stay comparison": stay_comparison,
    "visit care": lambda shelter: care_by_visit(
        AnimalTables.store(
            shelter, new_scratch_path(shelter.spark, "care"), buckets=NUM_PARTITIONS
        )
    ),
}


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> Shelter:
    """Generate 90 days of skewed events: animal 0 has a third of each table's rows and room 0 a third of all moves."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    records = Records()

    def random_int(upper_bound: int, seed: int):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(upper_bound))

    def random_code(kind: str, *labels: str):
        return F.get(
            F.lit([records.code(kind, label) for label in labels]),
            random_int(len(labels), 1).cast("int"),
        )

    event_time = F.lit(SPRING.first).cast("timestamp_ntz") + F.make_dt_interval(
        mins=random_int(90 * 24 * 60, 2).cast("int")
    )
    column_overrides = {
        "animal_id": F.when(random_int(3, 3) == 0, 0).otherwise(
            random_int(NUM_ROWS // 3, 4)
        ),
        "animal_code": F.when(random_int(3, 3) == 0, 0).otherwise(
            random_int(NUM_ROWS // 3, 4)
        ),
        "product_name": F.lit("Spay"),
        "location_id": F.when(random_int(3, 5) == 0, 0).otherwise(random_int(200, 6)),
        "species_id": random_code("species", "Cat"),
        "condition_id": random_code(
            "condition", "URI, feline", "Surgical complication"
        ),
        "stage_id": random_code("stage", "Evaluate", "Released"),
        "site_id": random_code("site", "Main Shelter"),
        "status_id": random_code("operation_status", "Completed"),
        "status": F.when(random_int(2, 7) == 0, "A").otherwise("I"),
        "tout_date_created": event_time + F.expr("INTERVAL 9 DAYS"),
        "intake_type": F.lit("Stray"),
        "outcome_type": F.lit("Died"),
        "record_type": F.lit("Adoption"),
        "medication": F.lit("Orchidectomy"),
    }
    data_dir = records.write(tmp_path_factory.mktemp("crowded"))

    def generate_table(name: str):
        def generate_column(field):
            default = (
                event_time
                if field.dataType.typeName() == "timestamp_ntz"
                else F.col("id")
            )
            value = (
                F.col("id")
                if field.name == TABLES[name].key
                else column_overrides.get(field.name, default)
            )
            return value.cast(field.dataType).alias(field.name)

        return session.range(NUM_ROWS, numPartitions=2).select(
            *map(generate_column, TABLES[name].schema)
        )

    generated_tables = {
        name: generate_table(name) for name in TABLES if name != "ref_code"
    }
    return Shelter.from_folder(session, data_dir).with_tables(**generated_tables)


def max_partition_share(job, *args) -> float:
    """Return the job's largest shuffle partition as a fraction of its largest shuffle, including intermediate writes."""
    shuffle_sizes = []
    with intercept_writes(lambda df: shuffle_sizes.extend(measure_shuffle_sizes(df))):
        shuffle_sizes.extend(measure_shuffle_sizes(job(*args)))
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


def test_plain_repartition_by_animal_is_skewed(crowded):
    assert (
        max_partition_share(crowded.table("history_status").repartition, "animal_id")
        > 4 / NUM_PARTITIONS
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_spreads_hot_key_across_partitions(crowded, job):
    assert max_partition_share(JOBS[job], crowded) < 2 / NUM_PARTITIONS


def test_timeline_splits_hot_key_with_single_day_or_sparse_ids(crowded):
    same_day_expr = "timestamp_ntz'2025-03-01' + make_dt_interval(0, 0, 0, id) AS time"
    events_df = crowded.spark.range(NUM_ROWS).selectExpr(
        "id div 1000000 AS key", same_day_expr, "xxhash64(id) AS sparse_id"
    )
    # A single key holds every row here, and its segments are hash-partitioned across tasks.
    for timeline in (
        Timeline.by_day(["key"], "time"),
        Timeline(["key"], ["sparse_id"]),
    ):
        assert (
            max_partition_share(timeline.neighbours, events_df, "time")
            < 5 / NUM_PARTITIONS
        )


def test_non_skewed_animal_events_are_shuffled_once(spark_at_scale, records, tmp_path):
    num_animals, doses_per_animal = 50, 20
    for animal in [records.animal() for _ in range(num_animals)]:
        for day in range(1, doses_per_animal + 1):
            records.treatment(animal, "Doxycycline", f"2025-03-{day:02}")
    shelter = Shelter.from_folder(spark_at_scale, records.write(tmp_path))
    assert (
        count_shuffled_rows(lambda: histories.timeline(shelter))
        == num_animals * doses_per_animal
    )


@pytest.mark.parametrize("hot_animal", [7, None])
def test_timeline_matches_sql_for_skewed_and_non_skewed_animals(
    spark_at_scale, records, tmp_path, hot_animal
):
    for animal in (7, 8, None):
        for _ in range(2):
            records.visit(animal, "2025-03-02", "2025-03-05", None)
            records.move(animal, None, "2025-03-02")
            records.treatment(animal, "Doxycycline", None)
        for i in range(2 * ROWS_PER_SALT if animal == hot_animal else 20):
            medication = ["Doxycycline", "Meloxicam", None][i % 3]
            records.treatment(
                animal, medication, f"2025-03-{1 + i % 5:02} {i % 2:02}:00"
            )
    data_dir = records.write(tmp_path)
    events_df = histories.timeline(Shelter.from_folder(spark_at_scale, data_dir))
    assert "rangepartitioning" in get_executed_plan(events_df)
    assert assert_matches_sql(
        events_df, plain_sql.statement("animal_timeline"), data_dir
    ) == (30 + 3) + 2 * (20 + 3)


def test_hot_key_join_spreads_duplicate_rows_across_partitions(crowded):
    skewed_df = crowded.spark.range(
        NUM_ROWS, numPartitions=4 * NUM_PARTITIONS
    ).selectExpr("id div 1000000 AS key")
    joined_df = hot_key_join(skewed_df, crowded.spark.range(1).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 4


def test_connected_components_spreads_star_graph_edges_across_partitions(crowded):
    edges_df = crowded.spark.range(1, 4 * NUM_ROWS).selectExpr(
        "0L AS centre", "shiftrightunsigned(xxhash64(id), 1) AS leaf"
    )
    assert max_partition_share(connected_components, edges_df) < 3 / NUM_PARTITIONS
    sizes_df = (
        connected_components(edges_df).groupBy("component", "component_size").count()
    )
    assert collect_sorted_rows(sizes_df) == [(0, 4 * NUM_ROWS, 4 * NUM_ROWS)]


@pytest.mark.parametrize(
    "look_up",
    [
        lambda events_df, probes_df: AsOfLookup(events_df, ["key"], "time").join(
            probes_df, "asked", found=F.max("value")
        ),
        lambda events_df, probes_df: RangeLookup(events_df, ["key"], "time").join(
            probes_df, "asked", found=RangeAggregate(F.max, "value")
        ),
    ],
    ids=["as of", "nearby"],
)
def test_probes_with_same_key_and_timestamp_are_spread_across_partitions(
    crowded, look_up
):
    key_expr = "if(id = 0, NULL, 7) AS key"
    noon_expr = "timestamp_ntz'2025-03-01 12:00:00'"
    events_df = crowded.spark.range(2).selectExpr(
        key_expr, f"{noon_expr} AS time", "42 AS value"
    )
    probes_df = crowded.spark.range(4 * NUM_ROWS).selectExpr(
        "xxhash64(id) AS probe", key_expr, f"{noon_expr} AS asked"
    )
    assert max_partition_share(look_up, events_df, probes_df) < 3 / NUM_PARTITIONS
    assert collect_sorted_rows(
        look_up(events_df, probes_df).groupBy("key", "found").count()
    ) == [(None, None, 1), (7, 42, 4 * NUM_ROWS - 1)]


def test_joined_row_count_scales_near_linearly_with_room_occupancy(spark):
    def count_joined_rows(num_animals: int) -> int:
        start_expr = "timestamp_ntz'2025-03-01' + make_dt_interval(0, 0, int(id))"
        intervals_df = spark.range(num_animals).selectExpr(
            "id AS animal_id",
            "0 AS location_id",
            f"{start_expr} AS start_time",
            f"{start_expr} + INTERVAL 9 DAYS AS end_time",
            "explode(array(NULL, id div 64)) AS word",
            "shiftleft(1L, int(id % 64)) AS bit",
        )
        members_df = intervals_df.withColumn(
            "member", F.struct("animal_id", "start_time", "word", "bit")
        )
        hubs_df = build_overlap_hubs(
            with_start_ranks(members_df, "location_id", "member"),
            "location_id",
            "member",
        )
        return contacts.aggregate_contacts_by_block(
            hubs_df.select("member.*", "hub", "side")
        ).count()

    assert 2 < count_joined_rows(2000) / count_joined_rows(1000) < 2.3


@pytest.mark.parametrize(
    ("reports", "scans"),
    [
        (
            ["surgery", "dental"],
            {
                "exam_treatment": 1,
                "exam_condition": 1,
                "history_location": 1,
                "animal": 1,
            },
        ),
        (
            ["stay"],
            {
                "history_status": 1,
                "history_location": 1,
                "txn_visit": 2,
                "outcome_record": 1,
                "animal": 1,
            },
        ),
    ],
)
def test_reports_share_table_scans(awkward, tmp_path, reports, scans):
    scan_counts = []
    with intercept_writes(lambda df: scan_counts.append(count_table_scans(df))):
        run_reports(reports, awkward, str(tmp_path), 2025, 9)
    assert {table: sum(scan_counts, Counter())[table] for table in scans} == scans


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        ("kitten", {"txn_visit": 1, "outcome_record": 1}),
        ("stay", {"history_location": 1}),
        ("surgery", {"history_location": 1}),
        ("wait", {"exam_treatment": 1}),
    ],
)
def test_reports_scan_large_history_tables_once(
    awkward_at_scale, tmp_path, report, scans
):
    scan_counts = []
    with intercept_writes(lambda df: scan_counts.append(count_table_scans(df))):
        run_reports([report], awkward_at_scale, str(tmp_path), 2025, 9)
    assert {table: sum(scan_counts, Counter())[table] for table in scans} == scans


def test_compact_population_shares_rows_across_diseases(awkward):
    compact_df = infection.population(awkward, SPRING, compact=True)
    full_df = infection.population(awkward, SPRING)
    assert 0 < compact_df.count() < full_df.count() / 3
    for disease in DISEASES:
        expanded_df = infection.expand_at_risk_population(compact_df, [disease])
        assert Counter(expanded_df.collect()) == Counter(
            infection.population(awkward, SPRING, [disease]).collect()
        )


def test_approximate_cohort_filter_keeps_null_keys_and_duplicate_rows(spark_at_scale):
    input_df = spark_at_scale.range(6000).selectExpr("nullif(id div 3, 0) AS key")
    cohort_df = spark_at_scale.range(200).selectExpr("nullif(id div 2, 0) AS key")
    filtered_df = filter_by_cohort(input_df, cohort_df, "key", exact=False)
    key_counts = Counter(key for (key,) in filtered_df.collect())
    assert {None, *range(1, 100)} <= set(key_counts) and len(key_counts) < 200
    assert set(key_counts.values()) == {3}
    assert not measure_shuffle_sizes(filtered_df)


@pytest.mark.parametrize("job", [stays.all_stays, waits.waits])
def test_animals_outside_report_period_are_filtered_before_shuffle(
    spark_at_scale, records, tmp_path, job
):
    num_departed = 2000
    for year in [2025, *[2023] * num_departed]:
        animal = records.animal()
        records.visit(animal, f"{year}-03-03", f"{year}-03-20", "Adoption")
        records.treatment(animal, "Orchidectomy", f"{year}-03-10")
        records.status(animal, "Evaluate", f"{year}-03-04")
    shelter = Shelter.from_folder(spark_at_scale, records.write(tmp_path))
    assert job(shelter, SPRING).count() == 1
    assert count_shuffled_rows(lambda: job(shelter, SPRING)) < num_departed / 10


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = get_executed_plan(
        infection.cases(Shelter.from_folder(session, awkward_dir), SPRING)
    )
    scan_match = re.search(
        r"FileScan parquet \[(.*?)\].*txn_visit.*PushedFilters: (.*)", plan
    )
    assert re.findall(r"(\w+)#", scan_match[1]) == [
        "animal_id",
        "intake_type",
        "tin_date_created",
    ]
    assert (
        "In(intake_type" in scan_match[2]
        and "GreaterThanOrEqual(tin_date_created,2024-03-01" in scan_match[2]
    )


def test_review_sample_applies_group_limit_before_shuffle(awkward):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(chart_review.draw_review_sample(awkward)),
    )
