"""Data quality checks that flag duplicate, conflicting, misspelled and catch-all records for staff review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import differs, named
from pawledger.functions.dates import days_between, seconds_between
from pawledger.functions.text import folded
from pawledger.operators.groups import first_per_group, stack
from pawledger.operators.skew import hot_key_join
from pawledger.operators.timeline import Timeline
from pawledger.sources.shelter import Shelter

# Tables to scan for catch-all records, mapped to their key columns.
RECORD_KEYS = {
    "history_status": "animal_id",
    "history_location": "animal_id",
    "exam_condition": "animal_id",
    "exam_treatment": "animal_id",
    "clinic_invoice": "animal_code",
}
CATCH_ALL_MIN_PERCENT = 1
SKETCH_BUCKETS = 4096


def repeat_intakes(shelter: Shelter) -> DataFrame:
    """Find duplicate intakes of an animal on the same day, each with the key of the earliest visit to keep."""
    animal_day_keys = ["animal_id", "intake_date"]
    visits = (
        shelter.visits()
        .filter(F.col("intake_time").isNotNull())
        .withColumn("intake_date", F.to_date("intake_time"))
        .select(*animal_day_keys, "intake_time", "in_primary_key", "intake_type")
    )
    first_visits = (
        first_per_group(
            visits,
            animal_day_keys,
            ["intake_time", "in_primary_key"],
            entries=F.count("*"),
        )
        .filter(F.col("entries") > 1)
        .select(
            *animal_day_keys,
            F.col("in_primary_key").alias("kept_key"),
            F.col("intake_type").alias("kept_type"),
        )
    )
    return (
        Timeline(animal_day_keys, ["intake_time", "in_primary_key"])
        .neighbours(
            hot_key_join(visits, first_visits, animal_day_keys),
            "in_primary_key",
            "intake_time",
        )
        .filter(F.col("in_primary_key") != F.col("kept_key"))
        .select(
            "in_primary_key",
            *animal_day_keys,
            "kept_key",
            F.col("previous_in_primary_key").alias("previous_key"),
            seconds_between("previous_intake_time", "intake_time")
            .cast("bigint")
            .alias("seconds_after_previous"),
            differs("intake_type", F.col("kept_type")).alias("type_differs"),
        )
    )


def reconcile_euthanasia(shelter: Shelter) -> DataFrame:
    """Reconcile each animal's euthanasia visit outcomes against the euthanasia register."""
    euthanasia_visits = shelter.visits().filter(
        F.col("outcome_type") == vocab.EUTHANASIA_OUTCOME
    )
    is_visit_row = F.col("outcome_type").isNotNull()
    finding = (
        F.when(F.col("register_rows") == 0, "visit_only")
        .when(F.col("visit_rows") == 0, "register_only")
        .when(F.isnull("days_apart"), "undated")
        .when(F.col("days_apart") == 0, "agreed")
        .otherwise("dates_differ")
    )
    return (
        stack(euthanasia_visits, shelter.register(vocab.EUTHANASIA_RECORD))
        .groupBy("animal_id")
        .agg(
            F.count_if(is_visit_row).alias("visit_rows"),
            F.count_if(~is_visit_row).alias("register_rows"),
            F.min("outcome_time").alias("visit_time"),
            F.min("record_time").alias("register_time"),
        )
        .withColumn("days_apart", days_between("visit_time", "register_time"))
        .withColumn("finding", finding)
    )


def find_label_variants(shelter: Shelter) -> DataFrame:
    """Find label spellings that differ only in case or whitespace padding, each with the most frequent variant."""
    sources_by_field = {
        "intake_type": shelter.visits(),
        "outcome_type": shelter.visits(),
        "medication": shelter.table("exam_treatment"),
        "condition": shelter.diagnoses(),
        "location": shelter.with_location(shelter.table("history_location")),
    }
    spellings = stack(
        *(
            df.select(F.lit(field).alias("field_name"), F.col(field).alias("spelling"))
            for field, df in sources_by_field.items()
        )
    )
    variant_window = Window.partitionBy("field_name", "folded")
    most_frequent_spelling = F.min_by(
        "spelling", F.struct(-F.col("row_count"), "spelling")
    ).over(variant_window)
    return (
        spellings.filter(F.col("spelling").isNotNull())
        .groupBy("field_name", "spelling")
        .agg(folded("spelling").alias("folded"), F.count("*").alias("row_count"))
        .withColumns(
            {
                "usual_spelling": most_frequent_spelling,
                "variants": F.count("*").over(variant_window),
            }
        )
        .filter(F.col("variants") > 1)
        .drop("variants")
    )


def find_catch_all_records(shelter: Shelter) -> DataFrame:
    """Find heavy-hitter keys, such as group animals and counter sales, that hold at least 1% of a table's rows.

    The first pass counts rows in a fixed number of hash buckets, like one row of a count-min sketch. A bucket's
    count is an upper bound for every key in it, so the second pass only counts keys in the few heavy buckets.
    Counting every key directly would shuffle one row per animal.
    """

    def read_bucketed_keys(table: str, key_col: str) -> DataFrame:
        columns = {
            "table_name": F.lit(table),
            "cell": F.pmod(F.xxhash64(key_col), F.lit(SKETCH_BUCKETS)),
            "record_key": F.col(key_col).cast("string"),
        }
        return (
            shelter.table(table)
            .filter(F.col(key_col).isNotNull())
            .select(*named(columns))
        )

    def is_heavy_hitter(count_col: str) -> Column:
        return F.col(count_col) * 100 >= F.col("table_rows") * CATCH_ALL_MIN_PERCENT

    bucketed_keys = stack(
        *(read_bucketed_keys(table, key_col) for table, key_col in RECORD_KEYS.items())
    )
    heavy_buckets = (
        bucketed_keys.groupBy("table_name", "cell")
        .agg(F.count("*").alias("cell_rows"))
        .withColumn(
            "table_rows", F.sum("cell_rows").over(Window.partitionBy("table_name"))
        )
        .filter(is_heavy_hitter("cell_rows"))
    )
    # Safe to broadcast: at most 100 buckets per table can each hold 1% of its rows.
    return (
        bucketed_keys.join(F.broadcast(heavy_buckets), ["table_name", "cell"])
        .groupBy("table_name", "record_key")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.max("table_rows").alias("table_rows"),
        )
        .filter(is_heavy_hitter("estimated_rows"))
    )
