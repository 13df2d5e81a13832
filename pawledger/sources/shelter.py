"""Access to the shelter's source tables and the base views shared by many jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import MAXYEAR, MINYEAR
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger import vocabulary as vocab
from pawledger.functions.columns import first_match
from pawledger.functions.dates import month_of
from pawledger.functions.text import full_name
from pawledger.operators.bloom import BloomFilter
from pawledger.operators.densify import build_grid
from pawledger.operators.months import ALL_MONTHS, MonthRange
from pawledger.operators.skew import hot_key_join
from pawledger.sources.schemas import BUCKET, TABLES, Table

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class Shelter:
    """Storage-independent access to the source tables.

    Attributes:
        spark: The session used to read the tables.
        load: Returns the DataFrame for a table name.
        is_small: Returns whether a table is known to be small enough to broadcast.
    """

    spark: SparkSession
    load: Callable[[str], DataFrame]
    is_small: Callable[[str], bool]

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, check_schemas: bool = False
    ) -> Shelter:
        """Read tables from ``<folder>/<table>.parquet``, either raw extracts or landed tables partitioned by month.

        With ``check_schemas``, a table whose files lack a declared column raises ``SchemaError`` instead of
        returning nulls for that column. The check costs one small Spark job per table.
        """

        @cache
        def load(name: str) -> DataFrame:
            table = TABLES[name]
            if check_schemas:
                table.check(_read_stored_schema(spark, table, folder))
            return spark.read.schema(table.schema).parquet(table.path_in(folder))

        @cache
        def is_small(name: str) -> bool:
            return (
                storage.size_in_bytes(spark, TABLES[name].path_in(folder))
                <= BROADCAST_LIMIT_BYTES
            )

        return cls(spark, load, is_small)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> Shelter:
        """Create a ``Shelter`` from DataFrames of any source, keyed by table name."""

        def raise_missing_table(name: str) -> DataFrame:
            raise KeyError(f"This job also reads the table {name}.")

        return cls(spark, raise_missing_table, lambda name: False).with_tables(**frames)

    def with_tables(self, **frames: DataFrame) -> Shelter:
        """Return a copy with the given tables overridden, for example by a single batch or a stream."""
        for name, df in frames.items():
            TABLES[name].check(df.schema)
        return Shelter(
            self.spark,
            lambda name: frames[name] if name in frames else self.load(name),
            lambda name: name not in frames and self.is_small(name),
        )

    def sieved(self, cohort: DataFrame, *tables: str) -> Shelter:
        """Return a copy with ``tables`` prefiltered by a Bloom filter, dropping most animals outside ``cohort``.

        The filter keeps either all or none of an animal's rows and needs no shuffle. A per-animal job that only reports
        on the cohort therefore produces the same results with less work. Filtering is skipped if all tables are small.
        """
        if all(storage.all_inputs_fit_broadcast(self.load(name)) for name in tables):
            return self
        bloom_filter = BloomFilter.of(cohort.select("animal_id"))
        return self.with_tables(
            **{name: bloom_filter.split(self.load(name))[0] for name in tables}
        )

    def table(self, name: str, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return a whole table, or the rows of an event table whose event time falls within ``months``.

        For a landed table, only the partitions of those months are read.
        """
        table, df = TABLES[name], self.load(name)
        if months != ALL_MONTHS:
            df = df.filter(months.covers(table.event_time))
            if BUCKET in df.columns:
                df = df.filter(months.covers(F.col(BUCKET).try_cast("date")))
        return df.select(*table.schema.names)

    def table_of_months(self, name: str, months: DataFrame) -> DataFrame:
        """Filter an event table to the months in the ``month`` column of ``months``, each given as any of its days.

        The months are not literals in the plan, so Spark applies dynamic partition pruning to a landed table. The
        number of distinct months is bounded by the calendar, which also bounds the broadcast size.
        """
        table, df = TABLES[name], self.load(name)
        months_df = storage.materialize(
            months.select(month_of("month").alias("_month")).distinct(), "months"
        )
        # Dynamic partition pruning needs a filter on the other join side, and only a file source keeps it in the plan.
        months_df = months_df.filter(F.year("_month").between(MINYEAR, MAXYEAR))
        event_month = (
            F.col(BUCKET).try_cast("date")
            if BUCKET in df.columns
            else month_of(table.event_time)
        )
        return df.join(
            F.broadcast(months_df), event_month == F.col("_month"), "left_semi"
        ).select(*table.schema.names)

    def with_label(
        self, rows: DataFrame, code: str, name: str, how: str = "inner"
    ) -> DataFrame:
        """Add the label for the ID in column ``code`` as column ``name``. Unmatched rows are dropped by default."""
        labels_df = self.table("ref_code").select(
            F.col("code_id").alias(code), F.col("label").alias(name)
        )
        return self._join_codes(rows, labels_df, code, how)

    def with_person(
        self, rows: DataFrame, person_id_column: str, name: str
    ) -> DataFrame:
        """Add the full name, if any, of the staff member in ``person_id_column`` as column ``name``."""
        staff_df = self.table("ref_code").select(
            F.col("code_id").alias(person_id_column),
            full_name("name_first", "name_last").alias(name),
        )
        return self._join_codes(rows, staff_df, person_id_column, "left")

    def with_location(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``location`` for each ``location_id``. Unmatched rows are dropped by default.

        The location table grows with the shelter, and the join key is skewed because all foster homes share one ID.
        """
        locations_df = self.table("ref_locations")
        if self.is_small("ref_locations"):
            return rows.join(F.broadcast(locations_df), "location_id", how)
        if rows.isStreaming:
            # A stream's keys cannot be counted up front to detect skew, but its micro-batches are bounded.
            return rows.join(locations_df, "location_id", how)
        return hot_key_join(rows, locations_df, ["location_id"], how)

    def animals(self, *species: str) -> DataFrame:
        """Return animals of the given species, or of any known species if none is given."""
        animals_df = self.with_label(
            self.table("animal"), "species_id", "species"
        ).drop("species_id")
        return (
            animals_df.filter(F.col("species").isin(*species))
            if species
            else animals_df
        )

    def animals_of_known_age(self, *species: str) -> DataFrame:
        """Return the ``animals`` with a non-null ``birth_date``."""
        birth_date = F.to_date("date_of_birth").alias("birth_date")
        known_age_df = self.animals(*species).filter(F.col("date_of_birth").isNotNull())
        return known_age_df.select("animal_id", "name", "species", birth_date)

    def visits(self, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return visits of any type, each spanning ``intake_time`` to ``outcome_time``."""
        column_renames = {
            "tin_date_created": "intake_time",
            "tout_date_created": "outcome_time",
        }
        return self.table("txn_visit", months).withColumnsRenamed(column_renames)

    def intakes(self, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return the ``visits`` that brought an animal into the shelter's care."""
        return self.visits(months).filter(
            F.col("intake_type").isin(*vocab.SHELTER_INTAKES)
        )

    def register(self, record_type: str, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return the outcome records of the given ``record_type`` (adoption or euthanasia)."""
        records_df = self.table("outcome_record", months)
        return records_df.filter(F.col("record_type") == record_type).drop(
            "record_type"
        )

    def diagnoses(
        self, conditions: Collection[str] = (), months: MonthRange = ALL_MONTHS
    ) -> DataFrame:
        """Return diagnoses of the given conditions, or of any known one. ``months`` filters on ``date_created``."""
        diagnoses_df = self.with_label(
            self.table("exam_condition", months), "condition_id", "condition"
        )
        return (
            diagnoses_df.filter(F.col("condition").isin(*conditions))
            if conditions
            else diagnoses_df
        )

    def infections(
        self,
        diseases: Collection[vocab.Disease] = vocab.DISEASES,
        months: MonthRange = ALL_MONTHS,
    ) -> DataFrame:
        """Return the ``diagnoses`` of the given diseases, with ``disease`` and ``incubation_days`` columns added."""
        disease_predicates = {
            disease: F.col("condition").isin(*disease.conditions)
            for disease in diseases
        }
        disease_columns = {
            "disease": first_match(
                (predicate, disease.name)
                for disease, predicate in disease_predicates.items()
            ),
            "incubation_days": first_match(
                (predicate, disease.incubation_days)
                for disease, predicate in disease_predicates.items()
            ),
        }
        conditions = [
            condition for disease in diseases for condition in disease.conditions
        ]
        return self.diagnoses(conditions, months).withColumns(disease_columns)

    def surgeries(
        self, months: MonthRange = ALL_MONTHS, also: Collection[str] = ()
    ) -> DataFrame:
        """Return treatments that have a timestamp and pass the ``reported`` surgery filter."""
        treatments = self.table("exam_treatment", months).filter(
            F.col("status_date_time").isNotNull()
        )
        return self.reported(treatments, "medication", also)

    def reported(
        self, treatments: DataFrame, name: str, also: Collection[str] = ()
    ) -> DataFrame:
        """Filter to treatments whose column ``name`` matches a surgery in the code table or a value in ``also``."""
        return self._join_codes(
            treatments, self.surgery_names(also).toDF(name), name, "left_semi"
        )

    def with_surgery_flag(
        self, treatments: DataFrame, also: Collection[str] = ()
    ) -> DataFrame:
        """Add an ``is_surgery`` flag that is true where ``medication`` is one of the ``surgery_names``."""
        surgery_names_df = (
            self.surgery_names(also)
            .distinct()
            .toDF("medication")
            .withColumn("is_surgery", F.lit(True))
        )
        return self._join_codes(
            treatments, surgery_names_df, "medication", "left"
        ).fillna({"is_surgery": False})

    def surgery_names(self, also: Collection[str] = ()) -> DataFrame:
        """Return the ``label`` of each surgery in the code table, plus those in ``also``. May contain duplicates."""
        names_df = (
            self.table("ref_code").filter(F.col("kind") == "surgery").select("label")
        )
        if not also:
            return names_df
        return names_df.union(
            build_grid(self.spark, label=also).select(
                F.col("label").cast(names_df.schema["label"].dataType)
            )
        )

    def stages(self, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return status history rows that have a timestamp and a known ``stage``."""
        history_df = self.table("history_status", months).filter(
            F.col("last_updated").isNotNull()
        )
        return self.with_label(history_df, "stage_id", "stage")

    def moves(self, months: MonthRange = ALL_MONTHS) -> DataFrame:
        """Return location history rows that have a timestamp and a known ``location``."""
        history_df = self.table("history_location", months).filter(
            F.col("last_updated").isNotNull()
        )
        return self.with_location(history_df)

    def _join_codes(
        self, rows: DataFrame, codes_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Join a subset of the code table, broadcasting it if known to be small. Otherwise Spark picks the strategy."""
        return rows.join(
            F.broadcast(codes_df) if self.is_small("ref_code") else codes_df, key, how
        )


def _read_stored_schema(spark: SparkSession, table: Table, folder: str) -> StructType:
    """Read a table's schema from its files. An event table landed empty has none, so use the declared schema."""
    try:
        return spark.read.parquet(table.path_in(folder)).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return table.schema
        raise
