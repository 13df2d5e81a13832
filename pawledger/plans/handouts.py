"""Export the length-of-stay report for its dashboard as two sorted CSV datasets with fixed headers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger.cohorts import stays
from pawledger.functions.dates import MONTH_NAMES
from pawledger.operators.groups import stack
from pawledger.operators.months import MonthRange
from pawledger.operators.skew import measured_join
from pawledger.operators.timeline import RunningAggregate, Timeline
from pawledger.rules import DEFAULT_RULES, Rules
from pawledger.session import run_concurrently
from pawledger.sinks.spreadsheets import write_csv
from pawledger.sources.csv_files import get_cell_by_header, csv_records, read_file_lines
from pawledger.sources.shelter import Shelter

# Dataset names and CSV headers expected by the dashboard.
OUTCOME_DATASET = "los_outcome_data"
IN_CARE_DATASET = "los_nonoutcome_data"
CSV_HEADERS = {
    "animal_id": "animalid",
    "name": "name",
    "species": "species",
    "intake_date": "intakedate",
    "outcome_date": "outcomedate",
    "foster_days": "days_in_foster",
    "total_days": "total_los",
    "shelter_days": "days_in_shelter",
    "cohort": "OutcomeType",
    "report_date": "Reportdate",
    "stay_type": "Type",
}
SORT_COLUMNS = ("report_date", "animal_id", "outcome_date", "intake_date")


def export_length_of_stay(
    shelter: Shelter,
    output_dir: str,
    year: int,
    month: int,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write both year-to-date datasets through ``month``, and return their rows as read back from the files.

    Output goes to ``<output_dir>/current/<name>`` and ``archive/<year>/<month name>/<name>_<year>_<month>``. A rerun
    overwrites the current datasets and that month's archive. Rows are deduplicated. Each returned row has its dataset
    name in ``handout``, a 1-based ``row_position``, and its values in columns named after the lowercased headers.
    """
    spark = shelter.spark
    storage.claim_output_folder(spark, output_dir)
    stays_df = stays.all_stays(
        shelter, MonthRange.year_to_date(date(year, month, 1)), rules
    )
    stays_df = storage.materialize(stays_df.select(*CSV_HEADERS).distinct(), "handout")
    has_outcome = F.col("cohort") == stays.OUTCOMED
    datasets = {
        OUTCOME_DATASET: stays_df.filter(has_outcome),
        IN_CARE_DATASET: stays_df.filter(~has_outcome),
    }

    archive_dir = f"archive/{year}/{MONTH_NAMES[month - 1]}"
    with storage.staging(spark, output_dir) as staging_dir:

        def write_dataset(name: str) -> None:
            for subdir in (
                f"current/{name}",
                f"{archive_dir}/{name}_{year}_{month:02}",
            ):
                write_csv(
                    datasets[name], f"{staging_dir}/{subdir}", SORT_COLUMNS, CSV_HEADERS
                )

        run_concurrently(spark, write_dataset, datasets)
        for subdir in ("current", archive_dir):
            storage.promote_staged_folder(
                spark, f"{staging_dir}/{subdir}", f"{output_dir}/{subdir}", output_dir
            )

    def read_dataset(name: str) -> DataFrame:
        lines_df = read_file_lines(spark.read, f"{output_dir}/current/{name}")
        return _parse_lines_with_positions(lines_df, stays_df.schema).select(
            F.lit(name).alias("handout"), "*"
        )

    return stack(*run_concurrently(spark, read_dataset, datasets))


def _parse_lines_with_positions(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV lines into typed rows with global positions. Uses per-file row counts to avoid sorting all rows."""
    records_df = csv_records(lines_df).dropna(subset="record_number")
    file_counts_df = Timeline([], ["path"]).running(
        records_df.groupBy("path").count(), through=RunningAggregate.total("count")
    )
    joined_df = measured_join(records_df, file_counts_df, ["path"], size="count")
    typed_cols = (
        get_cell_by_header(CSV_HEADERS[field.name])
        .cast(field.dataType)
        .alias(CSV_HEADERS[field.name].lower())
        for field in schema
    )
    return joined_df.select(
        F.expr("through - count + record_number").alias("row_position"), *typed_cols
    )
