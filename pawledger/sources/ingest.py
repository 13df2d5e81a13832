"""Ingest the clinic's exports into typed tables and quarantine invalid records.

Valid records go to ``<target_dir>/table=accepted``. Rejected ones go to ``table=quarantine`` with their source file,
record number and ``reject_reason``. Both are partitioned by export, and reloading an export replaces its rows in both.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger import storage
from pawledger.cohorts.clinic import staff
from pawledger.functions.columns import first_match
from pawledger.functions.dates import ISO_TIME_FORMAT, parse_date, parse_time
from pawledger.operators.groups import stack
from pawledger.operators.skew import measured_join
from pawledger.sinks.partitions import replace_partitions
from pawledger.sources.csv_files import get_cell_by_header
from pawledger.sources.exports import (
    SOURCE_FILE_PARTITION_PREFIX,
    INVOICE_EXPORT,
    PATIENT_EXPORT,
    ExportSpec,
    export_name,
    source_file,
)
from pawledger.sources.schemas import QUARANTINE

ACCEPTED = "accepted"

# Required columns, mapped to their reject reasons. The first null column determines the reason.
REQUIRED_INVOICE_COLUMNS = {
    "invoice_time": "bad_date",
    "product_name": "no_product",
    "staff": "no_staff",
}
REQUIRED_PATIENT_COLUMNS = {"animal_code": "no_code"}

# The date formats that the clinic's software can be set to, in order of preference.
DATE_FORMATS = (
    ISO_TIME_FORMAT,
    "yyyy-MM-dd",
    "MM/dd/yyyy HH:mm",
    "dd/MM/yyyy HH:mm",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
)


def ingest_invoices(
    spark: SparkSession,
    exports_dir: str,
    target_dir: str,
    date_format: str = ISO_TIME_FORMAT,
) -> DataFrame:
    """Ingest every invoice export in a folder and return all rows in the target after the load."""
    derived_columns = {
        "invoice_time": parse_time("invoice_date", date_format),
        "staff": staff(),
    }
    records_df = INVOICE_EXPORT.records(spark, exports_dir).withColumns(derived_columns)
    return _load_exports(
        INVOICE_EXPORT, records_df, REQUIRED_INVOICE_COLUMNS, exports_dir, target_dir
    )


def ingest_patients(
    spark: SparkSession, exports_dir: str, target_dir: str
) -> DataFrame:
    """Ingest every patient export in a folder and return all rows in the target after the load."""
    records_df = PATIENT_EXPORT.records(spark, exports_dir).withColumn(
        "last_visit_date", parse_date("last_visit")
    )
    return _load_exports(
        PATIENT_EXPORT, records_df, REQUIRED_PATIENT_COLUMNS, exports_dir, target_dir
    )


def ingest_invoices_with_format_detection(
    spark: SparkSession,
    exports_dir: str,
    target_dir: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Ingest invoice exports, detecting the date format of each file, and return a per-file report.

    The detected format is the one that parses the most dates in the file, with ties going to the first listed. Records
    that parse with it are accepted into ``<target_dir>/lines``. The report is written to ``<target_dir>/files``, with
    one row per file: counts of missing headers and of total, ragged and dated records, the detected format, and the
    earliest and latest timestamps.
    """
    storage.claim_output_folder(spark, target_dir)
    records_df = INVOICE_EXPORT.records(spark, exports_dir)
    # Spark's readers skip zero-byte files, so add the file listing to ensure every file appears in the report.
    path_rows = [
        (path,)
        for path in INVOICE_EXPORT.paths(spark, exports_dir)
        if not path.rpartition("/")[2].startswith(SOURCE_FILE_PARTITION_PREFIX)
    ]
    report_df = _build_file_report(
        stack(records_df, spark.createDataFrame(path_rows, "path string")), date_formats
    )
    report_df = storage.replace_parquet(report_df, f"{target_dir}/files", target_dir)

    invoice_time = first_match(
        (F.col("date_format") == fmt, parse_time("invoice_date", fmt))
        for fmt in date_formats
    )
    joined_df = measured_join(
        records_df,
        report_df.select("path", "date_format", "records"),
        ["path"],
        size="records",
    )
    parsed_df = joined_df.drop("records").withColumn("invoice_time", invoice_time)
    _load_exports(
        INVOICE_EXPORT,
        parsed_df,
        {"invoice_time": "bad_date"},
        exports_dir,
        f"{target_dir}/lines",
    )
    return report_df


def _build_file_report(records_df: DataFrame, date_formats: Sequence[str]) -> DataFrame:
    is_record = F.col("record_number").isNotNull()
    is_ragged = is_record & (F.size("cells") != F.size("header"))
    with_date_df = records_df.withColumn(
        "date",
        F.when(
            is_record & ~is_ragged,
            get_cell_by_header(INVOICE_EXPORT.headings["invoice_date"]),
        ),
    )

    def score_format(index: int, fmt: str) -> Column:
        parsed_time = F.col("times")[index]
        return F.struct(
            F.count(parsed_time).alias("dated_records"),
            F.lit(-index).alias("preference"),
            F.when(F.count(parsed_time) > 0, fmt).alias("date_format"),
            F.min(parsed_time).alias("first_time"),
            F.max(parsed_time).alias("last_time"),
        )

    return (
        with_date_df.withColumn(
            "times", F.array(*(parse_time("date", fmt) for fmt in date_formats))
        )
        .groupBy("path")
        .agg(
            F.coalesce(
                F.max(F.array_size("missing_headings")),
                F.lit(len(INVOICE_EXPORT.headings)),
            ).alias("missing_headings"),
            F.count_if(is_record).alias("records"),
            F.count_if(is_ragged).alias("ragged_records"),
            F.array_max(
                F.array(
                    *(
                        score_format(*indexed_format)
                        for indexed_format in enumerate(date_formats)
                    )
                )
            ).alias("best"),
        )
        .select(
            "path",
            source_file().alias("source_file"),
            "missing_headings",
            "records",
            "ragged_records",
            "best.date_format",
            "best.dated_records",
            "best.first_time",
            "best.last_time",
        )
    )


def _load_exports(
    export: ExportSpec,
    records_df: DataFrame,
    required_columns: Mapping[str, str],
    exports_dir: str,
    target_dir: str,
) -> DataFrame:
    spark = records_df.sparkSession
    storage.claim_output_folder(spark, target_dir)
    missing_value_reason = first_match(
        (F.isnull(column), reason) for column, reason in required_columns.items()
    )
    output_df = (
        records_df.dropna(subset="record_number")
        .withColumn("reject_reason", F.coalesce("fault", missing_value_reason))
        .withColumn(
            "table", F.when(F.isnull("reject_reason"), ACCEPTED).otherwise(QUARANTINE)
        )
        .drop("header", "cells", "missing_headings", "fault")
    )
    incoming_exports = set(map(export_name, export.paths(spark, exports_dir)))
    existing_partitions = storage.find(spark, f"{target_dir}/table=*/source_file=*")
    stale_partitions = [
        partition
        for partition in existing_partitions
        if export_name(partition) in incoming_exports
    ]
    replace_partitions(
        output_df, target_dir, ["table", "source_file"], stale_partitions
    )
    return (
        spark.read.schema(output_df.schema)
        .parquet(target_dir)
        .select(*output_df.columns)
        .drop("table")
    )
