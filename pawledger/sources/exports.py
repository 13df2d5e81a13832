"""Read the public clinic's CSV exports, discovered by name in a folder and its immediate subfolders.

An export is either a single file, such as ``Invoice Lines-2025-06-30-2.csv``, or a folder of part files, such as
``source_file=Invoice Lines-2025-06-30.csv``. Large files are split across tasks. Files with any other name are
never opened.

Each line is identified and ordered by its source position, ``place``: its export, part file and record number. The
position is stable however the files are grouped into loads. ``line_id`` encodes the same order as a single number by
counting records across an export's part files. It is unique among the lines that are read together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pawledger import storage
from pawledger.functions.dates import parse_date
from pawledger.sources.csv_files import (
    get_cells_by_index,
    csv_records,
    read_file_lines,
    get_header_indexes,
)
from pawledger.sources.schemas import ID, TABLES, TEXT, SchemaError, Table, build_schema
from pawledger.sources.shelter import Shelter

SOURCE_FILE_PARTITION_PREFIX = "source_file="
BAD_HEADER = "bad_header"
RAGGED_ROW = "ragged"
FAULT_DETAILS_SCHEMA = build_schema(
    path=TEXT, record_number=ID, fault=TEXT, faulty_record=TEXT
)

EXPORT_SUFFIX_PATTERN = r"(\d{4}-\d\d-\d\d)(?:-(\d{1,6})\.csv$)?"
POSITION_TYPE = "struct<export:bigint,part:string,record:bigint>"

# Each date has its own range of line ids. The first quarter is for low-numbered exports, which get billions of ids
# each, the second quarter is for higher-numbered exports, and the rest is for unnumbered exports.
MAX_DAYS = 2**16
IDS_PER_DAY = 2**47
IDS_PER_EXPORT = 2**35
IDS_PER_HIGH_NUMBER = 2**25


@dataclass(frozen=True)
class ExportStream:
    """A stream of text ``lines`` from new files, with a function that parses one micro-batch into table rows."""

    lines: DataFrame
    parse: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ExportSpec:
    """An export type: its target table, its file name glob pattern, and the CSV header name of each column."""

    table: Table
    pattern: str
    headings: Mapping[str, str]

    def records(
        self, spark: SparkSession, folder: str, keep_quoted_empty: bool = False
    ) -> DataFrame:
        """Read all records of this export type, resolving columns by each file's own header, in any order.

        In addition to the table's columns, the result has ``path``, ``record_number``, ``missing_headings`` and
        ``fault``: bad_header, or ragged if the record's cell count differs from the header's. The values of a
        malformed record are null. A file without records yields one row with a null record number.
        """
        if self.paths(spark, folder):
            return self._records(
                read_file_lines(spark.read, self._glob(folder)), keep_quoted_empty
            )
        return self._records(
            storage.empty_dataframe(
                spark, build_schema(path=TEXT, block=ID, line=TEXT)
            ),
            keep_quoted_empty,
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the records as table rows with their ``place``. Raise ``SchemaError`` if a header lacks a column."""
        records_df = self.records(spark, folder).dropna(subset="record_number")
        if (
            bad_header_row := records_df.filter(F.col("fault") == BAD_HEADER)
            .select("source_file", "missing_headings")
            .first()
        ):
            raise SchemaError(
                f"{bad_header_row.source_file}: missing columns {', '.join(bad_header_row.missing_headings)}"
            )
        return records_df.select(*self.table.schema.names, "place")

    def watch(
        self,
        spark: SparkSession,
        folder: str,
        files_per_batch: int = 1000,
        keep_quoted_empty: bool = False,
    ) -> ExportStream:
        """Like ``read``, but return a stream that processes each new file once.

        A malformed record does not fail the stream. It is emitted with null values, and the ``FAULT_DETAILS_SCHEMA``
        columns hold its location, fault type and raw text.
        """

        def parse(lines_df: DataFrame) -> DataFrame:
            return (
                self._records(lines_df, keep_quoted_empty)
                .dropna(subset="record_number")
                .withColumn(
                    "faulty_record",
                    F.when(F.isnotnull("fault"), F.array_join("cells", ",")),
                )
                .select(*self.table.schema.names, "place", *FAULT_DETAILS_SCHEMA.names)
            )

        reader = spark.readStream.options(
            **storage.file_stream_options(files_per_batch)
        )
        return ExportStream(read_file_lines(reader, self._glob(folder)), parse)

    def paths(self, spark: SparkSession, folder: str) -> list[str]:
        """List the matching files and part-file folders, excluding the hidden ones that Spark skips."""
        matched_paths = storage.find(spark, self._glob(folder))
        return [
            path
            for path in matched_paths
            if not path.rpartition("/")[2].startswith(("_", "."))
        ]

    def _glob(self, folder: str) -> str:
        return f"{folder}/{{,{SOURCE_FILE_PARTITION_PREFIX},*/}}{self.pattern}"

    def _records(self, lines_df: DataFrame, keep_quoted_empty: bool) -> DataFrame:
        headings = list(self.headings.values())
        header_columns = {
            "missing_headings": F.array_except(F.lit(headings), "header"),
            "indexes": get_header_indexes([*headings, "line_id"]),
        }
        fault = F.when(F.size("missing_headings") > 0, BAD_HEADER).when(
            F.size("cells") != F.size("header"), RAGGED_ROW
        )
        value_columns = {
            name: F.get("texts", index) for index, name in enumerate(self.headings)
        }
        id_columns = {
            "line_id": F.coalesce(
                "given_id", F.col("ids_after") + F.col("record_number")
            ),
            "place": F.coalesce(
                _position_from_line_id("given_id"),
                F.struct("export", "part", "record_number").cast(POSITION_TYPE),
            ),
        }
        return (
            csv_records(
                lines_df,
                lambda files_df: with_id_ranges(files_df).withColumns(header_columns),
            )
            .withColumn("fault", fault)
            .withColumn(
                "texts",
                F.when(
                    F.isnull("fault"), get_cells_by_index("indexes", keep_quoted_empty)
                ),
            )
            .withColumn("given_id", F.get("texts", len(headings)).try_cast("bigint"))
            .withColumns(id_columns | value_columns)
            .drop("indexes", "texts", "given_id", "ids_after", "export", "part")
        )


# Header names as written by the clinic's software.
INVOICE_EXPORT = ExportSpec(
    TABLES["clinic_invoice"],
    "Invoice Lines-*.csv",
    {
        "invoice_date": "Invoice Date",
        "department": "Department",
        "business_name": "Business Name",
        "animal_code": "Animal Code",
        "patient_name": "Patient Name",
        "species": "Species",
        "product_name": "Product Name",
        "staff_member": "Staff Member",
        "case_owner": "Case Owner",
    },
)
PATIENT_EXPORT = ExportSpec(
    TABLES["clinic_animal"],
    "Animals-*.csv",
    {
        "animal_code": "Animal Code",
        "animal_name": "Animal Name",
        "species": "Species",
        "owner_first_name": "Owner First Name",
        "owner_last_name": "Owner Last Name",
        "master_problems": "Master Problems",
        "last_visit": "Last Visit",
    },
)


def with_clinic_exports(shelter: Shelter, folder: str) -> Shelter:
    """Return ``shelter`` with both clinic tables read directly from a folder of exports."""
    for spec in (INVOICE_EXPORT, PATIENT_EXPORT):
        if not spec.paths(shelter.spark, folder):
            raise FileNotFoundError(f"There is no {spec.pattern} in {folder}.")
    tables = {
        spec.table.name: spec.read(shelter.spark, folder)
        for spec in (INVOICE_EXPORT, PATIENT_EXPORT)
    }
    return shelter.with_tables(**tables)


def export_name(path: str) -> str:
    """Return the export name for a file or part-file folder."""
    name = path.rpartition("/")[2]
    return (
        unquote(name.removeprefix(SOURCE_FILE_PARTITION_PREFIX))
        if name.startswith(SOURCE_FILE_PARTITION_PREFIX)
        else name
    )


def source_file() -> Column:
    """Derive the export name from the ``path`` column."""
    partition_value = F.regexp_extract(
        "path", f"/{SOURCE_FILE_PARTITION_PREFIX}([^/]+)/[^/]+$", 1
    )
    decoded_name = F.url_decode(F.replace(partition_value, F.lit("+"), F.lit("%2B")))
    return F.when(partition_value != "", decoded_name).otherwise(
        F.substring_index("path", "/", -1)
    )


def export_date() -> Column:
    """Parse the export date from ``source_file``, or return null if the name has none."""
    return parse_date(F.regexp_extract("source_file", EXPORT_SUFFIX_PATTERN, 1))


def with_source_positions(lines_df: DataFrame) -> DataFrame:
    """Ensure a ``place`` column exists, deriving it from ``line_id`` for lines that were not read from an export."""
    return (
        lines_df
        if "place" in lines_df.columns
        else lines_df.withColumn("place", _position_from_line_id("line_id"))
    )


def with_id_ranges(files_df: DataFrame) -> DataFrame:
    """Add ``source_file``, ``export``, ``part`` and the id offset ``ids_after`` from each ``path`` and ``records`` count.

    ``export`` is the start of the export's id range, derived from the date and number in its name. Within a date,
    unnumbered exports come last, ordered by a hash of their names. Files that share a range are numbered consecutively,
    so ids never collide. Exceeding the capacity of a range raises an error.
    """
    export_number = F.regexp_extract("source_file", EXPORT_SUFFIX_PATTERN, 2).try_cast(
        "bigint"
    )
    is_high_number = export_number >= IDS_PER_DAY // 4 // IDS_PER_EXPORT
    name_hash = F.pmod(
        F.xxhash64("source_file"), F.lit(IDS_PER_DAY // 2 // IDS_PER_EXPORT)
    )
    offset_in_day = F.coalesce(
        F.when(is_high_number, IDS_PER_DAY // 4 + export_number * IDS_PER_HIGH_NUMBER),
        export_number * IDS_PER_EXPORT,
        IDS_PER_DAY // 2 + name_hash * IDS_PER_EXPORT,
    )
    epoch_day = F.least(
        F.greatest(F.unix_date(export_date()), F.lit(0)), F.lit(MAX_DAYS - 1)
    )
    part = F.concat_ws("/", "source_file", F.substring_index("path", "/", -1))

    cumulative_records = F.sum("records").over(
        Window.partitionBy("export").orderBy("part", "path")
    )
    overflow_error = F.raise_error(
        F.concat(
            "source_file",
            F.lit(" has more records than line ids; number it in pieces."),
        )
    )
    fits_in_range = cumulative_records < F.when(
        is_high_number, IDS_PER_HIGH_NUMBER
    ).otherwise(IDS_PER_EXPORT)
    return (
        files_df.withColumn("source_file", source_file())
        .withColumns({"export": epoch_day * IDS_PER_DAY + offset_in_day, "part": part})
        .withColumn(
            "ids_after",
            F.when(
                fits_in_range, F.col("export") + cumulative_records - F.col("records")
            ).otherwise(overflow_error),
        )
    )


def _position_from_line_id(line_id_col: str) -> Column:
    return F.when(
        F.isnotnull(line_id_col),
        F.struct(line_id_col, F.lit(""), F.lit(0)).cast(POSITION_TYPE),
    )
