"""Write reports as spreadsheet-compatible CSV files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spreadsheet CSV dialect: escape quotes by doubling them, preserve whitespace, and cap each file to fit on one sheet.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": "100000",
}


def write_csv(
    df: DataFrame,
    folder: str,
    order_by: Sequence[str] = (),
    header_mapping: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` to a new folder of CSV files whose names sort in row order.

    ``order_by`` lists the sort columns. Use ``name:desc`` for descending order; nulls always sort last.
    ``header_mapping`` renames columns to the headers that an existing workbook expects.
    """
    if order_by:
        df = df.orderBy(
            *(
                (
                    F.desc_nulls_last(name.removesuffix(":desc"))
                    if name.endswith(":desc")
                    else F.asc_nulls_last(name)
                )
                for name in order_by
            )
        )
    df.withColumnsRenamed(dict(header_mapping or {})).write.options(**CSV_DIALECT).csv(
        folder
    )
