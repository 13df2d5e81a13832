"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from pawledger.catalog import QUERIES
from pawledger.session import run_concurrently
from pawledger.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL over the tables in ``data_dir``. Spill size is capped so that large joins cannot fill the disk."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "max_temp_directory_size": "2GB"}
    ) as connection:
        for table in TABLES.values():
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{table.path_in(data_dir)}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, ignoring row order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, str(f.type)) for f in actual.schema] == [
        (f.name, str(f.type)) for f in expected.schema
    ]
    assert_same_rows(tuples(actual), tuples(expected))
    return actual.num_rows


def tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of an Arrow table or DataFrame as tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two multisets of rows are equal, comparing floats with a small tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple("float" if isinstance(value, float) else value for value in row)

    def extract_floats(rows: list[tuple]) -> list[float]:
        keyed_floats = [
            (repr(mask_floats(row)), [v for v in row if isinstance(v, float)])
            for row in rows
        ]
        return [value for _, values in sorted(keyed_floats) for value in values]

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows: {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows: {sorted(missing, key=repr)[:3]}"
    )
    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-12
    )


def run_queries(spark: SparkSession, data_dir: str, *names: str) -> dict[str, pa.Table]:
    """Run catalog queries concurrently, since a single small query leaves most cores idle."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, lambda name: QUERIES[name](spark, data_dir).toArrow(), names
            ),
        )
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with dates and timestamps as strings."""
    rows = tuples(df.select(*columns) if columns else df)
    return sorted(
        (tuple(str(v) if isinstance(v, date) else v for v in row) for row in rows),
        key=_nulls_first_key,
    )


def assert_same_frames(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames are non-empty and have the same rows in the columns of ``expected_df``."""
    expected_rows = tuples(expected_df)
    assert expected_rows
    assert_same_rows(tuples(actual_df.select(*expected_df.columns)), expected_rows)


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in directory.rglob("*")
        if path.is_file()
    }


def _nulls_first_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)
