from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(2)


@pytest.fixture(scope="session")
def table_of(spark) -> Callable[[Sequence[tuple]], DataFrame]:
    """Return a factory that builds a documents DataFrame from ``(doc_id, text, lang, source)`` tuples."""
    return lambda rows: documents(spark, rows)


@pytest.fixture(scope="session")
def docs_of(table_of) -> Callable[[Sequence[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda texts: table_of(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    )


@pytest.fixture(scope="session")
def odd_docs(spark_at_scale) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with extra columns whose names collide with those the operators use."""
    return with_conflicting_columns(documents(spark_at_scale, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(table_of) -> DataFrame:
    return table_of([])
