"""Helpers for reading documents, building text column expressions, and passing input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def normalise_whitespace(text: Column) -> Column:
    """Replace each tab and line break character with a space."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def split_words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return F.array_remove(F.split(normalise_whitespace(text), " "), "")


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct, so that intermediate column names cannot collide with the caller's."""
    return df.select(F.struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the original columns, followed by ``added_cols``, which replace any columns of the same name."""
    original_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return packed_df.select(
        *(F.col("row").getField(name).alias(name) for name in original_cols),
        *added_cols,
    )


def with_optimizer_barrier(df: DataFrame, column: str) -> DataFrame:
    """Prevent the optimizer from inlining an expensive column expression into every downstream filter."""
    return df.withColumn(column, F.explode(F.array(column)))
