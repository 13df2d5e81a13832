"""Exact deduplication: texts are grouped by a 128-bit hash, and their bytes are compared within each group."""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.llm.text import pack_rows, text_or_empty, unpack_rows
from pawledger.operators.skew import hot_key_join, measured_join
from pawledger.storage import checkpoint_and_clean_shuffle

KeepPolicy = Literal["smallest", "largest"]
ContentHash = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 content hash. Collisions can be forged, so matches are verified byte for byte."""
    return F.unhex(F.md5(text))


def mark_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return every row without its text, adding its duplicate group's ``keep_id`` and ``group_size`` and a ``kept`` flag.

    Duplicates are combined map-side, so each task shuffles a distinct text once. Only rows with a hash collision
    are shuffled with their text a second time.

    Null text is treated as empty. A row with a null ID is kept only if none of its duplicates has an ID. Repeated
    rows each count towards ``group_size`` and get the same ``kept`` value. Other columns pass through, unless their
    names clash with an added column. Empty input returns no rows.
    """
    hashed_df = _add_content_hash(docs_df, content_hash).withColumn(
        "row", F.col("row").dropFields("text")
    )
    keep_id_expr = {"smallest": F.min, "largest": F.max}[keep]("row.doc_id")
    groups_df = hashed_df.groupBy("hash", "text").agg(
        keep_id_expr.alias("keep_id"), F.count("*").alias("group_size")
    )
    hash_groups_df = checkpoint_and_clean_shuffle(groups_df.drop("text"))
    collisions_df = (
        hash_groups_df.groupBy("hash").count().filter("count > 1").select("hash")
    )

    collision_free_df = hash_groups_df.join(collisions_df, "hash", "left_anti")
    members_df = hot_key_join(
        hashed_df.drop("text"),
        collision_free_df,
        ["hash"],
        sizes=collision_free_df.select("hash", "group_size"),
    )
    if not collisions_df.isEmpty():
        colliding_rows_df = measured_join(
            hashed_df, collisions_df, ["hash"], "left_semi"
        )
        resolved_df = hot_key_join(
            colliding_rows_df,
            groups_df.join(collisions_df, "hash", "left_semi"),
            ["hash", "text"],
        )
        members_df = members_df.unionByName(resolved_df.drop("text"))
    members_df = members_df.withColumn(
        "kept", F.col("row.doc_id").eqNullSafe(F.col("keep_id"))
    )
    return unpack_rows(members_df, "keep_id", "group_size", "kept")


def drop_exact_duplicates(
    docs_df: DataFrame,
    keep: KeepPolicy = "smallest",
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` flags as kept, with all their columns, in a single shuffle.

    Exactly one row is kept per distinct text, even if several rows share an ID.
    """
    doc_id = F.col("row.doc_id")
    keep_row_expr = {
        "smallest": F.min_by("row", F.struct(doc_id.isNull(), doc_id)),
        "largest": F.max_by("row", F.struct(doc_id.isNotNull(), doc_id)),
    }[keep]
    return unpack_rows(
        _add_content_hash(docs_df, content_hash)
        .groupBy("hash", "text")
        .agg(keep_row_expr.alias("row"))
    )


def _add_content_hash(docs_df: DataFrame, content_hash: ContentHash) -> DataFrame:
    return (
        pack_rows(docs_df)
        .withColumn("text", text_or_empty("row.text"))
        .withColumn("hash", content_hash(F.col("text")))
    )
