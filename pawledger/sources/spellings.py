"""Forgiving label matching, for figures that agree with a database that ignores case and trailing spaces.

``with_usual_spellings`` corrects the labels that the reports look for, so that their output is spelt in one way.
``collated`` changes no text, but has Spark compare all of it as such a database does.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.sources.schemas import TABLES, TEXT
from pawledger.sources.shelter import Shelter

EXACT_COLLATION = "UTF8_BINARY"
DATABASE_COLLATION = "UTF8_LCASE_RTRIM"

CODE_LABELS = (
    *vocab.CATS_AND_DOGS,
    vocab.RABBIT,
    vocab.COMPLETED,
    *vocab.INVENTORY_STAGES,
    vocab.POST_OP,
    *(condition for disease in vocab.DISEASES for condition in disease.conditions),
    *vocab.ALL_COMPLICATIONS,
    *(site for sites in vocab.SITE_GROUPS.values() for site in sites),
)

# The canonical labels that reports match on, by table and column.
MATCHED_LABELS = {
    "txn_visit": {
        "intake_type": vocab.SHELTER_INTAKES,
        "outcome_type": (*vocab.LIVE_OUTCOMES, *vocab.FATAL_OUTCOMES),
    },
    "exam_treatment": {"medication": (*vocab.SURGERIES, vocab.COHAT)},
    "history_status": {"status": (vocab.ACTIVE, vocab.INACTIVE)},
    "ref_locations": {"location": vocab.NON_ROOM_LOCATIONS},
    "ref_code": {"label": CODE_LABELS},
}


def with_canonical_labels(shelter: Shelter) -> Shelter:
    """Return a copy of ``shelter`` that maps variants such as ``STRAY`` or ``"fosters "`` to their canonical labels."""

    def load(table: str) -> DataFrame:
        normalized_columns = {
            column: _normalize_label(column, labels)
            for column, labels in MATCHED_LABELS.get(table, {}).items()
        }
        return shelter.load(table).withColumns(normalized_columns)

    return replace(shelter, load=load)


def with_collation(shelter: Shelter, collation: str = DATABASE_COLLATION) -> Shelter:
    """Return ``shelter`` with a Spark collation applied to every string column.

    Filters, joins, groupings, sorts and ``collation_safe_min_max`` then use that collation. A group's key is an
    arbitrary one of its spellings; use ``get_min_spellings`` for a deterministic choice.
    """

    def load(table: str) -> DataFrame:
        string_columns = [
            field.name for field in TABLES[table].schema if field.dataType == TEXT
        ]
        return shelter.load(table).withColumns(
            {name: F.collate(name, collation) for name in string_columns}
        )

    return shelter if collation == EXACT_COLLATION else replace(shelter, load=load)


def get_min_spellings(
    df: DataFrame, column: str, collation: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group of strings that are equal under ``collation``, with their minimum as ``spelling``."""
    spellings_df = df.select(
        *within,
        F.collate(column, collation).alias(column),
        F.col(column).cast(TEXT).alias("spelling"),
    )
    return spellings_df.groupBy(*within, column).agg(
        F.min("spelling").alias("spelling")
    )


def _normalize_label(column: str, labels: Iterable[str]) -> Column:
    canonical_map = F.create_map(
        *(F.lit(text) for label in labels for text in (label.lower(), label))
    )
    return F.coalesce(canonical_map[F.lower(F.rtrim(column))], column)
