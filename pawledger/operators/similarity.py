"""Fuzzy join of free text to catalogue entries by edit distance, without a cross join.

One edit changes at most two of an entry's bigrams, so a text within k edits shares at least one of any 2k + 1 of them,
shifted by at most k positions. Only the 2k + 1 that are rarest among the texts are indexed (prefix filtering; see
Chaudhuri, Ganti and Kaushik, 2006). The exact distance is computed for pairs that share one and pass the length filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawledger.operators.skew import measured_join

NGRAM_SIZE = 2

# Pad both ends so that even an empty string has a bigram. The choice of character is arbitrary.
PADDING = "\x00"


def edit_distance_join(texts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the distinct ``text`` and ``entry`` pairs within the entry's ``max_edits``, with their ``distance``.

    An edit inserts, deletes or replaces one code point. Nulls never match. ``max_edits`` must not exceed half the
    entry's length, since beyond that a match may share no bigram with it. Both inputs are scanned more than once.
    """
    return (
        find_candidate_pairs(texts_df, entries_df)
        .withColumn("distance", F.levenshtein("text", "entry"))
        .filter(F.col("distance") <= F.col("max_edits"))
        .drop("max_edits")
    )


def find_candidate_pairs(texts_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the candidate pairs for which ``edit_distance_join`` computes the exact distance."""
    entries_df = (
        entries_df.dropna(subset=["entry", "max_edits"])
        .groupBy("entry")
        .agg(F.max("max_edits").alias("max_edits"))
    )
    entry_length = F.length("entry")
    max_edits = F.col("max_edits")
    max_text_length, exceeds_edit_limit = entries_df.agg(
        F.max(entry_length + max_edits),
        F.bool_or(NGRAM_SIZE * max_edits > entry_length),
    ).first()
    if exceeds_edit_limit:
        raise ValueError(
            "An entry may be at most half of its length in edits away from a text."
        )

    text_ngrams_df = _explode_ngrams(
        texts_df.select("text")
        .filter(F.length("text") <= (max_text_length or 0))
        .distinct(),
        "text",
        "text_at",
    )
    frequency_window = Window.partitionBy("entry").orderBy(
        F.asc_nulls_first("count"), "entry_at"
    )
    prefixes_df = (
        measured_join(
            _explode_ngrams(entries_df, "entry", "entry_at"),
            text_ngrams_df.groupBy("gram").count(),
            ["gram"],
            "left",
        )
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter((F.col("rank") <= NGRAM_SIZE * max_edits + 1) & F.isnotnull("count"))
        .select("gram", "entry", "entry_at", "max_edits")
    )

    def within_max_edits(left: Column, right: Column) -> Column:
        return F.abs(left - right) <= max_edits

    return (
        measured_join(text_ngrams_df, prefixes_df, ["gram"])
        .filter(
            within_max_edits(F.col("text_at"), F.col("entry_at"))
            & within_max_edits(F.length("text"), entry_length)
        )
        .select("text", "entry", "max_edits")
        .distinct()
    )


def _explode_ngrams(df: DataFrame, text_col: str, position_col: str) -> DataFrame:
    padded_text = F.concat(F.lit(PADDING), text_col, F.lit(PADDING))
    positions_df = df.withColumn(
        position_col, F.explode(F.sequence(F.lit(1), F.length(text_col) + 1))
    )
    return positions_df.withColumn(
        "gram", F.substr(padded_text, position_col, F.lit(NGRAM_SIZE))
    )
