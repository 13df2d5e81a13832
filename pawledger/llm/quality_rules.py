"""Quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words. Tables, symbol noise,
all-caps text and keyword lists do not. A document's two histograms are compared with a language's reference using
the Jensen-Shannon distance, which ranges from 0 for identical histograms to 1 for disjoint ones.

References are stored as a table with one row per language, regardless of the number of languages or texts in each.
They are fitted only on labeled texts whose character distribution resembles prose in some script, to exclude noise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pawledger.llm.text import with_optimizer_barrier, pack_rows, unpack_rows
from pawledger.llm.text_statistics import (
    CHARACTER_CLASSES,
    safe_ratio,
    with_character_counts,
    with_repetition_counts,
)
from pawledger.operators.skew import measured_join
from pawledger.storage import materialize

# Function words are short and are not capitalized mid-sentence.
COMMON_WORD_PATTERN = r"^[\p{Ll}\p{Lo}\p{M}]{1,6}\z"

# Typical shares of lowercase letters, spaces, uppercase letters, caseless letters, digits, punctuation and the rest.
PROSE_CLASS_SHARES_BY_SCRIPT = {
    "cased, like Latin or Cyrillic": (0.79, 0.16, 0.022, 0.0, 0.002, 0.025, 0.001),
    "caseless, like Arabic or Hangul": (0.005, 0.18, 0.001, 0.785, 0.005, 0.023, 0.001),
    "unspaced, like Chinese or Thai": (0.015, 0.03, 0.004, 0.87, 0.015, 0.063, 0.003),
}

# A major language must meet both minimums. The corpus share caps the number of major languages at 100, and the
# share of common words within the language excludes keyword lists.
MAJOR_LANGUAGE_MIN_CORPUS_SHARE = 0.01
MAJOR_LANGUAGE_MIN_COMMON_WORD_SHARE = 0.1

REFERENCE_FIELDS = {
    "language": "string",
    "class_shares": "array<double>",
    "common_words": "string",
    "word_shares": "array<double>",
    "documents": "long",
}
VERDICT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "nearest_language",
    "character_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Texts below ``min_chars_to_compare`` or ``min_words_to_compare`` skip that check.

    Word frequencies estimated from few texts are unreliable, so ``max_word_distance`` is doubled for a reference
    fitted on ``documents_to_trust`` texts. The extra tolerance shrinks as the number of texts grows.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 100
    max_character_distance: float = 0.16
    max_word_distance: float = 0.28
    documents_to_trust: int = 3


def fit_references(
    docs: DataFrame,
    n_common_words: int = 24,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Fit a reference for each ``lang`` from all its prose texts of at least ``min_words`` words, in a single scan.

    Each row holds the ``language``, its ``class_shares``, its comma-separated ``common_words`` and their
    ``word_shares``, and the ``documents`` and ``words`` counts it was fitted on. Class shares are medians across
    documents, measured in thousandths. Word frequency ties are broken by code point order. Rows are not deduplicated.
    """
    resembles_prose = F.exists(
        F.lit([list(shares) for shares in PROSE_CLASS_SHARES_BY_SCRIPT.values()]),
        lambda expected: _bias_corrected_distance(
            F.col("class_shares"), expected, "n_chars"
        )
        <= thresholds.max_character_distance,
    )
    prose = _with_class_shares(_with_language(docs).dropna(subset="language")).filter(
        F.when(F.col("n_words") >= thresholds.min_words, resembles_prose)
    )
    # Each text's exploded array holds its class shares first, followed by its words.
    rounded_shares = F.transform(
        "class_shares", lambda share: F.floor(1000 * share + 0.5).cast("string")
    )
    is_class = F.col("position") < len(CHARACTER_CLASSES)
    item = F.col("item")
    counts = materialize(
        prose.select(
            "language",
            F.posexplode(F.concat(rounded_shares, "words")).alias("position", "item"),
        )
        .groupBy(
            "language",
            F.when(is_class, F.col("position")).alias("class"),
            F.when(is_class | item.rlike(COMMON_WORD_PATTERN), item).alias("item"),
        )
        .count(),
        "language-counts",
    )
    class_counts = counts.filter(F.isnotnull("class"))
    word_counts = counts.filter(F.isnull("class"))
    references = _fit_class_shares(class_counts).join(
        _fit_common_words(word_counts, n_common_words), "language"
    )
    return materialize(references.select(*REFERENCE_FIELDS, "words"), "references")


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``VERDICT_COLUMNS``: text statistics, the matched language with both distances, and the filter flags.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones. Any other text is
    ``kept`` if it is within both distance thresholds of its ``lang`` reference. If it is not, the label may be wrong,
    so the check falls back to the nearest major language in the corpus, with ties broken by name. A text whose ``lang``
    is null, missing or has no reference is also kept if its character distribution resembles prose; its language and
    word distance are then null.

    Rows are evaluated independently and without truncation, so duplicate rows and missing ids are allowed. Existing
    columns are preserved unless an added column has the same name. Empty input returns no rows.
    """
    evaluated = _with_verdicts(docs, references, thresholds).select(
        "row", F.struct(*VERDICT_COLUMNS).alias("verdict")
    )
    return unpack_rows(
        with_optimizer_barrier(evaluated, "verdict").select("row", "verdict.*"),
        *VERDICT_COLUMNS,
    )


def drop_low_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    return unpack_rows(
        with_optimizer_barrier(
            _with_verdicts(docs, references, thresholds), "kept"
        ).filter("kept")
    )


def jensen_shannon_divergence(shares: Column, other_shares: Column) -> Column:
    """Compute the divergence in bits between two distributions. Its square root is the Jensen-Shannon distance."""

    def divergence_term(p: Column, q: Column) -> Column:
        nonzero_term = p * F.log2(p) + q * F.log2(q) - (p + q) * F.log2((p + q) / 2)
        return F.when(p == 0, q).when(q == 0, p).otherwise(nonzero_term)

    return _total(F.zip_with(shares, other_shares, divergence_term)) / 2


def _with_language(docs: DataFrame) -> DataFrame:
    label = F.col("row.lang") if "lang" in docs.columns else F.lit(None)
    return pack_rows(docs).withColumn("language", label.cast("string"))


def _with_class_shares(rows: DataFrame) -> DataFrame:
    shares = F.array(
        *(safe_ratio(f"n_{name}", "n_chars") for name in CHARACTER_CLASSES)
    )
    return with_optimizer_barrier(
        with_character_counts(rows).withColumn("class_shares", shares), "class_shares"
    )


def _fit_class_shares(counts: DataFrame) -> DataFrame:
    medians = counts.groupBy("language", "class").agg(
        F.percentile(F.col("item").try_cast("int"), 0.5, F.col("count")).alias(
            "median"
        ),
        F.sum("count").alias("documents"),
    )
    ordered_medians = F.sort_array(F.collect_list(F.struct("class", "median")))[
        "median"
    ]
    return (
        medians.groupBy("language")
        .agg(ordered_medians.alias("medians"), F.max("documents").alias("documents"))
        .withColumn(
            "class_shares",
            F.transform(
                "medians", lambda median: F.try_divide(median, _total(F.col("medians")))
            ),
        )
    )


def _fit_common_words(counts: DataFrame, n_common_words: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "item")
    )
    top_words = (
        counts.dropna(subset="item")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= n_common_words)
        .groupBy("language")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "item", "count"))).alias(
                "common"
            )
        )
    )
    shares = F.coalesce(
        F.transform("common.count", lambda count: count / F.col("words")), F.array()
    )
    return (
        counts.groupBy("language")
        .agg(F.sum("count").alias("words"))
        .join(top_words, "language", "left")
        .withColumns(
            {"common_words": F.concat_ws(",", "common.item"), "word_shares": shares}
        )
    )


def _with_verdicts(
    docs: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    reference_lookup = references.select(
        "language", F.struct(*REFERENCE_FIELDS).alias("reference")
    )
    rows = with_repetition_counts(
        _with_class_shares(
            measured_join(_with_language(docs), reference_lookup, ["language"], "left")
        )
    )

    major_refs = _collect_major_languages(references)
    script_refs = [
        (None, list(shares), "", [], None)
        for shares in PROSE_CLASS_SHARES_BY_SCRIPT.values()
    ]
    has_reference = F.isnotnull("reference")
    fallback_refs = F.when(has_reference, _references_to_literal(major_refs)).otherwise(
        _references_to_literal([*major_refs, *script_refs])
    )
    best_match = F.array_min(
        F.array_append(
            F.transform(
                fallback_refs, lambda ref: _compare_to_reference(ref, thresholds)
            ),
            F.col("own"),
        )
    )
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    return (
        rows.withColumn("likely_words", _candidate_common_words(major_refs))
        .withColumn(
            "own",
            F.when(
                has_reference, _compare_to_reference(F.col("reference"), thresholds)
            ),
        )
        .withColumn(
            "nearest", F.when(~F.col("own.too_far"), F.col("own")).otherwise(best_match)
        )
        .select("*", "nearest.*")
        .withColumn(
            "base_failed", (F.col("n_words") < thresholds.min_words) | too_repetitive
        )
        .withColumn("kept", ~F.col("base_failed") & ~F.col("too_far"))
    )


def _collect_major_languages(references: DataFrame) -> list[Row]:
    total_words = references.agg(F.sum("words")).first()[0] or 0
    is_large = F.col("words") >= MAJOR_LANGUAGE_MIN_CORPUS_SHARE * total_words
    has_function_words = (
        _total(F.col("word_shares")) >= MAJOR_LANGUAGE_MIN_COMMON_WORD_SHARE
    )
    return (
        references.filter(is_large & has_function_words)
        .select(*REFERENCE_FIELDS)
        .collect()
    )


def _candidate_common_words(major_refs: Sequence[Row]) -> Column:
    """Return the words that may appear in a reference, prefiltered by hash set unless the text's language is minor."""
    vocabulary = {word for ref in major_refs for word in ref.common_words.split(",")}
    is_minor = ~F.col("reference.language").isin([ref.language for ref in major_refs])
    return F.when(is_minor, F.col("words")).otherwise(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )


def _compare_to_reference(reference: Column, thresholds: QualityThresholds) -> Column:
    """Compare a text with one reference, returning a struct that sorts lowest for the best match."""
    char_distance = _bias_corrected_distance(
        F.col("class_shares"), reference["class_shares"], "n_chars"
    )
    word_distance = _bias_corrected_distance(
        _append_remainder_share(_word_shares(reference)),
        _append_remainder_share(reference["word_shares"]),
        "n_words",
    )
    word_threshold = thresholds.max_word_distance * (
        1 + thresholds.documents_to_trust / reference["documents"]
    )
    has_language = reference["language"].isNotNull()

    def build_comparison(char_distance: Column, word_distance: Column) -> Column:
        has_enough_chars = F.col("n_chars") >= thresholds.min_chars_to_compare
        fails_word_check = (
            has_language
            & (F.col("n_words") >= thresholds.min_words_to_compare)
            & (word_distance > word_threshold)
        )
        return F.struct(
            (
                has_enough_chars & (char_distance > thresholds.max_character_distance)
                | fails_word_check
            ).alias("too_far"),
            (char_distance + F.coalesce(word_distance, F.lit(1.0))).alias("distance"),
            reference["language"].alias("nearest_language"),
            char_distance.alias("character_distance"),
            word_distance.alias("word_distance"),
        )

    # Bind the distances as lambda arguments so that each is evaluated only once.
    return F.zip_with(
        F.array(char_distance),
        F.array(F.when(has_language, word_distance)),
        build_comparison,
    )[0]


def _word_shares(reference: Column) -> Column:
    """Compute the relative frequency in the text of each of the reference's common words."""

    def compute_shares(matched_ranks: Column) -> Column:
        def compute_share(_: Column, index: Column) -> Column:
            return (
                F.size(matched_ranks) - F.size(F.array_remove(matched_ranks, index + 1))
            ) / F.greatest("n_words", F.lit(1))

        return F.transform(reference["word_shares"], compute_share)

    word_ranks = F.transform(
        "likely_words", lambda word: F.find_in_set(word, reference["common_words"])
    )
    return F.transform(F.array(F.array_remove(word_ranks, 0)), compute_shares)[0]


def _append_remainder_share(shares: Column) -> Column:
    return F.transform(
        F.array(shares),
        lambda values: F.array_append(
            values, F.greatest(1 - _total(values), F.lit(0.0))
        ),
    )[0]


def _bias_corrected_distance(
    shares: Column, reference_shares: Column, sample_size_col: str
) -> Column:
    """Compute the Jensen-Shannon distance after subtracting the divergence expected from sampling noise."""
    sampling_bias = (F.size(reference_shares) - 1) / (
        8 * math.log(2) * F.greatest(sample_size_col, F.lit(1))
    )
    return F.sqrt(
        F.greatest(
            jensen_shannon_divergence(shares, reference_shares) - sampling_bias,
            F.lit(0.0),
        )
    )


def _references_to_literal(references: Sequence[tuple]) -> Column:
    fields = ",".join(
        f"{name}:{data_type}" for name, data_type in REFERENCE_FIELDS.items()
    )
    structs = (
        F.struct(*map(F.lit, reference)).cast(f"struct<{fields}>")
        for reference in references
    )
    return F.array(*structs).cast(f"array<struct<{fields}>>")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
