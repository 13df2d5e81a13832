"""Per-document text statistics as column expressions. They operate on ``pack_rows`` output and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.llm.text import WHITESPACE_CHARS, text_or_empty, normalise_whitespace

SYMBOLS = r"#*$%&|<>"
REPEAT_WINDOW = 3

# Patterns for every character class except "lower", "space" and the catch-all "other".
CHARACTER_CLASS_PATTERNS = {
    "upper": r"\p{Lu}\p{Lt}",
    "caseless": r"\p{Lo}\p{Lm}\p{M}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:?'"\p{Pd}\p{Pi}\p{Pf}()¿。，、""",
}
CHARACTER_CLASSES = ("lower", "space", *CHARACTER_CLASS_PATTERNS, "other")


def with_character_counts(df: DataFrame) -> DataFrame:
    """Add ``words``, ``n_words``, ``n_chars``, ``word_chars``, ``n_symbols`` and ``n_<class>`` for each class."""
    text = text_or_empty("row.text")
    # Prose is mostly lower-case letters and spaces, so stripping those first makes the other classes cheap to count.
    normalised_df = df.withColumn("spaced", normalise_whitespace(text)).withColumns(
        {
            "n_chars": F.length(text).cast("long"),
            "rarer": F.regexp_replace("spaced", r"[\p{Ll} ]+", ""),
        }
    )

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace("rarer", f"[^{char_class}]+", "")).cast("long")

    counts_df = normalised_df.withColumns(
        {
            "words": F.array_remove(F.split("spaced", " "), ""),
            "n_space": F.octet_length("spaced")
            - F.octet_length(F.replace("spaced", F.lit(" "))),
            "n_symbols": count_chars(SYMBOLS),
            **{
                f"n_{name}": count_chars(char_class)
                for name, char_class in CHARACTER_CLASS_PATTERNS.items()
            },
        }
    )
    word_chars = F.col("n_chars") - F.col("n_space")
    return counts_df.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": word_chars,
            "n_lower": word_chars - F.length("rarer"),
            "n_other": F.length("rarer")
            - sum(F.col(f"n_{name}") for name in CHARACTER_CLASS_PATTERNS),
        }
    ).drop("spaced", "rarer")


def with_repetition_counts(df: DataFrame) -> DataFrame:
    """Add ``n_lines`` (non-blank lines), ``n_dup_lines`` and ``n_repeat_words``. Requires a ``words`` column.

    A word counts as repeated if it is part of a word trigram that occurs more than once. Sorting the trigram
    hashes is fast and leaves few candidate duplicates, which are then verified by comparing their words.
    """
    words = F.col("words")

    def encode_ngram_key(word: Column, start: Column) -> Column:
        next_words = (
            F.get(words, start + offset) for offset in range(1, REPEAT_WINDOW)
        )
        return F.shiftleft(F.xxhash64(word, *next_words), 32).bitwiseOR(start)

    def decode_ngram_key(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_non_overlapping_words(start: Column, index: Column) -> Column:
        return F.least(F.get("starts", index + 1) - start, F.lit(REPEAT_WINDOW))

    candidate_keys = _adjacent_duplicates(
        "keys", lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    duplicate_ngrams = _adjacent_duplicates(
        "suspects", lambda left, right: left["window"] == right["window"]
    )
    lines = F.filter(
        F.split(text_or_empty("row.text"), "\n"),
        lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]"),
    )
    return (
        df.withColumns(
            {"keys": F.sort_array(F.transform(words, encode_ngram_key)), "lines": lines}
        )
        .withColumn(
            "suspects",
            F.sort_array(
                F.transform(F.array_distinct(candidate_keys), decode_ngram_key)
            ),
        )
        .withColumn("starts", F.sort_array(duplicate_ngrams["start"]))
        .withColumns(
            {
                "n_repeat_words": F.aggregate(
                    F.transform("starts", count_non_overlapping_words),
                    F.lit(0).cast("long"),
                    _add,
                ),
                "n_lines": F.size("lines").cast("long"),
                "n_dup_lines": (
                    F.size("lines") - F.size(F.array_distinct("lines"))
                ).cast("long"),
            }
        )
        .drop("keys", "lines", "suspects", "starts")
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide one count column by another, returning 0 when both are 0."""
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _adjacent_duplicates(
    sorted_col: str, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every matching adjacent pair. An element that matches both neighbours appears twice."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return F.when(is_match(left, right), F.array(left, right)).otherwise(F.array())

    return F.flatten(
        F.zip_with(
            sorted_col, F.slice(sorted_col, 2, F.size(sorted_col)), pair_if_match
        )
    )


def _add(total: Column, term: Column) -> Column:
    return total + term
