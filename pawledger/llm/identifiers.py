"""Extract identifiers from text, with their offsets and surrounding context.

Four kinds can be recognized by format alone. Anything else that looks like an identifier is a candidate, which
needs context to be classified as PII. Patterns use possessive quantifiers and match only from the start of a run of
their characters, so matching takes linear time and constant stack space regardless of run length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class IdentifierPattern:
    """A regex and a validator that filters its leftmost non-overlapping matches. ``kind`` is None for candidates."""

    kind: str | None
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])\z"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


def _is_candidate_identifier(value: Column) -> Column:
    return F.length(value).between(6, 64) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 4)
    )


KNOWN_PATTERNS = (
    IdentifierPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    IdentifierPattern(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    IdentifierPattern("card", r"[0-9](?:[\x20-]?[0-9]){15,}+", _is_card_number),
    IdentifierPattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)
KNOWN_KINDS = tuple(form.kind for form in KNOWN_PATTERNS)

_HANDLE_REGEX = r"[\w.%+-]*+@\w++(?:[.-]\w++)*+"
_NUMBER_REGEX = r"\+?\(?\d(?:[\x20()./-]{0,2}+\d){5,}+\w*+"
_CODE_REGEX = r"(?=[A-Za-z-]*+\d)[A-Za-z\d]++(?:-[A-Za-z\d]++)*+"
CANDIDATE_PATTERN = IdentifierPattern(
    None,
    rf"(?<![\w\p{{L}}.%+@-])(?:{_HANDLE_REGEX}|{_NUMBER_REGEX}|{_CODE_REGEX})",
    _is_candidate_identifier,
)


def extract_mentions(texts_df: DataFrame) -> DataFrame:
    """Return one row per identifier mention in each distinct ``text``, keyed by ``text_key``.

    A mention has a ``kind``, a ``value``, zero-based ``start`` and exclusive ``end`` offsets in code points, and the
    context ``before`` and ``after`` it. Candidates that overlap an identifier of a known kind are dropped.
    """
    matches = F.posexplode(
        F.concat(*map(_split_on_matches, (*KNOWN_PATTERNS, CANDIDATE_PATTERN)))
    ).alias("position", "match")
    text_window = Window.partitionBy("text_key")
    is_known = F.col("kind").isNotNull()
    # Each pattern's segments cover the whole text, so subtract the length accumulated by earlier patterns.
    cumulative_length = F.sum(
        F.col("gap") + F.coalesce(F.length("value"), F.lit(0))
    ).over(text_window.orderBy("position"))
    pattern_offset = F.coalesce(
        F.max(F.when(F.isnull("value"), F.col("end"))).over(
            text_window.orderBy("position")
        ),
        F.lit(0),
    )
    prev_known_end = F.max(F.when(is_known, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_known_start = F.min(F.when(is_known, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    return (
        texts_df.filter(F.col("text").rlike("[0-9@]"))
        .select("text_key", matches)
        .select("text_key", "position", "match.*")
        .distinct()
        .withColumn("end", cumulative_length)
        .withColumn("end", F.col("end") - pattern_offset)
        .filter("is_valid")
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "overlaps",
            (prev_known_end > F.col("start")) | (next_known_start < F.col("end")),
        )
        .filter(is_known | ~F.coalesce("overlaps", F.lit(False)))
        .select("text_key", "kind", "value", "start", "end", "before", "after")
    )


def _split_on_matches(form: IdentifierPattern) -> Column:
    """Split the text into segments, each an unmatched gap followed by a match. The last segment has no match."""
    text = F.col("text")

    def build_segments(parts: Column) -> Column:
        return F.transform(
            parts,
            lambda part, position: F.struct(
                F.lit(form.kind).cast("string").alias("kind"),
                F.length(part["gap"]).alias("gap"),
                part["value"].alias("value"),
                form.is_valid(part["value"]).alias("is_valid"),
                F.right(part["gap"], F.lit(CONTEXT_CHARACTERS)).alias("before"),
                F.left(
                    F.get(parts, position + 1)["gap"], F.lit(CONTEXT_CHARACTERS)
                ).alias("after"),
            ),
        )

    gaps = F.split(text, form.pattern)
    values = F.regexp_extract_all(text, F.lit(form.pattern), 0)
    parts = F.array(F.arrays_zip(gaps.alias("gap"), values.alias("value")))
    return F.when(
        text.rlike(form.pattern), F.flatten(F.transform(parts, build_segments))
    ).otherwise(F.array())
