"""Rule-based license detection by sentence matching (based on German, Manabe and Inoue, 2010).

Each text is split into sentences. Sentences containing a legal term are normalized and mapped to identifiers for the
known license sentences they match and the licenses they grant; merely mentioning a license is not a grant. Ordered
rules then match the identifier sequence, which distinguishes licenses that share most of their wording.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.llm.license_knowledge import (
    LEGAL_STEMS,
    LEGAL_TERM_PATTERN,
    NAME_PATTERNS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    STATEMENT_PATTERN,
    USAGE_PATTERNS,
)
from pawledger.llm.text import (
    with_optimizer_barrier,
    pack_rows,
    text_or_empty,
    unpack_rows,
)

UNKNOWN = "UNKNOWN"
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

COMMENT_MARKER_PATTERN = r"(?m)^[ \t]*+(?:/\*+|\*+/?|//+|#+|;+|--+|<!--)"
SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:"

# Notices that occupy a whole line and do not end with a period.
ONE_LINE_NOTICE_PATTERN = r"(?im)^[ \t]*+(?:SPDX-License-Identifier:|licen[sc]e:|copyright\W{1,3}(?:c\W{1,3})?\d{4}|©).*+"
SENTENCE_END_PATTERN = (
    r"[.!?](?<!\b(?i:v|ver|inc|ltd|co|no|e\.g|i\.e)\.)\s|[:\n][ \t\r]*+\n|(?<=are met):"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect each text's licenses, adding ``licenses``, ``usage``, ``legal_sentences`` and ``n_unknown_sentences``.

    Licenses are deduplicated and listed in order of appearance, including every license in an SPDX expression. "All
    rights reserved" is reported only if no license is granted. ``usage`` is the category of the strictest license:
    reserved, restricted, copyleft, unknown or permissive. If no license is detected, it is unknown when there are
    legal sentences and none otherwise, as for a null or empty text. ``legal_sentences`` lists identifiers for review.

    Rows are processed independently, without truncation or a shuffle. They may be duplicated or have a null id. Other
    columns pass through unless their name collides with an added column. Empty input returns no rows.
    """
    text = text_or_empty("row.text")
    # Most texts contain no legal term, so skip sentence splitting for them.
    identifiers = F.when(
        _has_legal_term(text), _extract_sentence_identifiers(text)
    ).otherwise(F.array())
    rows_df = with_optimizer_barrier(
        pack_rows(docs).withColumn("legal_sentences", identifiers), "legal_sentences"
    )

    matched_licenses = F.when(
        F.size("legal_sentences") > 0, _apply_rules(F.col("legal_sentences"))
    ).otherwise(F.array())
    effective_licenses = F.when(
        F.size("named") > 1, F.array_remove("named", ALL_RIGHTS_RESERVED)
    ).otherwise(F.col("named"))
    rows_df = with_optimizer_barrier(
        rows_df.withColumn("named", matched_licenses).withColumn(
            "licenses", effective_licenses
        ),
        "licenses",
    ).withColumns(
        {
            "usage": _classify_usage(F.col("licenses"), F.col("legal_sentences")),
            "n_unknown_sentences": F.size(
                F.filter("legal_sentences", lambda identifier: identifier == UNKNOWN)
            ),
        }
    )
    return unpack_rows(
        rows_df, "licenses", "usage", "legal_sentences", "n_unknown_sentences"
    )


def _has_legal_term(text: Column) -> Column:
    unwrapped = F.lower(F.regexp_replace(text, r"[\r\n][\s*/#;-]*+", " "))
    return F.exists(
        F.array(unwrapped), lambda value: reduce(or_, map(value.contains, LEGAL_STEMS))
    )


def _extract_sentence_identifiers(text: Column) -> Column:
    """Return an ``IDENTIFIER`` or ``IDENTIFIER:parameter`` for each statement in the legal sentences, in order."""
    cleaned_text = F.regexp_replace(
        F.regexp_replace(text, COMMENT_MARKER_PATTERN, ""),
        ONE_LINE_NOTICE_PATTERN,
        "\n\n$0\n\n",
    )
    legal_sentences = F.filter(
        F.split(cleaned_text, SENTENCE_END_PATTERN), _has_legal_term
    )

    def extract_identifiers(sentence: Column) -> Column:
        identifiers = F.flatten(
            F.transform(F.array(_normalise_sentence(sentence)), _extract_statements)
        )
        return F.when(
            sentence.rlike(SPDX_TAG_PATTERN), _extract_spdx_identifiers(sentence)
        ).otherwise(identifiers)

    return F.flatten(F.transform(legal_sentences, extract_identifiers))


def _normalise_sentence(sentence: Column) -> Column:
    """Normalize a sentence to lowercase words and version numbers, with uniform spelling and single spaces."""
    standardized = F.regexp_replace(
        F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens")),
        "©",
        " copyright ",
    )
    without_periods = F.regexp_replace(
        F.regexp_replace(standardized, r"n['’]t\b", " not"), r"(?<!\d)\.|\.(?!\d)", " "
    )
    return F.trim(F.regexp_replace(without_periods, r"[^\p{L}\d.]+", " "))


def _extract_statements(sentence: Column) -> Column:
    """Mark license names and known sentences in a normalized sentence, and return the identifiers of its statements."""
    marked = sentence
    for name, pattern in NAME_PATTERNS.items():
        # The trailing empty group supplies $1 for patterns without a version. The lookahead rejects partial versions.
        marked = F.regexp_replace(
            marked, rf"\b(?:{pattern})\b(?!\.\d)()", f"<{name}:$1>"
        )
    for name, pattern in SENTENCE_PATTERNS.items():
        marked = F.regexp_replace(marked, rf"\b(?:{pattern})\b", f"[{name}]")
    statements = F.array_join(
        F.regexp_extract_all(
            F.regexp_replace(marked, r"(:\d)>", "$1.0>"), F.lit(STATEMENT_PATTERN), 0
        ),
        " ",
    )
    fallback_marker = F.when(
        sentence.rlike(LEGAL_TERM_PATTERN), f"[{UNKNOWN}]"
    ).otherwise("")
    return F.regexp_extract_all(
        F.regexp_replace(statements, F.lit("^$"), fallback_marker),
        F.lit(r"[<\[](.+?):?[>\]]"),
        1,
    )


def _extract_spdx_identifiers(sentence: Column) -> Column:
    expression = F.regexp_extract(sentence, f"{SPDX_TAG_PATTERN}(.*)", 1)
    names = F.regexp_replace(expression, r"\sWITH\s+[\w.-]+|\s(?:AND|OR)\s", " ")
    return F.transform(
        F.regexp_extract_all(names, F.lit(r"\w[\w.+-]*"), 0),
        lambda name: F.concat(F.lit("SPDX:"), name),
    )


def _apply_rules(identifiers: Column) -> Column:
    """Replace each rule's identifier sequences with a ``<license>`` marker, in order, and return the distinct licenses."""
    sequence = F.concat(F.lit(" "), F.array_join(identifiers, " "), F.lit(" "))
    for rule, license_template in LICENSE_RULES:
        pattern_parts = (
            rf"(?:{name.rstrip('?')}(?::(\S+))? ){'?' * name.endswith('?')}"
            for name in rule.split()
        )
        sequence = F.regexp_replace(
            sequence,
            "(?<= )" + "".join(pattern_parts),
            f"<{license_template.format('$1')}> ",
        )
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"<(\S+?)-?>"), 1))


def _classify_usage(licenses: Column, legal_sentences: Column) -> Column:
    def when_any_license_matches(usage: str, pattern: str) -> Column:
        return F.when(F.exists(licenses, lambda name: name.rlike(pattern)), usage)

    default_usage = F.when(F.size(legal_sentences) > 0, "unknown").otherwise("none")
    return F.coalesce(
        *(
            when_any_license_matches(usage, pattern)
            for usage, pattern in USAGE_PATTERNS.items()
        ),
        default_usage,
    )
