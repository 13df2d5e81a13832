"""Detect personal data (PII) by bootstrapped contextual extraction.

Email addresses, IP addresses, card numbers and phone numbers in standard formats are the seeds. Each mention of a seed
or candidate yields a few lexical patterns: its preceding words, its surrounding words, and its shape. Patterns and
identifiers form a bipartite graph over which confidence is propagated iteratively (after Agichtein and Gravano, 2000):

1. A pattern's confidence for a kind depends on how exclusively it matches known identifiers of that kind.
2. A candidate matched by reliable patterns becomes a known identifier and supports more patterns in the next round.

For example, patterns learned from "call me on +1 202 555 0100" also detect the phone number in "call me on 555-0199".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.llm.identifiers import extract_mentions
from pawledger.llm.text import pack_rows, text_or_empty, unpack_rows
from pawledger.operators.skew import measured_join
from pawledger.storage import materialize

SPANS_TYPE = "array<struct<start:bigint,end:bigint,kind:string,learnt:boolean,confidence:double>>"

# Sum confidences as decimals so that results do not depend on row order.
DECIMAL_TYPE = "decimal(20,9)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for accepting patterns and identifiers.

    Attributes:
        rounds: Maximum number of bootstrap iterations. Errors accumulate with each one.
        min_support: Minimum number of distinct known identifiers of one kind that a pattern must match.
        rival_weight: Penalty weight for each matched identifier of a different kind.
        unknown_weight: Penalty weight for each matched identifier of unknown kind.
        doubt: Smoothing term that lowers the confidence of patterns with little support.
        min_pattern_confidence: Minimum confidence for a pattern to be used.
        min_confidence: Minimum combined pattern confidence for an identifier to be accepted.
    """

    rounds: int = 3
    min_support: int = 3
    rival_weight: float = 2.0
    unknown_weight: float = 0.1
    doubt: float = 1.0
    min_pattern_confidence: float = 0.7
    min_confidence: float = 0.85

    def __post_init__(self) -> None:
        if self.rounds < 1 or self.doubt <= 0:
            raise ValueError("Bootstrapping needs at least one round and some doubt.")


@dataclass(frozen=True)
class ExtractionResult:
    """Mentions, patterns and identifiers extracted from a corpus.

    Attributes:
        mentions: The identifiers and candidates in each distinct text.
        patterns: The reliable patterns from the last round, with their ``kind``, ``confidence`` and ``support``.
        identifiers: Each known ``value`` with its ``kind``, ``confidence`` and ``round`` (0 for seeds).
    """

    mentions: DataFrame
    patterns: DataFrame
    identifiers: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` array of structs with ``start``, exclusive ``end``, ``kind``, ``learnt`` and ``confidence``.

    Spans are sorted by their zero-based code point offsets. Standard-format spans have ``learnt`` set to false and
    confidence 1, and may overlap across kinds. Learned spans never overlap other spans. See ``extract`` for ``seeds``.

    Null or empty texts have no spans, and long texts are not truncated. Identical texts get identical spans, so
    duplicate rows and missing ids are allowed. An existing ``spans`` column is replaced and other columns are
    preserved. Empty input returns no rows.
    """
    extraction = extract(docs, seeds, bootstrap)
    standard = extraction.mentions.filter("kind IS NOT NULL").withColumns(
        {"learnt": F.lit(False), "confidence": F.lit(1.0)}
    )
    candidates = extraction.mentions.filter("kind IS NULL").drop("kind")
    learned = measured_join(
        candidates, extraction.identifiers.drop("round"), ["value"]
    ).withColumn("learnt", F.lit(True))
    spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "kind", "learnt", "confidence"))
    )
    spans_by_text = (
        standard.unionByName(learned).groupBy("text_key").agg(spans.alias("spans"))
    )
    rows = measured_join(
        pack_rows(docs).withColumn("text_key", _text_key("row.text")),
        spans_by_text,
        ["text_key"],
        "left",
    )
    return unpack_rows(
        rows.withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))),
        "spans",
    )


def extract(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> ExtractionResult:
    """Bootstrap patterns and identifiers from all texts.

    ``seeds`` optionally supplies the ``kind`` and ``value`` of additional known identifiers, such as customer numbers.
    Ties between kinds go to the name that sorts last.
    """
    texts = docs.select(
        _text_key("text").alias("text_key"), text_or_empty().alias("text")
    )
    mentions = materialize(extract_mentions(texts), "mentions")
    edges = materialize(
        mentions.select(
            F.explode(_mention_patterns()).alias("pattern"), "value"
        ).distinct(),
        "pattern-graph",
    )

    seed_values = mentions.select("kind", "value")
    seed_values = (
        seed_values
        if seeds is None
        else seed_values.unionByName(seeds.select("kind", "value"))
    )
    known = seed_values.dropna().groupBy("value").agg(F.max("kind").alias("kind"))
    known = materialize(
        known.withColumns({"confidence": F.lit(1.0), "round": F.lit(0)}), "seeds"
    )
    for round_number in range(1, bootstrap.rounds + 1):
        labeled_edges = measured_join(edges, known, ["value"], "left")
        patterns = materialize(
            _select_reliable_patterns(labeled_edges, bootstrap), "patterns"
        )
        matches = measured_join(
            labeled_edges.filter("kind IS NULL").select("pattern", "value"),
            patterns,
            ["pattern"],
        )
        new_identifiers = materialize(
            _score_candidates(matches, bootstrap).withColumn(
                "round", F.lit(round_number)
            ),
            "identifiers",
        )
        if new_identifiers.isEmpty():
            break
        known = known.unionByName(new_identifiers)
    return ExtractionResult(mentions, patterns, known)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[kind]``. Overlapping spans are merged and take the first span's kind."""

    def build_redacted_text(parts: Column) -> Column:
        # With starts and ends sorted independently, unredacted text lies between an end and the next start.
        def build_segment(segment_start: Column, index: Column) -> Column:
            span = F.get(spans, index)
            length = (
                F.coalesce(span["start"], F.size(parts["characters"])) - segment_start
            )
            segment = F.array_join(
                F.slice(
                    parts["characters"],
                    (segment_start + 1).cast("int"),
                    length.cast("int"),
                ),
                "",
            )
            return F.when(
                length >= 0,
                F.concat_ws(
                    "", segment, F.concat(F.lit("["), span["kind"], F.lit("]"))
                ),
            )

        return F.array_join(F.transform(parts["ends"], build_segment), "")

    ends = F.sort_array(F.array_append(spans["end"], F.lit(0).cast("bigint")))
    parts = F.struct(F.split(text, "").alias("characters"), ends.alias("ends"))
    return F.when(
        F.size(spans) > 0, F.transform(F.array(parts), build_redacted_text)[0]
    ).otherwise(text)


def _text_key(column: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(column), 256))


def _mention_patterns() -> Column:
    """A mention's patterns, such as ``on <number>``, ``me on <number>``, ``on <number> today`` and ``999-9999``."""
    value, space = F.col("value"), F.lit(" ")
    placeholder = (
        F.when(value.contains("@"), "<handle>")
        .when(value.rlike("[A-Za-z]"), "<code>")
        .otherwise("<number>")
    )
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in ("before", "after")
    )
    left_bigram = F.concat(F.try_element_at(before, F.lit(-1)), space, placeholder)
    shape = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9")
    left_trigram = F.concat(F.try_element_at(before, F.lit(-2)), space, left_bigram)
    return F.array_compact(
        F.array(
            left_bigram,
            left_trigram,
            F.concat(left_bigram, space, F.get(after, 0)),
            shape,
        )
    )


def _select_reliable_patterns(
    labeled_edges: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each pattern's highest-weighted kind, if it meets the support and confidence thresholds."""
    by_kind = labeled_edges.groupBy("pattern", "kind").agg(
        F.sum(F.col("confidence").cast(DECIMAL_TYPE)).alias("weight"),
        F.count("*").alias("support"),
    )
    pattern_stats = by_kind.groupBy("pattern").agg(
        F.max(F.struct("weight", "kind", "support")).alias("best"),
        F.sum("weight").alias("known"),
        F.sum(F.when(F.isnull("kind"), F.col("support")).otherwise(0)).alias("unknown"),
    )
    positives = F.col("best.weight").cast("double")
    negatives = (F.col("known") - F.col("best.weight")).cast("double")
    penalty = (
        bootstrap.rival_weight * negatives
        + bootstrap.unknown_weight * F.col("unknown")
        + bootstrap.doubt
    )
    return pattern_stats.select(
        "pattern",
        "best.kind",
        (positives / (positives + penalty)).alias("confidence"),
        "best.support",
    ).filter(
        (F.col("support") >= bootstrap.min_support)
        & (F.col("confidence") >= bootstrap.min_pattern_confidence)
    )


def _score_candidates(matches: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return each candidate's best kind by the noisy-OR of its pattern confidences, if it meets ``min_confidence``."""
    error_probability = F.exp(
        F.sum(F.log1p(-F.col("confidence")).cast(DECIMAL_TYPE)).cast("double")
    )
    return (
        matches.groupBy("value", "kind")
        .agg((1 - error_probability).alias("confidence"))
        .filter(F.col("confidence") >= bootstrap.min_confidence)
        .groupBy("value")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("value", "best.kind", "best.confidence")
    )
