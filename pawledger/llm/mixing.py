"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source's target is first filled with full copies of all its documents. The remainder is a fixed-size sample,
measured in words: documents are ranked by random odds divided by their inclusion odds, and selected in that order
until the sample is full. This yields one cutoff rank per source, so the texts are never sorted. Sources are sorted
with range partitioning rather than in a single task, so this scales to one source per domain of a web crawl.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pawledger.llm.text import pack_rows, text_or_empty, unpack_rows, split_words
from pawledger.operators.skew import measured_join, null_safe_join
from pawledger.operators.timeline import RunningAggregate, Timeline
from pawledger.storage import materialize

MIN_INCLUSION_ODDS = 1e-12

# Weights are scaled to below 1 and summed as decimals, so that targets do not depend on summation order.
WEIGHT_DECIMAL_TYPE = "decimal(28,27)"


def favour_longer(row: Column, size: Column) -> Column:
    """Return inclusion odds that grow logarithmically with word count, so very short documents tend to drop first."""
    return F.log2(size + 2)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The total word budget is ``total_share`` of the input words, and no source is repeated more than ``max_copies``
    times. ``inclusion_odds`` receives the row as a struct and its word count. Only ratios within a source matter.
    """

    total_share: float = 1.0
    max_copies: int = 3
    inclusion_odds: Callable[[Column, Column], Column] = favour_longer
    seed: int = 0


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, the source's ``target``, ``copies`` and ``taken`` (words selected).

    ``weights`` has one ``source`` and ``weight`` per row. If a source cannot fill its share, the shortfall is
    redistributed to the others by weight. A source's selected words differ from its target by at most half a
    sampling unit. A sampling unit is one document, however long, or all duplicates of a row together.

    The random draw depends only on seed, id and text, so reruns are deterministic. A null source is treated like any
    other. Null or empty texts and sources without a weight get zero copies. Other columns pass through unless their
    names collide with an added column. Empty input returns no rows.
    """
    mixed = _with_copy_counts(docs, weights, config).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return unpack_rows(mixed, "size", "source_size", "target", "copies", "taken")


def build_mixed_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row with all its columns, repeated by the ``copies`` count that ``mix_sources`` assigns it."""
    return unpack_rows(
        _with_copy_counts(docs, weights, config).select(
            "row", F.explode(F.array_repeat(F.lit(0), "copies"))
        )
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``weight_cycle`` round-robin to the sources, in code point order with null last."""
    source_order = Timeline([], [F.asc_nulls_last("source")])
    numbered = source_order.running(
        docs.select("source").distinct(), number=RunningAggregate.total(F.lit(1))
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        (F.col("number") - 1) % len(weight_cycle)
    ]
    return numbered.select("source", weight.alias("weight"))


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    size = F.size(split_words(text_or_empty("row.text"))).cast("long")
    rows = pack_rows(docs).select("row", "row.source", size.alias("size"))
    rows = rows.withColumn(
        "rank",
        _pareto_rank(config.inclusion_odds(F.col("row"), F.col("size")), config.seed),
    )

    ranks = materialize(rows.drop("row"), "ranks")
    targets = _compute_source_targets(
        ranks, weights, config.total_share, config.max_copies
    )
    sampling_plan = null_safe_join(
        targets, _compute_rank_cutoffs(ranks, targets), ["source"], "left"
    )

    sampled = F.when(F.col("rank") < F.col("cutoff"), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, F.col("whole_copies") + sampled).otherwise(0)
    return measured_join(rows, sampling_plan, ["source"], size="documents").withColumn(
        "copies", copies
    )


def _pareto_rank(inclusion_odds: Column, seed: int) -> Column:
    """Return the log of a row's random odds divided by its inclusion odds."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 12
    )
    uniform = (random_bits + 0.5) / 2.0**52
    return F.log(
        uniform / (1 - uniform) / F.greatest(inclusion_odds, F.lit(MIN_INCLUSION_ODDS))
    )


def _compute_source_targets(
    ranks: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Return each source's target, split into ``whole_copies`` and a remainder of ``sample_size`` words."""
    totals = ranks.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = null_safe_join(
        totals, weights.select("source", "weight"), ["source"], "left"
    ).withColumns(
        {
            "weight": F.greatest(F.col("weight").cast("double"), F.lit(0.0)),
            "most": F.col("source_size") * max_copies,
        }
    )
    sources = materialize(sources, "sources")
    target = F.least(
        "most", _solve_words_per_weight(sources, total_share) * F.col("weight")
    )
    whole_copies = F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)
    ).cast("int")
    return (
        sources.select("source", "source_size", "documents", target.alias("target"))
        .withColumn("whole_copies", whole_copies)
        .withColumn(
            "sample_size",
            F.col("target") - F.col("whole_copies") * F.col("source_size"),
        )
    )


def _solve_words_per_weight(sources: DataFrame, total_share: float) -> float:
    """Return the words allocated per unit of ``weight`` to sources below their capacity (the ``most`` column)."""
    total_words, total_capacity, max_weight = sources.agg(
        F.sum("source_size"), F.sum("most"), F.max("weight")
    ).first()
    if not max_weight:
        return 0.0
    scale = 2.0 ** math.frexp(max_weight)[1]
    # Water-filling: for each source, assume that only the sources that saturate before it are at capacity, and split
    # the remaining budget by weight. Every such estimate is a lower bound and one is exact, so take the maximum.
    reverse_saturation_order = Timeline(
        [], [F.try_divide("most", "weight").desc_nulls_first(), "source"]
    )
    running_totals = reverse_saturation_order.running(
        sources,
        most_left=RunningAggregate.total("most"),
        units_left=RunningAggregate.total(
            (F.col("weight") / scale).cast(WEIGHT_DECIMAL_TYPE)
        ),
    )
    remaining_words = total_words * total_share - (total_capacity - F.col("most_left"))
    return running_totals.agg(
        F.max(F.try_divide(remaining_words, F.col("units_left").cast("double") * scale))
    ).first()[0]


def _compute_rank_cutoffs(ranks: DataFrame, targets: DataFrame) -> DataFrame:
    """Return, for each source, the rank cutoff that brings the selected word count closest to its sample size.

    The ranks of n documents are binned into about √n bands of about √n documents. Only the band totals are
    sorted, followed by the single band that contains the cutoff.
    """
    band_params = targets.select(
        "source", "documents", "sample_size", (8 / F.sqrt("documents")).alias("width")
    )
    banded = measured_join(ranks, band_params, ["source"], size="documents").withColumn(
        "band", F.floor(F.col("rank") / F.col("width"))
    )
    source_window = Window.partitionBy("source")
    cutoff_bands = (
        banded.groupBy("source", "sample_size", "band")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "room",
            F.col("sample_size")
            - _exclusive_running_sum("words", source_window.orderBy("band")),
        )
        .filter("0 < room AND room <= words")
        .select("source", "band", "room")
    )
    exceeds_budget = _exclusive_running_sum(
        "words", source_window.orderBy("rank")
    ) + F.col("words") / 2 > F.col("room")
    return (
        null_safe_join(banded, cutoff_bands, ["source", "band"])
        .groupBy(
            "source",
            "room",
            ((F.col("band") + 1) * F.col("width")).alias("band_end"),
            "rank",
        )
        .agg(F.sum("size").alias("words"))
        .select(
            "source",
            F.when(exceeds_budget, F.col("rank"))
            .otherwise(F.col("band_end"))
            .alias("cutoff"),
        )
        .groupBy("source")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
