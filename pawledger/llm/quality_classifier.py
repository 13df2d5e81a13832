"""Quality classification with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on text statistics. Every path from a root becomes a rule, a conjunction of threshold
conditions. L1-regularized logistic regression weights the rules and drops most of them. The resulting model is
small enough to inspect and compiles to one column expression, so scoring needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pawledger.llm.text import with_optimizer_barrier, pack_rows, unpack_rows
from pawledger.llm.text_statistics import (
    CHARACTER_CLASSES,
    safe_ratio,
    with_character_counts,
    with_repetition_counts,
)
from pawledger.storage import materialize


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col("features")[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed only from the full text.

        Null or empty texts are scored with all-zero features. Rows are scored independently, so duplicate rows
        and missing ids are allowed. An existing ``score`` column is replaced and other columns are preserved.
        Empty input returns no rows.
        """
        terms = [
            F.when(_rule_predicate(rule), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        log_odds = _balanced_sum([F.lit(self.intercept), *terms])
        return unpack_rows(
            _with_features(pack_rows(docs)).withColumn(
                "score", 1 / (1 + F.exp(-log_odds))
            ),
            "score",
        )

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labeled 0 or 1 in ``labels`` (columns ``doc_id`` and ``label``).

    At most ``max_examples`` labels are sampled by id hash, which bounds the broadcast size and training cost.
    Null ids and other label values are ignored, conflicting labels resolve to 0, and rows are deduplicated by id.
    If there is only one class or no usable split, the model predicts the smoothed positive rate.
    """
    examples = _sample_training_examples(docs, labels, max_examples, seed)
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    rules = (
        _generate_candidate_rules(examples, trees, max_depth, seed)
        if n_positive and n_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})

    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=l1_penalty, maxIter=60, tol=1e-5
    )
    model = lasso.fit(
        _assemble_feature_vectors(examples, [_rule_predicate(rule) for rule in rules])
    )
    weights = {
        rule: float(weight)
        for rule, weight in zip(rules, model.coefficients.toArray())
        if weight
    }
    return RuleEnsemble(model.intercept, weights)


def _with_features(rows: DataFrame) -> DataFrame:
    features = F.struct(
        F.col("n_words").cast("double").alias("words"),
        safe_ratio("word_chars", "n_words").alias("word_length"),
        safe_ratio("n_words", "n_lines").alias("words_per_line"),
        safe_ratio("n_repeat_words", "n_words").alias("repeat_word_share"),
        safe_ratio("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        safe_ratio("n_symbols", "n_words").alias("symbols_per_word"),
        *(
            safe_ratio(f"n_{name}", "n_chars").alias(f"{name}_share")
            for name in CHARACTER_CLASSES
        ),
    )
    text_stats = with_repetition_counts(with_character_counts(rows))
    return with_optimizer_barrier(
        text_stats.select("row", features.alias("features")), "features"
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Materialize a bounded sample as one sorted file, so that training does not depend on input partitioning."""
    sample_key = F.xxhash64(F.lit(seed), "doc_id")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    labeled = _with_features(
        pack_rows(docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id"))
    )
    deduplicated = labeled.groupBy("row.doc_id", "row.label").agg(
        F.min("features").alias("features")
    )
    return materialize(
        deduplicated.repartition(1).sortWithinPartitions("doc_id"), "examples"
    ).coalesce(1)


def _generate_candidate_rules(
    examples: DataFrame, trees: int, max_depth: int, seed: int
) -> list[Rule]:
    feature_names = examples.schema["features"].dataType.names
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = forest.fit(
        _assemble_feature_vectors(
            examples, [F.col("features")[name] for name in feature_names]
        )
    )
    return sorted(
        {
            rule
            for tree in model.trees
            for rule in _extract_path_rules(
                tree._java_obj.rootNode(), feature_names, {}
            )
        }
    )


def _extract_path_rules(
    node, feature_names: Sequence[str], bounds: Mapping[tuple[str, bool], float]
) -> Iterator[Rule]:
    """Yield a rule for each descendant of ``node``. A deeper bound on a feature is tighter and replaces the earlier one."""
    if not node.numDescendants():
        return
    split = node.split()
    for above, child in ((False, node.leftChild()), (True, node.rightChild())):
        child_bounds = {
            **bounds,
            (feature_names[split.featureIndex()], above): split.threshold(),
        }
        yield tuple(
            sorted(
                Condition(*bound_key, threshold)
                for bound_key, threshold in child_bounds.items()
            )
        )
        yield from _extract_path_rules(child, feature_names, child_bounds)


def _assemble_feature_vectors(
    examples: DataFrame, feature_columns: Sequence[Column]
) -> DataFrame:
    vector = array_to_vector(
        F.array(*(column.cast("double") for column in feature_columns))
    )
    return examples.select(vector.alias("features"), F.col("label").cast("double"))


def _rule_predicate(rule: Rule) -> Column:
    return reduce(and_, (condition.column() for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
