from __future__ import annotations

import math
import unicodedata
from collections import Counter

import pytest

from pawledger.llm.quality_classifier import Condition, RuleEnsemble, fit_rule_ensemble
from pawledger.llm.text_statistics import CHARACTER_CLASSES
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose, words
from tests.llm.test_quality_rules import reference_counts
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import assert_plan_scales


def example(seed: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair, negative only if long and uppercase so the model must learn a conjunction."""
    is_long, is_uppercase = seed % 2, seed // 2 % 2
    text = generate_prose(20 + 100 * is_long + seed % 30, seed)
    return text.upper() if is_uppercase else text, int(not (is_long and is_uppercase))


TEXTS, LABELS = zip(*map(example, range(300)))


def plain_class(character: str) -> str:
    category = unicodedata.category(character)
    if character in " \t\n\x0b\x0c\r":
        return "space"
    if character in ".,;:?'\"()¿。，、" or category in ("Pd", "Pi", "Pf"):
        return "punctuation"
    classes = {
        "Ll": "lower",
        "Lu": "upper",
        "Lt": "upper",
        "L": "caseless",
        "M": "caseless",
        "N": "digit",
    }
    return classes.get(category) or classes.get(category[0], "other")


def reference_features(text: str) -> dict[str, float]:
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, _ = reference_counts(
        text
    )
    n_lines = sum(bool(words(line)) for line in text.split("\n"))
    class_counts = Counter(map(plain_class, text))
    return {
        "words": n_words,
        "word_length": word_chars / max(n_words, 1),
        "words_per_line": n_words / max(n_lines, 1),
        "repeat_word_share": n_repeat_words / max(n_words, 1),
        "duplicate_line_share": n_dup_lines / max(n_lines, 1),
        "symbols_per_word": n_symbols / max(n_words, 1),
        **{
            f"{name}_share": class_counts[name] / max(len(text), 1)
            for name in CHARACTER_CLASSES
        },
    }


def reference_score(model: RuleEnsemble, text: str | None) -> float:
    features = reference_features(text or "")
    matched_rules = [
        rule
        for rule in model.weights
        if all((features[name] > threshold) == above for name, above, threshold in rule)
    ]
    return 1 / (
        1
        + math.exp(
            -model.intercept - sum(model.weights[rule] for rule in matched_rules)
        )
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def training_labels(spark):
    return make_labels_df(spark, list(enumerate(LABELS[:200])))


@pytest.fixture(scope="module")
def model(docs_of, training_labels) -> RuleEnsemble:
    return fit_rule_ensemble(docs_of(TEXTS), training_labels, max_examples=150, trees=8)


def test_classifies_held_out_texts_correctly(model, docs_of):
    scored_df = model.score(docs_of(TEXTS[200:]))
    assert [
        int(score >= 0.5)
        for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == list(LABELS[200:])
    assert any(len(rule) > 1 for rule in model.weights)
    assert_plan_scales(scored_df)


def test_fit_is_independent_of_partitioning(model, docs_of, training_labels):
    assert (
        fit_rule_ensemble(
            docs_of(TEXTS).repartition(7), training_labels, max_examples=150, trees=8
        )
        == model
    )


def test_scores_and_str_reflect_rule_weights(docs_of):
    rules = {
        (Condition("words", True, 2.0),): 2.0,
        (Condition("words", False, 3.0), Condition("digit_share", True, 0.0)): -0.5,
    }
    model = RuleEnsemble(-1.0, rules)
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(docs_of(["a b", "a b c", "a b 3", None])), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-log_odds)) for log_odds in (-1, 1, 0.5, -1)]
    )
    assert str(model).splitlines() == [
        "-1.000",
        "+2.000 if words > 2",
        "-0.500 if words <= 3 and digit_share > 0",
    ]


def test_scores_match_reference_for_typical_and_edge_case_rows(
    model, docs_of, odd_docs
):
    for docs, rows in (
        (docs_of(TEXTS), list(enumerate(TEXTS))),
        (odd_docs, EDGE_CASE_ROWS),
    ):
        expected = [(doc_id, reference_score(model, text)) for doc_id, text, *_ in rows]
        assert_same_rows(
            collect_sorted_rows(model.score(docs), "doc_id", "score"), expected
        )


def test_all_features_match_reference(docs_of):
    text = "Über 3 #字 a b c,\n\na b c,\na b c,\n😀 (x) | y"
    tolerance_rules = {
        (Condition(name, True, value - 1e-9), Condition(name, False, value + 1e-9)): 0.1
        for name, value in reference_features(text).items()
    }
    assert RuleEnsemble(-0.1 * len(tolerance_rules), tolerance_rules).score(
        docs_of([text])
    ).first().score == pytest.approx(0.5)


def test_conflicting_labels_count_as_one_negative_example(spark, docs_of):
    model = fit_rule_ensemble(
        docs_of(TEXTS[:1]), make_labels_df(spark, [(0, 1), (0, 0)])
    )
    assert model == RuleEnsemble(math.log(1 / 2), {})


def test_single_class_edge_case_rows_score_as_smoothed_prior(spark, odd_docs):
    model = fit_rule_ensemble(
        odd_docs,
        make_labels_df(spark, [(1, 1), (4, 1), (4, 1), (5, None), (None, 0), (99, 0)]),
    )
    assert collect_sorted_rows(model.score(odd_docs), "score", "features") == [
        (pytest.approx(3 / 4), "own")
    ] * len(EDGE_CASE_ROWS)


def test_empty_input(spark, no_docs):
    assert (
        fit_rule_ensemble(no_docs, make_labels_df(spark, [])).score(no_docs).isEmpty()
    )
