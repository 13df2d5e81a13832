from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pawledger.llm import quality_rules
from pawledger.llm.quality_rules import (
    drop_low_quality,
    fit_references,
    jensen_shannon_divergence,
    evaluate_quality,
)
from tests.llm.corpora import FUNCTION_WORDS, EDGE_CASE_ROWS, generate_prose, words
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_executed_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def reference_js_divergence(p_dist: list[float], q_dist: list[float]) -> float:
    return (
        sum(
            p * math.log2(2 * p / (p + q))
            for p, q in [*zip(p_dist, q_dist), *zip(q_dist, p_dist)]
            if p
        )
        / 2
    )


def reference_js_distance(
    p_dist: list[float], q_dist: list[float], sample_size: int
) -> float:
    return math.sqrt(
        max(
            reference_js_divergence(p_dist, q_dist)
            - (len(q_dist) - 1) / (8 * math.log(2) * sample_size),
            0,
        )
    )


def plain_classes(text: str) -> list[float]:
    counts = [
        len(re.findall(f"[{char_class}]", text))
        for char_class in ("a-z", r"\s", "A-Z", "字", "0-9", ".,")
    ]
    return [count / len(text) for count in (*counts, len(text) - sum(counts))]


def reference_language_profiles(rows) -> dict[str, tuple]:
    """Return each language's character class shares, common word shares, document count and word count."""
    profiles = {}
    script_shares = quality_rules.PROSE_CLASS_SHARES_BY_SCRIPT.values()
    for language in {row[2] for row in rows} - {None}:
        texts = [
            text
            for _, text, label, _ in rows
            if label == language and len(words(text)) >= 50
        ]
        texts = [
            t
            for t in texts
            if any(
                reference_js_distance(plain_classes(t), baseline, len(t)) <= 0.16
                for baseline in script_shares
            )
        ]
        medians = [
            statistics.median(int(1000 * s + 0.5) for s in shares)
            for shares in zip(*map(plain_classes, texts))
        ]
        counts = Counter(word for text in texts for word in words(text))
        top_words = sorted(
            (-count, word)
            for word, count in counts.items()
            if re.fullmatch("[a-z字]{1,6}", word)
        )[:24]
        word_shares = {word: -count / counts.total() for count, word in top_words}
        if texts:
            profiles[language] = (
                [m / sum(medians) for m in medians],
                word_shares,
                len(texts),
                counts.total(),
            )
    return profiles


def reference_verdict(
    text: str, label: str | None, profiles: dict[str, tuple]
) -> tuple:
    tokens = words(text)
    total_words = sum(profile[3] for profile in profiles.values())

    def compare_to_profile(
        language: str, class_shares, word_shares=None, n_docs=None, _=None
    ) -> tuple:
        char_distance = reference_js_distance(
            plain_classes(text), class_shares, len(text)
        )
        word_distance = None
        is_outlier = len(text) >= 200 and char_distance > 0.16
        if language:
            observed, word_shares = [
                tokens.count(word) / len(tokens) for word in word_shares
            ], list(word_shares.values())
            word_distance = reference_js_distance(
                [*observed, max(1 - sum(observed), 0)],
                [*word_shares, max(1 - sum(word_shares), 0)],
                len(tokens),
            )
            is_outlier |= len(tokens) >= 100 and word_distance > 0.28 * (1 + 3 / n_docs)
        return (
            is_outlier,
            char_distance + (word_distance if language else 1),
            language,
            char_distance,
            word_distance,
        )

    if label in profiles:
        candidates = [compare_to_profile(label, *profiles[label])]
    else:
        candidates = [
            compare_to_profile("", shares)
            for shares in quality_rules.PROSE_CLASS_SHARES_BY_SCRIPT.values()
        ]
    if label not in profiles or candidates[0][0]:
        major_languages = [
            name
            for name, profile in profiles.items()
            if profile[3] >= total_words / 100 and sum(profile[1].values()) >= 0.1
        ]
        candidates += [
            compare_to_profile(name, *profiles[name]) for name in major_languages
        ]
    is_outlier, _, language, *distances = min(candidates)
    return (
        not is_outlier and not reference_counts(text)[-1],
        language or None,
        *distances,
    )


def numbers(seed: int) -> str:
    """Return a synthetic low-quality text containing only numbers."""
    return " ".join(str(7919 * i + seed) for i in range(200))


def remove_function_words(text: str, max_words: int) -> str:
    return " ".join([word for word in words(text) if len(word) >= 8][:max_words])


@pytest.fixture(scope="module")
def references(table_of):
    rows = [
        (seed, generate_prose(300, seed, language), language, "web")
        for language in ("en", "de")
        for seed in range(20)
    ]
    uppercase_rows = [
        (100 + seed, generate_prose(300, seed).upper(), "en", "web")
        for seed in range(5)
    ]
    return fit_references(
        table_of(
            [*rows, *uppercase_rows, (200, "too little to learn from", "xx", "web")]
        )
    )


def test_fit_references_learns_common_words_and_ignores_low_quality_docs(references):
    assert {
        reference.language: set(reference.common_words.split(","))
        for reference in references.collect()
    } == {
        language: set(function_words)
        for language, function_words in FUNCTION_WORDS.items()
    }
    assert all(reference.class_shares[0] > 0.8 for reference in references.collect())


def test_counts_match_reference(docs_of, references):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "#",
        "|>",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    unique_words = [f"w{i}" for i in range(100)]
    texts += [
        " ".join(tokens)
        for tokens in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:75] + unique_words[:25],
            unique_words[:74] + unique_words[:25],
        )
    ]
    actual = collect_sorted_rows(
        evaluate_quality(docs_of(texts), references), "doc_id", *COUNT_COLUMNS
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-4:]] == [True, False, False, True]


def test_js_divergence_ranges_from_zero_to_one(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    actual = (
        spark.range(1)
        .select(*(jensen_shannon_divergence(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    assert list(actual) == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])


def test_word_distance_matches_reference(docs_of, references):
    english_profile = references.filter("language = 'en'").first()
    tokens = words(generate_prose(200, 7) + " the" * 60)
    shares = [
        tokens.count(word) / len(tokens)
        for word in english_profile.common_words.split(",")
    ]
    baseline = english_profile.word_shares
    divergence = reference_js_divergence(
        [*shares, 1 - sum(shares)], [*baseline, 1 - sum(baseline)]
    )
    sampling_bias = len(baseline) / (8 * math.log(2) * len(tokens))
    actual = (
        evaluate_quality(docs_of([" ".join(tokens)]), references).first().word_distance
    )
    assert actual == pytest.approx(math.sqrt(divergence - sampling_bias))


def test_fit_and_evaluate_match_reference(table_of):
    # The corrupted texts are synthetic.
    rng, rows = random.Random(3), []
    corruptions = [
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace("a ", "a | "),
        lambda text: text.replace("e", "7"),
    ]
    corruptions += [
        lambda text: remove_function_words(text, 300),
        lambda text: re.sub("[A-Za-z]", "字", text),
    ]
    for seed in range(250):
        language = rng.choice(list(FUNCTION_WORDS))
        label = rng.choice([*[language] * 6, "en", None, f"rare{seed % 20}"])
        rows.append(
            (
                seed,
                rng.choice(corruptions)(
                    generate_prose(rng.randrange(20, 300), seed, language)
                ),
                label,
                "web",
            )
        )
    docs = table_of(rows)
    profiles = reference_language_profiles(rows)
    columns = (
        "doc_id",
        "kept",
        "nearest_language",
        "character_distance",
        "word_distance",
    )
    actual = collect_sorted_rows(evaluate_quality(docs, fit_references(docs)), *columns)
    assert actual == [
        pytest.approx((doc_id, *reference_verdict(text, label, profiles)))
        for doc_id, text, label, _ in rows
    ]
    assert 80 < sum(row[1] for row in actual) < 200


def test_keeps_prose_across_many_low_resource_languages(table_of):
    doc_counts = {"nine": 9, "ten": 10, **{f"single{i}": 1 for i in range(400)}}
    labels = [label for label, count in doc_counts.items() for _ in range(count)]
    clean_rows = [
        (n, generate_prose(150, n, "de"), label, "web")
        for n, label in enumerate([*labels, None])
    ]
    clean_rows += [(1000 + n, generate_prose(2000, n), "en", "web") for n in range(60)]
    low_quality_rows = [
        (2000 + n, numbers(n), label, "web")
        for n, label in enumerate([None, "en", "nine", "only-junk"] * 12)
    ]
    docs = table_of(clean_rows + low_quality_rows)
    references_df = fit_references(docs)
    assert references_df.count() == len(doc_counts) + 1
    assert collect_sorted_rows(drop_low_quality(docs, references_df), "doc_id") == [
        row[:1] for row in clean_rows
    ]


@pytest.mark.parametrize("label", ["en", None])
def test_drops_low_quality_docs_from_small_corpus(table_of, label):
    texts = [
        *(generate_prose(120, seed) for seed in range(4)),
        *map(numbers, range(4)),
        generate_prose(120, 9).upper(),
    ]
    docs = table_of([(doc_id, text, label, "web") for doc_id, text in enumerate(texts)])
    assert collect_sorted_rows(
        drop_low_quality(docs, fit_references(docs)), "doc_id"
    ) == [(0,), (1,), (2,), (3,)]


def test_keeps_prose_regardless_of_label_and_drops_corrupted_text(docs_of, references):
    # The corrupted texts are synthetic.
    clean_text = generate_prose(400, 50)
    expected_kept = {
        clean_text: True,
        generate_prose(50, 51): True,
        generate_prose(400, 52, "de"): True,
        clean_text.upper(): False,
        clean_text.replace(" ", "### "): False,
        clean_text.replace("a ", "a | ")
        .replace("e ", "e | ")
        .replace("o ", "o | "): False,
        " ".join(str(7919 * i) for i in range(200)): False,
        remove_function_words(clean_text, 200): False,
        remove_function_words(clean_text, 99): True,
    }
    evaluated_df = evaluate_quality(docs_of(list(expected_kept)), references)
    actual = collect_sorted_rows(
        evaluated_df, "doc_id", "base_failed", "kept", "nearest_language"
    )
    assert [row[1:3] for row in actual] == [
        (False, is_kept) for is_kept in expected_kept.values()
    ]
    assert [row[3] for row in actual[:3]] == ["en", "en", "de"]


def test_character_distance_threshold_is_not_looser_for_short_texts(
    docs_of, references
):
    # Synthetic pipe-delimited table text.
    tokens = words(generate_prose(42, 51))
    table_text = " | ".join(
        " ".join(tokens[start : start + 2]) for start in range(0, len(tokens), 2)
    )
    evaluated_df = evaluate_quality(
        docs_of([table_text, " ".join([table_text] * 20)]), references
    )
    short_doc, long_doc = evaluated_df.orderBy("doc_id").collect()
    assert (short_doc.base_failed, short_doc.kept) == (False, False)
    assert short_doc.character_distance == pytest.approx(
        long_doc.character_distance, abs=0.015
    )


def test_filtering_on_quality_columns_does_not_retokenize_text(docs_of, references):
    evaluated_df = evaluate_quality(docs_of(["a b"]), references)
    filtered_df = evaluated_df.filter("NOT base_failed AND word_distance < 0.1")
    assert get_executed_plan(filtered_df).count("split(") == get_executed_plan(
        evaluated_df
    ).count("split(")


def test_edge_case_rows(odd_docs, references):
    actual = collect_sorted_rows(
        evaluate_quality(odd_docs, references),
        "doc_id",
        *COUNT_COLUMNS,
        "kept",
        "words",
    )
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1], "own")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_same_rows(actual, expected)
    filtered_df = drop_low_quality(odd_docs, fit_references(odd_docs))
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_rows(filtered_df, "kept") == [("own",)] * sum(
        row[-2] for row in expected
    )


def test_empty_input(no_docs):
    references_df = fit_references(no_docs)
    assert (
        references_df.isEmpty() and evaluate_quality(no_docs, references_df).isEmpty()
    )
