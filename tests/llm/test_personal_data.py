"""All addresses, card numbers, phone numbers and codes in these tests are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pawledger.llm.personal_data import (
    BootstrapConfig,
    extract,
    find_personal_data,
    redact_spans,
)
from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose
from tests.support.compare import assert_same_rows, collect_sorted_rows


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_bootstrap(
    sentences: list[tuple[str, str, str, str]], config: BootstrapConfig
) -> list[tuple]:
    """Return (value, kind, confidence, round) for each value labeled from (word, word, number, word) sentences."""
    values_by_pattern, known = defaultdict(set), {}
    for first, second, value, last in sentences:
        for pattern in (
            (second,),
            (first, second, None),
            (None, second, last),
            re.sub(r"\d", "9", value),
        ):
            values_by_pattern[pattern].add(value)
        known |= {value: (kind, 1.0, 0) for kind, *_ in reference_spans(value)}
    for round_number in range(1, config.rounds + 1):
        votes = defaultdict(list)
        for values in values_by_pattern.values():
            weights, unknown = Counter(), values - known.keys()
            for value in values - unknown:
                weights[known[value][0]] += known[value][1]
            positive, kind = max(
                ((weight, kind) for kind, weight in weights.items()), default=(0, None)
            )
            negative = (
                config.rival_weight * (weights.total() - positive)
                + config.unknown_weight * len(unknown)
                + config.doubt
            )
            support = sum(known[value][0] == kind for value in values - unknown)
            if (
                support >= config.min_support
                and positive / (positive + negative) >= config.min_pattern_confidence
            ):
                for value in unknown:
                    votes[value, kind].append(negative / (positive + negative))
        for confidence, kind, value in sorted(
            (1 - math.prod(error_probs), kind, v)
            for (v, kind), error_probs in votes.items()
        ):
            if confidence >= config.min_confidence:
                known[value] = (kind, confidence, round_number)
    return [(value, *result) for value, result in known.items()]


def collect_learned_values(df) -> dict[str, str]:
    return {
        row.text[span.start : span.end]: span.kind
        for row in df.collect()
        for span in row.spans
        if span.learnt
    }


def test_standard_formats_match_reference_patterns(docs_of):
    rng = random.Random(1)
    fragments = [*"0123456789", *"..  --@@+_()a😀\n", "255.", "256.", "007.", "b.c"]
    fragments += ["4111 1111 1111 1111", "+1 (202) 55"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 30 + ".0.00.255",
        "+4111111111111111",
    ]
    spans_by_doc = dict(
        find_personal_data(docs_of(texts)).select("doc_id", "spans").collect()
    )
    for doc_id, text in enumerate(texts):
        standard_spans = [
            (span.kind, span.start, span.end)
            for span in spans_by_doc[doc_id]
            if not span.learnt
        ]
        assert sorted(standard_spans) == sorted(reference_spans(text))
        for span in spans_by_doc[doc_id]:
            assert not span.learnt or all(
                end <= span.start or span.end <= start
                for _, start, end in standard_spans
            )
    assert {span[0] for text in texts for span in reference_spans(text)} == set(
        REFERENCE_PATTERNS
    )


def test_bootstrap_learns_new_patterns_from_previous_round_matches(docs_of):
    local_numbers = [f"555-01{i:02}" for i in range(6)]
    texts = [
        *(f"Please call me on +1 202 555 01{i:02} today." for i in range(8)),
        *(
            f"😀 Or call me on {value}. Our fax line {value} works too."
            for value in local_numbers
        ),
        "The new fax line 5550177 is open.",
        *(f"We shipped order {100_000 + i} in 2024." for i in range(30)),
    ]
    docs = docs_of(texts)
    assert collect_learned_values(find_personal_data(docs)) == dict.fromkeys(
        [*local_numbers, "5550177"], "phone"
    )
    one_round = extract(docs, bootstrap=BootstrapConfig(rounds=1))
    assert collect_sorted_rows(one_round.identifiers.filter("round = 1"), "value") == [
        (value,) for value in local_numbers
    ]
    assert ("me on <number>", "phone", 8) in collect_sorted_rows(
        one_round.patterns, "pattern", "kind", "support"
    )


def test_learns_nothing_from_repeated_seed_or_ambiguous_contexts(docs_of):
    repeated = [
        f"{generate_prose(5, seed)} Dial now +1 202 555 0100" for seed in range(40)
    ]
    ambiguous = [
        f"See also {value}"
        for n in range(9)
        for value in (f"192.0.2.{n}", f"+44 20 7946 000{n}")
    ]
    assert (
        collect_learned_values(
            find_personal_data(
                docs_of(
                    [*repeated, *ambiguous, "Dial now 555-0199", "See also 1234567"]
                )
            )
        )
        == {}
    )


def test_custom_seeds_add_a_new_kind(spark, docs_of):
    codes = [f"KX-{1000 + i}" for i in range(6)]
    seeds_df = spark.createDataFrame(
        [*(("patient", code) for code in codes), (None, None)],
        "kind string, value string",
    )
    texts = [
        *(f"Patient number {code} was seen." for code in [*codes, "77Q-123456"]),
        "Model Z9000-B is sold out.",
    ]
    assert collect_learned_values(
        find_personal_data(docs_of(texts), seeds_df)
    ) == dict.fromkeys([*codes, "77Q-123456"], "patient")


def test_confidences_match_reference_bootstrap(docs_of):
    rng, sentences = random.Random(2), []
    cues = {
        "+1 202 555 0{}": "ab",
        "192.0.2.{}": "cd",
        "555-0{}": "be",
        "5550{}": "ef",
        "90000{}": "dgh",
    }
    for _ in range(260):
        template = rng.choice(list(cues))
        cue = rng.choice(cues[template] * 15 + "abcdefgh")
        sentences.append(
            (
                rng.choice("uvw"),
                cue,
                template.format(rng.randrange(100, 140)),
                rng.choice("xyz"),
            )
        )
    expected = reference_bootstrap(sentences, BootstrapConfig())
    assert {row[-1] for row in expected} == {0, 1, 2, 3}
    actual = collect_sorted_rows(
        extract(docs_of([" ".join(words) for words in sentences])).identifiers
    )
    assert actual == [
        (value, kind, pytest.approx(confidence), round_number)
        for value, kind, confidence, round_number in sorted(expected)
    ]


def test_handles_long_character_runs_and_many_spans_per_text(docs_of):
    runs = [
        "a" * 200_000,
        "1" * 200_000,
        "1 " * 100_000,
        "a-" * 100_000,
        "+1" + "(" * 100_000,
    ]
    texts = [f"{run}; ann@example.org" for run in runs] + [
        "a@b" + ".c" * 100_000,
        "from 192.0.2.1, " * 20_000,
    ]
    result_df = find_personal_data(docs_of(texts)).select(
        "doc_id", F.size("spans"), F.array_max(F.col("spans.end"))
    )
    expected = [(doc_id, 1, len(text)) for doc_id, text in enumerate(texts[:-1])]
    assert collect_sorted_rows(result_df) == [
        *expected,
        (6, 20_000, len(texts[-1]) - 2),
    ]


def test_redaction_covers_overlapping_spans(docs_of):
    cases = {
        "😀 ann@example.org or 192.0.2.1!": "😀 [email] or [ip]!",
        "a1.2.3.4-5.6.7.8@example.org": "[email]",
        "nothing here": "nothing here",
        None: None,
    }
    result_df = find_personal_data(docs_of(list(cases)))
    assert (
        dict(
            result_df.select(
                "text", redact_spans(F.col("text"), F.col("spans"))
            ).collect()
        )
        == cases
    )


def test_edge_case_rows(odd_docs):
    with_email_df = odd_docs.withColumn(
        "text", F.concat("text", F.lit(" ann@example.org"))
    )
    result_df = find_personal_data(with_email_df.unionAll(odd_docs)).select(
        "doc_id", F.array_max(F.col("spans.start")), "row"
    )
    expected = [
        (doc_id, None if text is None else len(text) + 1, "own")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected += [(doc_id, None, "own") for doc_id, *_ in EDGE_CASE_ROWS]
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_empty_input(no_docs):
    assert find_personal_data(no_docs).isEmpty()
