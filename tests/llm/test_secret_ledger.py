"""Tests for incremental secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pawledger.llm.secret_ledger import BASE_RULES, SecretLedger, SecretRule
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.compare import collect_sorted_rows

HEX_DIGITS = "0123456789abcdef"
REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def reference_findings(text: str) -> list[tuple]:
    findings = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def collect_findings(scanned_df) -> list[list[tuple]]:
    return [
        [tuple(finding) for finding in row.findings]
        for row in scanned_df.orderBy("doc_id").collect()
    ]


def count_scanned_pairs(ledger: SecretLedger) -> int:
    return ledger.entries().select(F.explode("rule_versions")).count()


@pytest.fixture
def ledger(spark, tmp_path) -> SecretLedger:
    return SecretLedger(spark, str(tmp_path / "ledger"), BASE_RULES)


def test_findings_match_reference_scan(ledger, docs_of):
    fragments = [
        "Token",
        "API_KEY",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "AKIA",
        "XYZ0123",
        HEX_DIGITS[:8],
        HEX_DIGITS[:15],
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += [
        "token=secret: abcdefghijklmn",
        "token=abcdefghijk",
        "token=abcdefghijkl",
        "toKen=abcdefghijkl",
    ]
    texts += ["AKIA" + "X" * 13, "AKIA" + "X" * 14, f"{HEX_DIGITS} " * 5000]
    assert collect_findings(ledger.scan(docs_of(texts))) == [
        reference_findings(text) for text in texts
    ]


def test_default_rules_detect_known_secret_formats(spark, tmp_path, docs_of):
    texts = [
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "ghp_" + "X" * 36,
        "eyJXXXXXXXX.eyJYYYYYYYY.ZZZZZZZZ",
        "://someone:madeup@",
    ]
    kinds = ["private_key", "vendor_token", "web_token", "url_password"]
    scanned_df = SecretLedger(spark, str(tmp_path)).scan(docs_of(texts))
    assert collect_findings(scanned_df) == [
        [(kind, 0, len(text))] for kind, text in zip(kinds, texts)
    ]


def test_scans_only_new_blobs_and_rule_versions(ledger, docs_of):
    ledger.scan(docs_of([HEX_DIGITS, "clean", HEX_DIGITS]))
    assert count_scanned_pairs(ledger) == 2 * 3

    history_df = docs_of([HEX_DIGITS, "clean", HEX_DIGITS, f"x {HEX_DIGITS[:10]}"])
    assert collect_findings(ledger.scan(history_df)) == [
        [("hex", 0, 16)],
        [],
        [("hex", 0, 16)],
        [],
    ]
    assert count_scanned_pairs(ledger) == 3 * 3

    updated_ledger = replace(
        ledger, rules=[*BASE_RULES[:2], SecretRule("hex", "[0-9]{10}")]
    )
    assert collect_findings(updated_ledger.scan(history_df)) == [
        [("hex", 0, 10)],
        [],
        [("hex", 0, 10)],
        [("hex", 2, 12)],
    ]
    assert count_scanned_pairs(ledger) == 3 * 4


def test_interrupted_scan_is_rerun(ledger, docs_of):
    ledger.scan(docs_of(["clean"]))
    versions = F.lit([rule.version for rule in ledger.rules])
    uncommitted_df = ledger.entries().select(
        F.sha2(F.lit(HEX_DIGITS), 256).alias("blob_id"),
        versions.alias("rule_versions"),
        "found",
    )
    uncommitted_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{ledger.folder}/scan-0")
    assert collect_findings(ledger.scan(docs_of([HEX_DIGITS]))) == [[("hex", 0, 16)]]


def test_handles_edge_case_rows(ledger, odd_docs):
    assert collect_sorted_rows(ledger.scan(odd_docs), "findings", "spans") == [
        ([], "own")
    ] * len(EDGE_CASE_ROWS)


def test_handles_empty_input(ledger, no_docs):
    assert ledger.scan(no_docs).isEmpty()
