"""Incremental secret scanning, backed by a ledger so that no content is scanned twice by the same rule.

Every document version is content-addressed by the SHA-256 of its text. The ledger records which rule versions
have been applied to each blob and what they matched. A scan processes only the pending blobs and rules, then joins
the findings back to every row that contains the blob. The ledger stores offsets, never the secrets.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger import storage
from pawledger.llm.text import pack_rows, text_or_empty, unpack_rows
from pawledger.operators.skew import hot_key_join

LEDGER_ENTRY_SCHEMA = "blob_id string, rule_versions array<string>, found array<struct<rule_version:string,start:bigint,end:bigint>>"
FINDINGS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that reports leftmost non-overlapping matches whose ``group`` is at least ``min_length`` long.

    The pattern must not match an empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule definition. Any edit changes it, which triggers a rescan with this rule."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "vendor_token",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """Scan history, stored in a folder as one Parquet table per scan. Incomplete scans are ignored and redone."""

    spark: SparkSession
    folder: str
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES

    def scan(self, versions_df: DataFrame) -> DataFrame:
        """Scan for secrets and return every row with ``text`` dropped and ``blob_id`` and ``findings`` added.

        A finding has a kind, a start and an exclusive end, as 0-based code point offsets. Findings are sorted by
        start, then by rule. Other columns, such as path and revision, may contain nulls or duplicates; they pass
        through unless they share a name with an added column. Null text is treated as an empty blob, and long texts
        are not truncated. Empty input returns no rows.
        """
        storage.claim_output_folder(self.spark, self.folder)
        text = text_or_empty("row.text")
        hashed_df = pack_rows(versions_df).select(
            "row", F.sha2(text, 256).alias("blob_id"), text.alias("text")
        )
        self._scanned(self._unseen(hashed_df)).write.parquet(
            f"{self.folder}/scan-{uuid.uuid4().hex}"
        )

        metadata_df = hashed_df.select(
            F.col("row").dropFields("text").alias("row"), "blob_id"
        )
        joined_df = hot_key_join(metadata_df, self._findings(), ["blob_id"], "left")
        findings = F.coalesce("findings", F.array().cast(FINDINGS_TYPE))
        return unpack_rows(
            joined_df.withColumn("findings", findings), "blob_id", "findings"
        )

    def entries(self) -> DataFrame:
        """Return one row per completed scan and blob, with the ``rule_versions`` applied and the matches ``found``."""
        completed_scans = [
            path.rpartition("/")[0]
            for path in storage.find(self.spark, f"{self.folder}/scan-*/_SUCCESS")
        ]
        return storage.read_parquet_folders(
            self.spark, completed_scans, StructType.fromDDL(LEDGER_ENTRY_SCHEMA)
        )

    def _unseen(self, hashed_df: DataFrame) -> DataFrame:
        """Return the deduplicated blobs that need scanning, each with its pending ``rule_versions``."""
        blobs_df = hashed_df.groupBy("blob_id").agg(F.first("text").alias("text"))
        applied_df = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
        )
        current_versions = F.lit([rule.version for rule in self.rules])
        pending_versions = F.coalesce(
            F.array_except(current_versions, "seen"), current_versions
        )
        pending_df = blobs_df.join(applied_df, "blob_id", "left").select(
            "blob_id", "text", pending_versions.alias("rule_versions")
        )
        return pending_df.filter(F.size("rule_versions") > 0)

    def _scanned(self, blobs_df: DataFrame) -> DataFrame:
        """Scan the blobs and return ledger entries. End offsets are the running sum of gap and match lengths."""
        matches = F.posexplode_outer(
            F.concat(*map(_find_rule_matches, self.rules))
        ).alias("position", "match")
        cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy(
            "position"
        )
        span = F.struct(
            "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
        )
        return (
            blobs_df.select("blob_id", "rule_versions", matches)
            .select("blob_id", "rule_versions", "position", "match.*")
            .withColumn(
                "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
            )
            .groupBy("blob_id", "rule_versions")
            .agg(F.collect_list(F.when(F.col("long_enough"), span)).alias("found"))
        )

    def _findings(self) -> DataFrame:
        """Return the findings of the current rules per blob, omitting blobs that have none."""
        rule_number = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule_version")
        )
        spans_df = (
            self.entries()
            .select("blob_id", F.inline("found"))
            .withColumn("rule", rule_number.cast("int"))
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
            lambda span: F.struct(
                F.element_at(kinds, span["rule"]), span["start"], span["end"]
            ),
        )
        return (
            spans_df.filter("rule > 0")
            .groupBy("blob_id")
            .agg(findings.cast(FINDINGS_TYPE).alias("findings"))
        )


def _find_rule_matches(rule: SecretRule) -> Column:
    """Return the rule's matches in a blob it has not yet scanned, each with the length of the preceding gap."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, rule.group).alias("group"),
    )
    matches = F.transform(
        F.filter(parts, lambda part: part["whole"].isNotNull()),
        lambda part: F.struct(
            F.lit(rule.version).alias("rule_version"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["whole"]).alias("length"),
            (F.length(part["group"]) >= rule.min_length).alias("long_enough"),
        ),
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(is_pending & text.rlike(rule.pattern), matches).otherwise(F.array())
