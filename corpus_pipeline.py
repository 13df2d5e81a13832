"""Training corpus pipeline: quality filtering, exact and near deduplication, source mixing, and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return input rows unmodified, including any extra columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawledger.llm.exact_dedup import drop_exact_duplicates
from pawledger.llm.mixing import build_mixed_corpus, assign_cyclic_weights
from pawledger.llm.near_dedup import drop_near_duplicates
from pawledger.llm.quality_rules import drop_low_quality, fit_references
from pawledger.llm.queries import SOURCE_WEIGHTS
from pawledger.llm.text import read_documents
from pawledger.llm.tokenizer import encode_and_verify, load_vocabulary
from pawledger.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, under 50 words, highly repetitive, or unlike natural language.

    Each row is evaluated on its full text regardless of length, so duplicate rows are all kept or all dropped.
    """
    return drop_low_quality(docs, fit_references(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id. Null text equals empty text; null ids sort last.

    Fully identical rows are reduced to one. Long texts are compared in full, without truncation.
    """
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates, linked by 80% overlap of five-word shingles.

    Texts with no words are always kept. Duplicate rows are all kept or all dropped. Long texts are compared on all
    their shingles.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the cyclic source weights 5, 2, 1, 5, ...

    Texts with no words are dropped. Duplicate rows are sampled equally often. Long texts are never truncated.
    """
    return build_mixed_corpus(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, verified by round-trip decoding. Null text yields no ids.

    Each input row produces one output row, including duplicates. Long texts are encoded without truncation.
    """
    return encode_and_verify(docs, load_vocabulary())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
