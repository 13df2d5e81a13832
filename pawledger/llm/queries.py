"""Queries that run the corpus operators with production settings over full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.llm.exact_dedup import mark_exact_duplicates
from pawledger.llm.identifiers import KNOWN_KINDS
from pawledger.llm.language_model import score_texts, train_model
from pawledger.llm.lexical_search import ranked_search
from pawledger.llm.licenses import scan_licenses
from pawledger.llm.minhash import MinHashScheme
from pawledger.llm.mixing import mix_sources, assign_cyclic_weights
from pawledger.llm.near_dedup import find_near_duplicates
from pawledger.llm.personal_data import find_personal_data
from pawledger.llm.quality_classifier import fit_rule_ensemble
from pawledger.llm.quality_rules import (
    VERDICT_COLUMNS,
    fit_references,
    evaluate_quality,
)
from pawledger.llm.secret_ledger import BASE_RULES, SecretLedger
from pawledger.llm.substring_dedup import remove_repeated_passages
from pawledger.llm.text import read_documents, text_or_empty, split_words
from pawledger.llm.tokenizer import encode_and_verify, load_vocabulary
from pawledger.llm.whitening import fit_whitening, compute_moments
from pawledger.storage import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5
GOOD_QUALITY_THRESHOLD = 0.3

# Embeddings are quantized to an integer grid so that their distances from the mean can be computed exactly.
GRID_STEPS = 1024
GRID_ORIGIN = 100_000


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, permitted usage and supporting legal sentences. Lists are comma-separated."""
    return scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "usage",
        F.array_join("legal_sentences", ",").alias("legal_sentences"),
        "n_unknown_sentences",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling 5, 2, 1 and at most three repeats."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    mixed = mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality verdict, using language references fitted on the same corpus."""
    docs = read_documents(spark, data_dir)
    return evaluate_quality(docs, fit_references(docs)).select(
        "doc_id", *VERDICT_COLUMNS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality. Labels in fold 0 are held out for evaluation."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = fit_rule_ensemble(docs, labels.filter(~_in_fold(0))).score(docs)
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _in_fold(0).alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings.

    Fold 0 is scanned first to simulate an earlier revision of the corpus. The full scan then skips those blobs.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    ledger = SecretLedger(spark, new_scratch_path(spark, "ledger"))
    ledger.scan(docs.filter(_in_fold(0)))
    scanned = ledger.scan(docs)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        "blob_id",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return encode_and_verify(
        read_documents(spark, data_dir).select("doc_id", "text"), load_vocabulary()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained with fold 1 held out."""
    docs = read_documents(spark, data_dir)
    model = train_model(
        docs.filter(~_in_fold(1)), new_scratch_path(spark, "language-model")
    )
    return score_texts(docs, model).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts at 85% similarity of three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHashScheme(shingle_words=3, min_percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word windows, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), window=35)
    remaining_words = F.array_join(split_words(F.col("kept_text")), " ")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the document with the largest id as kept."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return mark_exact_duplicates(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data as ``kind:start:end``, with counts and a digest of standard-format spans.

    Spans are ordered by kind, then by start. Spans detected only from context follow as ``likely_<kind>``.
    """
    scanned = find_personal_data(
        read_documents(spark, data_dir).select("doc_id", "text")
    )

    def format_spans(kind: str, is_learned: bool) -> Column:
        spans = F.filter(
            "spans",
            lambda span: (span["kind"] == kind) & (span["learnt"] == is_learned),
        )
        label = F.lit(f"likely_{kind}" if is_learned else kind)
        return F.transform(
            spans, lambda span: F.concat_ws(":", label, span["start"], span["end"])
        )

    standard_spans, learned_spans = (
        [format_spans(kind, is_learned) for kind in KNOWN_KINDS]
        for is_learned in (False, True)
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(spans).cast("long").alias(f"n_{kind}")
            for kind, spans in zip(KNOWN_KINDS, standard_spans)
        ),
        F.sha2(F.concat_ws(",", *standard_spans), 256).alias("base_sha256"),
        F.concat_ws(",", *standard_spans, *learned_spans).alias("spans"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight whitened components of each valid embedding, with validation metrics.

    ``deviation`` is the vector's squared distance from the mean, times ``n`` squared. It is exact, or null on 64-bit
    overflow. ``identity_error`` is measured on the whitened vectors. Values outside the quantization range are treated
    as infinite.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * GRID_STEPS
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + GRID_ORIGIN)

    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    quantized = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    whitening = fit_whitening(quantized, components=8)
    whitened = materialize(whitening.apply(quantized), "whitened").filter(
        F.col("whitened").isNotNull()
    )

    count = F.lit(whitening.moments.count).cast("long")
    dimension_totals = (
        whitened.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .collect()
    )
    sums = F.lit([total for _, total in sorted(dimension_totals)]).cast("array<long>")
    offsets = F.zip_with(
        "embedding",
        sums,
        lambda value, total: F.try_subtract(F.try_multiply(count, value), total),
    )
    deviation = F.aggregate(
        offsets,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )
    return (
        whitened.withColumn("deviation", deviation)
        .select(
            "vec_id",
            "deviation",
            F.posexplode("whitened").alias("position", "whitened"),
        )
        .select(
            "vec_id",
            (F.col("position") + 1).alias("component"),
            count.alias("n"),
            "deviation",
            "whitened",
            F.get(
                F.lit(whitening.explained.tolist()).cast("array<double>"), "position"
            ).alias("explained"),
            F.lit(compute_moments(whitened, "whitened").identity_error).alias(
                "identity_error"
            ),
        )
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    return ranked_search(
        read_documents(spark, data_dir),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
        top=50,
    )


def _in_fold(fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
