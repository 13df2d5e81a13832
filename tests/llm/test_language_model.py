from __future__ import annotations

import json
import math
import random
import shutil
from collections import Counter
from dataclasses import asdict, replace
from unittest import mock
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pawledger.llm import language_model, ngram_trie
from pawledger.llm.batches import CHUNK_ROWS, stable_argsort
from pawledger.llm.elias_fano import MISSING, EliasFano, encode_elias_fano
from pawledger.llm.language_model import load_model, score_texts, tokenize, train_model
from pawledger.llm.ngram_trie import PRIOR_POWER, PRIOR_SCALE
from pawledger.llm.sharding import Sharding
from tests.llm.corpora import EDGE_CASE_ROWS, ascii_lower, generate_prose, words
from tests.support.compare import assert_same_rows, collect_sorted_rows

END_TOKEN = " "


class ReferenceModel:
    """Pure-Python reference implementation of the model, without hashing, sharding or quantisation."""

    def __init__(self, texts) -> None:
        self.counts = Counter(
            gram[start:]
            for text in texts
            for gram in self.trigrams(text)
            for start in range(3)
        )
        self.tokens = sum(
            count for gram, count in self.counts.items() if len(gram) == 1
        )
        self.vocabulary = [gram[0] for gram in self.counts if len(gram) == 1]

    @staticmethod
    def trigrams(text) -> list[tuple]:
        tokens = [END_TOKEN, END_TOKEN, *words(ascii_lower(text)), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w) -> float:
        return (self.counts[w,] + 0.5) / (
            self.tokens + 0.5 * (len(self.vocabulary) + 1)
        )

    def trigram(self, u, v, w) -> float:
        c = self.counts
        word_prior, pair_prior = (
            PRIOR_SCALE * (1 + n) ** PRIOR_POWER
            for n in (c[v,], c[u,] * c[v,] / self.tokens)
        )
        bigram = (c[v, w] + word_prior * self.unigram(w)) / (c[v,] + word_prior)
        return (
            bigram
            if v == END_TOKEN
            else (c[u, v, w] + pair_prior * bigram) / (c[u, v] + pair_prior)
        )

    def exact_figures(self, text) -> tuple:
        tokens = [w for _, _, w in self.trigrams(text)]
        return (
            len(tokens),
            sum((w,) in self.counts for w in tokens),
            sum(math.log10(self.unigram(w)) for w in tokens),
        )

    def score(self, text) -> float:
        return sum(math.log10(self.trigram(*gram)) for gram in self.trigrams(text))


def chained(seed: int) -> str:
    """Generate second-order Markov text: two words of context allow two next words, while one is uninformative."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(12), rng.randrange(12)]
    for _ in range(150):
        word_ids.append((word_ids[-2] + word_ids[-1] + rng.randrange(2)) % 12)
    return " ".join(f"W{word_id}" for word_id in word_ids)


TRAINING_TEXTS = [
    *map(chained, range(150)),
    *(generate_prose(200, seed) for seed in range(5)),
    "la " * 12_000,
    "",
    "É é",
]
SHUFFLED_TEXT = " ".join(random.Random(1).sample(words(chained(900)), 152))
SCORING_TEXTS = [
    chained(900),
    SHUFFLED_TEXT,
    chained(0),
    generate_prose(200, 0),
    generate_prose(200, 900),
    "",
    "É É w1 unheard",
    "w3",
]


@pytest.fixture(scope="module")
def model(docs_of, tmp_path_factory):
    return train_model(
        docs_of(TRAINING_TEXTS), str(tmp_path_factory.mktemp("a model")), min_shards=9
    )


@pytest.fixture(scope="module")
def scores(model, docs_of) -> list[tuple]:
    return collect_sorted_rows(score_texts(docs_of(SCORING_TEXTS), model))


@settings(deadline=None, database=None)
@given(
    st.sampled_from([3, 300, 2**40, 2**63 - 2]).flatmap(
        lambda max_value: st.lists(st.integers(0, max_value), max_size=300)
    )
)
def test_elias_fano_decodes_and_finds_every_value(values):
    values = sorted(values)
    encoded = EliasFano(encode_elias_fano(np.array(values, np.int64)))
    assert encoded[np.arange(len(values))].tolist() == values
    queries = [0, 2**63 - 1, *values, *(value + 1 for value in values)]
    assert encoded.find(np.array(queries)).tolist() == [
        values.index(value) if value in values else -1 for value in queries
    ]


@pytest.mark.parametrize("largest", [100, 3 * CHUNK_ROWS, 10**9, 2**63 - 2])
def test_elias_fano_works_across_chunks(largest):
    values = np.sort(np.random.default_rng(0).integers(0, largest, 3 * CHUNK_ROWS + 5))
    encoded = EliasFano(encode_elias_fano(values))
    queries = np.append(values, values + 1)
    assert np.array_equal(encoded.values(), values)
    assert np.array_equal(
        encoded.find(queries),
        np.where(np.isin(queries, values), np.searchsorted(values, queries), MISSING),
    )


@pytest.mark.parametrize("unit", [1, 2**59])
def test_argsort_is_stable_for_small_and_large_values(unit):
    values = np.random.default_rng(0).integers(0, 9, 1000) * unit
    assert stable_argsort(values).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


def test_trie_is_unaffected_by_intermediate_count_merges(monkeypatch):
    keys = ngram_trie.pack_trigram_keys(
        *np.random.default_rng(0).integers(0, 12, (3, 5000)) * 2**59
    )
    ones = np.ones(len(keys), language_model._TRIGRAM_SHARDING.count_type)
    count_batches = (
        Sharding(1).parcels(ones[:500], key=chunk, count=ones[:500])
        for chunk in np.split(keys, 10)
    )
    monkeypatch.setattr(language_model, "COUNTS_PER_MERGE", 700)
    merged_keys, counts = language_model._merge_count_batches(
        count_batches, language_model._TRIGRAM_SHARDING
    )
    assert len(merged_keys) < len(keys)
    sections = ngram_trie.build_trie_sections(merged_keys, counts)
    assert all(
        map(np.array_equal, sections, ngram_trie.build_trie_sections(keys, ones))
    )
    expected_counts = Counter(zip(*ngram_trie.unpack_trigram_keys(keys).tolist()))
    assert np.diff(
        ngram_trie.TrigramTrie(sections).running_counts.values()
    ).tolist() == [*map(expected_counts.get, sorted(expected_counts))]


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 * 2**6, 10_000))
    assert 8 * encode_elias_fano(values).nbytes / len(values) < 2 + 6 + 0.1


def test_smoothed_probabilities_sum_to_one():
    reference = ReferenceModel(TRAINING_TEXTS)
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "w1"),
        ("w1", "w2"),
        ("la", "la"),
        ("unheard", "w2"),
        ("w2", "unheard"),
    ]:
        assert sum(
            reference.trigram(*context, w) for w in [*reference.vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_scores_match_reference_model_within_quantisation_error(model, scores):
    reference = ReferenceModel(TRAINING_TEXTS)
    assert (model.tokens, model.distinct_tokens) == (
        reference.tokens,
        len(reference.vocabulary),
    )
    assert_same_rows(
        [row[:4] for row in scores],
        [
            (doc_id, *reference.exact_figures(text))
            for doc_id, text in enumerate(SCORING_TEXTS)
        ],
    )
    for (_, n_tokens, _, _, score), text in zip(scores, SCORING_TEXTS):
        assert score == pytest.approx(
            reference.score(text), abs=0.06 * math.sqrt(n_tokens)
        )


def test_words_with_similar_hashes_share_no_ngrams(docs_of, tmp_path):
    names = [f"name{i}" for i in range(200_000)]
    hashes = tokenize(pa.array([" ".join(names)]))[0][:-1]
    order = np.argsort(hashes)
    closest = np.argmin(hashes[order[1:]] ^ hashes[order[:-1]])
    seen_word, near_collision = (names[index] for index in order[closest : closest + 2])

    training_texts = [f"we fed {seen_word} this morning"] * 50
    texts = [
        f"we fed {name} this morning" for name in (seen_word, near_collision, "nobody")
    ]
    model = train_model(docs_of(training_texts), str(tmp_path), min_shards=1)
    actual = [
        row[-1] for row in collect_sorted_rows(score_texts(docs_of(texts), model))
    ]
    assert actual[1] == pytest.approx(actual[2])
    assert actual == pytest.approx(
        list(map(ReferenceModel(training_texts).score, texts)), abs=0.05
    )


def test_word_order_affects_score_on_held_out_text(scores):
    (*_, unigram_score, ordered_score), (*_, shuffled_score) = scores[:2]
    assert ordered_score > unigram_score + 20
    assert ordered_score > shuffled_score + 20


def test_salting_hot_shards_does_not_change_scores(model, docs_of, scores):
    assert model.trigrams.hot
    unsalted_model = replace(
        model,
        words=replace(model.words, hot=()),
        trigrams=replace(model.trigrams, hot=()),
    )
    assert_same_rows(
        collect_sorted_rows(score_texts(docs_of(SCORING_TEXTS), unsalted_model)), scores
    )


def test_multi_stage_shuffle_does_not_change_scores(
    docs_of, model, monkeypatch, tmp_path
):
    expected = collect_sorted_rows(score_texts(docs_of(TRAINING_TEXTS[:20]), model))
    monkeypatch.setattr("pawledger.llm.sharding.FAN_OUT", 3)
    multi_stage_model = train_model(
        docs_of(TRAINING_TEXTS), str(tmp_path), min_shards=9
    )
    assert_same_rows(
        collect_sorted_rows(
            score_texts(docs_of(TRAINING_TEXTS[:20]), multi_stage_model)
        ),
        expected,
    )


@pytest.mark.parametrize("most", [0, 5])
def test_scores_do_not_depend_on_common_word_limit(
    docs_of, odd_docs, model, monkeypatch, tmp_path, most
):
    monkeypatch.setattr(language_model, "MAX_COMMON_WORDS", most)
    capped_model = train_model(docs_of(TRAINING_TEXTS), str(tmp_path), min_shards=9)
    assert capped_model.common_words == most < model.common_words
    for docs in (docs_of(SCORING_TEXTS), odd_docs):
        assert_same_rows(
            collect_sorted_rows(score_texts(docs, capped_model)),
            collect_sorted_rows(score_texts(docs, model)),
        )


def test_common_words_skip_shard_lookup(docs_of, model):
    with mock.patch.object(
        language_model, "_unigram_sums", wraps=language_model._unigram_sums
    ) as unigram_sums_spy:
        score_texts(docs_of(["W1 la w2 " * 100 + "unheard", None]), model)
    lookup_df = unigram_sums_spy.call_args.args[0]
    assert collect_sorted_rows(
        lookup_df.selectExpr("row_key", "size(rare_tokens)")
    ) == [(0, 2), (1, 1)]


def test_loads_model_saved_without_common_words(
    spark, docs_of, model, scores, tmp_path
):
    folder = shutil.copytree(
        urlsplit(model.folder).path,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(".*"),
    )
    metadata = {
        name: value for name, value in asdict(model).items() if name != "common_words"
    }
    (folder / language_model.METADATA_FILE).write_text(json.dumps(metadata))
    assert_same_rows(
        collect_sorted_rows(
            score_texts(docs_of(SCORING_TEXTS), load_model(spark, str(folder)))
        ),
        scores,
    )


def test_model_can_be_reloaded_but_not_overwritten(spark, model, no_docs):
    assert load_model(spark, model.folder) == model
    with pytest.raises(FileExistsError):
        train_model(no_docs, model.folder)


def test_edge_case_rows(odd_docs, tmp_path):
    reference = ReferenceModel(row[1] for row in EDGE_CASE_ROWS)
    actual = collect_sorted_rows(
        score_texts(odd_docs, train_model(odd_docs, str(tmp_path), min_shards=3))
    )
    assert_same_rows(
        [row[:4] for row in actual],
        [(row[0], *reference.exact_figures(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_empty_input(no_docs, docs_of, tmp_path):
    model = train_model(no_docs, str(tmp_path), min_shards=2)
    assert score_texts(no_docs, model).isEmpty()
    assert collect_sorted_rows(score_texts(docs_of(["all unknown"]), model)) == [
        (0, 3, 0, 0.0, 0.0)
    ]
