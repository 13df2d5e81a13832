"""Encoding and decoding with a SentencePiece vocabulary, by unigram Viterbi search (Kudo, 2018).

A text becomes the sequence of pieces with the highest sum of log scores. Pieces write a space as the marker
``▁``, and one is put in front of every text. Characters that no piece covers fall back to one piece per byte.
So does a ``▁`` in the text itself, and texts are not normalised, so decoding gives back exactly what was encoded.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pawledger.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    expand_runs,
    run_starts,
    split_by_weight,
    get_utf8_buffers,
)
from pawledger.llm.double_array import DoubleArrayTrie
from pawledger.llm.text import pack_rows, text_or_empty, unpack_rows

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "

# A character in bytes scores this much below the rarest piece, so bytes are the last resort.
FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by id, with the bytes that each stands for. ``in_a_piece`` marks the byte pairs inside any piece."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    in_a_piece: np.ndarray
    unknown_id: int

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text. Texts are cut where no piece can span, and equal stretches are searched once."""
        nothing = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        prefixed = pc.if_else(
            pc.equal(texts, nothing),
            nothing,
            pc.binary_join_element_wise(nothing, texts, space),
        )
        data, offsets = get_utf8_buffers(prefixed.fill_null(""))
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = ~self.in_a_piece[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut)

        stretches = to_binary_array(data, cuts).dictionary_encode()
        ids = self._best_paths(stretches.dictionary).take(stretches.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(cuts, offsets)),
            ids.values,
            mask=texts.is_null(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        flat = ids.flatten().fill_null(self.unknown_id).to_numpy()
        surfaces = self.surfaces.take(
            np.where((flat >= 0) & (flat < len(self.surfaces)), flat, self.unknown_id)
        )
        data, offsets = get_utf8_buffers(surfaces)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        joined = to_binary_array(data, offsets[np.append(0, ends)]).to_pylist()
        texts = [text.decode(errors="replace").removeprefix(" ") for text in joined]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _best_paths(self, stretches: pa.Array) -> pa.ListArray:
        """Viterbi search in all stretches in step. Of equal paths, the one with the longer last piece wins."""
        data, offsets = get_utf8_buffers(stretches)
        stretch, position = expand_runs(np.diff(offsets))
        starts, ends, pieces = self.trie.occurrences(data, offsets[stretch + 1])
        steps = position[starts].astype(np.min_scalar_type(position.max(initial=0)))
        order = np.argsort(steps, kind="stable")

        best = np.full(len(data) + 1, -np.inf)
        last_edge = np.zeros(len(data) + 1, np.int64)
        for begin, end in pairwise([*run_starts(steps[order]).tolist(), len(order)]):
            edges = order[begin:end]
            scores = self.scores[pieces[edges]] + (
                best[starts[edges]] if begin else 0.0
            )
            is_better = scores > best[ends[edges]]
            reached = ends[edges[is_better]]
            best[reached], last_edge[reached] = scores[is_better], edges[is_better]

        ends_a_piece = np.zeros(len(data) + 1, bool)
        at = offsets[1:]
        while len(at):
            ends_a_piece[at] = True
            at = starts[last_edge[at]]
            at = at[position[at] > 0]
        return pa.ListArray.from_arrays(
            np.cumsum(ends_a_piece)[offsets], pieces[last_edge[ends_a_piece]]
        )


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Read a SentencePiece model with byte fallback, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    A unigram model's log scores are used as they are. A BPE model has merge ranks instead, which are turned into
    log probabilities by Zipf's law. Its ids then decode as usual, but may split a word otherwise than merging would.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ids = range(model.get_piece_size())
    surfaces = [_piece_to_bytes(model, piece) for piece in ids]
    fallback = [piece for piece in ids if model.is_byte(piece)]
    if len(fallback) != 256:
        raise ValueError(
            "The model has no byte fallback, so it cannot encode every text."
        )
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    ordinary = [
        piece for piece in ids if not any(is_special(piece) for is_special in special)
    ]

    scores = np.zeros(len(ids))
    scores[ordinary] = _to_log_scores(
        np.array([model.get_score(piece) for piece in ordinary])
    )
    first_bytes = [piece for piece in fallback if not 0x80 <= surfaces[piece][0] < 0xC0]
    scores[first_bytes] = scores.min() - FALLBACK_PENALTY

    in_a_piece = np.zeros(2**16, bool)
    in_a_piece[
        [
            first << 8 | second
            for piece in ordinary
            for first, second in pairwise(surfaces[piece])
        ]
    ] = True
    trie = DoubleArrayTrie.build(
        {surfaces[piece]: piece for piece in fallback + ordinary}
    )
    return PieceVocabulary(
        trie, scores, pa.array(surfaces, pa.large_binary()), in_a_piece, model.unk_id()
    )


def encode(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Add ``token_ids``, an array of piece ids, replacing any column of that name.

    An empty text has no ids, and a null text has null. Texts of any length are encoded whole and row by row, so
    rows may repeat or lack an id. An empty table gives no rows.
    """

    @F.arrow_udf("array<int>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for run in split_by_weight(
                pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield vocabulary.encode(texts[run])

    # Marked as it is, the search is never repeated for each later use of its result.
    return docs.withColumn(
        "token_ids", piece_ids.asNondeterministic()(F.col("text").cast("string"))
    )


def decode(
    rows: DataFrame, vocabulary: PieceVocabulary, into: str = "text"
) -> DataFrame:
    """Add the text that ``token_ids`` stand for, or null where they are null, replacing any column of that name.

    Control pieces decode to nothing, null or unknown ids to ``⁇``, and bytes that form no character to U+FFFD.
    """

    @F.arrow_udf("string")
    def piece_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for run in split_by_weight(
                4 * ids.value_lengths().fill_null(0).to_numpy(), SLICE_BYTES
            ):
                yield vocabulary.decode(ids[run])

    return rows.withColumn(into, piece_text("token_ids"))


def encode_and_verify(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Replace ``text`` by ``token_ids`` and ``n_tokens``, and tell in ``round_trip`` whether the ids decode to it.

    A null text counts as empty. Other columns pass through, unless named like an added one.
    """
    rows = decode(
        encode(
            pack_rows(docs).withColumn("text", text_or_empty("row.text")), vocabulary
        ),
        vocabulary,
        "decoded",
    )
    rows = rows.withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "round_trip": F.expr("decoded = text"),
        }
    )
    return unpack_rows(rows, "n_tokens", "token_ids", "round_trip").drop("text")


def _piece_to_bytes(model: SentencePieceProcessor, piece: int) -> bytes:
    if model.is_byte(piece):
        return bytes([int(model.id_to_piece(piece).strip("<>"), 16)])
    if model.is_control(piece):
        return b""
    if model.is_unknown(piece):
        return UNKNOWN_SURFACE.encode()
    return model.id_to_piece(piece).replace(SPACE_MARKER, " ").encode()


def _to_log_scores(stored: np.ndarray) -> np.ndarray:
    """Whole-numbered scores are merge ranks. Their substitutes lie on a binary grid, so sums of them are exact."""
    if np.any(stored != np.round(stored)):
        return stored
    zipf = 1 / np.arange(1, len(stored) + 1)
    return np.round(np.log(zipf / zipf.sum()) * 256) / 256
