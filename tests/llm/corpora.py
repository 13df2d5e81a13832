"""Synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

FUNCTION_WORDS = {
    "en": "the of and to a in is that it was".split(),
    "de": "der die und den von zu das mit".split(),
}
SYLLABLES = "ba ke lo mi nu ra se ti vo zu pa go".split()

CONFLICTING_COLUMN_NAMES = (
    "row hash words size rank count kept score features node shard row_key spans blob_id usage token_ids _salt a.b"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(length: int, seed: int, language: str = "en") -> str:
    """Generate sentences that mix random pseudo-words with the function words of ``language``."""
    rng = random.Random(seed)
    tokens = [
        (
            rng.choice(FUNCTION_WORDS[language])
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=4))
        )
        for _ in range(length)
    ]
    return " ".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, length, 12)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = words(text)
    for position in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, "web"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, generate_prose(80, 1), "en", "web"),
    (4, generate_prose(80, 1), "en", "web"),
    (4, generate_prose(90, 2), "en", "books"),
    (5, generate_prose(80, 1), None, None),
    (None, generate_prose(70, 3), "en", "web"),
    (None, generate_prose(60, 4), "en", "books"),
    (None, None, None, None),
    (-6, "Ünï côdé 😀 ▁ \x00 İK\u0085K", "xx", "Ünï"),
    (2**62, generate_prose(30_000, 5), "en", "books"),
    (7, "x" * 30_000, "en", "web"),
    (8, "one", "en", "web"),
]
