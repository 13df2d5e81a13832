"""A Bloom filter built from DataFrame operations, used to filter out rows before a shuffle join.

All bits for a key fall in one 64-bit word (Putze, Sanders and Singler, 2007), so building the filter is a ``bit_or``
per word and testing a row is one lookup in generated code. The size is capped at ``MAX_BYTES``: above roughly twenty
million keys the false positive rate rises, but there are never false negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pawledger.storage import materialize

# These settings give a false positive rate of about 1%.
BITS_PER_KEY = 12
NUM_HASHES = 5

MAX_BYTES = 32 << 20
WORDS_PER_PAGE = 64
PAGE_BYTES = 8 * WORDS_PER_PAGE


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with key schema ``keys``, split into ``pages`` pages. ``bits`` has one row per non-empty page.

    Null is treated as a regular key. Strings are compared byte for byte.
    """

    keys: StructType
    pages: int
    bits: DataFrame

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter using all columns of ``keys_df`` as a composite key. The input is scanned twice."""
        target_bytes = min(keys_df.count() * BITS_PER_KEY / 8, MAX_BYTES)
        num_pages = max(math.ceil(target_bytes / PAGE_BYTES), 1)
        page_index, word_index, mask = _bit_address(keys_df.schema, num_pages)
        word_indices = F.sequence(F.lit(0), F.lit(WORDS_PER_PAGE - 1))
        dense_words = F.transform(
            word_indices, lambda i: F.coalesce(F.try_element_at("words", i), F.lit(0))
        )
        bits_df = (
            keys_df.groupBy(page_index.alias("_page"), word_index.alias("word"))
            .agg(F.bit_or(mask).alias("bits"))
            .groupBy("_page")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "words"
                )
            )
            .select("_page", dense_words.alias("_words"))
        )
        return cls(keys_df.schema, num_pages, materialize(bits_df, "bloom-filter"))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without a shuffle."""
        page_index, word_index, mask = _bit_address(self.keys, self.pages)
        might_contain = F.get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
        joined_df = rows.join(
            F.broadcast(self.bits), page_index == F.col("_page"), "left"
        )
        return joined_df.filter(might_contain).drop(
            *self.bits.columns
        ), joined_df.filter(~might_contain).drop(*self.bits.columns)


def _bit_address(keys: StructType, num_pages: int) -> tuple[Column, Column, Column]:
    """Return the page index, the word index within that page, and the bit mask for a row's key."""
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys)
    )

    def extract_six_bits(chunk_index: int) -> Column:
        return (
            F.shiftrightunsigned(key_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
        )

    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), extract_six_bits(i))
        for i in range(NUM_HASHES)
    )
    page_index = F.shiftrightunsigned(key_hash, 6 * (NUM_HASHES + 1)) % num_pages
    return (
        page_index,
        extract_six_bits(NUM_HASHES),
        reduce(lambda mask, bit: mask.bitwiseOR(bit), bit_masks),
    )
