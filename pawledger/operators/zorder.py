"""Z-order clustering, which co-locates rows with similar values across several columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RangeBuckets:
    """A power-of-two number of integer range buckets. Each of the ascending ``cuts`` starts a new bucket."""

    cuts: Sequence[int]

    @classmethod
    def of_equal_size(
        cls, df: DataFrame, columns: Sequence[Column], bits: int
    ) -> list[RangeBuckets]:
        """Compute quantile buckets for each column in one pass, with roughly equal row counts regardless of skew."""
        percentages = F.expr(
            f"array({', '.join(f'{i / 2**bits}D' for i in range(1, 2**bits))})"
        )
        quantiles = df.agg(
            *(F.percentile_approx(column, percentages) for column in columns)
        ).first()
        return [cls(cuts or [0] * (2**bits - 1)) for cuts in quantiles]

    @property
    def bits(self) -> int:
        """The number of bits in a bucket index."""
        return len(self.cuts).bit_length()

    def number_of(self, value: Column) -> Column:
        """Return the bucket index of a value using binary search. Nulls go to the first bucket."""
        cuts = F.expr(f"array({', '.join(f'{cut}L' for cut in self.cuts)})")

        def advance_search(bucket: Column, step: Column) -> Column:
            return F.when(
                F.element_at(cuts, bucket + step) <= value, bucket + step
            ).otherwise(bucket)

        return F.aggregate(
            F.lit([2**bit for bit in reversed(range(self.bits))]),
            F.lit(0),
            advance_search,
        )


def interleave_bits(bucket_cols: Sequence[str], bits: int) -> Column:
    """Return the Z-order value of the bucket indexes in ``bucket_cols``. The first column is the most significant."""
    return sum(
        F.shiftleft(
            F.getbit(name, F.lit(bit)).cast("long"), bit * len(bucket_cols) + offset
        )
        for bit in range(bits)
        for offset, name in enumerate(reversed(bucket_cols))
    )
