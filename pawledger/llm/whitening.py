"""PCA whitening: centre embeddings, project them onto their principal components and scale each to unit variance.

Tasks compute partial sums of the vectors, then of the outer products of the centred vectors. Only these sums are
shuffled, and their size depends only on the dimension. The covariance matrix is eigendecomposed with QDWH, and the
projection matrix is broadcast.

A vector is valid if it is non-empty and all of its entries are finite numbers.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.llm.qdwh import EPSILON, symmetric_eigen
from pawledger.llm.text import pack_rows, unpack_rows
from pawledger.storage import materialize

# Caps the covariance matrix decomposed on the driver, and the broadcast projection matrix, at 128 MiB.
MAX_DIMENSIONS = 4096

# Larger entries are treated as infinite because sums of their squares could overflow.
MAX_ABS_VALUE = 1e140


@dataclass(frozen=True)
class Moments:
    """The ``count``, ``mean`` and population ``covariance`` of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def identity_error(self) -> float:
        """Whitening error: the maximum absolute difference between the covariance and the identity matrix."""
        return float(np.abs(self.covariance - np.eye(len(self.mean))).max(initial=0))


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: the training ``moments``, the principal ``components`` as columns, and their ``variances``."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def apply(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column with one entry per component. The input need not be the training data.

        The result is null for vectors that are invalid or have a different dimension. Each row is projected
        independently, without a shuffle, so duplicate rows and missing ids are allowed. Other columns pass through
        unless they share a name with the added column.
        """
        sc = rows.sparkSession.sparkContext
        broadcast_params = sc.broadcast(
            (self.moments.mean, self.components / np.sqrt(self.variances))
        )

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_params.value
            is_valid, matrix = _to_valid_matrix(vectors, len(mean))
            offsets = np.append(0, np.cumsum(is_valid)) * projection.shape[1]
            return pa.ListArray.from_arrays(
                offsets,
                ((matrix - mean) @ projection).ravel(),
                mask=pa.array(~is_valid),
            )

        vector = F.col("row").getField(column).cast("array<double>")
        return unpack_rows(
            pack_rows(rows).withColumn("whitened", project(vector)), "whitened"
        )


def fit_whitening(
    rows: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``components`` principal components (all by default) on the vectors ``compute_moments`` includes.

    Zero-variance directions cannot be whitened and are dropped, so identical vectors, a single vector or empty
    input yield no components. Components with equal variance form an arbitrary orthonormal basis of their subspace.
    """
    moments = compute_moments(rows, column)
    variances, eigenvectors = symmetric_eigen(moments.covariance)
    tolerance = (
        len(variances)
        * EPSILON
        * (10 * moments.covariance.trace() + EPSILON * moments.mean @ moments.mean)
    )
    component_idx = np.flatnonzero(variances > tolerance)[:components]
    return WhiteningModel(
        moments, eigenvectors[:, component_idx], variances[component_idx]
    )


def compute_moments(rows: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of the valid vectors of the most common dimension, breaking ties by the larger dimension.

    Duplicate rows are each counted. Raises ``ValueError`` if the dimension exceeds ``MAX_DIMENSIONS``.
    """
    vectors_df = rows.select(F.col(column).cast("array<double>").alias("vector"))
    count, mean = _compute_count_and_mean(vectors_df)
    size = len(mean)
    if not count:
        return Moments(0, mean, np.empty((0, 0)))

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last row holds the sum of the centred vectors, used to correct for rounding error in the mean.
        sums = np.zeros((size + 1, size))
        for batch in batches:
            centred = _to_valid_matrix(batch["vector"], size)[1] - mean
            sums += np.vstack([centred.T @ centred, centred.sum(axis=0)])
        yield pa.record_batch({"cell": np.arange(sums.size), "part": sums.ravel()})

    totals_df = (
        vectors_df.mapInArrow(sum_outer_products, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part").alias("total"))
    )
    averages = (
        totals_df.toArrow().sort_by("cell")["total"].to_numpy().reshape(size + 1, size)
        / count
    )
    mean_correction = averages[-1]
    covariance = averages[:-1] - np.outer(mean_correction, mean_correction)
    return Moments(count, mean + mean_correction, (covariance + covariance.T) / 2)


def _compute_count_and_mean(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    """Sum the vectors by dimension in a single pass, then return the count and mean for the most common dimension."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, sums = Counter(), Counter()
        for batch in batches:
            for size in (
                pc.unique(pc.list_value_length(batch["vector"])).drop_null().to_pylist()
            ):
                matrix = _to_valid_matrix(batch["vector"], size)[1]
                counts[size] += len(matrix)
                sums[size] += (
                    matrix.sum(axis=0) if size <= MAX_DIMENSIONS else np.zeros(1)
                )
        for size, count in (+counts).items():
            cells = np.arange(len(sums[size]))
            constant_cols = {
                "size": np.full_like(cells, size),
                "count": np.full_like(cells, count),
            }
            yield pa.record_batch({**constant_cols, "cell": cells, "part": sums[size]})

    partial_sums = vectors_df.mapInArrow(
        compute_partial_sums, "size long, count long, cell long, part double"
    ).groupBy("size", "cell")
    totals_df = materialize(
        partial_sums.agg(F.sum("count").alias("count"), F.sum("part").alias("total")),
        "vector-sums",
    )
    count, size = totals_df.agg(F.max(F.struct("count", "size"))).first()[0] or (0, 0)
    if size > MAX_DIMENSIONS:
        raise ValueError(
            f"The vectors have {size} dimensions; at most {MAX_DIMENSIONS} can be whitened."
        )
    sums = totals_df.filter(F.col("size") == size).select("cell", "total").collect()
    return count, np.array([total / count for _, total in sorted(sums)])


def _to_valid_matrix(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the valid vectors of length ``size``, and a matrix with those vectors as its rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == size) & (
        size > 0
    )
    matrix = (
        vectors.filter(is_valid)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(is_valid.sum(), size)
    )
    is_finite = (np.abs(matrix) <= MAX_ABS_VALUE).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]
