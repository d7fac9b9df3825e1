"""PCA whitening of embeddings, with eigenvectors refined from single to double precision.

Each batch is mean-centred before multiplication, so a large common offset causes no precision loss.
Batch moments are combined by tree aggregation, so the driver receives a single matrix. Eigenvectors
are computed in float32 and refined in float64 using only matrix products (Ogita and Aishima,
"Iterative refinement for symmetric eigenvalue decomposition", parts I and II).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, col, desc, struct

from caserelay.llm.arrays import counts_to_offsets
from caserelay.llm.corpus import with_fields
from caserelay.shipping import ship_library

FAN_IN = 64

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 30
# Eigenvalue gaps must exceed this multiple of the error to be used, which keeps corrections small.
_GAP_MARGIN = 100
_MOMENTS_SCHEMA = "count long, mean array<double>, scatter array<double>"


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (sum of centred outer products) of a set of vectors."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        """Compute the moments of a matrix's rows. The matrix may be empty."""
        # Shift by the first row so identical rows have exactly zero scatter despite rounding.
        origin = matrix[0] if len(matrix) else np.zeros(matrix.shape[1])
        shift = (matrix - origin).sum(axis=0) / max(len(matrix), 1)
        centred = matrix - origin - shift
        return cls(len(matrix), origin + shift, centred.T @ centred)

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both sets of vectors."""
        count = self.count + other.count
        delta = other.mean - self.mean
        weight = other.count / max(count, 1)
        correction = np.outer(delta, delta) * (self.count * weight)
        return Moments(
            count, self.mean + delta * weight, self.scatter + other.scatter + correction
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class WhiteningTransform:
    """Projects vectors onto their leading principal components, each scaled to unit variance.

    The columns of ``axes`` are unit eigenvectors of the covariance, in descending order of
    ``variances``, with their largest-magnitude entry positive. For repeated eigenvalues, any
    orthonormal basis may be chosen.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", components: int = 32
    ) -> WhiteningTransform:
        """Fit the transform on all valid vectors, including duplicates.

        A valid vector is non-null and non-empty, has no null or non-finite entries, and has the
        most common length (ties go to the longer). Zero-variance directions cannot be scaled, so
        small, constant or empty inputs yield fewer components than requested, possibly none.
        """
        vectors = df.select(_as_doubles(column).alias("vector"))
        length_counts = vectors.groupBy(array_size("vector").alias("length")).count()
        most_common = (
            length_counts.filter("length > 0")
            .orderBy(desc("count"), desc("length"))
            .first()
        )
        dim = most_common.length if most_common else 0
        moments = _compute_moments(vectors, dim, lambda matrix: matrix)

        eigvals, axes = refined_eigenpairs(moments.covariance)
        num_components = min(
            components,
            int((eigvals > 8 * dim * _EPSILON * eigvals.max(initial=0)).sum()),
        )
        axes = axes[:, :num_components]
        signs = np.where(
            axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1
        )
        total_variance = float(np.trace(moments.covariance))
        return cls(
            moments.count,
            moments.mean,
            axes * signs,
            eigvals[:num_components],
            total_variance,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of a matrix's rows."""
        return (matrix - self.mean) @ (self.axes / np.sqrt(self.variances))

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` array column and drop rows with invalid vectors.

        An existing column of that name is replaced. No shuffle is required.
        """
        ship_library(df.sparkSession)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid, matrix = _filter_valid_vectors(vectors, len(self.mean))
            offsets = counts_to_offsets(is_valid * len(self.variances))
            flat_values = self.project(matrix).ravel()
            return pa.ListArray.from_arrays(
                offsets, flat_values, mask=pa.array(~is_valid)
            )

        whitened = whiten.asNondeterministic()(_as_doubles(column)).alias("whitened")
        return with_fields(df, struct(whitened)).filter("whitened IS NOT NULL")

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This validates the fit on training data and measures drift on new data.
        """
        vectors = df.select(_as_doubles(column).alias("vector"))
        covariance = _compute_moments(vectors, len(self.mean), self.project).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a symmetric matrix's descending eigenvalues and eigenvectors to double precision."""
    dim = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(dim), np.eye(dim)
    matrix = matrix / scale
    eigvecs = _single_precision_eigenvectors(matrix)
    for _ in range(_MAX_ITERATIONS):
        residual = np.eye(dim) - eigvecs.T @ eigvecs
        rotated = eigvecs.T @ matrix @ eigvecs
        rotated = (rotated + rotated.T) / 2
        eigvals = np.diag(rotated) / (1 - np.diag(residual))
        norm = np.abs(eigvals).max()
        error = 2 * (
            np.linalg.norm(rotated - np.diag(eigvals)) + norm * np.linalg.norm(residual)
        )
        if error <= 16 * dim * _EPSILON * norm:
            desc_order = np.argsort(-eigvals, kind="stable")
            return eigvals[desc_order] * scale, eigvecs[:, desc_order]

        # For clustered eigenvalues, the correction only restores orthogonality.
        gaps = eigvals - eigvals[:, None]
        is_separated = np.abs(gaps) > _GAP_MARGIN * error
        eigvecs += eigvecs @ np.divide(
            rotated + eigvals * residual, gaps, residual / 2, where=is_separated
        )
        for cluster in _clusters(eigvals, _GAP_MARGIN * error):
            eigvecs[:, cluster] = _solve_cluster(
                matrix, eigvecs[:, cluster], eigvals[cluster]
            )
    raise ArithmeticError("the eigenvectors do not converge")


def _single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / (np.abs(matrix).max() or 1)
    return np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)


def _clusters(eigvals: np.ndarray, gap_threshold: float) -> list[np.ndarray]:
    """Return index groups of two or more eigenvalues, split at gaps above ``gap_threshold``."""
    asc_order = np.argsort(eigvals)
    groups = np.split(
        asc_order, np.flatnonzero(np.diff(eigvals[asc_order]) > gap_threshold) + 1
    )
    return [group for group in groups if len(group) > 1]


def _solve_cluster(
    matrix: np.ndarray, basis: np.ndarray, eigvals: np.ndarray
) -> np.ndarray:
    """Rotate a cluster's basis towards its eigenvectors.

    Shifting the eigenvalues by their midpoint widens their relative gaps enough to solve the
    subproblem in single precision. Two Newton steps then orthogonalise the rotation in double
    precision so that it preserves earlier refinement.
    """
    midpoint = (eigvals.min() + eigvals.max()) / 2
    rotation = _single_precision_eigenvectors(
        basis.T @ (matrix @ basis - midpoint * basis)
    )
    for _ in range(2):
        rotation += rotation @ (np.eye(len(eigvals)) - rotation.T @ rotation) / 2
    return basis @ rotation


def _as_doubles(column: str) -> Column:
    return col(column).cast("array<double>")


def _filter_valid_vectors(
    vectors: pa.ListArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with ``dim`` finite entries and a matrix of those vectors."""
    is_valid = pc.list_value_length(vectors).fill_null(0).to_numpy() == (dim or -1)
    flat_values = vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    matrix = flat_values.reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _compute_moments(
    vectors: DataFrame, dim: int, preprocess: Callable[[np.ndarray], np.ndarray]
) -> Moments:
    """Tree-aggregate the preprocessed vectors' moments, up to about ``FAN_IN`` partials per task."""

    def merge_all(partial_moments: Iterable[Moments]) -> Moments:
        return reduce(
            Moments.merge, partial_moments, Moments.of(preprocess(np.empty((0, dim))))
        )

    def serialize(moments: Moments) -> pa.RecordBatch:
        count = moments.count
        mean = moments.mean
        scatter = moments.scatter.ravel()
        return pa.record_batch({"count": [count], "mean": [mean], "scatter": [scatter]})

    def deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Moments]:
        for count, mean, scatter in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            scatter_matrix = scatter.values.to_numpy().reshape(len(mean), len(mean))
            yield Moments(count.as_py(), mean.values.to_numpy(), scatter_matrix)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield serialize(
            merge_all(
                Moments.of(preprocess(_filter_valid_vectors(batch[0], dim)[1]))
                for batch in batches
            )
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(merge_all(deserialize(batches)))

    ship_library(vectors.sparkSession)
    partials = vectors.mapInArrow(aggregate_partition, _MOMENTS_SCHEMA)
    num_partitions = vectors.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = ceil(num_partitions / FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            merge_partials, _MOMENTS_SCHEMA
        )
    return merge_all(deserialize(partials.toArrow().to_batches()))
