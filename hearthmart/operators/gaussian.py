"""Fit a multivariate normal distribution to vectors with missing values by expectation-maximization (EM).

For rows with the same missingness pattern, the sum of outer products (Gram matrix) is a sufficient statistic. These
matrices are computed in one pass and reused by every iteration. EM iterates over the most frequent patterns on the
driver. Each time it converges, a Spark job updates the contribution of the remaining patterns (Neal and Hinton: A view
of the EM algorithm that justifies incremental, sparse, and other variants, 1998).
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmart.operators.vectors import sum_partition_matrices, to_matrix, to_vectors
from hearthmart.runtime.workspace import stage

# Maximum number of missingness patterns whose Gram matrices one process holds in memory.
MAX_PATTERNS_IN_MEMORY = 4_096
# Added to every variance, so that constant and collinear columns can be conditioned on.
_JITTER = 1e-6

_GRAM_SCHEMA = "pattern bigint, gram array<double>"
# Reduces per-pattern masks of observed entries and their Gram matrices to a single matrix.
_Term = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution, defined by its mean vector and covariance matrix."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "Gaussian":
        """Build the distribution from ``moments``, the sum of ``(1, v)(1, v)^T`` over all vectors."""
        mean = moments[0, 1:] / moments[0, 0]
        second_moment = moments[1:, 1:] / moments[0, 0]
        return cls(
            mean,
            (second_moment + second_moment.T) / 2
            - np.outer(mean, mean)
            + _JITTER * np.eye(len(mean)),
        )

    def distance(self, other: "Gaussian") -> float:
        """Return the largest absolute difference in any parameter, scaled by the standard deviations."""
        stddev = np.sqrt(self.covariance.diagonal())
        deltas = (self.mean - other.mean) / stddev, (
            self.covariance - other.covariance
        ) / np.outer(stddev, stddev)
        return max(np.abs(delta).max() for delta in deltas)

    def fill(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Impute each NaN with its mean conditional on the rest of the row. Also return the conditional variances."""
        imputed = np.empty_like(vectors)
        variances = np.empty_like(vectors)
        for observed, row_indices in _group_by_pattern(vectors):
            [weights], [conditional_cov] = self._given(observed[None])
            imputed[row_indices] = _add_intercept(vectors[row_indices]) @ weights[1:].T
            variances[row_indices] = np.maximum(conditional_cov.diagonal(), 0)
        return imputed, variances

    def expected_moments(self, observed: np.ndarray, grams: np.ndarray) -> np.ndarray:
        """Compute the expected sum of ``(1, v)(1, v)^T`` (E-step) from each pattern's zero-filled Gram matrix."""
        weights, conditional_cov = self._given(observed)
        moments = (weights @ grams @ weights.transpose(0, 2, 1)).sum(axis=0)
        moments[1:, 1:] += np.tensordot(grams[:, 0, 0], conditional_cov, axes=1)
        return moments

    def _given(self, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's regression weights and conditional covariance.

        The weights map ``(1, observed entries)`` to ``(1, expected vector)``.
        """
        width = len(self.mean)
        observed_cov = np.where(
            observed[:, :, None] & observed[:, None, :], self.covariance, np.eye(width)
        )
        slopes = np.linalg.solve(
            observed_cov, observed[:, :, None] * self.covariance
        ).transpose(0, 2, 1)
        weights = np.zeros((len(observed), width + 1, width + 1))
        weights[:, 0, 0], weights[:, 1:, 0], weights[:, 1:, 1:] = (
            1,
            self.mean - slopes @ self.mean,
            slopes,
        )
        return weights, self.covariance - slopes @ self.covariance


def fit_gaussian(
    rows: DataFrame,
    vector: str,
    width: int,
    tolerance: float = 1e-3,
    in_memory: int = MAX_PATTERNS_IN_MEMORY,
) -> Gaussian:
    """Fit a Gaussian to the ``array<double>`` column ``vector``, treating nulls as missing. ``width`` is at most 62.

    The fit converges when an EM step over all patterns changes the model by no more than ``tolerance``.
    """
    partials_df = rows.select(vector).mapInArrow(_compute_pattern_grams, _GRAM_SCHEMA)
    staged_grams = stage(
        partials_df.repartition("pattern")
        .sortWithinPartitions("pattern")
        .mapInArrow(_merge_grams, _GRAM_SCHEMA)
    )
    common_table = (
        staged_grams.rows.orderBy(F.expr("-gram[0]"), "pattern")
        .limit(in_memory)
        .toArrow()
        .combine_chunks()
    )
    rare_df = staged_grams.rows.filter(
        f"pattern NOT IN ({', '.join(map(str, [-1, *common_table['pattern'].to_pylist()]))})"
    )

    def sum_common_patterns(term: _Term) -> np.ndarray:
        return _sum_terms(common_table.to_batches(), term, width)

    def sum_rare_patterns(term: _Term) -> np.ndarray | int:
        sum_partition = partial(_sum_terms, term=term, width=width)
        return (
            sum_partition_matrices(rare_df, sum_partition, width + 1)
            if staged_grams.count > len(common_table)
            else 0
        )

    def sum_all_patterns(term: _Term) -> np.ndarray:
        return sum_common_patterns(term) + sum_rare_patterns(term)

    # Initialize with a diagonal covariance, using the mean and variance of each column's observed values.
    moments = sum_all_patterns(lambda observed, grams: grams.sum(axis=0))
    counts = sum_all_patterns(
        lambda observed, grams: np.diag([0, *(grams[:, 0, 0] @ observed)])
    ).diagonal()[1:]
    mean = moments[0, 1:] / np.maximum(counts, 1)
    second_moment = moments.diagonal()[1:] / np.maximum(counts, 1)
    model = Gaussian(
        mean, np.diag(np.where(counts > 1, second_moment - mean**2, 1) + _JITTER)
    )
    iterations = None
    while staged_grams.count and iterations != 1:
        rare_moments = sum_rare_patterns(model.expected_moments)
        iterations = 0
        delta = np.inf
        while delta > tolerance:
            updated_model = Gaussian.from_moments(
                sum_common_patterns(model.expected_moments) + rare_moments
            )
            model, iterations, delta = (
                updated_model,
                iterations + 1,
                updated_model.distance(model),
            )
    staged_grams.discard()
    return model


def _group_by_pattern(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the mask of observed entries and the row indices for each missingness pattern."""
    observed = ~np.isnan(vectors)
    bitmasks = _encode_pattern(observed)
    order = np.argsort(bitmasks, kind="stable")
    for row_indices in np.split(order, np.flatnonzero(np.diff(bitmasks[order])) + 1):
        yield observed[row_indices[0]], row_indices


def _encode_pattern(observed: np.ndarray) -> np.ndarray:
    return observed @ (1 << np.arange(observed.shape[-1]))


def _add_intercept(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(vectors)), np.nan_to_num(vectors)])


def _compute_pattern_grams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_grams() -> Iterator[tuple[int, np.ndarray]]:
        for vectors in (to_matrix(batch[0]) for batch in filter(len, batches)):
            for observed, row_indices in _group_by_pattern(vectors):
                design_matrix = _add_intercept(vectors[row_indices])
                yield int(_encode_pattern(observed)), (
                    design_matrix.T @ design_matrix
                ).ravel()

    return _sum_by_pattern(iter_grams())


def _merge_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial Gram matrices into one per pattern. The batches must be sorted by pattern."""
    pairs = (
        pair
        for b in filter(len, batches)
        for pair in zip(b["pattern"].to_pylist(), to_matrix(b["gram"]))
    )
    return _sum_by_pattern(
        (pattern, sum(gram for _, gram in group))
        for pattern, group in groupby(pairs, itemgetter(0))
    )


def _sum_by_pattern(
    grams: Iterator[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum Gram matrices by pattern in bounded memory. A pattern repeated in the input may be emitted more than once."""
    while True:
        sums: dict[int, np.ndarray] = {}
        for pattern, gram in grams:
            sums[pattern] = sums.get(pattern, 0) + gram
            if len(sums) == MAX_PATTERNS_IN_MEMORY:
                break
        if not sums:
            return
        yield pa.record_batch(
            {"pattern": list(sums), "gram": to_vectors(np.stack(list(sums.values())))}
        )


def _sum_terms(
    batches: Iterable[pa.RecordBatch], term: _Term, width: int
) -> np.ndarray:
    result = np.zeros((width + 1, width + 1))
    for batch in filter(len, batches):
        observed = (
            batch["pattern"].to_numpy()[:, None] >> np.arange(width) & 1
        ).astype(bool)
        result += term(
            observed, to_matrix(batch["gram"]).reshape(-1, width + 1, width + 1)
        )
    return result
