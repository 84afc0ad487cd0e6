"""Convert fixed-length ``array<double>`` columns to and from NumPy, and sum their outer products."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to matrix rows, with NaN for null entries. Requires at least one vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def sum_partition_matrices(
    df: DataFrame,
    compute_matrix: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    width: int,
) -> np.ndarray:
    """Sum the ``width`` by ``width`` matrices that ``compute_matrix`` returns for each partition's batches.

    The matrices are summed in a shuffle, so the data collected to the driver doesn't grow with the row or task count.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = compute_matrix(filter(len, batches)).ravel()
        nonzero_indices = np.flatnonzero(values)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": values[nonzero_indices]}
        )

    sums = (
        df.mapInArrow(process_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(width * width)
    result[sums[0].to_numpy()] = sums[1].to_numpy()
    return result.reshape(width, width)


def compute_gram_matrix(df: DataFrame, vector_sql: str, width: int) -> np.ndarray:
    """Sum the outer products ``v v^T`` of the SQL expression ``vector_sql``, which suffices for a least-squares fit.

    Vectors with a null entry are skipped.
    """

    def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch[0])
            complete_rows = matrix[~np.isnan(matrix).any(axis=1)]
            gram += complete_rows.T @ complete_rows
        return gram

    return sum_partition_matrices(
        df.selectExpr(f"{vector_sql} AS vector"), compute_partition_gram, width
    )
