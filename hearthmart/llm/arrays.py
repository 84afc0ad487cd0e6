"""NumPy idioms for the ragged data that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def spread(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` to ``stops``, one range after the other."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which weighs less than ``limit`` without its last item."""
    parts = (np.cumsum(weights) - weights) // limit
    cuts = np.flatnonzero(np.diff(parts, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*cuts.tolist(), len(weights)])
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of integers. Sorting them with their places in the low bits is several times faster."""
    bits = len(keys).bit_length()
    if not bits or int(keys.max()) - int(keys.min()) >> 62 - bits:
        return np.argsort(keys, kind="stable")
    return (
        np.sort((keys.astype(np.int64) - keys.min()) << bits | np.arange(len(keys)))
        & (1 << bits) - 1
    )


def get_string_buffers(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The strings' bytes end to end, without a copy, and the offsets that bound each string."""
    _, offsets, data = strings.cast(pa.binary()).buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def extract_byte_ranges(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """The bytes of each range of ``values`` as one string. Ranges may overlap."""
    offsets = (np.append(0, np.cumsum(stops - starts)) * values.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[spread(starts, stops)])]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
