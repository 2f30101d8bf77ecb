"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths start, followed by where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices of all the ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by where the last ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values`` between two offsets; 0 for an empty run."""
    filled = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(filled), np.result_type(values, np.uint32))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=sums.dtype)
    return sums


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``, or ``default``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], default)


def to_utf8_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, and the offsets of the texts in them. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between each two offsets, which count its elements, without a copy."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_balanced_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut items with the given offsets into runs of about ``size``, as pairs of item indices."""
    return pairwise(run_offsets(offsets[:-1] // size).tolist())


def split_balanced_batches(
    texts: pa.Array, size: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts``, each of about ``size`` bytes plus at most one text."""
    return (
        texts[first:end]
        for first, end in split_balanced_ranges(to_utf8_buffer(texts)[1], size)
    )
