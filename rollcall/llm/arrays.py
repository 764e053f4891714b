"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The multipliers of the public SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SLICE_BYTES = 2**21


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every bit affects every other."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values along the last axis."""
    count = max(0, values.shape[-1] - width + 1)
    hashes = np.zeros((*values.shape[:-1], count), np.uint64)
    for place, factor in enumerate(mix64(np.arange(1, width + 1)) | np.uint64(1)):
        hashes += values[..., place : place + count] * factor
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``start`` to just before ``start + length``, in turn."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all columns keep their value."""
    is_bound = np.zeros(len(columns[0]) + 1, bool)
    is_bound[[0, -1]] = True
    for column in columns:
        is_bound[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_bound)


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the rows between each two bounds, which is zero where there are none."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = bounds[1:] > bounds[:-1]
    if filled.any():
        totals[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return totals


def find(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The value of each wanted key among the sorted ``keys``, or else ``default``."""
    if not len(keys):
        return np.full(len(wanted), default, values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def distinct(values: np.ndarray | pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values, found by hashing, and the place of each value among them."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Texts as one array of byte strings, empty where they are null."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, without a copy, and the bounds of each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """The byte strings between the bounds, without a copy."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_row_slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole rows of about ``size`` elements, which bound the working memory of a task."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield slice(first, last)
        first = last


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """The ``slices`` of some texts, each with its texts as byte strings."""
    texts = to_binary_array(texts)
    for rows in iter_row_slices(flatten_bytes(texts)[1], size):
        yield rows, texts[rows]


class WordIndex(NamedTuple):
    """The words of some texts: the distinct ones, which one is at each place, and text bounds."""

    vocabulary: list[bytes]
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.LargeBinaryArray) -> WordIndex:
        """Split at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts.view(pa.large_string()))
        flat = pieces.flatten().view(pa.large_binary())
        is_word = pc.binary_length(flat).to_numpy() > 0
        vocabulary, places = distinct(flat.filter(is_word))
        bounds = lengths_to_offsets(is_word)[
            lengths_to_offsets(pieces.value_lengths().to_numpy())
        ]
        return cls(vocabulary.to_pylist(), places, bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        digests = map(xxhash.xxh3_64_intdigest, self.vocabulary)
        return np.fromiter(digests, np.uint64, len(self.vocabulary))
