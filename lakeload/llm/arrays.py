"""Executor-side helpers for processing Arrow text batches as flat NumPy arrays in the corpus operators."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

MEBIBYTE = 2**20

Batches = Iterator[pa.RecordBatch]

# The multipliers of the SplitMix64 finaliser.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes[offsets[i]:offsets[i + 1]]` holds the indices into `distinct` for text i."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per distinct word, over the words of each text."""
        return np.bincount(
            parent_indices(self.offsets), values[self.codes], len(self.offsets) - 1
        ).astype(np.float64)


def split_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose `sizes`, excluding each slice's first element, sum to less than `limit`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def slice_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of about `chunk_bytes` bytes to bound task memory. Individual texts are never split."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to whole texts in chunks of about `chunk_bytes` bytes."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in slice_texts(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def gather_byte_rows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Gather `width` bytes from each start offset into a matrix, zero-padding past the end of `data`."""
    return sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def count_key_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return each key's total count at one of its occurrences, and 0 at the others."""
    order = np.argsort(keys)
    group_starts = np.flatnonzero(run_starts(keys[order]))
    counts = np.zeros(len(keys), np.int32)
    counts[order[group_starts]] = np.diff(group_starts, append=len(keys))
    return counts


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row of a byte matrix. The width must be a multiple of eight."""
    hashes = np.full(len(rows), rows.shape[1], np.uint64)
    for column in rows.view("<u8").T:
        hashes = mix64(hashes + column)
    return hashes
