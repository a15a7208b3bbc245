"""b-bit MinHash signatures (Li and König, 2010) and exact Jaccard similarity over word shingles.

A text's shingles are its distinct sequences of `width` consecutive words, after ASCII lowercasing. A text with
fewer words has one shingle, and a text without words has none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakeload.llm.arrays import MEBIBYTE, mix64, split_words, text_udf

_SLICE_BYTES = 4 * MEBIBYTE
_SHINGLE_BATCH_SIZE = 1_024


def minhash_sketch(text: Column, width: int, n_hashes: int, bits: int) -> Column:
    """Return a struct of `n_shingles` and `signature`, which holds `n_hashes` byte-aligned symbols of `bits` bits.

    Two signatures differ in a given symbol with probability (1 - similarity) * (1 - 2**-bits).
    """
    multipliers = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ] | np.uint32(1)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        minima = np.full((len(texts), n_hashes), 2**32 - 1, np.uint32)
        shingle_counts = []
        for row_minima, hashes in zip(minima, _shingle_hashes(texts, width)):
            shingle_counts.append(len(hashes))
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * hashes[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(row_minima, permuted.min(axis=1), out=row_minima)
        signatures = (mix64(minima.astype(np.uint64)) >> np.uint64(64 - bits)).astype(
            np.min_scalar_type(2**bits - 1)
        )
        columns = {
            "n_shingles": np.array(shingle_counts, np.int64),
            "signature": pa.array(map(bytes, signatures), pa.binary()),
        }
        return pa.record_batch(columns).to_struct_array()

    return text_udf(sketch_batch, "n_shingles long, signature binary", _SLICE_BYTES)(
        text
    )


def shingle_hashes(text: Column, width: int) -> Column:
    """Return an array with the 64-bit hash of each shingle."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in _shingle_hashes(texts, width)],
            pa.list_(pa.int64()),
        )

    return text_udf(hash_batch, "array<long>", _SLICE_BYTES)(text)


def are_similar(
    left: Column, right: Column, width: int, threshold_percent: int
) -> Column:
    """Check whether the exact Jaccard similarity of two texts' shingles is at least `threshold_percent`."""

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        results = []
        for pair in zip(left_batch, right_batch):
            left_set, right_set = (
                _extract_shingles(text.as_py(), width) for text in pair
            )
            overlap = len(left_set & right_set)
            results.append(
                overlap > 0
                and 100 * overlap
                >= threshold_percent * (len(left_set) + len(right_set) - overlap)
            )
        return pa.array(results, pa.bool_())

    return F.arrow_udf(compare, "boolean")(left.cast("binary"), right.cast("binary"))


def _extract_shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_pylist()
    ngram_hashes = [
        np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[
            words.codes
        ]
    ]
    for offset in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][offset:])
    for start, stop in pairwise(words.offsets.tolist()):
        size = max(min(width, stop - start), 1)
        hashes = np.sort(mix64(ngram_hashes[size - 1][start : stop - size + 1]))
        yield np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
