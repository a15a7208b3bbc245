"""Similarity digests based on statistically improbable features (Roussev, 2010).

Each window of `WINDOW_BYTES` bytes is ranked by the corpus frequency of its entropy class. A window is selected
as a feature if it is the rarest in enough of its neighbourhoods. A text's features are inserted into a chain of
small Bloom filters, and similarity is the bit overlap between two chains beyond that expected by chance. Only
the entropy histogram is shuffled.

A fingerprint is serialised as colon-separated, Base64-encoded Bloom filters.
"""

from base64 import b64decode, b64encode
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    MEBIBYTE,
    Batches,
    gather_byte_rows,
    flatten_bytes,
    hash_rows,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    sliding_minimum,
    slice_texts,
    text_udf,
)
from lakeload.llm.corpus import text_or_empty

WINDOW_BYTES = 32
ENTROPY_CLASSES = 1_001

# A feature must rank first in at least this many of its `WINDOW_BYTES` neighbourhoods (`WINDOW_BYTES` windows each).
MIN_POPULARITY = 8

FILTER_BITS = 2_048
BITS_PER_FEATURE = 5
FEATURES_PER_FILTER = 160

# Bit overlap only counts beyond this many standard deviations above the expected random overlap.
CHANCE_DEVIATIONS = 3.0

_SLICE_BYTES = MEBIBYTE // 16
_NO_WINDOW = ENTROPY_CLASSES

# n * log2(n) in fixed point, so rolling sums are exact and identical windows get the same entropy at any offset.
_WEIGHTED_LOG = np.rint(
    2**12 * np.arange(WINDOW_BYTES + 1) * np.log2(np.arange(WINDOW_BYTES + 1).clip(1))
).astype(np.int32)


def rank_entropy_classes(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by their window count across the corpus, rarest first.

    Very low-entropy classes, such as padding, rank last regardless of frequency. Fingerprints are only
    comparable if they were computed with the same ranks.
    """

    def count_entropy_classes(batches: Batches) -> Batches:
        histogram = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for part in slice_texts(batch["text"], _SLICE_BYTES):
                histogram += np.bincount(
                    entropy_classes(*flatten_bytes(batch["text"][part])),
                    minlength=len(histogram),
                )
        observed = np.flatnonzero(histogram[:_NO_WINDOW])
        yield pa.record_batch({"entropy": observed, "windows": histogram[observed]})

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_entropy_classes, "entropy long, windows long"
    )
    class_counts = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    classes = np.arange(ENTROPY_CLASSES)
    frequency = np.array([class_counts.get(entropy, 0) for entropy in classes])
    return np.argsort(np.lexsort((frequency, classes < ENTROPY_CLASSES // 5)))


def fingerprint(text: Column, entropy_ranks: np.ndarray) -> Column:
    """Compute the fingerprint of a whole text using the ranks from `rank_entropy_classes`."""
    return text_udf(
        lambda texts: _compute_fingerprints(texts, entropy_ranks),
        "string",
        _SLICE_BYTES,
    )(text)


def with_fingerprints(docs: DataFrame, entropy_ranks: np.ndarray) -> DataFrame:
    """Add or replace the `fingerprint` column.

    Null or empty text gets an empty fingerprint. Text shorter than a window is treated as a single feature,
    and long text uses as many Bloom filters as needed. Ties between equally ranked windows go to the leftmost.
    The fingerprint depends only on the text, so identical texts get identical fingerprints. An empty corpus
    returns no rows.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), entropy_ranks))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the containment of the smaller fingerprint in the larger one, from 0 to 1.

    Identical fingerprints score 1. An empty or null fingerprint scores 0 against any non-empty one.
    """

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(
            left_batch.fill_null("").to_pylist(), right_batch.fill_null("").to_pylist()
        )
        return pa.array([_compare_fingerprints(*pair) for pair in pairs], pa.float64())

    return F.arrow_udf(compare, "double")(left, right)


def entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy of the window at each position, scaled to 0-1000, or 1001 if it overruns its text.

    The sum of n * log2(n) is updated incrementally: sliding the window only changes the counts of the
    outgoing and incoming bytes.
    """
    padded = np.concatenate(
        [np.zeros(WINDOW_BYTES, np.uint8), data, np.zeros(WINDOW_BYTES, np.uint8)]
    )
    matches_ahead, matches_behind = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (padded[distance:] == padded[:-distance]).view(np.uint8)
        matches_ahead[:-distance] += matches
        matches_behind[distance:] += matches
    deltas = np.diff(_WEIGHTED_LOG)
    entropies = np.cumsum(
        deltas.take(matches_ahead[:-WINDOW_BYTES])
        - deltas.take(matches_behind[WINDOW_BYTES:]),
        dtype=np.int32,
    )
    classes = (
        entropies[WINDOW_BYTES - 1 : WINDOW_BYTES - 1 + len(data)]
        * (ENTROPY_CLASSES - 1)
        // _WEIGHTED_LOG[WINDOW_BYTES]
    )
    tail_sizes = np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    classes[concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = _NO_WINDOW
    return classes


def select_feature_positions(
    classes: np.ndarray, entropy_ranks: np.ndarray
) -> np.ndarray:
    """Return the positions of windows that rank first in at least `MIN_POPULARITY` neighbourhoods.

    Neighbourhoods that extend past a text boundary also count.
    """
    ranks = np.pad(
        np.append(entropy_ranks, _NO_WINDOW).take(classes),
        WINDOW_BYTES - 1,
        constant_values=_NO_WINDOW,
    )
    minima = sliding_minimum(ranks << 32 | np.arange(len(ranks)), WINDOW_BYTES)
    run_offsets = np.flatnonzero(run_starts(minima))
    selected = minima[
        run_offsets[np.diff(run_offsets, append=len(minima)) >= MIN_POPULARITY]
    ]
    return (selected[selected >> 32 != _NO_WINDOW] & (2**32 - 1)) - (WINDOW_BYTES - 1)


def _compute_fingerprints(texts: pa.Array, entropy_ranks: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    short_text_starts = offsets[:-1][(sizes > 0) & (sizes < WINDOW_BYTES)]
    positions = np.sort(
        np.concatenate(
            [
                select_feature_positions(entropy_classes(data, offsets), entropy_ranks),
                short_text_starts,
            ]
        )
    )
    text_idx = parent_indices(np.searchsorted(positions, offsets))
    features = gather_byte_rows(data, positions, WINDOW_BYTES)
    features[np.arange(WINDOW_BYTES) >= sizes[text_idx, None]] = 0xFF
    hashes = hash_rows(features)

    # Deduplicate features within each text: repeats would only shift later features into different filters.
    unique_idx = np.sort(
        np.unique(hashes + text_idx.astype(np.uint64), return_index=True)[1]
    )
    hashes = hashes[unique_idx]
    text_idx = text_idx[unique_idx]
    counts = np.bincount(text_idx, minlength=len(texts))
    chain_offsets = sizes_to_offsets(-(-counts // FEATURES_PER_FILTER))
    filter_idx = (
        chain_offsets[text_idx]
        + (np.arange(len(text_idx)) - sizes_to_offsets(counts)[text_idx])
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((chain_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_idx = np.divmod(hashes, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    filters = [b64encode(packed).decode() for packed in np.packbits(bits, axis=1)]
    return pa.array(
        [":".join(filters[start:stop]) for start, stop in pairwise(chain_offsets)],
        pa.string(),
    )


def _compare_fingerprints(left: str, right: str) -> float:
    """Average each filter's best chance-corrected overlap with the larger chain, weighted by set bits."""
    if left == right or not (left and right):
        return float(left == right)
    smaller, larger = sorted(
        map(_decode_bloom_filters, sorted([left, right])),
        key=lambda chain: chain[1].sum(),
    )
    scores = []
    for bitset, n_bits in zip(*smaller):
        overlap = np.bitwise_count(bitset & larger[0]).sum(axis=1)
        density = larger[1] / FILTER_BITS
        cutoff = n_bits * density + CHANCE_DEVIATIONS * np.sqrt(
            n_bits * density * (1 - density) * (1 - n_bits / FILTER_BITS)
        )
        adjusted_overlap = (overlap - cutoff) / np.maximum(
            np.minimum(n_bits, larger[1]) - cutoff, 1
        )
        scores.append(
            (adjusted_overlap * np.minimum(larger[1], n_bits)).max(initial=0.0)
        )
    return min(sum(scores) / smaller[1].sum(), 1.0)


def _decode_bloom_filters(chain: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a fingerprint into one uint64 row per Bloom filter and the number of set bits in each."""
    bitsets = np.frombuffer(
        b"".join(map(b64decode, chain.split(":"))), np.uint64
    ).reshape(-1, FILTER_BITS // 64)
    return bitsets, np.bitwise_count(bitsets).sum(axis=1).astype(np.float64)
