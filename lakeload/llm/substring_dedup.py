"""Exact substring deduplication using a distributed suffix array.

A byte is removed if it lies in a window of `window` bytes that also occurs earlier in the corpus. Equal windows are
adjacent in the suffix array, which is built in buckets and only for suffixes that may have a duplicate:

1. A window's *anchor* is its minimizer, the 32-byte substring with the lowest hash, so equal windows have the same
   anchor at the same offset. A *segment* is a run of windows that share an anchor. One shuffle of anchor
   hashes prunes the segments with a unique anchor, since none of their windows can be duplicates.
2. The bytes of the remaining segments are shuffled by anchor, and each task runs a deep-shallow suffix sort. Hashes
   are only used for partitioning: the sort determines window equality by comparing bytes.

Segments are also sorted and deduplicated map-side, so a passage that appears in a third of all documents is
shuffled only once per batch. An anchor that is frequent in many different contexts would still produce a
skewed bucket, so its windows are partitioned individually instead.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    MEBIBYTE,
    Batches,
    to_binary_array,
    gather_byte_rows,
    flatten_bytes,
    hash_rows,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    sliding_minimum,
    count_key_occurrences,
    slice_texts,
)
from lakeload.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    has_unique_ids,
    find_duplicate_keys,
    with_join_hint,
    text_or_empty,
)
from lakeload.llm.suffix_sort import MAX_SUFFIX_BYTES, sort_suffixes
from lakeload.operators.joins import lookup_join
from lakeload.runtime import stage_as_parquet

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
MAX_WINDOW = (MAX_SUFFIX_BYTES + ANCHOR_BYTES) // 2

# Number of segments whose windows a task sorts at a time; also the maximum bucket size.
SEGMENTS_PER_SORT = 4_096

_SLICE_BYTES = 4 * MEBIBYTE
_BLOCK_BITS = 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A run of `windows` windows beginning at `start`, with its anchor at `offset`. Null `bytes` marks a known duplicate.
_SEGMENT_SCHEMA = "anchor long, offset int, _id long, _version long, start int, windows int, bytes binary"
_SORT_ORDER = ("anchor", *DOCUMENT_KEY, "start")


class _Segmentation(NamedTuple):
    """Ordered segments for a batch of texts; `position` is the byte offset into the concatenated texts."""

    text: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    offset: np.ndarray
    anchor: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    segments_per_sort: int = SEGMENTS_PER_SORT,
) -> DataFrame:
    """Remove duplicate passages, returning each row's `doc_id`, `n_bytes`, `removed` spans and `kept` bytes.

    Text is processed as UTF-8, and `kept_text` is `kept` decoded without any partial characters left at span
    boundaries. Occurrences are ordered by document ID, then by offset. Windows never cross documents and
    are compared on the original input. Spans (`start`, `end`) are maximal and sorted.

    Null text is treated as empty, and text shorter than `window` is unchanged. Null IDs sort last.
    Rows with the same ID and text count as one document and get identical results; different texts sharing an ID
    are ordered by hash. Other columns are ignored, and an empty corpus returns no rows.
    """
    if not ANCHOR_BYTES <= window <= MAX_WINDOW:
        raise ValueError(f"a window has {ANCHOR_BYTES} to {MAX_WINDOW} bytes")
    # Use a single struct so column pruning is identical for both joins below and they reuse one shuffle.
    document = F.explode_outer(
        F.array(F.struct("doc_id", text_or_empty().cast("binary").alias("text")))
    )
    texts = docs.select(*document_key(has_unique_ids(docs)), document.alias("document"))

    shared_anchors = find_duplicate_keys(
        _compute_anchors(texts, window), [*DOCUMENT_KEY, "number"]
    )
    skewed_anchor = F.when(F.col("tally") > segments_per_sort, F.col("key")).alias(
        "anchor"
    )
    shared_anchors = stage_as_parquet(
        shared_anchors.select(*DOCUMENT_KEY, "number", skewed_anchor), "shared-anchors"
    )
    skewed_anchors = stage_as_parquet(
        shared_anchors.select("anchor").dropna().distinct(), "crowded-anchors"
    )

    candidates = shared_anchors.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set("number").alias("numbers")
    )
    segments = _extract_segments(
        lookup_join(texts, candidates, DOCUMENT_KEY, "inner"), window, segments_per_sort
    )
    duplicates = _find_repeated_runs(
        _split_skewed_anchors(segments, skewed_anchors, window),
        window,
        segments_per_sort,
    )

    runs = duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "windows")).alias("runs")
    )
    return _remove_runs(lookup_join(texts, runs, DOCUMENT_KEY), window)


def _compute_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return each segment's anchor hash (`key`) and its index within the document (`number`)."""

    def emit_anchors(batches: Batches) -> Batches:
        for batch in batches:
            segmentations = [
                (chunk.start, _cut(*flatten_bytes(batch["text"][chunk]), window))
                for chunk in slice_texts(batch["text"], _SLICE_BYTES)
            ]
            text_idx = np.concatenate(
                [
                    chunk_start + segmentation.text
                    for chunk_start, segmentation in segmentations
                ]
            )
            anchors = np.concatenate(
                [segmentation.anchor for _, segmentation in segmentations]
            )
            segment_idx = (
                np.arange(len(text_idx))
                - sizes_to_offsets(np.bincount(text_idx))[text_idx]
            ).astype(np.int32)
            keys = {name: batch[name].take(text_idx) for name in DOCUMENT_KEY}
            yield pa.record_batch(
                {
                    "key": anchors,
                    "tally": count_key_occurrences(anchors),
                    **keys,
                    "number": segment_idx,
                }
            )

    sorted_texts = texts.select(*DOCUMENT_KEY, "document.text").sortWithinPartitions(
        *DOCUMENT_KEY
    )
    return sorted_texts.mapInArrow(
        emit_anchors, "key long, tally int, _id long, _version long, number int"
    )


def _extract_segments(
    texts: DataFrame, window: int, segments_per_sort: int
) -> DataFrame:
    """Extract the candidate segments listed in `numbers` and deduplicate them within each batch."""

    def extract_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["document"].field("text"))
        segmentation = _cut(data, offsets, window)
        base_idx = sizes_to_offsets(np.bincount(segmentation.text))[
            batch["numbers"].value_parent_indices().to_numpy()
        ]
        segmentation = _Segmentation(
            *(
                column[base_idx + batch["numbers"].flatten().to_numpy()]
                for column in segmentation
            )
        )
        columns = {
            "anchor": segmentation.anchor,
            "offset": segmentation.offset.astype(np.int32),
            **{name: batch[name].take(segmentation.text) for name in DOCUMENT_KEY},
            "start": (segmentation.position - offsets[segmentation.text]).astype(
                np.int32
            ),
            "windows": segmentation.windows.astype(np.int32),
            "bytes": _extract_byte_ranges(
                data, segmentation.position, segmentation.windows + window - 1
            ),
        }
        return pa.record_batch(columns)

    def extract_and_deduplicate(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_texts(batch["document"].field("text"), _SLICE_BYTES):
                segments = extract_candidates(batch[chunk]).sort_by(
                    [(name, "ascending") for name in _SORT_ORDER]
                )
                duplicate_batches = []
                for start in range(0, len(segments), segments_per_sort):
                    duplicates, first_occurrences = _deduplicate_segments(
                        segments[start : start + segments_per_sort], window
                    )
                    duplicate_batches.append(duplicates)
                    yield first_occurrences
                if duplicate_batches:
                    yield _merge_runs(pa.concat_batches(duplicate_batches), window)

    return texts.mapInArrow(extract_and_deduplicate, _SEGMENT_SCHEMA)


def _split_skewed_anchors(
    segments: DataFrame, skewed_anchors: DataFrame, window: int
) -> DataFrame:
    """Split segments with skewed anchors into single windows, each re-keyed by a hash of all its bytes."""
    flagged_segments = segments.join(
        with_join_hint(skewed_anchors.withColumn("crowded", F.lit(True))),
        "anchor",
        "left",
    )

    def build_window_segment(shift: Column) -> Column:
        content = F.substring("bytes", shift + 1, window)
        return F.struct(
            F.xxhash64(content), F.lit(0), F.col("start") + shift, F.lit(1), content
        )

    whole_segment = F.struct("anchor", "offset", "start", "windows", "bytes")
    parts_type = "array<struct<anchor: long, offset: int, start: int, windows: int, bytes: binary>>"
    window_segments = F.transform(
        F.sequence(F.lit(0), F.col("windows") - 1), build_window_segment
    ).cast(parts_type)
    parts = F.when(
        F.col("crowded") & F.col("bytes").isNotNull(), window_segments
    ).otherwise(F.array(whole_segment))
    return flagged_segments.select(*DOCUMENT_KEY, F.inline(parts)).select(
        *segments.columns
    )


def _find_repeated_runs(
    segments: DataFrame, window: int, segments_per_sort: int
) -> DataFrame:
    """Return the runs of windows that also occur earlier in the corpus."""

    def find_bucket_duplicates(batches: Batches) -> Batches:
        carryover = []
        for batch in batches:
            is_unresolved = batch["bytes"].is_valid().to_numpy(zero_copy_only=False)
            yield batch.filter(~is_unresolved)
            batch = batch.filter(is_unresolved)
            for start in range(0, len(batch), segments_per_sort):
                chunk = pa.concat_batches(
                    [*carryover, batch[start : start + segments_per_sort]]
                )
                duplicates, first_occurrences = _deduplicate_segments(chunk, window)
                yield duplicates
                last_bucket = first_occurrences.filter(
                    first_occurrences["anchor"].to_numpy()
                    == chunk["anchor"][-1].as_py()
                )
                carryover = [
                    last_bucket.sort_by([(name, "ascending") for name in _SORT_ORDER])
                ]

    partition_key = F.when(
        F.col("bytes").isNull(), F.xxhash64(*DOCUMENT_KEY)
    ).otherwise(F.col("anchor"))
    return (
        segments.repartition(partition_key)
        .sortWithinPartitions(*_SORT_ORDER)
        .mapInArrow(find_bucket_duplicates, _SEGMENT_SCHEMA)
    )


def _deduplicate_segments(
    segments: pa.RecordBatch, window: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments, which must be sorted by `_SORT_ORDER`, into duplicate runs and first occurrences.

    Whole segments are sorted first, which resolves the interior of long duplicate passages. Only distinct
    segments that still share an anchor then have all their suffixes sorted.
    """
    data, offsets = flatten_bytes(segments["bytes"])
    anchor, offset, *doc_keys, start, windows = (
        column.to_numpy() for column in segments.columns[:-1]
    )
    bucket = np.cumsum(run_starts(anchor)) * MAX_WINDOW + offset

    def classify_suffixes(
        segment_idx: np.ndarray, shift: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for duplicate suffixes and first occurrences. Extra copies of the same row are in neither."""
        order, differs = sort_suffixes(
            data, offsets[segment_idx] + shift, sizes, bucket[segment_idx] - shift
        )
        later_idx = order[~differs]
        first_idx = order[differs][np.cumsum(differs)[~differs] - 1]
        location_differs = (
            start[segment_idx[later_idx]] + shift[later_idx]
            != start[segment_idx[first_idx]] + shift[first_idx]
        )
        for key in doc_keys:
            location_differs |= (
                key[segment_idx[later_idx]] != key[segment_idx[first_idx]]
            )
        is_duplicate = np.zeros(len(order), bool)
        is_first = np.ones(len(order), bool)
        is_duplicate[later_idx], is_first[later_idx] = location_differs, False
        return is_duplicate, is_first

    all_idx = np.arange(len(segments))
    is_duplicate_segment, is_distinct = classify_suffixes(
        all_idx, np.zeros_like(all_idx), np.diff(offsets)
    )
    anchor_group = np.cumsum(run_starts(anchor))
    shares_anchor = is_distinct & (
        np.bincount(anchor_group, is_distinct)[anchor_group] > 1
    )
    segment_idx = np.repeat(all_idx[shares_anchor], windows[shares_anchor])
    shift = concat_ranges(
        np.zeros(shares_anchor.sum(), np.int64), windows[shares_anchor]
    )
    is_duplicate_window, is_first_window = classify_suffixes(
        segment_idx, shift, np.full(len(segment_idx), window)
    )

    def build_runs(
        segment_mask: np.ndarray, window_mask: np.ndarray, with_bytes: bool
    ) -> pa.RecordBatch:
        window_idx = np.flatnonzero(window_mask)
        run_offsets = np.flatnonzero(
            run_starts(segment_idx[window_idx], window_idx - np.arange(len(window_idx)))
        )
        source_idx = np.concatenate(
            [all_idx[segment_mask], segment_idx[window_idx[run_offsets]]]
        )
        run_shift = np.concatenate(
            [np.zeros(segment_mask.sum()), shift[window_idx[run_offsets]]]
        ).astype(np.int32)
        run_lengths = np.concatenate(
            [windows[segment_mask], np.diff(run_offsets, append=len(window_idx))]
        ).astype(np.int32)
        if with_bytes:
            content = _extract_byte_ranges(
                data, offsets[source_idx] + run_shift, run_lengths + window - 1
            )
        else:
            content = pa.nulls(len(source_idx), pa.binary())
        keys = (key[source_idx] for key in doc_keys)
        columns = [
            anchor[source_idx],
            offset[source_idx] - run_shift,
            *keys,
            start[source_idx] + run_shift,
            run_lengths,
            content,
        ]
        return pa.record_batch(columns, segments.schema.names)

    return build_runs(is_duplicate_segment, is_duplicate_window, False), build_runs(
        is_distinct & ~shares_anchor, is_first_window, True
    )


def _merge_runs(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent runs so that a long duplicate passage is shuffled as a single row."""
    runs = runs.sort_by([(name, "ascending") for name in _SORT_ORDER[1:]])
    doc_idx = np.cumsum(run_starts(*(runs[name].to_numpy() for name in DOCUMENT_KEY)))
    starts = (doc_idx << 32) + runs["start"].to_numpy()
    is_span_start, ends = _merge_intervals(
        doc_idx, starts, runs["windows"].to_numpy() + window - 1
    )
    windows = pa.array(ends - starts[is_span_start] - window + 1, pa.int32())
    return runs.filter(is_span_start).set_column(
        runs.column_names.index("windows"), "windows", windows
    )


def _merge_intervals(
    doc_idx: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted intervals, returning a mask of those that start a merged span and the end of each span."""
    max_ends = np.maximum.accumulate(starts + sizes)
    is_span_start = run_starts(doc_idx)
    is_span_start[1:] |= starts[1:] > max_ends[:-1]
    return is_span_start, max_ends[np.roll(is_span_start, -1)]


def _remove_runs(texts: DataFrame, window: int) -> DataFrame:
    def remove_from_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = flatten_bytes(batch["document"].field("text"))
        text_idx = batch["runs"].value_parent_indices().to_numpy()
        runs = batch["runs"].flatten()
        starts = offsets[text_idx] + runs.field("start").to_numpy()
        order = np.argsort(starts)
        is_span_start, ends = _merge_intervals(
            text_idx[order],
            starts[order],
            runs.field("windows").to_numpy()[order] + window - 1,
        )
        text_idx = text_idx[order][is_span_start]
        starts = starts[order][is_span_start]

        range_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        keep_mask = np.repeat(np.arange(len(range_sizes)) % 2 == 0, range_sizes)
        kept_bytes = to_binary_array(
            data[keep_mask],
            offsets
            - sizes_to_offsets(np.bincount(text_idx, ends - starts, len(batch))),
        )
        spans = pa.record_batch(
            {"start": starts - offsets[text_idx], "end": ends - offsets[text_idx]}
        ).to_struct_array()
        span_offsets = sizes_to_offsets(
            np.bincount(text_idx, minlength=len(batch))
        ).astype(np.int32)
        columns = {
            "doc_id": batch["document"].field("doc_id"),
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": kept_bytes,
            "kept_text": pa.array(
                [value.decode(errors="ignore") for value in kept_bytes.to_pylist()],
                pa.string(),
            ),
        }
        return pa.record_batch(columns)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from (
                remove_from_batch(batch[chunk])
                for chunk in slice_texts(batch["document"].field("text"), _SLICE_BYTES)
            )

    id_type = texts.schema["document"].dataType["doc_id"].dataType.simpleString()
    spans_type = "array<struct<start: long, end: long>>"
    schema = f"doc_id {id_type}, n_bytes long, removed {spans_type}, kept binary, kept_text string"
    return texts.select("document", "runs").mapInArrow(process_batches, schema)


def _cut(data: np.ndarray, offsets: np.ndarray, window: int) -> _Segmentation:
    """Split each text into segments, independently of the other texts in the batch."""
    anchor_offsets = _anchor_offsets(data, window)
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_segment_start = np.ones(len(anchor_offsets), bool)
    is_segment_start[1:] = anchor_offsets[1:] + 1 != anchor_offsets[:-1]
    is_segment_start[offsets[:-1][stops > offsets[:-1]]] = True
    position = np.flatnonzero(is_segment_start)
    text_idx = parent_indices(np.searchsorted(position, offsets))
    windows = (
        np.minimum(np.append(position, len(is_segment_start))[1:], stops[text_idx])
        - position
    )
    text_idx, position, windows = (
        column[windows > 0] for column in (text_idx, position, windows)
    )
    offset = anchor_offsets[position]
    anchor = hash_rows(
        gather_byte_rows(data, position + offset, ANCHOR_BYTES)
    ) >> np.uint64(16)
    return _Segmentation(text_idx, position, windows, offset, anchor.astype(np.int64))


def _anchor_offsets(data: np.ndarray, window: int) -> np.ndarray:
    """Return the offset of the lowest-hash substring in each window, choosing the leftmost on ties."""
    anchor_offsets = np.empty(max(len(data) - window + 1, 0), np.uint8)
    positions = np.arange(2**_BLOCK_BITS, dtype=np.uint64)
    position_mask = np.uint64(2**_BLOCK_BITS - 1)
    for start in range(0, len(anchor_offsets), 2**_BLOCK_BITS - window + 1):
        block = data[start : start + 2**_BLOCK_BITS]
        hashes = np.ndarray(len(block) - 7, "<u8", block, strides=1) * _HASH_MULTIPLIER
        for width in (8, 16):
            hashes ^= hashes >> np.uint64(29)
            hashes = (
                hashes[:-width] * _HASH_MULTIPLIER + hashes[width:]
            ) * _HASH_MULTIPLIER
        minima = sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)],
            window - ANCHOR_BYTES + 1,
        )
        anchor_offsets[start : start + len(minima)] = (
            minima & position_mask
        ) - positions[: len(minima)]
    return anchor_offsets


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy possibly overlapping byte ranges of `data` into a binary array, one value per range."""
    width = sizes.max(initial=1)
    in_range = np.arange(width, dtype=np.uint8) < sizes.astype(np.uint8)[:, None]
    return to_binary_array(
        gather_byte_rows(data, starts, width)[in_range], sizes_to_offsets(sizes)
    )
