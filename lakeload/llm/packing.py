"""Length-bucketed batching of token sequences that minimizes padding for a given number of buckets.

Documents are tokenized and split into sequences of at most `max_length` tokens. Bucket boundaries are chosen by
dynamic programming over the length histogram, and each sequence is padded to the next boundary. Within a bucket,
sequences are assigned in seeded random order to batches that fill a token budget. The tokens are shuffled once,
encoded in the smallest integer type that fits the vocabulary.
"""

from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    MEBIBYTE,
    Batches,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    slice_texts,
)
from lakeload.llm.corpus import with_join_hint, text_or_empty
from lakeload.operators.ranking import running_total
from lakeload.runtime import stage_as_parquet

MAX_LENGTH = 2_048
BUCKETS = 16
BATCH_TOKENS = 65_536

# Buckets are split into shards of about this many batches, so large buckets are spread across tasks.
BATCHES_PER_SHARD = 4

# A shard above this multiple of its target size is skewed; random variation alone won't get it there.
_SHARD_SKEW_FACTOR = 8

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder's regex engine fails on runs of about a million characters, so long texts are encoded in chunks.
_MAX_ENCODED_CHARS = 100_000
_LAST_WORD_START = r"(?r)(?<=\S) (?=\S)"


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks of a byte-level BPE tokenizer. The next id after them is the end-of-document and padding token."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, rank_file: str) -> "Vocabulary":
        """Load a vocabulary from a local file with one Base64 token and its rank per line."""
        lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
        return cls({b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.end_id)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and assign their sequences to length-bucketed batches.

    Returns one row per sequence: `doc_id`, `piece`, `length`, `padded_length`, `batch`, `slot` and `token_ids`.
    A batch is keyed by `padded_length` and `batch`, and holds as many padded sequences as fit in `batch_tokens`;
    only the last batch in a bucket may be partial. Use `collate` to build the padded batches.

    `end_id` is appended to every text, so a null or empty text yields a one-token sequence. Long texts are split
    into pieces numbered from 0, without truncation. Null ids and duplicate rows are kept, and duplicates are
    spread apart in the ordering. Sequences of equal length are ordered by hash, so the output is deterministic.
    Other columns are ignored, and an empty corpus returns no rows.
    """
    if not 0 < max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of `max_length` tokens, and there must be a bucket"
        )
    shuffle_columns = {
        "draw": F.xxhash64(F.lit(seed), "doc_id", "piece", "tokens"),
        "origin": F.spark_partition_id(),
    }
    sequences = stage_as_parquet(
        _tokenize_to_sequences(docs, vocabulary, max_length).withColumns(
            shuffle_columns
        ),
        "sequences",
    )
    shard_tokens = BATCHES_PER_SHARD * batch_tokens
    positioned = _assign_bucket_positions(
        _assign_shards(sequences, buckets, shard_tokens),
        _SHARD_SKEW_FACTOR * shard_tokens,
    )
    batch_size = f"({batch_tokens} div padded_length)"
    return positioned.select(
        "doc_id",
        "piece",
        "length",
        "padded_length",
        F.expr(f"place div {batch_size}").alias("batch"),
        F.expr(f"int(place % {batch_size})").alias("slot"),
        _unpack_token_ids(F.col("tokens"), vocabulary.id_type).alias("token_ids"),
    )


def collate(sequences: DataFrame, pad_id: int) -> DataFrame:
    """Collate `pack_documents` output into one row per batch: `doc_ids`, `lengths` and padded `token_ids`, in slot order."""

    def pad_sequence(sequence: Column) -> Column:
        return F.concat(
            sequence["token_ids"],
            F.array_repeat(F.lit(pad_id), F.col("padded_length") - sequence["length"]),
        )

    members = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "length", "token_ids"))
    ).alias("members")
    batches = sequences.groupBy("padded_length", "batch").agg(members)
    return batches.select(
        "padded_length",
        "batch",
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.length").alias("lengths"),
        F.transform("members", pad_sequence).alias("token_ids"),
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most `buckets` ascending bucket boundaries that minimize total padding.

    An optimal boundary is always an observed length. `cost[j]` is the minimum padded token count for the j
    shortest lengths using the buckets added so far. The optimal start of the last bucket is non-decreasing in j,
    so each DP layer is solved by divide and conquer in O(n log n) for n distinct lengths.
    """
    lengths = np.array(sorted(histogram), np.int64)
    prefix_sums = sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    cost = np.append(0, lengths * prefix_sums[1:])
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost = np.zeros_like(cost)
        best_start = np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                stop = (low + high) // 2
                starts = np.arange(min_start, min(max_start, stop - 1) + 1)
                costs = cost[starts] + lengths[stop - 1] * (
                    prefix_sums[stop] - prefix_sums[starts]
                )
                next_cost[stop], best_start[stop] = costs.min(), starts[costs.argmin()]
                stack += [
                    (low, stop - 1, min_start, best_start[stop]),
                    (stop + 1, high, best_start[stop], max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)

    stops = [len(lengths)]
    for best_start in reversed(backpointers):
        stops.append(best_start[stops[-1]])
    return [int(lengths[stop - 1]) for stop in reversed(stops) if stop]


def _tokenize_to_sequences(
    docs: DataFrame, vocabulary: Vocabulary, max_length: int
) -> DataFrame:
    """Tokenize each text, append the end token and split it into numbered pieces of at most `max_length` tokens.

    Only the last piece may be shorter. `tokens` holds the token ids packed as bytes.
    """
    end_token = np.array([vocabulary.end_id], vocabulary.id_type)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        for batch in batches:
            encoder = encoder or tiktoken.Encoding(
                "ranks",
                pat_str=vocabulary.pattern,
                mergeable_ranks=vocabulary.ranks,
                special_tokens={},
            )
            for row_slice in slice_texts(batch["text"], MEBIBYTE):
                texts = batch["text"][row_slice].to_pylist()
                tokens = [
                    np.concatenate(
                        [*map(encoder.encode_to_numpy, _chunk_text(text)), end_token]
                    )
                    for text in texts
                ]
                sizes = np.array([len(doc_tokens) for doc_tokens in tokens])
                piece_offsets = sizes_to_offsets(-(-sizes // max_length))
                doc_indices = parent_indices(piece_offsets)
                piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
                offsets = np.append(
                    sizes_to_offsets(sizes)[doc_indices] + piece_indices * max_length,
                    sizes.sum(),
                ).astype(np.int32)
                ids = np.concatenate(tokens).astype(end_token.dtype)
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "length": np.diff(offsets),
                    "tokens": to_binary_array(
                        ids.view(np.uint8), offsets * ids.itemsize
                    ),
                }
                yield pa.record_batch(columns)

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {texts.dtypes[0][1]}, piece int, length int, tokens binary",
    )


def _assign_shards(sequences: DataFrame, buckets: int, shard_tokens: int) -> DataFrame:
    """Assign each sequence a length bucket (`padded_length`) and, by its `draw` hash, a shard within it (`share`)."""
    histogram = dict(sequences.groupBy("length").count().collect())
    boundaries = optimal_boundaries(histogram, buckets)
    bucket_sizes = np.bincount(
        np.searchsorted(boundaries, list(histogram)), list(histogram.values())
    )
    shard_counts = F.lit(
        np.ceil(bucket_sizes * boundaries / shard_tokens).tolist()
    ).cast("array<long>")
    padded_lengths = F.lit(boundaries).cast("array<int>")
    bucket = F.size(
        F.filter(padded_lengths, lambda boundary: boundary < F.col("length"))
    )
    return sequences.withColumns(
        {
            "padded_length": padded_lengths[bucket],
            "share": F.pmod("draw", shard_counts[bucket]),
        }
    )


def _assign_bucket_positions(sequences: DataFrame, max_shard_tokens: int) -> DataFrame:
    """Add `place`, the zero-based position of each sequence in its bucket, ordered by shard.

    Heavily duplicated rows skew their shard, so skewed shards are split by hash and input partition and numbered
    in separate tasks. The duplicates are identical, so this does not affect the result.
    """
    shard_keys = ["padded_length", "share"]
    shard_sizes = stage_as_parquet(sequences.groupBy(shard_keys).count(), "share-sizes")
    skewed_shards = shard_sizes.filter(
        F.col("count") * F.col("padded_length") > max_shard_tokens
    )
    if not skewed_shards.isEmpty():
        flagged = sequences.join(
            with_join_hint(skewed_shards, row_bytes=24), shard_keys, "left"
        )
        sequences = flagged.selectExpr(
            *sequences.columns,
            "IF(count IS NULL, array(), array(draw, origin)) AS part",
        )
        shard_keys = [*shard_keys, "part"]
        shard_sizes = sequences.groupBy(shard_keys).count()
    totals = running_total(shard_sizes, shard_keys[:1], shard_keys[1:], F.col("count"))
    shard_offsets = totals.selectExpr(*shard_keys, "running_total - count AS start")
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*shard_keys, "draw").orderBy("doc_id", "piece")
    )
    position_in_shard = (
        F.row_number().over(Window.partitionBy(shard_keys).orderBy("copy", "draw")) - 1
    )
    with_offsets = sequences.join(shard_offsets.hint("merge"), shard_keys).withColumn(
        "copy", duplicate_rank
    )
    return with_offsets.withColumn("place", F.col("start") + position_in_shard)


def _unpack_token_ids(tokens: Column, id_type: np.dtype) -> Column:
    def unpack(values: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(values)
        ids = data.view(id_type)
        return pa.ListArray.from_arrays(
            (offsets // ids.itemsize).astype(np.int32), ids.astype(np.int32)
        )

    return F.arrow_udf(unpack, "array<int>")(tokens)


def _chunk_text(text: str) -> list[str]:
    """Split text into chunks small enough for the encoder, at word boundaries where possible."""
    offsets = [0]
    while len(text) - offsets[-1] > _MAX_ENCODED_CHARS:
        boundary = regex.search(
            _LAST_WORD_START,
            text,
            pos=offsets[-1] + 1,
            endpos=offsets[-1] + _MAX_ENCODED_CHARS,
        )
        offsets.append(
            boundary.start() if boundary else offsets[-1] + _MAX_ENCODED_CHARS
        )
    return [text[start:stop] for start, stop in pairwise([*offsets, len(text)])]
