"""A multi-index Hamming join (Norouzi, Punjani and Fleet, 2012) over signatures of b-bit symbols.

Signatures are split into chunks. By the pigeonhole principle, two signatures within Hamming distance `radius`
differ by at most `chunk_errors` symbols in some chunk. Each chunk is therefore indexed under one bucket key for
every way of omitting that many symbols, which guarantees that any two signatures within the radius share a key.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.arrays import (
    Batches,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    count_key_occurrences,
)
from lakeload.llm.corpus import find_duplicate_keys

_PAIR_BATCH_SIZE = 8_192


class _BucketMembers(NamedTuple):
    node: np.ndarray
    component: np.ndarray
    signature: np.ndarray


@dataclass(frozen=True)
class HammingIndex:
    """The layout of signatures and their bucket keys.

    The defaults give 160 symbols and a radius of 63. Texts with similarity 0.75 have a mean Hamming distance
    of 40 and exceed 63 in 2 of 100,000 cases. A key holds 48 bits of symbols, so even with 50 billion
    texts only 1 key in 5,000 has a random collision.
    """

    chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 12

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols or not 0 < self.bits <= 16:
            raise ValueError(
                "a chunk needs more symbols than errors, and a symbol 1 to 16 bits"
            )
        n_probes = self.chunks * comb(self.chunk_symbols, self.chunk_errors)
        if n_probes << self.bits * (self.chunk_symbols - self.chunk_errors) > 2**63:
            raise ValueError("the keys of this index do not fit 63 bits")

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def shared_keys(self, signatures: DataFrame) -> DataFrame:
        """Index (`node`, `signature`) rows and return (`key`, `node`) for keys shared by multiple nodes."""

        def explode_keys(batches: Batches) -> Batches:
            for batch in batches:
                keys = self._keys(self._matrix(batch["signature"]))
                nodes = np.repeat(batch["node"].to_numpy(), keys.shape[1])
                yield pa.record_batch(
                    {
                        "key": keys.ravel(),
                        "tally": count_key_occurrences(keys.ravel()),
                        "node": nodes,
                    }
                )

        node_keys = signatures.select("node", "signature").mapInArrow(
            explode_keys, "key long, tally int, node long"
        )
        return find_duplicate_keys(node_keys, ["node"]).select("key", "node")

    def within_radius(self, left: Column, right: Column) -> Column:
        def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
            return pa.array(
                self._are_close(self._matrix(left_batch), self._matrix(right_batch))
            )

        return F.arrow_udf(compare, "boolean")(left, right)

    def close_pairs(self, tiles: DataFrame) -> DataFrame:
        """Return node pairs (`a`, `b`) that are within the radius and belong to different components.

        A tile is a `key` with two arrays of (`node`, `component`, `signature`): `a` comes from `left` and `b`
        from `right`. Each pair is emitted only under its first shared key. Tiles flagged as `crowded` do not
        emit pairs; they emit each `a` that has a match, with a null `b`.
        """

        def find_pairs(batches: Batches) -> Batches:
            for batch in batches:
                left, right = (self._members(batch[side]) for side in ("left", "right"))
                tile_idx = batch["left"].value_parent_indices().to_numpy()
                sizes = batch["right"].value_lengths().to_numpy()
                right_starts = sizes_to_offsets(sizes)[tile_idx]
                n_candidates = sizes[tile_idx]
                keys = batch["key"].to_numpy()[tile_idx]
                is_hot_bucket = batch["crowded"].to_numpy(zero_copy_only=False)[
                    tile_idx
                ]
                for part in slice_by_size(n_candidates, _PAIR_BATCH_SIZE):
                    a = np.repeat(np.arange(part.start, part.stop), n_candidates[part])
                    b = concat_ranges(right_starts[part], n_candidates[part])
                    is_match = self._are_close(left.signature[a], right.signature[b])
                    is_match &= left.component[a] != right.component[b]
                    if (emit_node_only := is_match & is_hot_bucket[a]).any():
                        nodes = np.unique(left.node[a[emit_node_only]])
                        yield pa.record_batch(
                            {"a": nodes, "b": pa.nulls(len(nodes), pa.int64())}
                        )
                    if (emit_pair := is_match & ~emit_node_only).any():
                        a, b = a[emit_pair], b[emit_pair]
                        is_first_key = (
                            self._first_shared_key(
                                left.signature[a], right.signature[b]
                            )
                            == keys[a]
                        )
                        yield pa.record_batch(
                            {
                                "a": left.node[a[is_first_key]],
                                "b": right.node[b[is_first_key]],
                            }
                        )

        return tiles.select("key", "left", "right", "crowded").mapInArrow(
            find_pairs, "a long, b long"
        )

    def _members(self, member_lists: pa.Array) -> _BucketMembers:
        node, component, signature = map(
            member_lists.flatten().field, _BucketMembers._fields
        )
        return _BucketMembers(
            node.to_numpy(), component.to_numpy(), self._matrix(signature)
        )

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return (
            flatten_bytes(signatures)[0]
            .view(self.symbol_type)
            .reshape(-1, self.symbols)
        )

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left != right).sum(axis=1, dtype=np.uint16) <= self.radius

    def _keys(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the probe index and remaining symbols into one key per signature, chunk and set of omitted symbols."""
        subsets = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        probes = np.concatenate(
            [subsets + chunk * self.chunk_symbols for chunk in range(self.chunks)]
        )
        keys = np.arange(len(probes), dtype=np.int64)
        for symbol_idx in probes.T:
            keys = keys << self.bits | signatures.take(symbol_idx, axis=1)
        return keys

    def _first_shared_key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left)
        return keys[np.arange(len(keys)), (keys == self._keys(right)).argmax(axis=1)]
