"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Multikey quicksort orders the suffixes by their first `SHALLOW_BYTES`. The remaining ties share long prefixes
that quicksort would scan repeatedly, so each tied group is sorted with a blind trie, which needs only one full
comparison per suffix. Both phases are vectorised across all groups so that the loops run in NumPy.
"""

import numpy as np

from lakeload.llm.arrays import gather_byte_rows, mix64, run_starts

SHALLOW_BYTES = 16
MAX_SUFFIX_BYTES = 255

_NO_BIT = np.iinfo(np.int32).max
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts`, truncated to `sizes`, within their `buckets`.

    Returns the stable sort order and a mask that is True wherever a sorted suffix differs from the
    previous one.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    keys = _keys(data, starts, sizes)
    order = np.argsort(buckets, kind="stable")
    is_boundary = run_starts(buckets[order])
    _multikey_quicksort(
        keys[:, :SHALLOW_BYTES].view(">u8").astype(np.uint64), order, is_boundary
    )
    _blind_trie_sort(keys, order, is_boundary)
    return order, is_boundary


def _keys(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one sort key per suffix: its zero-padded bytes followed by its size, so a proper prefix sorts first."""
    if sizes.max() > MAX_SUFFIX_BYTES:
        raise ValueError(
            f"suffixes are compared up to {MAX_SUFFIX_BYTES} bytes at most"
        )
    width = max(sizes.max(), SHALLOW_BYTES) // 8 * 8 + 8
    keys = gather_byte_rows(data, starts, width)
    min_size = sizes.min()
    keys[:, min_size:] *= (
        np.arange(min_size, width, dtype=np.int16) < sizes.astype(np.int16)[:, None]
    )
    keys[:, -1] = sizes
    return keys


def _tie_mask(is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that belong to groups of two or more."""
    return ~(is_boundary & np.append(is_boundary[1:], True))


def _multikey_quicksort(
    words: np.ndarray, order: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Sort each group in place by three-way partitioning on a pivot word; ties advance to the next word."""
    positions = np.flatnonzero(_tie_mask(is_boundary))
    depth = np.zeros(len(positions), np.int64)
    while len(positions):
        suffixes = order[positions]
        is_first = is_boundary[positions]
        group_ids = np.cumsum(is_first) - 1
        group_starts = np.flatnonzero(is_first)
        word = words[suffixes, depth]
        sizes = np.diff(group_starts, append=len(positions)).astype(np.uint64)
        pivot = word[
            group_starts
            + (mix64(sizes + np.uint64(len(positions))) % sizes).astype(np.int64)
        ][group_ids]
        partition_ids = 3 * group_ids + (word >= pivot) + (word > pivot)
        permutation = np.argsort(partition_ids, kind="stable")
        is_first = run_starts(partition_ids[permutation])
        depth = (depth + (word == pivot))[permutation]
        order[positions], is_boundary[positions] = suffixes[permutation], is_first
        is_active = _tie_mask(is_first) & (depth < words.shape[1])
        positions = positions[is_active]
        depth = depth[is_active]


def _blind_trie_sort(
    keys: np.ndarray, order: np.ndarray, is_boundary: np.ndarray
) -> None:
    positions = np.flatnonzero(_tie_mask(is_boundary))
    if len(positions):
        ranks = _BlindTries(keys, order[positions], is_boundary[positions]).ranks()
        permutation = np.argsort(ranks, kind="stable")
        order[positions], is_boundary[positions] = order[positions][
            permutation
        ], run_starts(ranks[permutation])


class _BlindTries:
    """One binary trie per group of suffixes. A node stores only the index of the bit it branches on.

    Inserting member i creates node i, whose children are stored in links 2i and 2i + 1. The root links come
    after all child links. A link holds a node index, or the bitwise complement of a member index for a leaf.
    """

    def __init__(self, keys: np.ndarray, suffixes: np.ndarray, is_first: np.ndarray):
        self.keys, self.suffixes = keys, suffixes
        self.root = 2 * len(suffixes) + np.cumsum(is_first) - 1
        self.links = np.concatenate(
            [np.zeros(2 * len(suffixes), np.int64), ~np.flatnonzero(is_first)]
        )
        self.branch_bit = np.zeros(len(suffixes), np.int64)
        self.equal_leaf = np.arange(len(suffixes))
        pending = np.flatnonzero(~is_first)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each member's rank in a left-to-right traversal of the leaves. Equal members share a rank."""
        frontier = self.links[2 * len(self.suffixes) :]
        while (is_node := frontier >= 0).any():
            left = np.flatnonzero(is_node) + np.arange(is_node.sum())
            nodes = frontier[is_node]
            frontier = np.repeat(frontier, 1 + is_node)
            frontier[left], frontier[left + 1] = (
                self.links[2 * nodes],
                self.links[2 * nodes + 1],
            )
        ranks = np.empty(len(self.suffixes), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self.equal_leaf]

    def _insert(self, members: np.ndarray) -> np.ndarray:
        """Insert at most one member per link and return the members that must be retried."""
        leaves = ~self.links[self._descend(members, np.full(len(members), _NO_BIT))]
        bits = self._first_differing_bit(members, leaves)
        is_equal = bits == _NO_BIT
        self.equal_leaf[members[is_equal]] = leaves[is_equal]
        members = members[~is_equal]
        bits = bits[~is_equal]

        links = self._descend(members, bits)
        candidates = np.lexsort((mix64(members.astype(np.uint64)), links))
        selected = candidates[run_starts(links[candidates])]
        nodes = members[selected]
        side = self._bit(members[selected], bits[selected])
        self.branch_bit[nodes] = bits[selected]
        self.links[2 * nodes + side], self.links[2 * nodes + 1 - side] = (
            ~nodes,
            self.links[links[selected]],
        )
        self.links[links[selected]] = nodes
        return np.delete(members, selected)

    def _descend(self, members: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Follow each member's bits and return the first link to a leaf or to a node at or past its stop bit."""
        links = self.root[members]
        active = np.arange(len(members))
        while len(active):
            nodes = self.links[links[active]]
            can_descend = (nodes >= 0) & (self.branch_bit[nodes] < stop_bits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            links[active] = 2 * nodes + self._bit(
                members[active], self.branch_bit[nodes]
            )
        return links

    def _bit(self, members: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (self.keys[self.suffixes[members], bits >> 3] >> (7 - (bits & 7))) & 1

    def _first_differing_bit(
        self, members: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        difference = (
            self.keys[self.suffixes[members]] ^ self.keys[self.suffixes[others]]
        )
        byte_index = (difference != 0).argmax(axis=1)
        byte = difference[np.arange(len(members)), byte_index]
        return np.where(byte == 0, _NO_BIT, 8 * byte_index + _LEADING_ZEROS[byte])
