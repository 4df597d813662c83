"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all groups."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farestage.llm.arrays import changes, sliding_uint64, runs

WORD_BYTES = 8
SHALLOW_DEPTH = 18

_COMPARISON_CHUNK_SIZE = 2048


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their first ``depth`` bytes (at least 8).

    Returns the suffix array and a mask of entries that differ from their predecessor. A radix pass
    sorts the first two bytes, multikey quicksort continues up to ``SHALLOW_DEPTH``, and blind trie
    sort handles the groups that are still tied.
    """
    radix = (
        buckets.astype(np.int64) << 16
        | data[starts].astype(np.int64) << 8
        | data[starts + 1]
    )
    order = np.argsort(radix)
    array = _PartialSuffixArray(starts[order], changes(radix[order]))
    _multikey_quicksort(array, data, min(SHALLOW_DEPTH, depth))
    _blind_trie_sort(array, data, depth)
    return array.suffixes, array.opens


class _PartialSuffixArray:
    """Suffixes in ordered groups. ``positions`` must be ascending and cover complete groups."""

    def __init__(self, suffixes: np.ndarray, is_group_start: np.ndarray) -> None:
        self.suffixes = suffixes
        self.opens = is_group_start

    def tied(self, positions: np.ndarray | slice) -> np.ndarray:
        """Return a mask of the positions whose group has more than one member."""
        is_group_start = self.opens[positions]
        return ~(is_group_start & np.roll(is_group_start, -1))

    def middles(self, positions: np.ndarray) -> np.ndarray:
        """For each position, return the index in ``positions`` of its group's middle member."""
        group_starts, sizes = runs(self.opens[positions])
        return np.repeat(group_starts + sizes // 2, sizes)

    def split(
        self, positions: np.ndarray, midpoints: np.ndarray, subkeys: np.ndarray
    ) -> np.ndarray:
        """Split each group by ascending ``subkeys`` and return the permutation applied."""
        keys = midpoints * (int(subkeys.max()) + 1) + subkeys
        order = np.argsort(keys, kind="stable")
        self.suffixes[positions] = self.suffixes[positions[order]]
        self.opens[positions] = changes(keys[order])
        return order


def _multikey_quicksort(
    array: _PartialSuffixArray, data: np.ndarray, depth: int
) -> None:
    """Partition each group around a pivot word; only the equal part advances to the next word."""
    words = sliding_uint64(data, ">")
    positions = np.flatnonzero(array.tied(slice(None)))
    prefix_lengths = np.full(len(positions), 2)
    while len(positions):
        offsets = array.suffixes[positions] + np.minimum(
            prefix_lengths, depth - WORD_BYTES
        )
        keys = words[offsets].astype(np.uint64)
        midpoints = array.middles(positions)
        pivots = keys[midpoints]
        partitions = (keys >= pivots).astype(np.int8) + (keys > pivots)
        prefix_lengths += WORD_BYTES * (
            partitions[array.split(positions, midpoints, partitions)] == 1
        )
        is_unresolved = array.tied(positions) & (prefix_lengths < depth)
        positions = positions[is_unresolved]
        prefix_lengths = prefix_lengths[is_unresolved]


def _blind_trie_sort(array: _PartialSuffixArray, data: np.ndarray, depth: int) -> None:
    """Sort each group using a blind trie, whose nodes store only a depth and the branching bytes.

    Each iteration builds one root-to-leaf path per trie: a single comparison with that leaf finds
    the node where each member branches off. Members are sorted in trie traversal order, and each
    side branch becomes a trie for the next iteration.
    """
    prefixes = sliding_window_view(data, depth)
    positions = np.flatnonzero(array.tied(slice(None)))
    while len(positions):
        members = array.suffixes[positions]
        midpoints = array.middles(positions)
        leaves = members[midpoints]
        node_depth = _find_first_mismatch(prefixes, members, leaves)
        member_byte = data[members + node_depth]
        leaf_byte = data[leaves + node_depth]
        traversal_rank = np.select(
            [member_byte < leaf_byte, member_byte > leaf_byte],
            [node_depth, 2 * depth - node_depth],
            depth,
        )
        order = array.split(positions, midpoints, traversal_rank << 8 | member_byte)
        positions = positions[array.tied(positions) & (member_byte != leaf_byte)[order]]


def _find_first_mismatch(
    prefixes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the depth of the first mismatch for each pair of suffixes, or 0 if there is none."""
    depths = np.zeros(len(left), np.int64)
    to_compare = np.flatnonzero(left != right)
    for start in range(0, len(to_compare), _COMPARISON_CHUNK_SIZE):
        chunk = to_compare[start : start + _COMPARISON_CHUNK_SIZE]
        depths[chunk] = (prefixes[left[chunk]] != prefixes[right[chunk]]).argmax(axis=1)
    return depths
