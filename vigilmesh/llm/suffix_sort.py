"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), to a fixed depth.

Suffixes are bucketed by their first two bytes. Multikey quicksort sorts each bucket to a shallow
depth, and blind tries sort the groups that are still tied. Each step is vectorized across all
unresolved groups and compares eight bytes at a time.
"""

from typing import NamedTuple

import numpy as np

from vigilmesh.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

SHALLOW_DEPTH = 18
_BUCKET_DEPTH = 2
_WORD_BYTES = 8
_BYTE_PLACE_VALUES = 1 << np.arange(0, 64, 8, dtype=np.uint64)


class _Groups(NamedTuple):
    """Ranges of the suffix array whose suffixes share a prefix of ``depth`` bytes."""

    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        indices = np.flatnonzero(mask)
        return _Groups(*(values[indices] for values in self))


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort offsets into ``data`` by the ``depth`` bytes starting at each offset.

    ``suffixes`` is a concatenation of groups with the given ``sizes``, each sorted independently.
    Returns the sorted offsets and a mask marking the start of each run of equal prefixes.
    """
    sorter = _SuffixSorter(data, suffixes, depth)
    groups = _Groups(sizes_to_offsets(sizes)[:-1], sizes, np.zeros_like(sizes))
    buckets = sorter.branch(groups, min(_BUCKET_DEPTH, depth))
    sorter.blind_tries(sorter.multikey_quicksort(buckets))
    return sorter.suffixes, sorter.begins_run


class _SuffixSorter:
    def __init__(self, data: np.ndarray, suffixes: np.ndarray, depth: int):
        padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
        self.words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.suffixes = suffixes.copy()
        self.begins_run = np.zeros(len(suffixes), bool)
        self.depth = depth

    def keys(self, suffixes: np.ndarray, groups: _Groups) -> np.ndarray:
        """Return the next eight bytes of each suffix as an order-preserving integer sort key."""
        return self.words[suffixes + np.repeat(groups.depth, groups.size)].byteswap()

    def branch(self, groups: _Groups, width: int) -> _Groups:
        """Split each group by its next ``width`` bytes and return the non-singleton subgroups."""
        indices = concat_ranges(groups.first, groups.size)
        suffixes = self.suffixes[indices]
        index_bits = len(indices).bit_length()
        sort_keys = (self.keys(suffixes, groups) >> np.uint64(64 - 8 * width)).view(
            np.int64
        )
        sort_keys |= np.repeat(np.arange(len(groups.size)) << 8 * width, groups.size)
        packed_keys = np.sort(sort_keys << index_bits | np.arange(len(indices)))
        self.suffixes[indices] = suffixes[packed_keys & (1 << index_bits) - 1]
        starts, sizes = find_runs(packed_keys >> index_bits)
        self.begins_run[indices[starts]] = True
        starts = starts[sizes > 1]
        sizes = sizes[sizes > 1]
        parents = packed_keys[starts] >> index_bits + 8 * width
        return _Groups(indices[starts], sizes, groups.depth[parents] + width)

    def multikey_quicksort(self, groups: _Groups) -> _Groups:
        """Sort by three-way partitioning and return the groups still tied at the shallow depth."""
        deep_groups, rng = [], np.random.default_rng(0)
        while True:
            is_deep = groups.depth + _WORD_BYTES > min(SHALLOW_DEPTH, self.depth)
            deep_groups.append(groups.where(is_deep & (groups.size > 1)))
            groups = groups.where(~is_deep & (groups.size > 1))
            if not len(groups.size):
                return _Groups(*map(np.concatenate, zip(*deep_groups)))

            suffixes = self.suffixes[concat_ranges(groups.first, groups.size)]
            keys = self.keys(suffixes, groups)
            starts = sizes_to_offsets(groups.size)[:-1]
            pivots = keys[starts + (rng.random() * groups.size).astype(np.int64)]
            pivots = np.repeat(pivots, groups.size)
            partitions, partition_starts = [], groups.first
            for mask, depth_step in (
                (keys < pivots, 0),
                (keys == pivots, _WORD_BYTES),
                (keys > pivots, 0),
            ):
                sizes = np.add.reduceat(mask, starts, dtype=np.int64)
                partition = _Groups(
                    partition_starts, sizes, groups.depth + depth_step
                ).where(sizes > 0)
                self.suffixes[concat_ranges(partition.first, partition.size)] = (
                    suffixes[mask]
                )
                self.begins_run[partition.first] = True
                partitions.append(partition)
                partition_starts = partition_starts + sizes
            groups = _Groups(*map(np.concatenate, zip(*partitions)))

    def blind_tries(self, nodes: _Groups) -> None:
        """Build one Patricia trie per group, level by level, with its leaves in suffix order.

        Each node skips the common prefix of its suffixes and branches on the first differing byte,
        so a long common prefix is scanned in one pass regardless of how many suffixes share it.
        """
        while len((nodes := nodes.where(nodes.depth < self.depth)).size):
            keys = self.keys(
                self.suffixes[concat_ranges(nodes.first, nodes.size)], nodes
            )
            starts = sizes_to_offsets(nodes.size)[:-1]
            diff_bits = np.bitwise_or.reduceat(
                keys ^ np.repeat(keys[starts], nodes.size), starts
            )
            prefix_len = _WORD_BYTES - np.searchsorted(
                _BYTE_PLACE_VALUES, diff_bits, side="right"
            )
            nodes = nodes._replace(depth=nodes.depth + prefix_len)
            children = self.branch(
                nodes.where((prefix_len < _WORD_BYTES) & (nodes.depth < self.depth)), 1
            )
            nodes = _Groups(
                *map(
                    np.concatenate,
                    zip(nodes.where(prefix_len == _WORD_BYTES), children),
                )
            )
