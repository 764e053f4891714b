"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) within a single task.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth.
Small groups that are still tied are sorted with a blind trie, which needs one comparison per
suffix regardless of the common prefix length. As in the paper, large groups continue with
quicksort until they are small enough. Each step is vectorised across all groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollcall.llm.arrays import lengths_to_offsets, find_run_offsets, mix64

SHALLOW_DEPTH = 16
MAX_TRIE_SIZE = 32

_KEY_BYTES = 8
_SUFFIX_BATCH_SIZE = 2**16
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class SuffixGroups(NamedTuple):
    """Groups left to sort: flattened members, and each group's size, base rank and sorted depth."""

    members: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray
    depths: np.ndarray

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        return np.repeat(group_values, self.sizes)

    def where(self, mask: np.ndarray) -> SuffixGroups:
        members = self.members[self.spread(mask)]
        return SuffixGroups(
            members, self.sizes[mask], self.ranks[mask], self.depths[mask]
        )

    @classmethod
    def joined(cls, parts: list[SuffixGroups]) -> SuffixGroups:
        return cls(*map(np.concatenate, zip(*parts, strict=True)))


def compute_suffix_ranks(
    text: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Rank each suffix by the number of smaller suffixes, comparing the first ``depth`` bytes.

    This is the inverse suffix array, except that suffixes tied at that depth share a rank. Bytes
    past the end of ``text`` are treated as zero.
    """
    return _SuffixSorter(text, starts, depth).sort()


def build_suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return ``starts`` sorted by suffix, preserving input order for ties."""
    return starts[np.argsort(compute_suffix_ranks(text, starts, depth), kind="stable")]


class _SuffixSorter:
    def __init__(self, text: np.ndarray, starts: np.ndarray, depth: int):
        self.text = np.concatenate([text, np.zeros(depth + _KEY_BYTES, np.uint8)])
        self.words = np.ndarray(
            len(self.text) - _KEY_BYTES + 1, ">u8", self.text, strides=(1,)
        )
        self.starts = starts
        self.depth = depth
        self.ranks = np.zeros(len(starts), np.int64)
        self.keys = self._keys(np.arange(len(starts)), np.zeros(1, np.int64))

    def sort(self) -> np.ndarray:
        prefixes = (self.keys >> np.uint64(48)).astype(np.uint16)
        order = np.argsort(prefixes, kind="stable")
        bucket_offsets = find_run_offsets(prefixes[order])
        # Sort a few buckets at a time to keep the arrays in the CPU cache.
        batch_offsets = find_run_offsets(bucket_offsets[:-1] // _SUFFIX_BATCH_SIZE)
        deep_groups = []
        for start, end in zip(batch_offsets[:-1], batch_offsets[1:], strict=True):
            offsets = bucket_offsets[start : end + 1]
            depths = np.zeros(end - start, np.int64)
            deep_groups += self._quicksort(
                SuffixGroups(
                    order[offsets[0] : offsets[-1]],
                    np.diff(offsets),
                    offsets[:-1],
                    depths,
                )
            )
        if deep_groups:
            groups = SuffixGroups.joined(deep_groups)
            tries = _BlindTries(
                self.text, self.starts[groups.members], groups.sizes, self.depth
            )
            self.ranks[groups.members] = groups.spread(groups.ranks) + tries.ranks()
        return self.ranks

    def _keys(self, members: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Read the next eight bytes as an integer sort key, zeroing bytes past the sort depth."""
        keys = self.words[self.starts[members] + depths].astype(np.uint64)
        excess_bits = (8 * np.maximum(depths + _KEY_BYTES - self.depth, 0)).astype(
            np.uint64
        )
        return keys >> excess_bits << excess_bits

    def _quicksort(self, groups: SuffixGroups) -> list[SuffixGroups]:
        """Rank suffixes with the shallow sort and return the groups that need a blind trie."""
        deep_groups = []
        while len(groups.sizes):
            is_done = (groups.sizes == 1) | (groups.depths >= self.depth)
            is_deep = (
                ~is_done
                & (groups.depths >= SHALLOW_DEPTH)
                & (groups.sizes <= MAX_TRIE_SIZE)
            )
            if is_done.any():
                done = groups.where(is_done)
                self.ranks[done.members] = done.spread(done.ranks)
            if is_deep.any():
                deep_groups.append(groups.where(is_deep))
            groups = groups.where(~is_done & ~is_deep & (groups.sizes > 0))
            if len(groups.sizes):
                groups = self._partition(groups)
        return deep_groups

    def _partition(self, groups: SuffixGroups) -> SuffixGroups:
        """Three-way partition each group around a pivot, advancing ties to their next key."""
        members, sizes, ranks, depths = groups
        group_starts = lengths_to_offsets(sizes)[:-1]
        keys = self.keys[members]
        # Median-of-three at hashed positions keeps partitions balanced regardless of input order.
        hashes = mix64(ranks + (sizes << 32))
        a, b, c = (
            keys[group_starts + (hashes >> np.uint64(shift)).astype(np.int64) % sizes]
            for shift in (1, 17, 33)
        )
        pivots = groups.spread(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        )
        is_less, is_greater = keys < pivots, keys > pivots
        n_less = np.add.reduceat(is_less, group_starts, dtype=np.int64)
        n_greater = np.add.reduceat(is_greater, group_starts, dtype=np.int64)
        n_equal = sizes - n_less - n_greater
        equal = SuffixGroups(
            members[~(is_less | is_greater)],
            n_equal,
            ranks + n_less,
            depths + _KEY_BYTES,
        )
        pending = equal.where((n_equal > 1) & (equal.depths < self.depth))
        self.keys[pending.members] = self._keys(
            pending.members, pending.spread(pending.depths)
        )
        less = SuffixGroups(members.compress(is_less), n_less, ranks, depths)
        greater = SuffixGroups(
            members.compress(is_greater), n_greater, ranks + n_less + n_equal, depths
        )
        return SuffixGroups.joined([less, equal, greater])


class _BlindTries:
    """One binary blind trie per suffix group. Each node stores only its branching bit position.

    Inserting suffix i adds leaf ``~i`` and internal node ``i``. The children of node i are stored
    in ``links[2 * i]`` and ``links[2 * i + 1]``. Root links are stored after all child links.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.text = text
        self.starts = starts
        self.depth = depth
        group_starts = lengths_to_offsets(sizes)[:-1]
        self.roots = np.repeat(2 * len(starts) + np.arange(len(sizes)), sizes)
        self.links = np.concatenate(
            [np.zeros(2 * len(starts), np.int64), ~group_starts]
        )
        self.forks = np.zeros(len(starts), np.int64)
        for i in range(1, sizes.max()):
            self._insert(group_starts[sizes > i] + i)

    def ranks(self) -> np.ndarray:
        """Return, for each suffix, the number of smaller suffixes in its group."""
        suffixes = np.arange(len(self.starts))
        subtree_sizes = np.zeros(len(self.links), np.int64)
        levels = list(self._walk(suffixes, np.full(len(suffixes), 8 * self.depth)))
        for _, links in levels:
            subtree_sizes += np.bincount(links, minlength=len(subtree_sizes))
        ranks = np.zeros(len(suffixes), np.int64)
        for active, links in levels[1:]:
            ranks[active] += np.where(links % 2, subtree_sizes[links - 1], 0)
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert at most one suffix per trie. A duplicate suffix shares the existing leaf."""
        nearest = ~self.links[
            self._descend(suffixes, np.full(len(suffixes), 8 * self.depth))
        ]
        windows = sliding_window_view(self.text, self.depth)
        diff = windows[self.starts[suffixes]] ^ windows[self.starts[nearest]]
        byte_index = (diff != 0).argmax(axis=1)
        first_diff = diff[np.arange(len(suffixes)), byte_index]
        suffixes = suffixes[first_diff > 0]
        branch_bits = (8 * byte_index + _LEADING_ZEROS[first_diff])[first_diff > 0]
        parent_links = self._descend(suffixes, branch_bits)
        side = self._bit(suffixes, branch_bits)
        self.forks[suffixes] = branch_bits
        self.links[2 * suffixes + side] = ~suffixes
        self.links[2 * suffixes + 1 - side] = self.links[parent_links]
        self.links[parent_links] = suffixes

    def _descend(self, suffixes: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Find each suffix's first link to a leaf or a node branching at or past its bit limit."""
        last_links = np.zeros(len(suffixes), np.int64)
        for active, links in self._walk(suffixes, bit_limits):
            last_links[active] = links
        return last_links

    def _walk(
        self, suffixes: np.ndarray, bit_limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse from the roots, yielding the active suffix indices and their links per level."""
        active = np.arange(len(suffixes))
        links = self.roots[suffixes]
        while len(active):
            yield active, links
            nodes = self.links[links]
            can_descend = (nodes >= 0) & (
                self.forks[np.maximum(nodes, 0)] < bit_limits[active]
            )
            active = active[can_descend]
            nodes = nodes[can_descend]
            links = 2 * nodes + self._bit(suffixes[active], self.forks[nodes])

    def _bit(self, suffixes: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
        return (
            self.text[self.starts[suffixes] + bit_offsets // 8] >> (7 - bit_offsets % 8)
        ) & 1
