"""Task-local structures for a distributed word-level suffix tree: partitioner and subtrees."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotelake.llm.support.arrays import mix64, concat_ranges
from quotelake.llm.support.tokens import Tokens


def iter_prefix_hashes(words: Tokens, depth: int) -> Iterator[np.ndarray]:
    """Yield hashes of the first 1, 2, ..., `depth` words of every suffix at least that long."""
    starts = words.window_starts(depth)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(depth):
        hashes = mix64(hashes + words.hashes[starts + offset])
        yield (hashes >> 1).view(np.int64)


@dataclass(frozen=True)
class PrefixPartitioner:
    """Partition suffixes into groups by their shortest infrequent prefix.

    ``is_frequent[length - 1, bucket]`` is true if too many suffixes have a prefix of that length
    in the hash bucket. Collisions only overestimate frequencies, making some prefixes longer than
    necessary. No prefix exceeds the minimum repeat length, so all occurrences of a repeat share one.

    `crowded` holds the sorted hashes of hot prefixes, which are too frequent even at that length.
    `shards` holds the number of groups that each hot prefix is sharded across.
    """

    is_frequent: np.ndarray
    groups: int
    crowded: np.ndarray
    shards: np.ndarray

    def assign(self, words: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's base group and the number of consecutive groups its prefix spans."""
        depth, num_buckets = self.is_frequent.shape
        num_suffixes = words.window_counts(depth).sum()
        prefixes = np.zeros(num_suffixes, np.int64)
        shard_counts = np.ones(num_suffixes, np.int64)
        unassigned = np.arange(num_suffixes)
        for is_frequent, hashes in zip(
            self.is_frequent, iter_prefix_hashes(words, depth)
        ):
            prefixes[unassigned] = hashes[unassigned]
            unassigned = unassigned[is_frequent[hashes[unassigned] % num_buckets]]
        if len(self.crowded):
            hot_indices = np.searchsorted(self.crowded[:-1], prefixes[unassigned])
            is_hot = self.crowded[hot_indices] == prefixes[unassigned]
            shard_counts[unassigned[is_hot]] = self.shards[hot_indices[is_hot]]
        return prefixes // num_buckets % self.groups, shard_counts


class InternalNodes(NamedTuple):
    """The internal nodes at one depth, stored as their leaves and each node's start offset."""

    depth: int
    leaves: np.ndarray
    starts: np.ndarray

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` over each node's leaves and repeat the result for each of those leaves."""
        sizes = np.diff(self.starts, append=len(self.leaves))
        return np.repeat(ufunc.reduceat(values[self.leaves], self.starts), sizes)


class Subtree:
    """A suffix subtree, stored as a suffix array and a longest common prefix (LCP) array.

    An internal node of depth d is a maximal run of leaves whose common prefix is exactly d words.
    """

    def __init__(self, suffixes: pa.Array):
        words = Tokens.split(suffixes)
        paths = np.full((len(suffixes), words.sizes.max() + 1), -1, np.int32)
        paths[words.rows, concat_ranges(0, words.sizes)] = words.codes
        self.order = np.argsort(paths.view(f"S{paths.strides[0]}").ravel())
        paths = paths[self.order]
        # LCP array: the number of leading words each leaf shares with the previous leaf.
        self.shared = np.append(
            0, ((paths[1:] != paths[:-1]) | (paths[1:] < 0)).argmax(axis=1)
        )

    def deep_nodes(self, min_depth: int) -> Iterator[InternalNodes]:
        """Yield the internal nodes at `min_depth` or deeper, in order of increasing depth."""
        for depth in np.unique(self.shared[self.shared >= min_depth]):
            is_run_start = self.shared < depth
            run_ids = np.cumsum(is_run_start)
            is_descendant = np.isin(run_ids, run_ids[self.shared == depth])
            yield InternalNodes(
                int(depth),
                self.order[is_descendant],
                np.flatnonzero(is_run_start[is_descendant]),
            )

    def repeat_lengths(
        self,
        ranks: np.ndarray,
        preceding_words: np.ndarray,
        min_depth: int,
        max_depth: int,
    ) -> np.ndarray:
        """Return the length of each leaf's longest maximal repeat shared with a lower rank, or 0.

        A node is a maximal repeat if the `preceding_words` of its leaves differ or any is unknown
        (-1). Otherwise it is contained in the repeat that starts one word earlier. Suffixes are
        truncated to `max_depth`, so a longer repeat appears as a chain of nodes at that depth, all
        of which are reported.
        """
        lengths = np.zeros(len(ranks), np.int64)
        for nodes in self.deep_nodes(min_depth):
            min_preceding = nodes.reduce(np.minimum, preceding_words)
            is_maximal = (min_preceding < 0) | (
                min_preceding != nodes.reduce(np.maximum, preceding_words)
            )
            is_duplicate = ranks[nodes.leaves] > nodes.reduce(np.minimum, ranks)
            lengths[
                nodes.leaves[is_duplicate & (is_maximal | (nodes.depth == max_depth))]
            ] = nodes.depth
        return lengths
