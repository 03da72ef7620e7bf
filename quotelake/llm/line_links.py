"""Find edges between similar lines in the blocks assigned to a single task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quotelake.llm.edit_distance import DistanceBound, DistanceCheck
from quotelake.llm.line_keys import max_edit_distance
from quotelake.llm.support.arrays import list_sizes, concat_ranges, run_offsets
from quotelake.llm.support.tasks import Columns

_PAIRS_PER_BATCH = 400_000
_PAIRS_PER_CHECK = 16_000
_MAX_PREFIX_LENGTH = 1024


def spanning_links(lines: pa.RecordBatch, min_similarity: float) -> Columns:
    """Return id pairs forming a spanning forest of similar lines that share any of their ``blocks``.

    Lines in the same ``group`` are already connected, and lines on the same ``side`` are compared
    elsewhere.
    """
    union_find = _UnionFind(lines, min_similarity)
    lengths = lines["length"].to_numpy()
    rows = np.repeat(np.arange(len(lines)), list_sizes(lines["blocks"]))
    _, blocks = np.unique(lines["blocks"].flatten().to_numpy(), return_inverse=True)
    keys = blocks << 32 | lengths[rows]
    order = np.argsort(keys, kind="stable")
    rows, blocks, keys, positions = (
        rows[order],
        blocks[order],
        keys[order],
        np.arange(len(keys)),
    )
    # Length filter: each entry can only match entries in its [start, end) range.
    starts = np.searchsorted(
        keys, keys - max_edit_distance(lengths[rows], min_similarity)
    )
    ends = np.searchsorted(starts, positions, "right")

    # Comparing adjacent entries first connects most variants without an all-pairs comparison.
    successors = np.flatnonzero(starts < positions)
    union_find.link(rows[successors], rows[successors - 1])
    offsets = run_offsets(blocks)
    roots = union_find.roots()[rows]
    is_probe = roots != roots[(offsets[:-1] + offsets[1:]) // 2][blocks]

    probes = positions[is_probe][np.argsort(rows[is_probe])]
    batch_offsets = run_offsets(
        np.cumsum(ends[probes] - starts[probes]) // _PAIRS_PER_BATCH
    )
    for batch in np.split(probes, batch_offsets[1:-1]):
        counts = ends[batch] - starts[batch]
        x = np.repeat(batch, counts)
        y = concat_ranges(starts[batch], counts)
        needs_check = (abs(x - y) > 1) & ((y < x) | ~is_probe[y])
        union_find.link(
            rows[np.maximum(x, y)[needs_check]], rows[np.minimum(x, y)[needs_check]]
        )
    return list(
        lines["id"].to_numpy()[np.array(union_find.links, np.int64).reshape(-1, 2).T]
    )


class _UnionFind:
    """Disjoint-set forest over a task's row indices that records the edge behind each merge."""

    def __init__(self, lines: pa.RecordBatch, min_similarity: float) -> None:
        _, first_rows, groups = np.unique(
            lines["group"], return_index=True, return_inverse=True
        )
        self.parents, self.links = first_rows[groups], []
        self.sides = lines["side"].to_numpy()
        self.limits = max_edit_distance(lines["length"].to_numpy(), min_similarity)
        self.bound = DistanceBound(lines["text"])
        self.check = DistanceCheck(lines["text"])

    def roots(self) -> np.ndarray:
        while (self.parents != (grandparents := self.parents[self.parents])).any():
            self.parents = grandparents
        return self.parents

    def link(self, longer: np.ndarray, shorter: np.ndarray) -> None:
        """Merge the components of each row pair that meets the similarity threshold."""
        roots = self.roots()
        needs_check = (roots[longer] != roots[shorter]) & (
            self.sides[longer] != self.sides[shorter]
        )
        pairs = np.sort(longer[needs_check] << 32 | shorter[needs_check])
        longer, shorter = np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)
        is_candidate = self.check.begin_alike(longer, shorter)
        # Unrelated lines need three edits per four characters, so a prefix usually rules them out.
        remaining = np.flatnonzero(~is_candidate)
        limits = self.limits[longer[remaining]]
        prefix_sizes = np.minimum(limits * 3 // 2 + 16, _MAX_PREFIX_LENGTH)
        edits = self.bound.least_edits(
            longer[remaining], shorter[remaining], prefix_sizes, limits
        )
        is_candidate[remaining] = edits <= limits
        longer = longer[is_candidate]
        shorter = shorter[is_candidate]
        self._join(longer, shorter, self.check.are_plainly_within)
        self._join(*self._apart(longer, shorter), self.check.are_within)

    def _apart(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        roots = self.roots()
        is_disconnected = roots[longer] != roots[shorter]
        return longer[is_disconnected], shorter[is_disconnected]

    def _join(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        predicate: Callable[..., np.ndarray],
    ) -> None:
        """Merge matching pairs in interleaved batches, so early merges avoid most later checks."""
        num_batches = -(-len(longer) // _PAIRS_PER_CHECK)
        for i in range(num_batches):
            left, right = self._apart(longer[i::num_batches], shorter[i::num_batches])
            is_match = predicate(left, right, self.limits[left])
            for a, b in zip(left[is_match].tolist(), right[is_match].tolist()):
                min_root, max_root = sorted((self._root(a), self._root(b)))
                if min_root != max_root:
                    self.parents[max_root] = min_root
                    self.links.append((a, b))

    def _root(self, row: int) -> int:
        while (parent := self.parents[row]) != row:
            self.parents[row], row = self.parents[parent], parent
        return row
