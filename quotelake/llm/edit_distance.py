"""Thresholded edit distance checks that run in near-linear time on similar texts."""

from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quotelake.llm.support.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from quotelake.llm.support.tokens import raw_bytes

_ANCHOR_LENGTH = 8
_MAX_GAP_LENGTH = 64
# A lane is a 64-bit word with one bit per character; the top bit is reserved for the carry.
_LANE_BITS = 63
_FULL_LANE = np.uint64(2**_LANE_BITS - 1)
_CARRY_BIT = np.uint64(_LANE_BITS)
_LANES_PER_BATCH = 16_000
_ALPHABET_SIZE = 32
# Steps per phase. After each phase, pairs that exceed their limit are pruned from the batch.
_PHASE = 16
_MARGIN = _LANE_BITS + _PHASE
_UNLIMITED = 1 << 40
# Longer texts are too rare to fill a batch, so it pays to try `is_plainly_within` on each pair.
_LONGEST_COMMON = 4096
# A batch takes as many steps as its longest pair, so the longest few are checked individually.
_SINGLE_PAIRS = 16
_COLUMNS_PER_BAND = 128
# Greedy alignment: bytes compared per step, and the lookahead for finding the end of a gap.
_STRIDE = 96
_REACH = 24


class DistanceBound:
    """Computes edit distance lower bounds, vectorized over thousands of text pairs.

    Removing the same number of trailing characters from two texts never increases their distance.
    Neither does mapping distinct characters to one symbol, which saves time unless `exact` is set.
    """

    def __init__(self, texts: pa.Array, exact: bool = False) -> None:
        # Append the same suffix to every text so the final phase can read past its end.
        suffix, separator = pa.array([" " * _PHASE, ""], texts.type)
        data = raw_bytes(pc.binary_join_element_wise(texts, suffix, separator))[0]
        encoded = _encode_lossless(data) if exact else [_encode_lossy(data)]
        self.spelling = [np.pad(symbols, _MARGIN) for symbols in encoded]
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = sizes_to_offsets(self.lengths + _PHASE) + _MARGIN

    def least_edits(
        self,
        first: np.ndarray,
        second: np.ndarray,
        prefix_length: np.ndarray | int = _UNLIMITED,
        limits: np.ndarray | int = _UNLIMITED,
    ) -> np.ndarray:
        """Return the lower bound for each pair of text indices, capped at its limit plus one.

        Only about `prefix_length` characters of the shorter text are scanned.
        """
        is_ordered = self.lengths[first] >= self.lengths[second]
        longer, shorter = np.where(is_ordered, [first, second], [second, first])
        limits = np.broadcast_to(limits, len(first))
        columns = np.minimum(self.lengths[shorter], prefix_length)
        edits = self.lengths[longer] - self.lengths[shorter]
        pending = np.flatnonzero(edits <= limits)
        pending = pending[np.argsort(columns[pending], kind="stable")]
        lane_counts = np.minimum(limits, columns + edits)[pending] // _LANE_BITS + 2
        for start, end in pairwise(
            run_offsets(np.cumsum(lane_counts) // _LANES_PER_BATCH)
        ):
            pairs = pending[start:end]
            edits[pairs] = self._sweep(
                longer[pairs], shorter[pairs], columns[pairs], limits[pairs]
            )
        return np.minimum(edits, limits + 1)

    def _sweep(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        columns: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Evaluate the DP diagonal that ends in each pair's distance, over `columns` columns.

        The longer text is split into lanes, each one step behind the lane supplying its carry. A
        phase only updates lanes in the band that an alignment within the limit can reach.
        """
        length_diff = self.lengths[longer] - self.lengths[shorter]
        slack = (limits - length_diff) // 2
        counts = (columns + length_diff + _PHASE) // _LANE_BITS + 1
        offsets = sizes_to_offsets(counts)
        spacing = _LANE_BITS + 1
        lanes = _BitVectorLanes(
            self.spelling, self.starts[longer], self.starts[shorter], counts
        )
        edits = np.empty_like(length_diff)
        pairs = np.arange(len(length_diff))
        step = 0
        while len(pairs):
            diagonal = step + _PHASE + length_diff[pairs]
            lows = np.maximum(step - slack[pairs], 0) // spacing
            highs = np.minimum((diagonal + slack[pairs]) // spacing + 1, counts[pairs])
            lanes.advance(concat_ranges(offsets[pairs] + lows, highs - lows), step)
            step += _PHASE
            lane_ids = diagonal // spacing
            edits[pairs] = step + lanes.climb(
                offsets[pairs], lane_ids, diagonal - lane_ids * spacing
            )
            pairs = pairs[
                (edits[pairs] <= limits[pairs]) & (step - lane_ids < columns[pairs])
            ]
        return edits


class _BitVectorLanes:
    """Myers bit vectors (see `edit_distance`) for a batch of pairs, split into 64-bit lanes."""

    def __init__(
        self,
        encoded: list[np.ndarray],
        first: np.ndarray,
        second: np.ndarray,
        lane_counts: np.ndarray,
    ) -> None:
        self.numbers = concat_ranges(0, lane_counts)
        self.places = np.repeat(second, lane_counts) - self.numbers
        starts = np.repeat(first, lane_counts) + self.numbers * _LANE_BITS
        starts, mask_ids = np.unique(starts, return_inverse=True)
        self.bases = mask_ids * _ALPHABET_SIZE
        self.masks = [_build_match_masks(symbols, starts) for symbols in encoded]
        self.windows = [sliding_window_view(symbols, _PHASE) for symbols in encoded]
        self.rises = np.full(len(mask_ids), _FULL_LANE)
        self.falls = np.zeros_like(self.rises)
        self.heights = np.zeros(len(mask_ids), np.int64)
        self.takes_carry = np.append(self.numbers > 0, False)
        # Flags for the next horizontal delta of the row above each lane: non-positive, negative.
        self.carries = np.zeros((2, len(mask_ids) + 1), np.uint64)
        self.carries[0] = self.takes_carry

    def advance(self, active: np.ndarray, step: int) -> None:
        """Advance the `active` lanes by one phase, starting at `step`."""
        v_pos = self.rises[active]
        v_neg = self.falls[active]
        carries = self.carries.take(active, axis=1).ravel()
        h_deltas = np.empty_like(carries)
        diag_zero = np.empty_like(v_pos)
        (h_nonpos, h_neg), neg_carry = h_deltas.reshape(2, -1), carries[len(active) :]
        has_next = self.takes_carry[active + 1]
        carry_mask = np.tile(has_next & (np.diff(active, append=0) == 1), 2)[
            :-1
        ].astype(np.uint64)
        carry_source = h_deltas[:-1]
        carry_in = carries[1:]
        for match_mask in self._matches(active, step):
            match_mask |= neg_carry
            np.bitwise_and(match_mask, v_pos, diag_zero)
            diag_zero += v_pos
            diag_zero ^= v_pos
            diag_zero |= match_mask
            diag_zero |= v_neg
            np.bitwise_or(diag_zero, v_pos, h_nonpos)
            h_nonpos ^= v_neg
            np.bitwise_and(diag_zero, v_pos, h_neg)
            h_deltas += h_deltas
            h_deltas |= carries
            np.right_shift(carry_source, _CARRY_BIT, carry_in)
            carry_in &= carry_mask
            carries[0] = 0
            np.bitwise_and(h_nonpos, diag_zero, v_pos)
            np.bitwise_xor(diag_zero, v_pos, v_neg)
            v_pos ^= h_nonpos
            v_pos |= h_neg
        self.rises[active], self.falls[active] = v_pos, v_neg
        self.heights[active] = _sum_vertical_deltas(v_pos, v_neg, _FULL_LANE)
        for stored_carries, last_deltas in zip(self.carries, (h_nonpos, h_neg)):
            stored_carries[active] = 0
            stored_carries[active + 1] = last_deltas >> _CARRY_BIT & has_next

    def _matches(self, active: np.ndarray, step: int) -> np.ndarray:
        """Return each active lane's match mask for the character read at each step of a phase."""
        positions = (self.places[active] + step).clip(0, len(self.windows[0]) - 1)
        mask_offsets = self.bases[active]
        delays = self.numbers[active] - step
        matches, *other_matches = (
            masks.take(np.add(windows[positions].T.copy(), mask_offsets))
            for masks, windows in zip(self.masks, self.windows)
        )
        for other in other_matches:
            matches &= other
        for phase_step in range(min(delays.max(), _PHASE)):
            matches[phase_step] *= delays <= phase_step
        return matches

    def climb(
        self, starts: np.ndarray, full_lanes: np.ndarray, extra_rows: np.ndarray
    ) -> np.ndarray:
        """Sum the vertical deltas over `full_lanes` lanes from `starts`, plus `extra_rows` rows."""
        # Each lane lags the previous one by a column, so undo its pending horizontal delta.
        h_nonpos, h_neg = self.carries[:, 1:].view(np.int64)
        sums = sizes_to_offsets(self.heights + h_nonpos + h_neg - 1)
        ends = starts + full_lanes
        row_mask = (np.uint64(1) << extra_rows.view(np.uint64)) - 1
        return (
            sums[ends]
            - sums[starts]
            + _sum_vertical_deltas(self.rises[ends], self.falls[ends], row_mask)
        )


class DistanceCheck:
    """Checks edit distances against per-pair limits, vectorized over thousands of text pairs."""

    def __init__(self, texts: pa.Array) -> None:
        data, self.edges = raw_bytes(texts)
        self.texts, padded = texts, data + bytes(_STRIDE)
        self.strides = sliding_window_view(np.frombuffer(padded, np.uint8), _STRIDE)
        self.ahead = np.ndarray((len(data) + 1, _REACH), "<u8", padded, strides=(1, 1))

    def begin_alike(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Compare 8-byte prefixes as a cheap heuristic for passing `are_plainly_within`."""
        return self.ahead[self.edges[first], 0] == self.ahead[self.edges[second], 0]

    def are_plainly_within(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether a greedy alignment that replaces every gap stays within each limit.

        The cost is counted in bytes, which is an upper bound on the number of character edits.
        """
        cursors, ends = (
            self.edges[np.stack([first, second]) + side] for side in (0, 1)
        )
        passed, pairs, budget = (
            np.zeros(len(first), bool),
            np.arange(len(first)),
            limits.copy(),
        )
        while len(pairs):
            mismatches = self.strides[cursors[0]] != self.strides[cursors[1]]
            mismatches[:, -1] = True
            match_lengths = mismatches.argmax(axis=1)
            remaining = (ends - cursors).min(axis=0)
            cursors += np.minimum(match_lengths, remaining)
            at_gap = np.flatnonzero(match_lengths < np.minimum(remaining, _STRIDE - 1))
            gaps = self._gap_sizes(cursors[:, at_gap], (ends - cursors)[:, at_gap])
            cursors[:, at_gap] += gaps
            budget[at_gap] -= gaps.max(axis=0)
            min_tail = np.minimum(*(ends - cursors))
            max_tail = np.maximum(*(ends - cursors))
            passed[pairs] = max_tail <= budget
            pending = np.flatnonzero(
                (max_tail > budget) & (max_tail - min_tail <= budget)
            )
            pairs, budget, cursors, ends = (
                x.take(pending, -1) for x in (pairs, budget, cursors, ends)
            )
        return passed

    def are_within(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether the edit distance for each pair of text indices is at most its limit."""
        sizes = self.edges[first + 1] - self.edges[first]
        passed, is_unbatched = np.zeros((2, len(first)), bool)
        is_unbatched[np.argsort(sizes)[-_SINGLE_PAIRS:]] = True
        for pair in np.flatnonzero(is_unbatched | (sizes > _LONGEST_COMMON)):
            texts = self.texts[first[pair]].as_py(), self.texts[second[pair]].as_py()
            check = is_within if is_unbatched[pair] else is_plainly_within
            passed[pair] = check(*texts, int(limits[pair]))
        pending = np.flatnonzero(~passed & ~is_unbatched)
        text_ids, pairs = np.unique(
            [first[pending], second[pending]], return_inverse=True
        )
        bound = DistanceBound(self.texts.take(text_ids), exact=True)
        passed[pending] = (
            bound.least_edits(*pairs.reshape(2, -1), limits=limits[pending])
            <= limits[pending]
        )
        return passed

    def _gap_sizes(self, cursors: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Return the bytes to skip in each text to reach 6-byte anchors with equal hashes.

        Without a match, fall back to the length difference, or `_REACH` if the lengths are equal.
        """
        hashes = ((self.ahead[cursors] << 16) * GOLDEN_GAMMA >> 32).astype(np.uint32)
        matches = hashes[0][:, :, None] == hashes[1][:, None, :]
        first_match = matches.reshape(-1, _REACH**2).argmax(axis=1)
        length_diff = remaining - remaining.min(axis=0)
        fallback = np.where(length_diff.any(axis=0), length_diff, _REACH)
        return np.minimum(
            np.where(first_match > 0, np.divmod(first_match, _REACH), fallback),
            remaining,
        )


def _build_match_masks(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Build a position bitmask per symbol for each lane beginning at `starts`."""
    mask_offsets = np.arange(len(starts)) * _ALPHABET_SIZE
    masks = np.zeros(len(starts) * _ALPHABET_SIZE, np.uint64)
    for bit, row in enumerate(sliding_window_view(symbols, _LANE_BITS)[starts].T):
        np.add.at(masks, mask_offsets + row, np.uint64(1 << bit))
    return masks


def _sum_vertical_deltas(
    v_pos: np.ndarray, v_neg: np.ndarray, row_mask: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(v_pos & row_mask).astype(np.int64) - np.bitwise_count(
        v_neg & row_mask
    )


def _encode_lossy(data: bytes) -> np.ndarray:
    """Encode each UTF-8 character as one symbol, using the low bits of its last byte."""
    codes = np.frombuffer(data, np.uint8)
    return codes[np.roll(codes & 0xC0 != 0x80, -1)] & _ALPHABET_SIZE - 1


def _encode_lossless(data: bytes) -> list[np.ndarray]:
    """Encode each distinct character as a unique combination of symbols, one per output array."""
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    ranks = np.cumsum(np.bincount(code_points) > 0)
    encoded = []
    while ranks.any():
        ranks, symbols = np.divmod(ranks, _ALPHABET_SIZE)
        encoded.append(symbols.astype(np.uint8)[code_points])
    return encoded


def is_within(first: str, second: str, limit: int) -> bool:
    if abs(len(first) - len(second)) > limit:
        return False
    return is_plainly_within(first, second, limit) or _is_within_band(
        first, second, limit
    )


def is_plainly_within(first: str, second: str, limit: int) -> bool:
    """Return whether editing only the gaps between common substrings stays within the limit."""
    gaps = _find_unmatched_segments(first, second)
    excess = sum(max(len(x), len(y)) for x, y in gaps) - limit
    while excess > 0 and gaps:
        x, y = gaps.pop()
        if 0 < min(len(x), len(y)) <= _MAX_GAP_LENGTH:
            excess -= max(len(x), len(y)) - edit_distance(x, y)
    return excess <= 0


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with Myers's algorithm (two bit vectors per DP column)."""
    masks = _build_position_masks(first)
    all_rows = (1 << len(first)) - 1
    v_pos, v_neg = _compute_last_column(
        (masks[char] for char in second), all_rows, 0, all_rows
    )
    return len(second) + v_pos.bit_count() - v_neg.bit_count()


def _is_within_band(first: str, second: str, limit: int) -> bool:
    """Check the limit with a banded `edit_distance` that computes only the reachable rows."""
    shorter, longer = sorted((first, second), key=len)
    masks = _build_position_masks(longer)
    length_diff = len(longer) - len(shorter)
    slack = (limit - length_diff) // 2
    top = bottom = v_pos = v_neg = delta_above = 0

    def sum_deltas_to(row: int) -> int:
        row_mask = (1 << row - top) - 1
        return (
            delta_above
            + (v_pos & row_mask).bit_count()
            - (v_neg & row_mask).bit_count()
        )

    for start, end in pairwise(
        [*range(0, len(shorter), _COLUMNS_PER_BAND), len(shorter)]
    ):
        dropped = max(start - slack, 0) - top
        added = end + length_diff + slack - bottom
        v_pos |= (1 << added) - 1 << bottom - top
        delta_above, v_pos, v_neg = (
            sum_deltas_to(top + dropped),
            v_pos >> dropped,
            v_neg >> dropped,
        )
        top, bottom, chars = top + dropped, bottom + added, shorter[start:end]
        band_mask = (1 << bottom - top) - 1
        matches = {char: masks[char] >> top & band_mask for char in set(chars)}
        v_pos, v_neg = _compute_last_column(
            map(matches.get, chars), v_pos, v_neg, band_mask
        )
        if end + sum_deltas_to(end + length_diff) > limit:
            return False
    return True


def _build_position_masks(text: str) -> dict[str, int]:
    """Map each character to a bitmask of its positions in the text."""
    masks = defaultdict(int)
    for position, char in enumerate(text):
        masks[char] |= 1 << position
    return masks


def _compute_last_column(
    match_masks: Iterable[int], v_pos: int, v_neg: int, row_mask: int
) -> tuple[int, int]:
    """Advance the positive and negative vertical delta vectors by one DP column per match mask."""
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = (v_neg | (diag_zero | v_pos) ^ row_mask) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | (diag_zero | h_pos) ^ row_mask) & row_mask
        v_neg = h_pos & diag_zero & row_mask
    return v_pos, v_neg


def _find_unmatched_segments(first: str, second: str) -> list[tuple[str, str]]:
    """Recursively split both texts on common substrings and return the unmatched segment pairs."""
    if first == second:
        return []
    max_start = len(first) - _ANCHOR_LENGTH
    max_shift = abs(len(first) - len(second)) + 2 * _ANCHOR_LENGTH
    for eighths in (4, 2, 6, 3, 5, 0, 8) if max_start >= 0 else ():
        start = max_start * eighths // 8
        end = start + _ANCHOR_LENGTH
        match_start = second.find(
            first[start:end], max(start - max_shift, 0), end + max_shift
        )
        if match_start >= 0:
            suffixes = first[end:], second[match_start + _ANCHOR_LENGTH :]
            return _find_unmatched_segments(
                first[:start], second[:match_start]
            ) + _find_unmatched_segments(*suffixes)
    return [(first, second)]
