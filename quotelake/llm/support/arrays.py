"""NumPy kernels for segmented flat arrays, such as the words of a batch of texts."""

import numpy as np
import pyarrow as pa

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_UINT8_MAX = 255


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_FACTORS[0]
    values = (values ^ (values >> 27)) * _MIX_FACTORS[1]
    return values ^ (values >> 31)


def bucket_hashes(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to `num_buckets` buckets using their high 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact sum of the integers or booleans in each segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    if values.dtype == np.uint32:
        # Sorting values packed with their indices is several times faster than `argsort`.
        packed = np.empty((len(values), 2), "<u4")
        order, sorted_values = packed.T
        order[:], sorted_values[:] = np.arange(len(values), dtype=np.uint32), values
        packed.view("<u8").sort(axis=0)
    else:
        order = np.argsort(values)
        sorted_values = values[order]
    duplicate_indices = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate


def count_covering_spans(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Count the half-open spans that cover each of `size` positions."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute each segment's SimHash: the bits that are set in more than half of its hashes.

    Each 64-bit sum counts eight bit positions in one-byte lanes, so segments are summed in blocks
    small enough not to overflow a byte.
    """
    fingerprints = np.zeros(len(sizes), np.uint64)
    non_empty = np.flatnonzero(sizes)
    if not len(non_empty):
        return fingerprints
    sizes = sizes[non_empty]
    num_blocks = -(-sizes // _UINT8_MAX)
    block_starts = (
        np.repeat(sizes_to_offsets(sizes)[:-1], num_blocks)
        + concat_ranges(0, num_blocks) * _UINT8_MAX
    )
    lanes = np.empty_like(hashes)
    counts = np.empty((len(block_starts), 8, 8), np.uint8)
    for shift in range(8):
        np.bitwise_and(
            np.right_shift(hashes, shift, lanes), _LOW_BIT_OF_EACH_BYTE, lanes
        )
        counts[:, :, shift] = (
            np.add.reduceat(lanes, block_starts).view(np.uint8).reshape(-1, 8)
        )
    counts = counts.reshape(-1, 64)
    first_blocks = sizes_to_offsets(num_blocks)[:-1]
    is_set = counts[first_blocks] > (sizes // 2).astype(np.uint8)[:, None]
    for segment in np.flatnonzero(num_blocks > 1):
        segment_counts = counts[
            first_blocks[segment] : first_blocks[segment] + num_blocks[segment]
        ]
        is_set[segment] = (
            segment_counts.sum(axis=0, dtype=np.int64) > sizes[segment] // 2
        )
    fingerprints[non_empty] = np.packbits(is_set, bitorder="little").view(np.uint64)
    return fingerprints


def encode_varints(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode 64-bit integers as ZigZag varints, returning the bytes and each value's offset.

    Small values of either sign take one byte.
    """
    values = values.astype(np.int64, copy=False)
    remaining = ((values << 1) ^ (values >> 63)).view(np.uint64)
    sizes = np.ones(len(remaining), np.int64)
    digits = remaining.astype(np.uint8)
    extra_digits = []
    rows = np.flatnonzero(remaining > 0x7F)
    remaining = remaining[rows]
    while len(rows):
        remaining >>= 7
        extra_digits.append((rows, remaining.astype(np.uint8)))
        sizes[rows] = len(extra_digits) + 1
        continuation_indices = np.flatnonzero(remaining > 0x7F)
        rows = rows[continuation_indices]
        remaining = remaining[continuation_indices]
    offsets = sizes_to_offsets(sizes)
    packed = np.empty(offsets[-1], np.uint8)
    packed[offsets[:-1]] = digits
    for byte_index, (rows, digits) in enumerate(extra_digits):
        positions = offsets[rows] + byte_index
        packed[positions] |= 0x80
        packed[positions + 1] = digits
    return packed.tobytes(), offsets


def decode_varints(packed: bytes) -> np.ndarray:
    digits = np.frombuffer(packed, np.uint8)
    has_continuation = digits > 0x7F
    last_digits = digits[~has_continuation].view(np.int8)
    continuation_indices = np.flatnonzero(has_continuation)
    values = ((last_digits >> 1) ^ -(last_digits & 1)).astype(np.int64)
    # Single-byte values are now decoded. The continuation bytes of each longer value form a run.
    rows = continuation_indices - np.arange(len(continuation_indices))
    offsets = run_offsets(rows)
    rows = rows[offsets[:-1]]
    ends = continuation_indices[offsets[1:] - 1]
    sizes = np.diff(offsets)
    zigzag = last_digits[rows].astype(np.uint64) << 7 | digits[ends] & 0x7F
    pending = np.arange(len(rows))
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = pending[sizes[pending] > offset_from_end]
        zigzag[pending] = (
            zigzag[pending] << 7 | digits[ends[pending] - offset_from_end] & 0x7F
        )
    values[rows] = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    return values


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
