"""Generate character-based blocking keys for finding lines within a small edit distance.

Short lines get a key for every deletion variant up to their maximum edit distance, so two similar
lines always share a key. Longer lines have too many variants and use MinHash LSH over character
n-grams instead: similar lines are very likely to share a band, while unrelated lines rarely do.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotelake.llm.support.arrays import GOLDEN_GAMMA, sizes_to_offsets
from quotelake.llm.support.tokens import raw_bytes

_SHORT_LINE_LENGTH = 14
# Each tier is (max line length, n-gram size, MinHashes per band, number of bands). Longer lines use
# larger n-grams because they share more short n-grams by chance.
_LENGTH_TIERS = (
    (39, 3, 5, 128),
    (119, 4, 5, 64),
    (399, 6, 4, 48),
    (math.inf, 7, 4, 48),
)
_HASH_MULTIPLIER = np.uint32(0x915F77F5)


def max_edit_distance(length: int | np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance between similar lines, given the longer line's `length`."""
    return np.int64(length * (1 - min_similarity) + 1e-9)


def generate_blocking_keys(
    lines: pa.Array, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield line indices with a row of 64-bit keys per line. A line may appear more than once."""
    lengths = pc.utf8_length(lines).to_numpy()
    for length in range(1, _SHORT_LINE_LENGTH + 1):
        if len(rows := np.flatnonzero(lengths == length)):
            code_points = _to_code_points(lines.take(rows), 0)[0].reshape(-1, length)
            for num_deleted in range(max_edit_distance(length, min_similarity) + 1):
                positions = np.array(
                    [*itertools.combinations(range(length), length - num_deleted)]
                )
                yield rows, _combine_hashes(code_points[:, positions], 1)
    tier_start = _SHORT_LINE_LENGTH + 1
    for max_length, ngram_size, band_size, num_bands in _LENGTH_TIERS:
        # A pair is matched in its longer line's tier, so include slightly shorter lines too.
        min_length = tier_start - max_edit_distance(tier_start, min_similarity)
        if len(
            rows := np.flatnonzero((lengths >= min_length) & (lengths <= max_length))
        ):
            minhashes = _compute_minhashes(
                lines.take(rows), ngram_size, num_bands * band_size
            )
            yield rows, _combine_hashes(
                minhashes.reshape(-1, num_bands, band_size), ngram_size
            )
        tier_start = max_length + 1


def _to_code_points(lines: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets, with `padding` line feeds before each line and at the end."""
    prefix, separator = pa.array(["\n" * padding, ""], lines.type)
    data, _ = raw_bytes(pc.binary_join_element_wise(prefix, lines, separator))
    text = (data + b"\n" * padding).decode()
    offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + padding)
    return np.frombuffer(text.encode("utf-32-le"), "<u4"), offsets


def _hash_ngrams(lines: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 32-bit hash of every n-gram that overlaps a line, and the per-line offsets."""
    code_points, offsets = _to_code_points(lines, ngram_size - 1)
    hashes = np.ones(offsets[-1], np.uint32)
    for i in range(ngram_size):
        hashes += code_points[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 15
    return hashes, offsets


def _compute_minhashes(lines: pa.Array, ngram_size: int, num_hashes: int) -> np.ndarray:
    """Compute a MinHash signature of `num_hashes` values from each line's n-grams."""
    hashes, offsets = _hash_ngrams(lines, ngram_size)
    hashes |= 1
    minhashes = np.empty((num_hashes, len(lines)), np.uint32)
    for row in minhashes:
        hashes *= _HASH_MULTIPLIER
        np.minimum.reduceat(hashes, offsets[:-1], out=row)
    return minhashes.T


def _combine_hashes(values: np.ndarray, seed: int) -> np.ndarray:
    """Combine the values along the last axis into a single 64-bit key."""
    keys = np.full(values.shape[:-1], seed, np.uint64)
    for i in range(values.shape[-1]):
        keys *= GOLDEN_GAMMA
        keys += values[..., i]
    return keys
