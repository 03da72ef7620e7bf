"""Prefilter duplicate candidates by hash, before any of the corpus text is shuffled.

Most windows and lines of a corpus occur once. The prefilter shuffles only a truncated hash and a
location for each, and keeps those whose hash occurs more than once. It allows false positives but
no false negatives, so it only reduces the cost of the exact comparison that must follow.

Hashes are packed into one row per bucket and buffer, at about seven bytes each. In the worst case,
with as many buckets as a buffer has hashes, one row is shuffled per hash.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.support.arrays import (
    to_list_array,
    bucket_hashes,
    is_repeated,
    list_sizes,
    mix64,
    sizes_to_offsets,
    encode_varints,
    run_offsets,
    decode_varints,
)
from quotelake.llm.support.frames import MAX_ID, compute_group_count
from quotelake.llm.support.tasks import Columns, iter_chunks, map_batches, map_groups
from quotelake.llm.support.tokens import CHUNK_BYTES, split_bytes, raw_bytes
from quotelake.session import with_setting
from quotelake.workspace import Stage

_HASHES_PER_BUFFER = 500_000
_HASHES_PER_BUCKET = 1_500_000
_POSITION_BITS = 36
_TAG = np.dtype("<u4")
_PACKED_HASHES_SCHEMA = "bucket int, tags binary, owners binary, positions binary"

# Packed rows depend on the input order, which may differ when a lost task is retried. This setting
# makes Spark detect the mismatch and rerun every task that reads the shuffle output.
_FULL_STAGE_RETRY_CONF = (
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
    "true",
)


class HashOccurrences(NamedTuple):
    """Uniformly distributed 64-bit hashes, each with its source text (owner) and position in it."""

    values: np.ndarray
    owners: np.ndarray
    positions: np.ndarray


def find_duplicate_candidates(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], HashOccurrences],
    expected: float,
    stage: Stage,
    within_texts: bool = True,
    owner: str = f"if(rank = {MAX_ID}, digest, rank)",
) -> DataFrame:
    """Return the keyed `texts` that may share a hash, with the ``positions`` of those hashes.

    `hash_fn` receives a chunk of texts and identifies owners by row index. `expected` is the
    estimated total number of hashes. If `within_texts` is false, a hash must occur under two
    different ids to count as a duplicate. `owner` is the SQL expression for a text's id.
    """
    num_buckets = compute_group_count(texts, expected, _HASHES_PER_BUCKET)
    texts_with_owner = texts.withColumn("owner", F.expr(owner))

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buffer in _iter_hash_buffers(batches, hash_fn):
            hashes = _salt_repeated_hashes(buffer, within_texts)
            yield _pack_hashes(hashes, bucket_hashes(hashes.values, num_buckets))

    def partition_duplicates_by_owner(batch: pa.RecordBatch) -> Columns:
        hashes = _unpack_hashes(batch)
        indices = _repeats(hashes, within_texts)
        duplicates = HashOccurrences(
            np.zeros(len(indices)), hashes.owners[indices], hashes.positions[indices]
        )
        return _pack_hashes(
            duplicates,
            bucket_hashes(mix64(duplicates.owners.view(np.uint64)), num_buckets),
        )

    packed_df = map_batches(
        texts_with_owner.select("owner", "text"),
        partition_hashes,
        _PACKED_HASHES_SCHEMA,
    )
    duplicates_df = map_groups(
        packed_df,
        "bucket",
        num_buckets,
        partition_duplicates_by_owner,
        _PACKED_HASHES_SCHEMA,
    )
    positions_df = map_groups(
        duplicates_df,
        "bucket",
        num_buckets,
        _group_positions_by_owner,
        "owner long, positions array<long>",
    )
    with with_setting(texts.sparkSession, *_FULL_STAGE_RETRY_CONF):
        positions_df = stage(positions_df)
    return texts_with_owner.join(positions_df, "owner").drop("owner")


def map_repeats(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], HashOccurrences],
    expected: float,
    kernel: Callable[[HashOccurrences], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to each bucket of duplicate hashes from materialized ``owner, text`` rows.

    Unlike in `find_duplicate_candidates`, all occurrences of a hash go to the same bucket, so the
    texts should be distinct. The kernel receives truncated hashes, which occasionally collide.
    """
    num_buckets = compute_group_count(texts, expected, _HASHES_PER_BUCKET)

    def partition_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for hashes in _iter_hash_buffers(batches, hash_fn, chunk_bytes):
            yield _pack_hashes(hashes, bucket_hashes(hashes.values, num_buckets))

    def process_bucket(batch: pa.RecordBatch) -> Columns:
        hashes = _unpack_hashes(batch)
        indices = _repeats(hashes, within_texts=True)
        return kernel(HashOccurrences(*(column[indices] for column in hashes)))

    packed_df = map_batches(texts, partition_hashes, _PACKED_HASHES_SCHEMA)
    return map_groups(packed_df, "bucket", num_buckets, process_bucket, schema)


def get_candidate_positions(
    chunk: pa.RecordBatch, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and positions of a chunk's candidates, below each row's limit.

    The chunk comes from `find_duplicate_candidates`. Texts that share an id also share their
    positions, so some positions may be out of bounds.
    """
    row_indices = np.repeat(np.arange(len(chunk)), list_sizes(chunk["positions"]))
    positions = chunk["positions"].flatten().to_numpy()
    in_bounds = positions < limits[row_indices]
    return row_indices[in_bounds], positions[in_bounds]


def _iter_hash_buffers(
    batches: Iterator[pa.RecordBatch],
    hash_fn: Callable[[pa.Array], HashOccurrences],
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[HashOccurrences]:
    buffer, num_hashes = [], 0
    for chunk in iter_chunks(batches, chunk_bytes):
        hashes = hash_fn(chunk["text"])
        buffer.append(hashes._replace(owners=chunk["owner"].to_numpy()[hashes.owners]))
        num_hashes += len(hashes.values)
        if num_hashes >= _HASHES_PER_BUFFER:
            yield HashOccurrences(*map(np.concatenate, zip(*buffer)))
            buffer, num_hashes = [], 0
    if num_hashes:
        yield HashOccurrences(*map(np.concatenate, zip(*buffer)))


def _repeats(hashes: HashOccurrences, within_texts: bool) -> np.ndarray:
    """Return the indices of duplicate hashes, which must span owners unless `within_texts`."""
    values, owners, _ = hashes
    indices = np.flatnonzero(is_repeated(values))
    if within_texts:
        return indices
    _, first_indices, group_ids = np.unique(
        values[indices], return_index=True, return_inverse=True
    )
    owner_differs = owners[indices] != owners[indices[first_indices]][group_ids]
    return indices[np.bincount(group_ids, owner_differs)[group_ids] > 0]


def _salt_repeated_hashes(
    hashes: HashOccurrences, within_texts: bool
) -> HashOccurrences:
    """Salt a buffer's duplicate hashes to avoid bucket skew, adding one unsalted copy of each.

    Duplicates within the buffer get the same salt, so they still match in another bucket.
    """
    duplicate_indices = _repeats(hashes, within_texts)
    first_indices = duplicate_indices[
        np.unique(hashes.values[duplicate_indices], return_index=True)[1]
    ]
    salted = hashes._replace(values=hashes.values.copy())
    salt = hashes.values.sum() ^ hashes.owners.view(np.uint64).sum()
    salted.values[duplicate_indices] = mix64(hashes.values[duplicate_indices] ^ salt)
    return HashOccurrences(
        *(np.concatenate([new, old[first_indices]]) for new, old in zip(salted, hashes))
    )


def _pack_hashes(hashes: HashOccurrences, bucket_ids: np.ndarray) -> Columns:
    """Pack hashes into one row per bucket. The low 32 bits are the tag; the rest set the bucket."""
    # Preserve the input order within each bucket to keep the owner and position deltas small.
    order = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))) & 0xFFFFFFFF
    offsets = run_offsets(bucket_ids[order])
    bucket_starts = offsets[:-1]

    def delta_encode(values: np.ndarray) -> pa.Array:
        deltas = np.diff(values, prepend=0)
        deltas[bucket_starts] = values[bucket_starts]
        data, byte_offsets = encode_varints(deltas)
        return split_bytes(data, byte_offsets[offsets])

    tags = split_bytes(
        hashes.values[order].astype(_TAG).tobytes(), offsets * _TAG.itemsize
    )
    locations = (
        delta_encode(values[order]) for values in (hashes.owners, hashes.positions)
    )
    return bucket_ids[order[bucket_starts]], tags, *locations


def _unpack_hashes(batch: pa.RecordBatch) -> HashOccurrences:
    tags, byte_offsets = raw_bytes(batch["tags"])
    offsets = byte_offsets // _TAG.itemsize

    def delta_decode(column: str) -> np.ndarray:
        prefix_sums = sizes_to_offsets(decode_varints(raw_bytes(batch[column])[0]))
        return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))

    return HashOccurrences(
        np.frombuffer(tags, _TAG), delta_decode("owners"), delta_decode("positions")
    )


def _group_positions_by_owner(batch: pa.RecordBatch) -> Columns:
    """Return each owner with its distinct positions."""
    _, owners, positions = _unpack_hashes(batch)
    owners, owner_indices = np.unique(owners, return_inverse=True)
    packed_keys = np.sort(owner_indices << _POSITION_BITS | positions)
    owner_indices, positions = np.divmod(
        packed_keys[run_offsets(packed_keys)[:-1]], 1 << _POSITION_BITS
    )
    return owners, to_list_array(run_offsets(owner_indices), positions)
