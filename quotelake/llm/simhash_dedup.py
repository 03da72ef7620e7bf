"""Cluster near-duplicate documents using SimHash and multi-index hashing.

Each fingerprint is split into two segments, and each segment is the key of a hash index. If two
fingerprints are within Hamming distance d, at least one of their segments is within d / 2. Each
fingerprint therefore probes the buckets in a small Hamming ball around its segments, and the
candidates are verified against the full distance. Only distinct fingerprints are indexed, so exact
duplicates add no search cost.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.support.arrays import majority_bits, concat_ranges
from quotelake.llm.support.components import find_connected_components
from quotelake.llm.support.frames import (
    attach,
    document_key,
    salted_join,
    text_or_empty,
)
from quotelake.llm.support.tasks import with_computed_columns
from quotelake.llm.support.tokens import Tokens, raw_bytes
from quotelake.workspace import Stage, scratch, stage

_HASH_SEED = 42
_SEGMENT_BITS = 32
# A segment's Hamming ball grows about tenfold with each additional bit of radius.
_MAX_DISTANCE = 3


@dataclass(frozen=True)
class SimHashDedup:
    """Deduplicate documents whose 64-bit fingerprints differ in at most `max_distance` bits.

    A fingerprint is the bitwise majority of the XXH64 hashes of a text's shingles, each
    `shingle_words` words long, after ASCII lowercasing. A shorter text forms a single shingle.
    Null texts and texts without words get fingerprint zero and are matched like any other.

    Index buckets with more than `max_fetch` fingerprints are searched by exact lookup instead of
    being joined in full. Both strategies find the same pairs.
    """

    shingle_words: int = 3
    max_distance: int = 2
    max_fetch: int = 1024

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= _MAX_DISTANCE:
            raise ValueError(
                f"shingles need a word, and the distance is 0 to {_MAX_DISTANCE} bits"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

        ``component_id`` is the minimum id in the row's connected component, and is null only if all
        ids in the component are null. Duplicate rows are preserved. Other columns are ignored.
        """
        labelled = self._label(docs)
        return labelled.select(
            "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id (nulls last) from each component, unchanged.

        Ties on id are broken by the text hash. Only one copy of a duplicate row is kept.
        """
        canonical_keys = (
            self._label(docs)
            .filter("rank = first.rank AND digest = first.digest")
            .groupBy(*document_key())
            .agg(F.count("*").alias("rows"))
            .withColumn("keeper", F.struct(*document_key(), "rows"))
        )
        canonical_keys = stage(canonical_keys)
        joined, canonical_col = attach(docs, canonical_keys, "keeper")
        deduped = joined.filter(F.col(canonical_col)["rows"] == 1)
        if not canonical_keys.filter("rows > 1").isEmpty():
            deduped = deduped.union(
                joined.filter(F.col(canonical_col)["rows"] > 1).dropDuplicates(
                    [canonical_col]
                )
            )
        return deduped.drop(canonical_col)

    def fingerprints(self, texts: pa.Array) -> np.ndarray:
        """Compute the SimHash fingerprint of each text as a signed 64-bit integer."""
        words = Tokens.split(pc.ascii_lower(texts))
        shingle_counts = np.maximum(
            words.window_counts(self.shingle_words), words.sizes > 0
        )
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        ends = starts + np.repeat(
            np.minimum(words.sizes, self.shingle_words), shingle_counts
        )
        text_bytes, _ = raw_bytes(
            words.join(np.arange(len(words)), np.array([len(words)]))
        )
        byte_offsets = raw_bytes(words.values)[1] + np.arange(len(words) + 1)
        spans = map(
            slice, byte_offsets[starts].tolist(), (byte_offsets[ends] - 1).tolist()
        )
        shingles = map(text_bytes.__getitem__, spans)
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_HASH_SEED))
        return majority_bits(
            np.fromiter(hashes, np.uint64, len(starts)), shingle_counts
        ).view(np.int64)

    def links(
        self, distinct_fingerprints: DataFrame, store: Stage = stage
    ) -> DataFrame:
        """Return the pairs ``a, b`` of distinct ``fingerprint`` values within `max_distance` bits.

        Segment 0 is probed with half the allowed distance. Any pair it misses differs in fewer than
        the remaining bits in segment 1, so that segment needs a smaller radius.
        """
        half_distance = self.max_distance // 2
        radii = [
            radius
            for radius in (half_distance, self.max_distance - half_distance - 1)
            if radius >= 0
        ]
        segments = F.array(
            *(_extract_segment("fingerprint", i) for i in range(len(radii)))
        )
        index = distinct_fingerprints.select(
            "fingerprint", F.posexplode(segments).alias("segment", "value")
        )
        # Distance is symmetric, so only probe from the larger segment value to the smaller one.
        probes = (
            index.selectExpr("fingerprint AS a", "segment", "value AS own")
            .withColumn(
                "flips",
                F.explode(F.array(*map(_hamming_ball_masks, radii))[F.col("segment")]),
            )
            .withColumn("value", F.expr("own ^ flips"))
            .filter("value <= own")
        )
        bucket_key = ["segment", "value"]
        hot_buckets = store(
            index.groupBy(bucket_key).count().filter(F.col("count") > self.max_fetch)
        )
        small_buckets = index.join(
            hot_buckets, bucket_key, "left_anti"
        ).withColumnRenamed("fingerprint", "b")
        pairs = probes.join(small_buckets, bucket_key).select("a", "b", "flips")
        if not hot_buckets.isEmpty():
            pairs = pairs.union(
                self._search(
                    probes.join(hot_buckets, bucket_key, "left_semi"),
                    distinct_fingerprints,
                )
            )
        is_within_distance = F.expr("bit_count(a ^ b)") <= self.max_distance
        return pairs.filter(is_within_distance & F.expr("flips != 0 OR a > b")).select(
            "a", "b"
        )

    def _search(self, probes: DataFrame, distinct_fingerprints: DataFrame) -> DataFrame:
        """Enumerate candidates within the remaining distance in the other segment and look them up.

        Each probe costs one Hamming ball of lookups, regardless of the bucket size.
        """
        remaining_masks = F.array(
            *map(_hamming_ball_masks, range(self.max_distance, -1, -1))
        )
        shift = f"{_SEGMENT_BITS} * segment"
        candidate_expr = f"a ^ shiftleft(flips, {shift}) ^ shiftleft(more, {_SEGMENT_BITS} - {shift}) AS b"
        return (
            probes.repartition("a")
            .withColumn("more", F.explode(remaining_masks[F.bit_count("flips")]))
            .selectExpr("a", candidate_expr, "flips")
            .join(
                distinct_fingerprints, F.col("b") == F.col("fingerprint"), "left_semi"
            )
        )

    def _label(self, docs: DataFrame) -> DataFrame:
        """Return each row's key and fingerprint, with its component's minimum key as ``first``."""
        key_cols = [column.alias(name) for name, column in document_key().items()]
        texts = docs.select("doc_id", *key_cols, text_or_empty().alias("text"))
        fingerprints = with_computed_columns(
            texts,
            lambda chunk: [self.fingerprints(chunk["text"])],
            "fingerprint long",
            text=F.col("text"),
        )
        fingerprints = stage(fingerprints.drop("text"))
        with scratch(docs.sparkSession) as store:
            min_key = F.min(F.struct("rank", "digest", "doc_id")).alias("first")
            distinct_fingerprints = store(
                fingerprints.groupBy("fingerprint").agg(min_key)
            )
            components = find_connected_components(
                self.links(distinct_fingerprints, store), store
            )
            members = distinct_fingerprints.join(
                components.toDF("fingerprint", "root"), "fingerprint", "left"
            )
            members = members.withColumn("root", F.coalesce("root", "fingerprint"))
            canonical_keys = members.groupBy("root").agg(F.min("first").alias("first"))
            members = members.drop("first")
            labels = stage(
                salted_join(
                    members, canonical_keys, "root", F.col("fingerprint"), "inner"
                )
            )
        return salted_join(fingerprints, labels, "fingerprint", F.col("rank"), "inner")


def _extract_segment(fingerprint_col: str, segment_index: int) -> Column:
    shifted = F.shiftrightunsigned(fingerprint_col, segment_index * _SEGMENT_BITS)
    return shifted.bitwiseAND(2**_SEGMENT_BITS - 1)


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all segment bitmasks with at most `radius` bits set."""
    masks = (
        sum(1 << bit for bit in bits)
        for num_bits in range(radius + 1)
        for bits in itertools.combinations(range(_SEGMENT_BITS), num_bits)
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
