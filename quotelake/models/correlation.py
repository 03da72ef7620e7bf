"""Search for correlated tickers using locality-sensitive hashing (LSH) to avoid a cross join.

A random hyperplane separates two series with a probability equal to their angle over pi (Charikar,
2002). The signs of several projections form a bucket ID. Only series that share a bucket in at
least one band are compared: first by the Hamming distance between their fingerprints, then, for the
few remaining candidates, by exact correlation.
"""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.models.return_series import ReturnSeries
from quotelake.operators.joins import as_skew_join_lookup
from quotelake.workspace import checkpoint

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FINGERPRINT_WORDS = 8
_FINGERPRINT_BITS = 64 * _FINGERPRINT_WORDS
_FINGERPRINT_SIGMAS = 4
_SERIES_PER_MATMUL = 256


@dataclass(frozen=True)
class Banding:
    """LSH parameters: bits per band, number of bands and maximum fingerprint Hamming distance."""

    bits: int
    bands: int
    max_fingerprint_distance: int

    @classmethod
    def choose(cls, ticker_count: int, threshold: float, miss_rate: float) -> "Banding":
        """Choose about one bucket per ticker in each band, and enough bands to meet `miss_rate`."""
        p_mismatch = max(math.acos(threshold) / math.pi, 1e-6)
        bits = max(ticker_count.bit_length(), 6)
        bands = math.ceil(math.log(miss_rate) / math.log1p(-((1 - p_mismatch) ** bits)))
        stddev = math.sqrt(_FINGERPRINT_BITS * p_mismatch * (1 - p_mismatch))
        return cls(
            bits,
            bands,
            math.ceil(_FINGERPRINT_BITS * p_mismatch + _FINGERPRINT_SIGMAS * stddev),
        )


def find_correlated_pairs(
    series: ReturnSeries,
    threshold: float = 0.8,
    miss_rate: float = 0.002,
    tile_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return ``codneg_a, codneg_b, correlation`` for pairs correlated at or above `threshold`.

    Correlations are exact. `miss_rate` is the false negative rate at the threshold; it is much
    lower for stronger pairs. Buckets with more than `tile_size` tickers are split across tasks.
    """
    banding = Banding.choose(series.ticker_count, threshold, miss_rate)
    signature_fn = partial(
        _compute_signatures, days=len(series.dates), banding=banding, seed=seed
    )
    schema = "codneg string, fingerprint array<bigint>, buckets array<bigint>"
    entries = checkpoint(series.vectors.mapInArrow(signature_fn, schema)).select(
        "codneg", "fingerprint", F.explode("buckets").alias("bucket")
    )
    dot_product = (
        "aggregate(zip_with(a, b, (x, y) -> x * y), 0D, (total, term) -> total + term)"
    )
    return (
        _find_candidate_pairs(entries, banding, tile_size)
        .join(series.vectors.toDF("codneg_a", "a"), "codneg_a")
        .join(series.vectors.toDF("codneg_b", "b"), "codneg_b")
        .selectExpr("codneg_a", "codneg_b", f"least({dot_product}, 1D) AS correlation")
        .filter(F.col("correlation") >= threshold)
    )


def _find_candidate_pairs(
    entries: DataFrame, banding: Banding, tile_size: int
) -> DataFrame:
    """Return distinct pairs that share a bucket and are within the maximum Hamming distance."""
    skewed_buckets = (
        entries.groupBy("bucket")
        .agg(F.expr(f"int(ceil(count(*) / {tile_size})) AS tiles"))
        .filter("tiles > 1")
    )
    # Tile the self-join of a skewed bucket, replicating each ticker across one row and one column.
    tiled = (
        entries.join(as_skew_join_lookup(skewed_buckets), "bucket", "left")
        .fillna(1, ["tiles"])
        .withColumn("own", F.expr("pmod(hash(codneg), tiles)"))
        .withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
    )
    left = tiled.selectExpr(
        "bucket", "own AS x", "other AS y", "codneg codneg_a", "fingerprint a"
    )
    right = tiled.selectExpr(
        "bucket", "other AS x", "own AS y", "codneg codneg_b", "fingerprint b"
    )
    hamming_distance = " + ".join(
        f"bit_count(a[{i}] ^ b[{i}])" for i in range(_FINGERPRINT_WORDS)
    )
    return (
        left.join(right.hint("merge"), ["bucket", "x", "y"])
        .filter(
            f"codneg_a < codneg_b AND {hamming_distance} <= {banding.max_fingerprint_distance}"
        )
        .select("codneg_a", "codneg_b")
        .distinct()
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], days: int, banding: Banding, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each series' fingerprint and LSH buckets. All tasks use the same seeded hyperplanes."""
    plane_count = _FINGERPRINT_BITS + banding.bands * banding.bits
    planes = np.random.default_rng(seed).standard_normal(
        (days, plane_count), dtype=np.float32
    )
    band_prefixes = np.arange(banding.bands, dtype=np.int64) << banding.bits
    bit_values = 1 << np.arange(banding.bits, dtype=np.int64)
    for batch in batches:
        for start in range(0, len(batch), _SERIES_PER_MATMUL):
            chunk = batch.slice(start, _SERIES_PER_MATMUL)
            vectors = chunk["series"].flatten().to_numpy().reshape(len(chunk), days)
            signs = vectors.astype(np.float32) @ planes > 0
            fingerprints = np.packbits(signs[:, :_FINGERPRINT_BITS], axis=1).view(
                np.int64
            )
            bands = signs[:, _FINGERPRINT_BITS:].reshape(
                len(chunk), banding.bands, banding.bits
            )
            buckets = band_prefixes + bands @ bit_values
            yield pa.record_batch(
                {
                    "codneg": chunk["codneg"],
                    "fingerprint": [*fingerprints],
                    "buckets": [*buckets],
                }
            )
