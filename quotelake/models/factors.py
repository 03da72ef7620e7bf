"""Common factors of daily returns: the leading singular vectors of the return matrix.

Factors are computed by block Krylov iteration (Musco and Musco, 2015). In each iteration, Spark
multiplies a small block of vectors by the return matrix and its transpose. Only these vectors, each
with one value per session, are transferred between the driver and executors.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.models.return_series import ReturnSeries

FACTOR_SCHEMA = (
    "factor_no int, data_pregao date, factor_value double, explained_share double"
)

# Oversampling is cheap and reduces the number of iterations.
_OVERSAMPLING_VECTORS = 45


def compute_return_factors(
    series: ReturnSeries, factor_count: int = 3, tolerance: float = 1e-4, seed: int = 0
) -> DataFrame:
    """Return each factor's value per session and its explained variance ratio.

    Factors are orthonormal. Iteration stops when the relative gain in total explained variance is
    at most `tolerance`. The result is empty if there are too few tickers or sessions.
    """
    spark = series.vectors.sparkSession
    days = len(series.dates)
    if series.ticker_count < factor_count or days <= factor_count:
        return spark.createDataFrame([], FACTOR_SCHEMA)

    basis = np.empty((days, 0))
    gram_products = np.empty((days, 0))
    block = np.random.default_rng(seed).standard_normal(
        (days, factor_count + _OVERSAMPLING_VECTORS)
    )
    previous_explained = 0.0
    while basis.shape[1] < days:
        q_block = np.linalg.qr(np.hstack([basis, block]))[0][:, basis.shape[1] :]
        block = _multiply_by_gram_matrix(series.vectors, q_block) / series.ticker_count
        basis = np.hstack([basis, q_block])
        gram_products = np.hstack([gram_products, block])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_products)
        variance_ratios = eigenvalues[::-1][:factor_count]
        factors = (basis @ eigenvectors[:, ::-1][:, :factor_count]).T
        if variance_ratios.sum() - previous_explained <= tolerance * previous_explained:
            break
        previous_explained = variance_ratios.sum()

    table = pa.table(
        {
            "factor_no": np.arange(1, factor_count + 1, dtype=np.int32).repeat(days),
            "data_pregao": series.dates * factor_count,
            "factor_value": factors.ravel(),
            "explained_share": np.maximum(variance_ratios, 0).repeat(days),
        }
    )
    return spark.createDataFrame(table, FACTOR_SCHEMA)


def _multiply_by_gram_matrix(vectors: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``X.T @ X @ block``, where the rows of X are the return series."""
    days, shape = len(block), block.shape

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            rows = batch["series"].flatten().to_numpy().reshape(len(batch), days)
            total += rows.T @ (rows @ block)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        vectors.select("series")
        .mapInArrow(multiply_partition, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return cells.sort_by("cell")["value"].to_numpy().reshape(shape)
