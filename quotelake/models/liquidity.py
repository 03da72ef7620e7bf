"""Liquidity tiers from k-means clustering on trading frequency, traded value and trade count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quotelake.operators.sessions import spot_quotes
from quotelake.workspace import checkpoint

FEATURES = ("log_sessions", "log_value", "log_trades")


def assign_liquidity_tiers(
    quotes: DataFrame, tier_count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each spot ticker's `FEATURES` and ``tier``. Tier 1 has the lowest traded value."""
    tickers = checkpoint(
        spot_quotes(quotes)
        .filter("voltot > 0 AND totneg > 0")
        .groupBy("codneg")
        .agg(
            F.log(F.count_distinct("data_pregao")).alias("log_sessions"),
            F.avg(F.log("voltot")).alias("log_value"),
            F.avg(F.log("totneg")).alias("log_trades"),
        )
    )
    if tickers.isEmpty():
        return tickers.withColumn("tier", F.lit(1))

    points = tickers.withColumn("point", _standardize_features(tickers))
    # The block solver fails when there are fewer distinct points than tiers.
    model = KMeans(k=tier_count, seed=seed, maxIter=100, tol=5e-3, solver="row").fit(
        points.select(array_to_vector("point").alias("features"))
    )
    fitted_centers = [center.tolist() for center in model.clusterCenters()]
    centers, clusters = _fill_empty_clusters(points, fitted_centers, tier_count)
    tier_order = [
        row.cluster
        for row in sorted(clusters, key=lambda row: (row.value, row.cluster))
    ]
    tier = F.array_position(F.lit(tier_order), _nearest_center(centers)["cluster"])
    return points.select("codneg", *FEATURES, tier.cast("int").alias("tier"))


def _standardize_features(tickers: DataFrame) -> Column:
    """Scale features to zero mean and unit variance. Numerically constant features become 0."""
    moments = tickers.select(
        *(F.struct(F.avg(n), F.stddev_pop(n)) for n in FEATURES)
    ).first()
    return F.array(
        *(
            (F.col(name) - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURES, moments)
        )
    )


def _fill_empty_clusters(
    points: DataFrame, centers: list[list[float]], tier_count: int
) -> tuple[list[list[float]], list[Row]]:
    """Reseed empty clusters, then return the centers and each cluster's mean log traded value.

    With few distinct points, k-means can leave a cluster empty. The point farthest from its
    assigned center then becomes a new center.
    """
    while True:
        clusters = (
            points.withColumn("nearest", _nearest_center(centers))
            .groupBy("nearest.cluster")
            .agg(
                F.avg("log_value").alias("value"),
                F.max(F.struct("nearest.distance", "point")).alias("outlier"),
            )
            .collect()
        )
        distance, outlier = max(row.outlier for row in clusters)
        if len(clusters) == tier_count or distance < 1e-24:
            return centers, clusters
        centers = [*(centers[row.cluster] for row in sorted(clusters)), outlier]


def _nearest_center(centers: list[list[float]]) -> Column:
    """Return the squared ``distance`` and ``cluster`` index of the center nearest to ``point``."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)" for axis, value in enumerate(center)
        )
        for center in centers
    )
    candidates = (
        f"struct({sql} AS distance, {i} AS cluster)" for i, sql in enumerate(distances)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
