"""Market breadth metrics per session, and ticker performance relative to the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.ordering import exact_fraction_key
from quotelake.operators.ranking import exact_median
from quotelake.operators.sessions import session_moves
from quotelake.workspace import checkpoint

INDEX_BASE = 100


def market_index(quotes: DataFrame) -> DataFrame:
    """Compute advance/decline counts, the median price ratio and its chained index per session."""
    moves = checkpoint(session_moves(quotes).select("data_pregao", "price_ratio"))
    # The unpartitioned window is safe because its input has only one row per session.
    cumulative_growth = (
        "exp(coalesce(sum(ln(median_ratio)) OVER (ORDER BY data_pregao), 0))"
    )
    return (
        moves.groupBy("data_pregao")
        .agg(
            F.expr("count_if(price_ratio > 1) AS advancers"),
            F.expr("count_if(price_ratio < 1) AS decliners"),
            F.expr("count_if(price_ratio = 1) AS unchanged"),
        )
        .join(_median_market_ratios(moves.dropna()), "data_pregao", "left")
        .withColumn("index_level", INDEX_BASE * F.expr(cumulative_growth))
    )


def ticker_betas(quotes: DataFrame, min_observations: int = 20) -> DataFrame:
    """Compute the beta and correlation of each ticker's price ratios against the market median."""
    ratios = session_moves(quotes).select("codneg", "data_pregao", "price_ratio")
    moves = checkpoint(ratios.dropna())
    return (
        moves.join(_median_market_ratios(moves), "data_pregao")
        .groupBy("codneg")
        .agg(
            F.count("*").alias("ratio_count"),
            F.covar_pop("price_ratio", "median_ratio").alias("covariance"),
            *(
                # Use null for a constant series, where rounding could yield a tiny variance.
                F.expr(
                    f"IF(min({column}) < max({column}), var_pop({column}), NULL) AS {alias}"
                )
                for column, alias in (
                    ("price_ratio", "own_var"),
                    ("median_ratio", "market_var"),
                )
            ),
        )
        .filter(F.col("ratio_count") >= min_observations)
        .selectExpr(
            "codneg",
            "ratio_count",
            "try_divide(covariance, market_var) AS beta",
            "try_divide(covariance, sqrt(own_var * market_var)) AS correlation",
        )
    )


def top_movers(quotes: DataFrame, places: int = 10) -> DataFrame:
    """Return the top gainers ('up') and losers ('down') for each session."""
    # Dividing the higher price by the lower gives the magnitude of a move in either direction.
    prices = "(close_price, previous_close)"
    magnitude = exact_fraction_key(f"greatest{prices}", f"least{prices}")
    rank_window = Window.partitionBy("data_pregao", "direction").orderBy(
        magnitude.desc(), "codneg"
    )
    return (
        session_moves(quotes)
        .filter("close_price != previous_close")
        .withColumn(
            "direction", F.expr("IF(close_price > previous_close, 'up', 'down')")
        )
        .withColumn("place", F.row_number().over(rank_window))
        # Spark applies this limit in each task before the shuffle, keeping window partitions small.
        .filter(F.col("place") <= places)
        .select(
            "data_pregao", "direction", "place", "codneg", "close_price", "price_ratio"
        )
    )


def _median_market_ratios(moves: DataFrame) -> DataFrame:
    """Return ``data_pregao, median_ratio``, broadcast because it has only one row per session."""
    medians = exact_median(moves, "data_pregao", "price_ratio")
    return F.broadcast(medians.toDF("data_pregao", "median_ratio"))
