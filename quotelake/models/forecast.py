"""One-step-ahead forecasts of each ticker's log traded value.

A single linear model is shared by all tickers. It predicts the deviation from a ticker's historical
mean, using the deviations of its moving averages from that mean as features.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.sessions import date_ordered_window, spot_quotes
from quotelake.workspace import checkpoint

MIN_HISTORY = 5

# Window sizes, in observations, of the moving average features.
_WINDOW_SIZES = (1, 5, 20, 60)

# L2 regularization strength, as the weight in rows of a zero-coefficient prior. It matters only for
# small training sets.
_PRIOR_ROWS = 10


def forecast_traded_value(quotes: DataFrame, test_from: date) -> DataFrame:
    """Train on sessions before `test_from` and forecast each remaining session one step ahead.

    Returns ``codneg, data_pregao, log_value, previous_log_value, forecast``.
    """
    examples = checkpoint(_build_examples(quotes))
    training = examples.filter(F.col("data_pregao") < test_from)
    forecast = F.col("usual")
    if row_count := training.count():
        estimator = LinearRegression(solver="normal", regParam=_PRIOR_ROWS / row_count)
        features = array_to_vector("deviations").alias("features")
        model = estimator.fit(
            training.select(features, F.expr("log_value - usual AS label"))
        )
        for index, weight in enumerate(model.coefficients.toArray().tolist()):
            forecast += weight * F.col("deviations")[index]
        forecast += model.intercept
    return examples.filter(F.col("data_pregao") >= test_from).select(
        "codneg",
        "data_pregao",
        "log_value",
        "previous_log_value",
        forecast.alias("forecast"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the RMSE of the forecast and of a naive previous-value baseline."""
    return forecasts.selectExpr(
        "sqrt(avg(pow(forecast - log_value, 2))) AS forecast_rmse",
        "sqrt(avg(pow(previous_log_value - log_value, 2))) AS previous_value_rmse",
    )


def _build_examples(quotes: DataFrame) -> DataFrame:
    """Build daily examples with features from prior days only. All means use one running sum."""
    ticker_window = date_ordered_window("codneg")
    history_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    total, count = F.col("total"), F.col("seen")
    moving_averages = (
        (total - F.zeroifnull(F.lag(total, size).over(ticker_window)))
        / F.least(count, F.lit(size))
        for size in _WINDOW_SIZES
    )
    return (
        spot_quotes(quotes)
        .filter("voltot > 0")
        .groupBy("codneg", "data_pregao")
        .agg(F.log(F.max("voltot")).alias("log_value"))
        .select(
            "*",
            F.lag("log_value").over(ticker_window).alias("previous_log_value"),
            F.sum("log_value").over(history_window).alias("total"),
            F.nullifzero(F.count("*").over(history_window)).alias("seen"),
        )
        .withColumn("usual", total / count)
        .withColumn(
            "deviations", F.array(*(mean - F.col("usual") for mean in moving_averages))
        )
        .filter(count >= MIN_HISTORY)
        .drop("total", "seen")
    )
