"""Approximate aggregations and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import Lake
from quotelake.models import bulletin, factors, forecast, sketches
from quotelake.models.anomalies import score_anomalies
from quotelake.models.correlation import find_correlated_pairs
from quotelake.models.liquidity import assign_liquidity_tiers
from quotelake.models.return_series import build_return_series
from quotelake.sources.inputs import Inputs
from quotelake.workspace import checkpoint

# Train/test split: models train on sessions before this date and are evaluated on the rest.
TEST_START_DATE = date(2023, 1, 1)


def approx_distinct_tickers(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write monthly ticker sketches and estimate distinct tickers by month, year and overall."""
    sketch_table = Lake(spark, output_root).table(
        "ticker_sketches", sketches.TICKER_SKETCH_SCHEMA
    )
    sketch_table.replace(
        sketches.build_monthly_ticker_sketches(Inputs(spark, data_dir).quotes())
    )
    return sketches.estimate_distinct_tickers(sketch_table.read())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of daily traded value per year and market for liquidity screens."""
    return sketches.approx_traded_value_quantiles(Inputs(spark, data_dir).quotes())


def correlated_ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of regularly traded tickers with a daily return correlation of at least 0.8."""
    return find_correlated_pairs(build_return_series(Inputs(spark, data_dir).quotes()))


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from the daily returns of regularly traded tickers."""
    return factors.compute_return_factors(
        build_return_series(Inputs(spark, data_dir).quotes())
    )


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all spot tickers into five liquidity tiers."""
    return assign_liquidity_tiers(Inputs(spark, data_dir).quotes())


def traded_value_forecast(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Forecast test-period traded values and write error metrics to ``reports/forecast``."""
    forecasts = forecast.forecast_traded_value(
        Inputs(spark, data_dir).quotes(), TEST_START_DATE
    )
    _write_report(
        Lake(spark, output_root),
        "forecast",
        forecast.compute_forecast_errors(forecasts),
    )
    return forecasts


def infer_bulletin_codes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Predict codes for unlabeled and test quotes and write the error rate to ``reports/codes``."""
    quotes = Inputs(spark, data_dir).quotes()
    predictions = checkpoint(bulletin.predict_bulletin_codes(quotes, TEST_START_DATE))
    _write_report(
        Lake(spark, output_root), "codes", bulletin.compute_error_rate(predictions)
    )
    return predictions


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each quote's prices and turnover for anomalies relative to its ticker."""
    return score_anomalies(Inputs(spark, data_dir).quotes())


def _write_report(lake: Lake, name: str, metrics: DataFrame) -> None:
    lake.table(f"reports/{name}", metrics.schema.toDDL()).replace(metrics)
