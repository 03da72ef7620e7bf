"""Helpers for loading a `Market` from a directory of input tables or a published lake."""

from pyspark.sql import SparkSession

from quotelake.jobs.publish import write_master
from quotelake.lake import Lake
from quotelake.market import Market
from quotelake.sources.inputs import Inputs


def open_market(spark: SparkSession, data_dir: str) -> Market:
    """Load the stored quote history. Raises `MissingTableError` if a table is missing."""
    inputs = Inputs(spark, data_dir)
    return (
        Market(inputs.quotes()) if inputs.has_quotes() else Market.open(spark, data_dir)
    )


def open_market_with_master(spark: SparkSession, data_dir: str) -> Market:
    """Like `open_market`, but materialize a security master for searches if the input has none."""
    inputs = Inputs(spark, data_dir)
    if not inputs.has_quotes():
        return Market.open(spark, data_dir)
    quotes = inputs.quotes()
    return Market(quotes, write_master(Lake(spark), quotes))
