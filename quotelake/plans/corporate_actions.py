"""Split- and dividend-adjusted closes, corporate action reconciliation and a momentum backtest."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.lake import Lake
from quotelake.models import adjustment, momentum
from quotelake.sources.inputs import Inputs


def adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes per ISIN using issuer notices, or estimate adjustments if there are none."""
    inputs = Inputs(spark, data_dir)
    notices = inputs.notices() if inputs.has_notices() else None
    return adjustment.compute_adjusted_closes(inputs.quotes(), notices)


def reconcile_corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notices with quote distribution numbers to find missing or spurious events."""
    inputs = Inputs(spark, data_dir)
    return adjustment.reconcile(inputs.quotes(), inputs.notices())


def momentum_backtest(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write monthly holdings by momentum quintile and return each quintile's growth."""
    holdings_table = Lake(spark, output_root).table(
        "momentum_holdings", momentum.HOLDINGS_SCHEMA
    )
    holdings_table.replace(
        momentum.compute_monthly_holdings(adjusted_closes(spark, data_dir))
    )
    return momentum.compute_quintile_growth(holdings_table.read())
