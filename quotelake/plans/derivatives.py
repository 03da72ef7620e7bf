"""Analytics for options and forwards relative to their underlying assets."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.models.surfaces import fit_surfaces
from quotelake.operators import forwards, options
from quotelake.plans._sql import HAS_KEY, VALID_CLOSE
from quotelake.sources.inputs import Inputs


def option_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moneyness, intrinsic value and days to expiry for each option close."""
    return options.moneyness(Inputs(spark, data_dir).quotes())


OPTION_MONEYNESS_SQL = f"""
    SELECT o.*, spot_date, spot_price, spot_price::DOUBLE / preexe AS moneyness,
           (greatest(spot_price, preexe) - IF(tpmerc = 70, preexe, spot_price) + 0 * spot_price)
               ::DECIMAL(13, 2) AS intrinsic_value,
           (datven - data_pregao)::INT AS days_to_expiry
    FROM (SELECT DISTINCT data_pregao, codneg, codisi, tpmerc, datven, preexe, preult FROM quotes
          WHERE tpmerc IN (70, 80) AND {HAS_KEY} AND codisi IS NOT NULL AND datven IS NOT NULL
            AND preexe > 0 AND preult > 0) o
    ASOF LEFT JOIN (
        SELECT codisi AS isin, data_pregao AS spot_date, max(preult) AS spot_price FROM quotes
        WHERE tpmerc = 10 AND data_pregao IS NOT NULL AND {VALID_CLOSE} GROUP BY ALL
    ) ON isin = codisi AND spot_date <= data_pregao
"""


def put_call_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute put and call traded values and their ratio per underlying and session."""
    return options.put_call_ratios(Inputs(spark, data_dir).quotes())


PUT_CALL_RATIOS_SQL = """
    SELECT codisi, data_pregao,
           coalesce(sum(voltot) FILTER (tpmerc = 70), 0)::DECIMAL(28, 2) AS call_voltot,
           coalesce(sum(voltot) FILTER (tpmerc = 80), 0)::DECIMAL(28, 2) AS put_voltot,
           IF(call_voltot > 0, put_voltot::DOUBLE / call_voltot, NULL) AS put_call_ratio,
           count(DISTINCT codneg) AS series_count
    FROM (SELECT DISTINCT * FROM quotes)
    WHERE tpmerc IN (70, 80) AND codisi IS NOT NULL AND data_pregao IS NOT NULL
    GROUP BY codisi, data_pregao
"""


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Black-Scholes implied volatility for each option close at a 10% annual rate."""
    return options.implied_volatilities(Inputs(spark, data_dir).quotes())


def volatility_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth volatility surface over strike and expiry for each underlying and session."""
    return fit_surfaces(Inputs(spark, data_dir).quotes())


def forward_rate_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the interest rate implied by forwards for each tenor and session."""
    return forwards.rate_curve(Inputs(spark, data_dir).quotes())


FORWARD_RATE_CURVE_SQL = f"""
    WITH sound AS (
        FROM quotes WHERE codisi IS NOT NULL AND data_pregao IS NOT NULL AND {VALID_CLOSE}),
    spots AS (
        SELECT codisi, data_pregao, max(preult) AS spot FROM sound WHERE tpmerc = 10 GROUP BY ALL),
    forwards AS (
        SELECT codisi, data_pregao, prazot, max(preult) AS forward FROM sound
        WHERE tpmerc = 30 AND prazot > 0 GROUP BY ALL),
    rates AS (
        SELECT prazot, data_pregao AS rate_date, count(*) AS isin_count,
               median(365 / prazot * ln(forward::DOUBLE / spot::DOUBLE)) AS yearly_rate
        FROM forwards JOIN spots USING (codisi, data_pregao) GROUP BY ALL)
    SELECT * FROM (SELECT DISTINCT data_pregao FROM spots) JOIN rates ON rate_date <= data_pregao
    QUALIFY rate_date = max(rate_date) OVER (PARTITION BY data_pregao, prazot)
"""
