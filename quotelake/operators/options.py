"""Option analytics relative to the underlying, whose ISIN is stored on each option quote.

Joins and aggregations are keyed by both ISIN and date, which reduces skew by distributing a
high-volume underlying across its sessions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.codes import CALL, PUT
from quotelake.functions.black_scholes import implied_volatility
from quotelake.functions.predicates import all_not_null
from quotelake.operators.joins import join_as_of
from quotelake.operators.sessions import daily_closes, price_ratio
from quotelake.operators.versions import distinct_quotes
from quotelake.schema import PRICE_TYPE

OPTION_COLUMNS = (
    "data_pregao",
    "codneg",
    "codisi",
    "tpmerc",
    "datven",
    "preexe",
    "preult",
)
INTEREST_RATE = 0.10
DAYS_PER_YEAR = 365


def option_quotes(quotes: DataFrame) -> DataFrame:
    """Return deduplicated call and put closes with a positive strike and price and no nulls."""
    return (
        quotes.filter(f"tpmerc IN ({CALL}, {PUT}) AND preexe > 0 AND preult > 0")
        .filter(all_not_null(*OPTION_COLUMNS))
        .select(*OPTION_COLUMNS)
        .distinct()
    )


def years_to_expiry() -> Column:
    return F.datediff("datven", "data_pregao") / DAYS_PER_YEAR


def moneyness(quotes: DataFrame) -> DataFrame:
    """Add the as-of spot price, moneyness, intrinsic value and days to expiry to option closes."""
    spots = daily_closes(quotes, "codisi").selectExpr(
        "codisi", "data_pregao", "data_pregao AS spot_date", "close_price AS spot_price"
    )
    payoff = f"IF(tpmerc = {CALL}, spot_price - preexe, preexe - spot_price)"
    return join_as_of(option_quotes(quotes), spots, "codisi", "data_pregao").select(
        *OPTION_COLUMNS,
        "spot_date",
        "spot_price",
        price_ratio("spot_price", "preexe").alias("moneyness"),
        F.expr(
            f"CAST(IF({payoff} < 0, 0, {payoff}) AS {PRICE_TYPE}) AS intrinsic_value"
        ),
        F.datediff("datven", "data_pregao").alias("days_to_expiry"),
    )


def implied_volatilities(quotes: DataFrame, rate: float = INTEREST_RATE) -> DataFrame:
    """Return each option close with the same-day ``spot_price`` and its ``implied_vol``."""
    spots = daily_closes(quotes, "codisi").withColumnRenamed(
        "close_price", "spot_price"
    )
    price = F.col("preult")
    spot = F.col("spot_price")
    strike = F.col("preexe")
    is_call = F.col("tpmerc") == CALL
    volatility = implied_volatility(
        price, spot, strike, years_to_expiry(), is_call, rate
    )
    return (
        option_quotes(quotes)
        .join(spots, ["codisi", "data_pregao"], "left")
        .select(*OPTION_COLUMNS, "spot_price", volatility.alias("implied_vol"))
    )


def put_call_ratios(quotes: DataFrame) -> DataFrame:
    """Compute call and put traded value and the put/call ratio per underlying and session."""
    options = quotes.filter(f"tpmerc IN ({CALL}, {PUT})").filter(
        all_not_null("codisi", "data_pregao")
    )
    return (
        distinct_quotes(options)
        .groupBy("codisi", "data_pregao")
        .agg(
            F.expr(
                f"coalesce(sum(IF(tpmerc = {CALL}, voltot, NULL)), 0) AS call_voltot"
            ),
            F.expr(f"coalesce(sum(IF(tpmerc = {PUT}, voltot, NULL)), 0) AS put_voltot"),
            F.count_distinct("codneg").alias("series_count"),
        )
        .selectExpr(
            "codisi",
            "data_pregao",
            "call_voltot",
            "put_voltot",
            "IF(call_voltot > 0, double(put_voltot) / double(call_voltot), NULL) AS put_call_ratio",
            "series_count",
        )
    )
