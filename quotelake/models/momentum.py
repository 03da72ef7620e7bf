"""A monthly momentum strategy that ranks instruments by 12-month return, lagged by one month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.ranking import with_running_totals
from quotelake.workspace import checkpoint

HOLDINGS_SCHEMA = (
    "trade_month date, codisi string, signal double, quintile int, factor double"
)

# Lag of each price, in months before the holding month.
_MONTHS_BACK = {"signal_start": 13, "signal_end": 2, "bought": 1, "sold": 0}
_NUM_QUANTILES = 5


def compute_monthly_holdings(closes: DataFrame) -> DataFrame:
    """Compute monthly holdings with their signal, quintile and growth factor from adjusted closes.

    Holdings are selected from earlier months only, to avoid look-ahead bias. A holding that stops
    trading is carried at its last value rather than dropped, to avoid survivorship bias.
    """
    prices = checkpoint(
        closes.groupBy(
            "codisi", F.trunc("data_pregao", "month").alias("trade_month")
        ).agg(F.max_by("adjusted_close", "data_pregao").alias("price"))
    )
    pivot_exprs = (
        f"max(IF(back = {lag}, price, NULL)) AS {name}"
        for name, lag in _MONTHS_BACK.items()
    )
    holdings = (
        prices.withColumn("back", F.explode(F.lit(list(_MONTHS_BACK.values()))))
        .groupBy(F.add_months("trade_month", "back").alias("trade_month"), "codisi")
        .agg(*map(F.expr, pivot_exprs))
        .filter("signal_start > 0 AND signal_end > 0 AND bought > 0")
        .join(
            F.broadcast(prices.select("trade_month").distinct()),
            "trade_month",
            "left_semi",
        )
        .selectExpr(
            "trade_month",
            "codisi",
            "round(signal_end / signal_start, 9) AS signal",
            "coalesce(sold / bought, 1) AS factor",
            "1 AS members",
        )
    )
    quintile = f"int(1 + {_NUM_QUANTILES} * (running_members - 1) DIV overall_members) AS quintile"
    ranked = with_running_totals(
        holdings, "trade_month", ["signal", "codisi"], ["members"]
    )
    return ranked.selectExpr("trade_month", "codisi", "signal", quintile, "factor")


def compute_quintile_growth(holdings: DataFrame) -> DataFrame:
    """Compute equal-weighted ``growth`` and cumulative ``wealth`` per month and quintile."""
    cumulative_window = Window.partitionBy("quintile").orderBy("trade_month")
    return (
        holdings.groupBy("trade_month", "quintile")
        .agg(F.count("*").alias("member_count"), F.avg("factor").alias("growth"))
        .withColumn("wealth", F.product("growth").over(cumulative_window))
    )
