"""Daily closes and the trading session calendar used by all price analysis.

`daily_closes` returns one row per ticker and date. A window over a ticker's closes is therefore
bounded by the number of sessions, regardless of how many quotes the ticker has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotelake.codes import SPOT
from quotelake.functions.predicates import has_valid_close, all_not_null


def spot_quotes(quotes: DataFrame, key: str = "codneg") -> DataFrame:
    """Filter to spot market quotes with a non-null key and trading date."""
    return quotes.filter(f"tpmerc = {SPOT}").filter(all_not_null(key, "data_pregao"))


def daily_closes(quotes: DataFrame, key: str = "codneg") -> DataFrame:
    """Return the maximum valid spot close per key and date as ``close_price``."""
    valid_quotes = spot_quotes(quotes, key).filter(has_valid_close())
    return valid_quotes.groupBy(key, "data_pregao").agg(
        F.max("preult").alias("close_price")
    )


def date_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by the keys and ordered by trading date."""
    return Window.partitionBy(*keys).orderBy("data_pregao")


def price_ratio(numerator: str, denominator: str) -> Column:
    """Divide two prices in whole cents, so equal ratios give identical floating-point results."""
    return F.expr(f"double({numerator} * 100) / double({denominator} * 100)")


def session_calendar(df: DataFrame) -> DataFrame:
    """Return the distinct trading dates in `df` with a 1-based ``session_no``.

    The calendar has one row per date regardless of market size, so it is safe to sort in one task
    and broadcast.
    """
    dates = df.select("data_pregao").distinct()
    calendar = dates.selectExpr(
        "*", "row_number() OVER (ORDER BY data_pregao) AS session_no"
    )
    return F.broadcast(calendar)


def session_moves(quotes: DataFrame) -> DataFrame:
    """Return daily closes with their ``session_no``, ``previous_close`` and ``price_ratio``.

    The last two are null unless the ticker also has a close in the immediately preceding session.
    """
    closes, calendar = _closes_and_calendar(quotes)
    ticker_window = date_ordered_window("codneg")
    is_consecutive = F.lag("session_no").over(ticker_window) == F.expr("session_no - 1")
    return (
        closes.join(calendar, "data_pregao")
        .withColumn(
            "previous_close",
            F.when(is_consecutive, F.lag("close_price").over(ticker_window)),
        )
        .withColumn("price_ratio", price_ratio("close_price", "previous_close"))
    )


def trading_gaps(quotes: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Find gaps of at least `min_sessions` sessions between a ticker's spot trading dates."""
    spot = spot_quotes(quotes)
    ticker_window = date_ordered_window("codneg")
    missed_sessions = F.lead("session_no").over(ticker_window) - F.col("session_no") - 1
    return (
        spot.select("codneg", "data_pregao")
        .distinct()
        .join(session_calendar(spot), "data_pregao")
        .select(
            "codneg",
            F.col("data_pregao").alias("last_before"),
            F.lead("data_pregao").over(ticker_window).alias("first_after"),
            missed_sessions.cast("bigint").alias("missed_sessions"),
        )
        .filter(F.col("missed_sessions") >= min_sessions)
    )


def filled_closes(quotes: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close over all sessions from its first close to its last."""
    closes, calendar = _closes_and_calendar(quotes)
    fill_end_session = F.coalesce(
        F.lead("session_no").over(date_ordered_window("codneg")) - 1, "session_no"
    )
    return (
        closes.join(calendar, "data_pregao")
        .withColumn("last_covered", fill_end_session)
        .selectExpr(
            "codneg",
            "close_price",
            "data_pregao AS close_date",
            "posexplode(sequence(session_no, last_covered)) AS (age, session_no)",
        )
        .join(calendar, "session_no")
        .selectExpr(
            "codneg",
            "data_pregao",
            "close_price",
            "close_date",
            "bigint(age) AS stale_sessions",
        )
    )


def _closes_and_calendar(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the daily closes and their session calendar from a single scan of the quotes."""
    # This filter drops no rows; it stops the calendar pruning the price, so both reuse one shuffle.
    closes = daily_closes(quotes).filter(all_not_null("close_price"))
    return closes, session_calendar(closes)
