"""Daily log returns of regularly traded tickers, as fixed-length vectors."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.sessions import daily_closes, session_moves
from quotelake.workspace import stage


@dataclass(frozen=True)
class ReturnSeries:
    """Rows of ``codneg, series``; each series has one entry per date, zero mean and unit L2 norm.

    The dot product of two series is therefore their correlation.
    """

    vectors: DataFrame
    ticker_count: int
    dates: list[date]


def build_return_series(quotes: DataFrame, min_percent: int = 80) -> ReturnSeries:
    """Build normalized vectors of zero-filled log returns over all sessions but the first.

    Excludes constant series and tickers with returns on less than `min_percent` of these sessions.
    """
    sessions = daily_closes(quotes).select("data_pregao").distinct()
    dates = sorted(row.data_pregao for row in sessions.collect())[1:]
    days = max(len(dates), 1)

    gap_length = "move.session_no - coalesce(get(moves, i - 1).session_no, 1) - 1"
    zero_filled = f"""
        flatten(transform(moves, (move, i) -> array_repeat(0D, {gap_length}) || array(move.value)))
        || array_repeat(0D, {days} + 1 - last_session)
    """
    # Sum of squared deviations from the mean, including the zero-filled sessions.
    sum_of_squares = (
        f"count(*) * (var_pop(value) + (1 - count(*) / {days}) * pow(avg(value), 2))"
    )
    vectors = stage(
        session_moves(quotes)
        .filter("price_ratio IS NOT NULL")
        .withColumn("value", F.log("price_ratio"))
        .groupBy("codneg")
        .agg(
            F.expr("sort_array(collect_list(struct(session_no, value))) AS moves"),
            F.expr("max(session_no) AS last_session"),
            F.expr(f"sum(value) / {days} AS mean"),
            F.expr(f"sqrt({sum_of_squares}) AS norm"),
        )
        .filter(f"100 * size(moves) >= {min_percent * days} AND norm > 0")
        .selectExpr(
            "codneg",
            f"transform({zero_filled}, value -> (value - mean) / norm) AS series",
        )
    )
    return ReturnSeries(vectors, vectors.count(), dates)
