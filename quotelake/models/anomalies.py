"""Quote anomaly scores for detecting bad prints.

Scores are measured in robust standard deviations; about 5 or more warrants review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.predicates import has_valid_close, all_not_null
from quotelake.models.adjustment import SIGMA_PER_MAD
from quotelake.operators.joins import join_null_safe
from quotelake.operators.sessions import date_ordered_window
from quotelake.schema import QUOTE_KEY

# Option tickers are reused every year, so the series key includes the expiry.
SERIES_KEY = ("codneg", "tpmerc", "datven")

# Fixed score for impossible values, such as a zero close. Computed scores are unbounded.
IMPOSSIBLE_VALUE_SCORE = 100

# Prior standard deviations for a series, and their weight in sessions. The prior prevents inflated
# scores for short or constant series. Options are far more volatile, so their prior is larger.
_PRIOR_SESSIONS = 5
_PRIOR_MOVE = "IF(datven IS NULL, 0.03D, 0.4D)"
_PRIOR_TURNOVER_SPREAD = "1.2D"

# No price should lie outside the day's range, so each 1% beyond it counts as one deviation.
_RANGE_UNIT = 0.01

_CAUSES = ("price", "range", "turnover")


def score_anomalies(quotes: DataFrame) -> DataFrame:
    """Score every quote, including duplicates. Scores that cannot be computed are null.

    Columns:
        price_score: Deviation of the close per share from the series' previous or next valid
            close, whichever is smaller. A level shift, such as a split, therefore scores low.
        range_score: How far open, average or close lie outside the day's low and high.
        turnover_score: Deviation of the traded value from the series' median, on a log scale.
        anomaly_score: The maximum of the three scores, or 0 if all are null.
        main_cause: The component with the highest score.
    """
    prices_sql = "(preabe, premed, preult)"
    beyond_range = f"greatest(ln(greatest{prices_sql}) - ln(premax), ln(premin) - ln(least{prices_sql}))"
    metrics = quotes.selectExpr(
        "*",
        "IF(fatcot > 0, ln(double(preult) / fatcot), NULL) AS level",
        "try_divide(0.01D, preult) AS rounding",
        f"{beyond_range} AS beyond_range",
        "ln(voltot) AS turnover",
        "voltot <= 0 OR quatot <= 0 OR totneg <= 0 AS is_untraded",
    )
    min_move_sql = (
        f"least({_normalized_move_sql('before')}, {_normalized_move_sql('after')})"
    )
    output_columns = [*QUOTE_KEY, "codisi", "preult", "voltot"]
    score_columns = [f"{cause}_score" for cause in _CAUSES]
    cause_cases = " ".join(f"WHEN {cause}_score THEN '{cause}'" for cause in _CAUSES)
    return (
        join_null_safe(
            metrics, _compute_baselines(metrics), [*SERIES_KEY, "data_pregao"], "left"
        )
        .selectExpr(
            *output_columns,
            f"IF(preult <= 0, {IMPOSSIBLE_VALUE_SCORE}, {min_move_sql})",
            f"IF(beyond_range < 0, 0, beyond_range / {_RANGE_UNIT})",
            f"IF(is_untraded, {IMPOSSIBLE_VALUE_SCORE}, abs(turnover - usual_turnover) / turnover_spread)",
        )
        .toDF(*output_columns, *score_columns)
        .withColumn("anomaly_score", F.greatest(*score_columns, F.lit(0.0)))
        .withColumn(
            "main_cause", F.expr(f"CASE nullif(anomaly_score, 0) {cause_cases} END")
        )
    )


def _normalized_move_sql(neighbour: str) -> str:
    """Return SQL for the absolute log return to an adjacent close, scaled by period volatility."""
    days = f"abs(datediff(data_pregao, {neighbour}.data_pregao))"
    return f"abs(level - {neighbour}.level) / sqrt(move * move * {days} + rounding * rounding)"


def _compute_baselines(metrics: DataFrame) -> DataFrame:
    """Compute adjacent closes, volatility and turnover statistics per series and session.

    Quotes are aggregated by day first, so window size is bounded by the number of trading days.
    """
    observation = "IF(level IS NULL, NULL, struct(level, data_pregao))"
    daily_move = (
        "abs(level - before.level) / sqrt(datediff(data_pregao, before.data_pregao))"
    )
    stddevs = {
        "move": _pooled_stddev(daily_move, _PRIOR_MOVE),
        "turnover_spread": _pooled_stddev(
            "abs(turnover - usual_turnover)", _PRIOR_TURNOVER_SPREAD
        ),
    }
    return (
        metrics.filter(all_not_null("codneg", "data_pregao"))
        .groupBy(*SERIES_KEY, "data_pregao")
        .agg(
            F.avg(F.when(has_valid_close(), F.col("level"))).alias("level"),
            F.avg("turnover").alias("turnover"),
        )
        .select(
            "*",
            F.expr(f"lag({observation}) IGNORE NULLS")
            .over(date_ordered_window(*SERIES_KEY))
            .alias("before"),
            F.expr(f"lead({observation}) IGNORE NULLS")
            .over(date_ordered_window(*SERIES_KEY))
            .alias("after"),
            F.median("turnover")
            .over(Window.partitionBy(*SERIES_KEY))
            .alias("usual_turnover"),
        )
        .withColumns(stddevs)
        .drop("level", "turnover")
    )


def _pooled_stddev(deviation: str, prior: str) -> Column:
    """Return the robust standard deviation of a series, pooled with the prior."""
    series_window = Window.partitionBy(*SERIES_KEY)
    session_count = F.count(F.expr(deviation)).over(series_window)
    observed_stddev = SIGMA_PER_MAD * F.zeroifnull(
        F.median(F.expr(deviation)).over(series_window)
    )
    sum_of_squares = (
        session_count * observed_stddev**2 + _PRIOR_SESSIONS * F.expr(prior) ** 2
    )
    return F.sqrt(sum_of_squares / (session_count + _PRIOR_SESSIONS))
