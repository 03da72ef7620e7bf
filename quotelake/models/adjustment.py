"""Adjust closing prices for splits, dividends and quotation factors.

Corporate actions come from issuer notices. Without notices, quotes only show that a distribution
occurred: ``dismes`` increases. The event is then inferred from the gap between the previous close
and the next open, provided that gap is an outlier among the instrument's own overnight returns.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.predicates import has_valid_close, all_not_null
from quotelake.operators.sessions import date_ordered_window, spot_quotes
from quotelake.operators.versions import greatest_row

# Minimum absolute gap, in standard deviations, that counts as an event.
MIN_EVENT_SIGMAS = 5
# A few low-volatility sessions give an unreliable estimate, so each instrument's variance is shrunk
# toward this prior daily volatility, weighted as one session.
PRIOR_DAILY_SIGMA = 0.05
# Events with a smaller gap are classified as dividends.
MIN_SPLIT_GAP = math.log(1.2)
# A split is assigned the simplest ratio within this many standard deviations of its gap.
RATIO_SIGMAS = 3
SPLIT_DENOMINATORS = (1, 2, 3, 4, 5)

# Ratio of a normal distribution's standard deviation to its median absolute deviation.
SIGMA_PER_MAD = 1.4826

_DAILY_KEY = ["codisi", "data_pregao"]


def compute_adjusted_closes(
    quotes: DataFrame, notices: DataFrame | None = None
) -> DataFrame:
    """Return one spot close per ISIN and session, back-adjusted from the ISIN's last session.

    If `notices` are given, with the columns of `quotelake.schema.ACTION_SCHEMA`, the events are
    exactly those announced. Otherwise they are estimated from the quotes.

    Columns:
        close_price: The close as quoted.
        unit_close: The close per share, after dividing by the quotation factor.
        event_kind: 'split', 'reverse_split', 'dividend' or null.
        event_ratio: The price multiplier of the events since the previous session; 1 if none.
        adjustment_factor: The product of the event ratios of all later sessions.
        adjusted_close: ``unit_close * adjustment_factor``.
    """
    prices = _compute_unit_prices(quotes)
    events = (
        _with_estimated_events(prices)
        if notices is None
        else _with_announced_events(prices, notices)
    )
    return _apply_adjustment_factors(events).selectExpr(
        *_DAILY_KEY,
        "codneg",
        "preult AS close_price",
        "unit_close",
        "event_kind",
        "event_ratio",
        "adjustment_factor",
        "adjusted_close",
    )


def reconcile(quotes: DataFrame, notices: DataFrame) -> DataFrame:
    """Compare each change of an ISIN's distribution number with the ex-dates announced for it.

    Returns one row per pair of consecutive sessions with a change or an ex-date. ``status`` is
    'matched' if the counts agree, 'unannounced' if the change exceeds the ex-date count, and
    'unconfirmed' otherwise. ``adjusted_ratio`` is the residual price move after adjustment, which
    is large for a missed or spurious split.
    """
    instrument_window = date_ordered_window("codisi")
    distribution_numbers = (
        _filter_valid_quotes(quotes)
        .groupBy(_DAILY_KEY)
        .agg(F.max("dismes").cast("bigint").alias("number"))
    )

    def diff_from_previous(column: str) -> Column:
        return F.col(column) - F.lag(column).over(instrument_window)

    status_sql = """
        CASE WHEN dismes_change = ex_date_count THEN 'matched'
             WHEN dismes_change > ex_date_count THEN 'unannounced' ELSE 'unconfirmed' END AS status
    """
    return (
        _apply_adjustment_factors(
            _with_announced_events(_compute_unit_prices(quotes), notices)
        )
        .withColumn("ex_dates", F.sum("ex_dates").over(instrument_window))
        .join(distribution_numbers.dropna(), _DAILY_KEY)
        .select(
            *_DAILY_KEY,
            F.lag("data_pregao").over(instrument_window).alias("previous_date"),
            diff_from_previous("number").alias("dismes_change"),
            diff_from_previous("ex_dates").alias("ex_date_count"),
            F.try_divide(
                "adjusted_close", F.lag("adjusted_close").over(instrument_window)
            ).alias("ratio"),
        )
        .filter("dismes_change != 0 OR ex_date_count != 0")
        .selectExpr("* EXCEPT (ratio)", status_sql, "ratio AS adjusted_ratio")
    )


def get_active_notices(notices: DataFrame) -> DataFrame:
    """Return the latest notice per ISIN, ex-date and kind, unless it is a withdrawal or invalid."""
    key_cols = ("codisi", "ex_date", "kind")
    latest_notices = greatest_row(
        notices.filter(all_not_null(*key_cols)).drop("announced_at"),
        key_cols,
        ["action_id"],
    )
    return latest_notices.selectExpr(
        "codisi",
        "ex_date",
        "IF(kind = 'split' AND ratio > 0, double(ratio), NULL) AS ratio",
        "IF(kind IN ('dividend', 'interest') AND cash_amount > 0, double(cash_amount), NULL) cash",
    ).filter("coalesce(ratio, cash) IS NOT NULL")


def _filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    return spot_quotes(quotes, "codisi").filter(has_valid_close())


def _compute_unit_prices(quotes: DataFrame) -> DataFrame:
    """Compute per-share prices from the highest-volume quote of each ISIN and session.

    An invalid quotation factor is forward-filled, or backfilled if there is no earlier valid one.
    """
    candidates = _filter_valid_quotes(quotes).selectExpr(
        *_DAILY_KEY,
        "voltot",
        "preult",
        "IF(preabe BETWEEN premin AND premax, preabe, preult) AS open",
        "IF(fatcot > 0, fatcot, NULL) AS units",
        "dismes",
        "codneg",
    )
    running_window = date_ordered_window("codisi")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quotation_factor = F.coalesce(
        F.last("units", ignorenulls=True).over(running_window),
        F.first("units", ignorenulls=True).over(full_window),
        F.lit(1),
    )
    return (
        greatest_row(candidates, _DAILY_KEY, ["voltot"])
        .withColumn("units", quotation_factor)
        .withColumn("unit_open", F.expr("double(open) / units"))
        .withColumn("unit_close", F.expr("double(preult) / units"))
    )


def _apply_adjustment_factors(events: DataFrame) -> DataFrame:
    descending_window = Window.partitionBy("codisi").orderBy(F.desc("data_pregao"))
    cumulative_ratio = F.product("event_ratio").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    factors_df = events.withColumn(
        "adjustment_factor", F.coalesce(cumulative_ratio, F.lit(1))
    )
    return factors_df.withColumn(
        "adjusted_close", F.expr("unit_close * adjustment_factor")
    )


def _with_announced_events(prices: DataFrame, notices: DataFrame) -> DataFrame:
    """Assign each notice to the first session on or after its ex-date.

    A cash distribution multiplies the price by ``1 - cash / last_close``. An amount at or above
    the last close is treated as a data error and causes no adjustment.
    """
    dated_notices = get_active_notices(notices).withColumn(
        "data_pregao", F.col("ex_date")
    )
    instrument_window = Window.partitionBy("codisi")
    ascending_window = instrument_window.orderBy(
        "data_pregao", F.asc_nulls_last("ex_date")
    )
    descending_window = instrument_window.orderBy(
        F.desc("data_pregao"), F.desc_nulls_first("ex_date")
    )
    session_date = F.when(F.isnull("ex_date"), F.col("data_pregao"))
    event_kind_sql = """
        CASE WHEN sum(ln(ratio)) > 0 THEN 'split' WHEN sum(ln(ratio)) < 0 THEN 'reverse_split'
             WHEN count(cash) > 0 THEN 'dividend' END AS event_kind
    """
    price_multiplier = F.expr(
        "coalesce(1 / ratio, IF(cash < last_close, 1 - cash / last_close, 1))"
    )
    return (
        prices.unionByName(dated_notices, allowMissingColumns=True)
        .withColumn(
            "last_close", F.last("unit_close", ignorenulls=True).over(ascending_window)
        )
        .withColumn(
            "data_pregao",
            F.last(session_date, ignorenulls=True).over(descending_window),
        )
        .filter(all_not_null("last_close", "data_pregao"))
        .groupBy(_DAILY_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("codneg", "preult", "unit_close")),
            F.expr(event_kind_sql),
            F.product(price_multiplier).alias("event_ratio"),
            F.count_distinct("ex_date").alias("ex_dates"),
        )
    )


def _with_estimated_events(prices: DataFrame) -> DataFrame:
    instrument_window = date_ordered_window("codisi")
    full_window = Window.partitionBy("codisi")
    preceding_window = instrument_window.rowsBetween(Window.unboundedPreceding, -1)
    non_event_gap = F.expr("IF(distributed, NULL, abs(gap) / sqrt(days))")
    num_sessions = F.count(non_event_gap).over(full_window)
    observed_sigma = SIGMA_PER_MAD * F.zeroifnull(
        F.median(non_event_gap).over(full_window)
    )
    daily_variance = (num_sessions * observed_sigma**2 + PRIOR_DAILY_SIGMA**2) / (
        num_sessions + 1
    )
    event_kind_sql = f"""
        CASE WHEN distributed IS NOT TRUE OR abs(gap) < {MIN_EVENT_SIGMAS} * sigma THEN NULL
             WHEN gap >= {MIN_SPLIT_GAP}D THEN 'reverse_split'
             WHEN gap <= -{MIN_SPLIT_GAP}D THEN 'split'
             WHEN gap < 0 THEN 'dividend' END
    """
    event_ratio_sql = f"""
        CASE WHEN event_kind IS NULL THEN 1 WHEN event_kind = 'dividend' THEN exp(gap)
             ELSE power({_simplest_ratio_sql()}, signum(gap)) END
    """
    return (
        prices.select(
            "*",
            (F.col("dismes") > F.last("dismes", True).over(preceding_window)).alias(
                "distributed"
            ),
            F.log(
                F.col("unit_open") / F.lag("unit_close").over(instrument_window)
            ).alias("gap"),
            F.datediff(
                "data_pregao", F.lag("data_pregao").over(instrument_window)
            ).alias("days"),
        )
        .withColumn(
            "sigma",
            F.sqrt(daily_variance * F.col("days") + (0.01 / F.col("open")) ** 2),
        )
        .withColumn("event_kind", F.expr(event_kind_sql))
        .withColumn("event_ratio", F.expr(event_ratio_sql))
    )


def _simplest_ratio_sql() -> str:
    """Build SQL for the smallest-denominator fraction that fits the gap, or else the raw ratio."""
    fractions = (
        f"round(exp(abs(gap)) * {denominator}) / {denominator}"
        for denominator in SPLIT_DENOMINATORS
    )
    candidates = (
        f"IF(abs(ln({f}) - abs(gap)) <= {RATIO_SIGMAS} * sigma, {f}, NULL)"
        for f in fractions
    )
    return f"coalesce({', '.join(candidates)}, exp(abs(gap)))"
