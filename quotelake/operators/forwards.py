"""Interest rates implied by forward prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.codes import FORWARD
from quotelake.functions.predicates import has_valid_close
from quotelake.operators.options import DAYS_PER_YEAR
from quotelake.operators.ranking import exact_median
from quotelake.operators.sessions import (
    date_ordered_window,
    daily_closes,
    price_ratio,
    session_calendar,
)


def rate_curve(quotes: DataFrame) -> DataFrame:
    """Compute the median continuously compounded ``yearly_rate`` per term and session.

    The median is taken over ``isin_count`` ISINs. Sessions with no forwards for a term are
    forward-filled from the latest session that had any, recorded in ``rate_date``.
    """
    spots = daily_closes(quotes, "codisi")
    rate = (
        DAYS_PER_YEAR
        / F.col("prazot")
        * F.log(price_ratio("forward_price", "close_price"))
    )
    rates = (
        quotes.filter(f"tpmerc = {FORWARD} AND prazot > 0")
        .filter(has_valid_close())
        .groupBy("codisi", "data_pregao", "prazot")
        .agg(F.max("preult").alias("forward_price"))
        .join(spots, ["codisi", "data_pregao"])
        .select(F.struct("data_pregao", "prazot").alias("point"), rate.alias("rate"))
    )
    calendar = session_calendar(spots)
    next_quoted_session = F.lead("session_no").over(date_ordered_window("prazot"))
    fill_end = F.coalesce(
        next_quoted_session - 1, calendar.agg(F.max("session_no")).scalar()
    )
    return (
        exact_median(rates, "point", "rate", count_as="isin_count")
        .selectExpr("point.*", "isin_count", "median AS yearly_rate")
        .join(calendar, "data_pregao")
        .withColumn("last_covered", fill_end)
        .withColumn("session_no", F.explode(F.sequence("session_no", "last_covered")))
        .withColumnRenamed("data_pregao", "rate_date")
        .join(calendar, "session_no")
        .select("data_pregao", "prazot", "rate_date", "isin_count", "yearly_rate")
    )
