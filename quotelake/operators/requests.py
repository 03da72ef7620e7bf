"""Batch validation and execution of logged quote requests.

Requests follow `quotelake.schema.REQUEST_SCHEMA`, whose columns correspond to the arguments of
`QuoteQuery`. Null means that the argument was not passed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.functions.predicates import ASSET_CLASSES, within
from quotelake.functions.text import is_regex
from quotelake.functions.tickers import (
    has_equity_format,
    ticker_root,
    normalize_tickers,
)
from quotelake.operators.joins import as_skew_join_lookup, join_as_of
from quotelake.operators.master import valid_ticker_entries
from quotelake.operators.quote_query import DEFAULT_COLUMNS, KEY_COLUMNS, SELECTORS
from quotelake.operators.search import join_terms
from quotelake.operators.sessions import daily_closes, price_ratio
from quotelake.schema import QUOTE_COLUMNS
from quotelake.workspace import checkpoint, stage

_CODE_ARGUMENTS = {"bdi": BULLETIN_CODES, "market": MARKET_TYPES}

# Requests join to quotes on a key and a date bucket. Dates are grouped into periods of a few
# weeks, which are assigned to the buckets round-robin.
_DATE_BUCKETS = 16
_DAYS_PER_BUCKET = 32


def resolve_code_elements(requests: DataFrame) -> DataFrame:
    """Explode the ``bdi`` and ``market`` arrays and resolve each element to its code."""
    text = F.col("given_text")
    code = F.when(
        F.expr("argument = 'bdi'"), BULLETIN_CODES.resolve_column(text)
    ).otherwise(MARKET_TYPES.resolve_column(text))
    return (
        requests.unpivot("request_id", list(_CODE_ARGUMENTS), "argument", "elements")
        .selectExpr(
            "request_id", "argument", "posexplode(elements) AS (element_no, given_text)"
        )
        .withColumns({"element_no": F.expr("element_no + 1"), "code": code})
    )


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize case, convert empty strings to null and resolve descriptions to codes."""
    codes = {
        name: F.transform(name, table.resolve_column)
        for name, table in _CODE_ARGUMENTS.items()
    }
    return requests.withColumns(
        {
            "tickers": normalize_tickers(F.col("tickers")),
            "entity": F.expr("nullif(upper(entity), '')"),
            "asset_class": F.expr("nullif(lower(asset_class), '')"),
            "ticker_root": F.expr("nullif(upper(ticker_root), '')"),
            "specification": F.expr("IF(size(specification) > 0, specification, NULL)"),
            **codes,
        }
    )


def validated(requests: DataFrame) -> DataFrame:
    """Normalize requests and add a ``status``: 'ok', or the first validation error."""
    is_unknown_column = f"name IS NULL OR lower(name) NOT IN {QUOTE_COLUMNS}"
    status = (
        F.when(_all_null(*SELECTORS), "no_selector")
        .when(~F.col("asset_class").isin(*ASSET_CLASSES), "unknown_class")
        .when(F.exists("bdi", F.isnull) | F.exists("market", F.isnull), "unknown_code")
        .when(
            F.expr(f"exists(wanted_columns, name -> {is_unknown_column})"),
            "unknown_column",
        )
        .when(~F.forall("specification", is_regex), "bad_pattern")
        .otherwise("ok")
    )
    return normalize_requests(requests).withColumn("status", status)


def resolve_entities(
    requests: DataFrame, master: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Look up each distinct entity of the normalized requests once in a materialized master.

    Returns ``entity, codneg`` for tickers with a valid format, and ``entity, entity_root`` with one
    row per matched entity, even if its root is null.
    """
    terms = requests.selectExpr("entity AS term_upper").dropna().distinct()
    matches = checkpoint(
        join_terms(terms, master).selectExpr(
            "term_upper AS entity", "codisi", "ultimo_ticker"
        )
    )
    tickers = (
        matches.join(valid_ticker_entries(master), "codisi")
        .select("entity", "codneg")
        .distinct()
    )
    roots = matches.groupBy("entity").agg(
        ticker_root(F.min("ultimo_ticker")).alias("entity_root")
    )
    return tickers, as_skew_join_lookup(roots)


def with_entity_tickers(requests: DataFrame, entity_tickers: DataFrame) -> DataFrame:
    """Expand normalized requests whose entity resolves to tickers to one row per ``codneg``."""
    return (
        requests.filter(selects_by_entity_tickers())
        .join(entity_tickers, "entity")
        .filter(
            F.expr("asset_class IS DISTINCT FROM 'equity'")
            | has_equity_format(F.col("codneg"))
        )
    )


def selects_by_entity_tickers() -> Column:
    return F.expr(
        "entity IS NOT NULL AND tickers IS NULL AND NOT asset_class <=> 'options'"
    )


def entity_symbols(requests: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve each request's entity to its tickers or, for options, its ticker root."""
    requests = normalize_requests(requests)
    tickers, roots = resolve_entities(requests, master)
    by_ticker = with_entity_tickers(requests, tickers)
    by_root = requests.filter("asset_class = 'options'").join(roots.dropna(), "entity")
    return by_ticker.selectExpr(
        "request_id", "'ticker' AS kind", "codneg AS symbol"
    ).union(by_root.selectExpr("request_id", "'root'", "entity_root"))


def select_portfolio_quotes(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return quotes for the requests that filter only by tickers and, optionally, dates.

    The date bucket in the join key spreads a skewed ticker over several tasks and avoids
    comparing a short date range against most of the ticker's history.
    """
    other_selectors = [name for name in SELECTORS if name != "tickers"]
    bucketed_requests = (
        requests.filter(
            _all_null(*other_selectors, "specification", "expiry_min", "expiry_max")
        )
        .withColumn("codneg", F.explode(normalize_tickers(F.col("tickers"))))
        .select("request_id", "codneg", "start_date", "end_date")
        .withColumn("slot", F.explode(date_range_buckets()))
    )
    return (
        quotes.withColumn("slot", date_bucket())
        .join(stage(bucketed_requests), ["codneg", "slot"])
        .filter(within("data_pregao", "start_date", "end_date"))
        .select("request_id", *KEY_COLUMNS, *DEFAULT_COLUMNS)
    )


def portfolio_growth(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each request's equal-weighted portfolio growth from its start to its end date."""
    boundary_dates = (
        requests.filter("tickers IS NOT NULL AND start_date <= end_date")
        .withColumn("codneg", F.explode_outer(normalize_tickers(F.col("tickers"))))
        .unpivot(
            ["request_id", "codneg"], ["start_date", "end_date"], "bound", "data_pregao"
        )
    )
    return (
        join_as_of(boundary_dates, daily_closes(quotes), "codneg", "data_pregao")
        .groupBy("request_id", "codneg")
        .agg(
            F.expr("max(IF(bound = 'start_date', close_price, NULL)) AS start_price"),
            F.expr("max(IF(bound = 'end_date', close_price, NULL)) AS end_price"),
        )
        .groupBy("request_id")
        .agg(
            F.count("codneg").alias("ticker_count"),
            F.count("start_price").alias("priced_count"),
            F.avg(price_ratio("end_price", "start_price")).alias("growth"),
        )
    )


def date_bucket() -> Column:
    """Return the bucket for a quote's trading date."""
    return F.expr(
        f"coalesce(pmod({_period_index_sql('data_pregao')}, {_DATE_BUCKETS}), 0)"
    )


def date_range_buckets() -> Column:
    """Return the buckets covered by a request's date range."""
    start_period = _period_index_sql("start_date")
    end_period = _period_index_sql("end_date")
    return F.expr(f"""
        IF({end_period} - {start_period} BETWEEN 0 AND {_DATE_BUCKETS - 1},
           transform(sequence({start_period}, {end_period}), period -> pmod(period, {_DATE_BUCKETS})),
           sequence(0, {_DATE_BUCKETS - 1}))
    """)


def _all_null(*columns: str) -> Column:
    return F.expr(" AND ".join(f"{name} IS NULL" for name in columns))


def _period_index_sql(date_col: str) -> str:
    return f"floor(unix_date({date_col}) / {_DAYS_PER_BUCKET})"
