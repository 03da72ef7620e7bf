"""Batch validation and execution of logged quote requests."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.jobs.serve import compute_response_sizes
from quotelake.lake import Lake
from quotelake.operators import requests
from quotelake.plans._markets import open_market_with_master
from quotelake.plans._sql import (
    CLOSES,
    HAS_EQUITY_SUFFIX,
    VALID_TICKER_FORMAT,
    build_matches_sql,
)
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.inputs import Inputs

_ENTITY_MATCHES = build_matches_sql(
    "SELECT DISTINCT entity term FROM quote_requests WHERE entity != ''"
)


def resolve_request_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each bulletin and market value in the request log to its numeric code."""
    return requests.resolve_code_elements(Inputs(spark, data_dir).requests())


RESOLVE_REQUEST_CODES_SQL = f"""
    WITH codes(argument, code, description) AS (
        SELECT 'bdi', * FROM {BULLETIN_CODES.relation}
        UNION ALL SELECT 'market', * FROM {MARKET_TYPES.relation}
    ), elements AS (
        SELECT request_id, argument, generate_subscripts(given, 1)::INT AS element_no,
               unnest(given) AS given_text
        FROM (SELECT request_id, 'bdi' AS argument, bdi AS given FROM quote_requests
              UNION ALL SELECT request_id, 'market', market FROM quote_requests)
    )
    SELECT *, coalesce(
        (SELECT max(code) FROM codes
         WHERE argument = elements.argument AND description = upper(given_text)),
        IF(regexp_full_match(given_text, ' *[+-]?[0-9]{{1,9}} *'), given_text::INT, NULL)) AS code
    FROM elements
"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged request's validation status: 'ok' or the rejection reason."""
    return requests.validated(Inputs(spark, data_dir).requests()).select(
        "request_id", "status"
    )


VALIDATE_REQUESTS_SQL = f"""
    SELECT request_id, CASE
        WHEN coalesce(tickers, isins, bdi, market) IS NULL
         AND concat(entity, asset_class, ticker_root) = '' THEN 'no_selector'
        WHEN lower(asset_class) NOT IN ('', 'equity', 'fii', 'bdr', 'options') THEN 'unknown_class'
        WHEN request_id IN (SELECT request_id FROM ({RESOLVE_REQUEST_CODES_SQL}) WHERE code IS NULL)
            THEN 'unknown_code'
        WHEN len([c FOR c IN wanted_columns IF c IS NULL OR lower(c) NOT IN {QUOTE_COLUMNS}]) > 0
            THEN 'unknown_column'
        WHEN len([p FOR p IN specification IF TRY(regexp_matches('', p)) IS NULL]) > 0
            THEN 'bad_pattern'
        ELSE 'ok' END AS status
    FROM quote_requests
"""


def batch_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's company name to its tickers, or to its ticker root for options."""
    market = open_market_with_master(spark, data_dir)
    return requests.entity_symbols(Inputs(spark, data_dir).requests(), market.master)


BATCH_ENTITY_RESOLUTION_SQL = f"""
    WITH found AS (
        SELECT request_id, tickers, coalesce(lower(asset_class), '') AS class, codisi, ultimo_ticker
        FROM quote_requests JOIN ({_ENTITY_MATCHES}) ON term = entity
    )
    SELECT request_id, 'root' AS kind, min(ultimo_ticker)[:4] AS symbol
    FROM found WHERE class = 'options'
    GROUP BY request_id HAVING regexp_full_match(symbol, '[A-Z]{{4}}')
    UNION
    SELECT request_id, 'ticker', codneg
    FROM found JOIN (SELECT DISTINCT codisi, codneg FROM quotes WHERE {VALID_TICKER_FORMAT}) USING (codisi)
    WHERE class != 'options' AND tickers IS NULL AND (class != 'equity' OR {HAS_EQUITY_SUFFIX})
"""


def batch_request_counts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Compute the quote count, ticker count and total traded value for each valid request."""
    market = open_market_with_master(spark, data_dir)
    return compute_response_sizes(
        Lake(spark, output_root), market, Inputs(spark, data_dir).requests()
    )


BATCH_REQUEST_COUNTS_SQL = f"""
    WITH codes AS (
        SELECT request_id, list(code) FILTER (argument = 'bdi') AS bdi_codes,
               list(code) FILTER (argument = 'market') AS market_codes
        FROM ({RESOLVE_REQUEST_CODES_SQL}) GROUP BY ALL
    ), resolved AS (
        SELECT request_id, list(symbol) AS symbols FROM ({BATCH_ENTITY_RESOLUTION_SQL}) GROUP BY ALL
    ), calls AS MATERIALIZED (
        SELECT *, coalesce(lower(asset_class), '') AS class, nullif(upper(ticker_root), '') AS root,
               [upper(t) FOR t IN tickers] AS wanted,
               entity IN (SELECT term FROM ({_ENTITY_MATCHES})) AS is_known
        FROM quote_requests JOIN ({VALIDATE_REQUESTS_SQL}) USING (request_id)
        LEFT JOIN codes USING (request_id) LEFT JOIN resolved USING (request_id)
        WHERE status = 'ok'
    ), answers AS (
        SELECT request_id, 1 AS hit, codneg, voltot FROM calls, quotes
        WHERE (tickers IS NULL OR list_contains(wanted, codneg))
          AND (isins IS NULL OR list_contains(isins, codisi))
          AND (bdi IS NULL OR list_contains(bdi_codes, codbdi))
          AND (market IS NULL OR list_contains(market_codes, tpmerc))
          AND (start_date IS NULL OR data_pregao >= start_date)
          AND (end_date IS NULL OR data_pregao <= end_date)
          AND (expiry_min IS NULL OR datven >= expiry_min)
          AND (expiry_max IS NULL OR datven <= expiry_max)
          AND (root IS NULL OR starts_with(codneg, root))
          AND (coalesce(len(specification), 0) = 0
               OR len([p FOR p IN specification IF regexp_matches(especi, p, 'i')]) > 0)
          AND CASE class WHEN 'equity' THEN codbdi IN (2, 96) AND tpmerc IN (10, 20)
                         WHEN 'fii' THEN codbdi = 12
                         WHEN 'options' THEN tpmerc IN (70, 80, 12, 13)
                         WHEN 'bdr' THEN especi ILIKE '%DR%'
                         ELSE true END
          AND CASE WHEN coalesce(entity, '') = '' THEN true
                   WHEN class != 'options'
                       THEN tickers IS NOT NULL OR list_contains(symbols, codneg)
                   WHEN root IS NOT NULL THEN is_known
                   ELSE list_contains(symbols, codneg[:4]) END
    )
    SELECT request_id, count(hit) AS quote_count, count(DISTINCT codneg) AS ticker_count,
           sum(voltot)::DECIMAL(28, 2) AS total_voltot
    FROM calls LEFT JOIN answers USING (request_id) GROUP BY ALL
"""


def batch_ticker_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quotes for all requests that filter only by ticker and trade date."""
    inputs = Inputs(spark, data_dir)
    return requests.select_portfolio_quotes(inputs.requests(), inputs.quotes())


BATCH_TICKER_QUOTES_SQL = """
    SELECT request_id, data_pregao, codneg, codisi, preabe, premax, premin, preult, voltot, quatot
    FROM (SELECT DISTINCT request_id, start_date, end_date, upper(unnest(tickers)) AS codneg
          FROM quote_requests
          WHERE coalesce(entity, asset_class, ticker_root) IS NULL
            AND coalesce(isins, bdi, market, specification) IS NULL
            AND coalesce(expiry_min, expiry_max) IS NULL)
    JOIN quotes USING (codneg)
    WHERE (start_date IS NULL OR data_pregao >= start_date)
      AND (end_date IS NULL OR data_pregao <= end_date)
"""


def portfolio_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted growth factor of each request's tickers over its date range."""
    inputs = Inputs(spark, data_dir)
    return requests.portfolio_growth(inputs.requests(), inputs.quotes())


PORTFOLIO_PERIOD_RETURNS_SQL = f"""
    WITH closes AS ({CLOSES}),
         lists AS (FROM quote_requests WHERE tickers IS NOT NULL AND start_date <= end_date),
         holdings AS (SELECT DISTINCT request_id, upper(unnest(tickers)) AS ticker FROM lists)
    SELECT request_id, count(ticker) AS ticker_count, count(bought.close_price) AS priced_count,
           avg(sold.close_price::DOUBLE / bought.close_price::DOUBLE) AS growth
    FROM lists LEFT JOIN holdings USING (request_id)
    ASOF LEFT JOIN closes bought ON bought.codneg = ticker AND bought.data_pregao <= start_date
    ASOF LEFT JOIN closes sold ON sold.codneg = ticker AND sold.data_pregao <= end_date
    GROUP BY ALL
"""
