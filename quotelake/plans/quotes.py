"""Common quote query use cases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.ordering import ascending
from quotelake.lake import Lake
from quotelake.operators.quote_query import ANSWER_ORDER
from quotelake.operators.summaries import preview, tickers_by_class
from quotelake.plans._markets import open_market
from quotelake.plans._sql import (
    HAS_EQUITY_SUFFIX,
    VALID_TICKER_FORMAT,
    build_matches_sql,
)

_MAY_BDR_QUERY = {
    "asset_class": "bdr",
    "start_date": "2023-05-01",
    "end_date": "2023-05-31",
    "columns": ["nomres"],
}
_OPTIONS_BY_ROOT_QUERY = {
    "ticker_root": "zorv",
    "asset_class": "options",
    "expiry_min": "2023-07-01",
    "expiry_max": "2023-12-31",
    "columns": ["preult", "voltot", "datven", "preexe"],
}
_DEFAULT_COLUMNS = (
    "data_pregao, codneg, codisi, preabe, premax, premin, preult, voltot, quatot"
)


def portfolio_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing prices and traded values for a list of tickers over a date range."""
    return open_market(spark, data_dir).get_quotes(
        tickers=["lumq4", "TIVX11", "Zorv3"],
        start_date="2023-01-01",
        end_date="2023-01-05",
        columns=["preult", "voltot"],
    )


PORTFOLIO_QUOTES_SQL = """
    SELECT data_pregao, codneg, codisi, preult, voltot FROM quotes
    WHERE codneg IN ('LUMQ4', 'TIVX11', 'ZORV3')
      AND data_pregao BETWEEN '2023-01-01' AND '2023-01-05'
"""


def quotes_by_specification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the preferred share quotes for an issuer's tickers."""
    return open_market(spark, data_dir).get_quotes(
        tickers=["FERQ3", "FERQ4", "FERQ5"],
        start_date="2023-03-01",
        end_date="2023-03-05",
        specification="PN",
    )


QUOTES_BY_SPECIFICATION_SQL = f"""
    SELECT {_DEFAULT_COLUMNS}, especi FROM quotes
    WHERE codneg IN ('FERQ3', 'FERQ4', 'FERQ5') AND especi ILIKE '%PN%'
      AND data_pregao BETWEEN '2023-03-01' AND '2023-03-05'
"""


def quotes_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a company by name and return its full quote history across ticker changes."""
    return open_market(spark, data_dir).get_quotes(entity="Nuveq")


QUOTES_BY_ENTITY_SQL = f"""
    SELECT {_DEFAULT_COLUMNS} FROM quotes WHERE codneg IN (
        SELECT codneg FROM quotes JOIN ({build_matches_sql("SELECT 'Nuveq' AS term")}) USING (codisi)
        WHERE {VALID_TICKER_FORMAT})
"""


def equity_quotes_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return share and unit quotes for all companies whose name contains a search term."""
    return open_market(spark, data_dir).get_quotes(entity="banco", asset_class="equity")


EQUITY_QUOTES_BY_ENTITY_SQL = f"""
    SELECT {_DEFAULT_COLUMNS} FROM quotes
    WHERE codbdi IN (2, 96) AND tpmerc IN (10, 20) AND codneg IN (
        SELECT codneg FROM quotes JOIN ({build_matches_sql("SELECT 'banco' AS term")}) USING (codisi)
        WHERE {VALID_TICKER_FORMAT} AND {HAS_EQUITY_SUFFIX})
"""


def options_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a company name to its ticker root and return its option and exercise quotes."""
    return open_market(spark, data_dir).get_quotes(
        entity="zorvaq", asset_class="options"
    )


OPTIONS_BY_ENTITY_SQL = f"""
    SELECT {_DEFAULT_COLUMNS} FROM quotes WHERE tpmerc IN (70, 80, 12, 13) AND codneg[:4] = (
        SELECT nullif(regexp_extract(ultimo_ticker, '^[A-Z]{{4}}'), '')
        FROM ({build_matches_sql("SELECT 'zorvaq' AS term")}) ORDER BY ultimo_ticker, codisi LIMIT 1)
"""


def option_quotes_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return option quotes with strike and expiry for one root and a six-month expiry range."""
    return open_market(spark, data_dir).get_quotes(**_OPTIONS_BY_ROOT_QUERY)


OPTION_QUOTES_BY_ROOT_SQL = """
    SELECT data_pregao, codneg, codisi, preult, voltot, datven, preexe, especi FROM quotes
    WHERE tpmerc IN (70, 80, 12, 13) AND codneg LIKE 'ZORV%'
      AND datven BETWEEN '2023-07-01' AND '2023-12-31'
"""


def top_option_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rows of `option_quotes_by_root` by traded value, with its ticker count."""
    quotes = open_market(spark, data_dir).get_quotes(
        ordered=False, **_OPTIONS_BY_ROOT_QUERY
    )
    return preview(quotes, [F.desc_nulls_last("voltot")], 10).drop("quote_count")


TOP_OPTION_QUOTES_SQL = f"""
    SELECT row_number() OVER (
               ORDER BY voltot DESC NULLS LAST, data_pregao, codneg, codisi, preult, datven, preexe,
                        especi)::INT AS row_no,
           *, count(DISTINCT codneg) OVER () AS ticker_count
    FROM ({OPTION_QUOTES_BY_ROOT_SQL}) QUALIFY row_no <= 10
"""


def depositary_receipt_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all depositary receipt (BDR) quotes for one month."""
    return open_market(spark, data_dir).get_quotes(**_MAY_BDR_QUERY)


DEPOSITARY_RECEIPT_QUOTES_SQL = """
    SELECT data_pregao, codneg, codisi, nomres, especi FROM quotes
    WHERE especi ILIKE '%DR%' AND data_pregao BETWEEN '2023-05-01' AND '2023-05-31'
"""


def depositary_receipt_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of `depositary_receipt_quotes`, with its row and ticker counts."""
    quotes = open_market(spark, data_dir).get_quotes(ordered=False, **_MAY_BDR_QUERY)
    return preview(quotes, ascending(*ANSWER_ORDER), 5)


DEPOSITARY_RECEIPT_PREVIEW_SQL = f"""
    SELECT row_number() OVER (ORDER BY codneg, data_pregao, codisi, nomres, especi)::INT AS row_no,
           *, count(*) OVER () AS quote_count, count(DISTINCT codneg) OVER () AS ticker_count
    FROM ({DEPOSITARY_RECEIPT_QUOTES_SQL}) QUALIFY row_no <= 5
"""


def real_estate_fund_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full quote history of all real estate funds (FIIs)."""
    return open_market(spark, data_dir).get_quotes(asset_class="FII")


REAL_ESTATE_FUND_QUOTES_SQL = f"SELECT {_DEFAULT_COLUMNS} FROM quotes WHERE codbdi = 12"


def equity_quotes_export(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Export all round-lot and odd-lot equity quotes, sorted and ranked by ticker and date."""
    output_dir = f"{Lake(spark, output_root).root}/equity_quotes"
    return open_market(spark, data_dir).export_quotes(output_dir, asset_class="equity")


EQUITY_QUOTES_EXPORT_SQL = f"""
    SELECT {_DEFAULT_COLUMNS}, rank() OVER (ORDER BY codneg, data_pregao) AS sort_rank
    FROM quotes WHERE codbdi IN (2, 96) AND tpmerc IN (10, 20)
"""


def quotes_by_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes for a list of ISINs across all tickers and markets, including their options."""
    return open_market(spark, data_dir).get_quotes(
        isins=["QMZORVACNOR2", "QMBEBQACNOR8", "qmferqacnpr2"], columns=[]
    )


QUOTES_BY_ISIN_SQL = """
    SELECT data_pregao, codneg, codisi FROM quotes
    WHERE codisi IN ('QMZORVACNOR2', 'QMBEBQACNOR8', 'qmferqacnpr2')
"""


def quotes_by_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return auction and odd-lot quotes, filtered by a mix of descriptions and numeric codes."""
    return open_market(spark, data_dir).get_quotes(
        bdi=["leilão de ações", "Leilão", "56", 96],
        market=["leilão", "020"],
        columns=["codbdi", "tpmerc", "preult", "voltot"],
    )


QUOTES_BY_CODES_SQL = """
    SELECT data_pregao, codneg, codisi, codbdi, tpmerc, preult, voltot FROM quotes
    WHERE codbdi IN (54, 62, 56, 96) AND tpmerc IN (17, 20)
"""


def traded_tickers_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote count and first and last trade dates per asset class and ticker."""
    return tickers_by_class(open_market(spark, data_dir).quotes)


TRADED_TICKERS_BY_CLASS_SQL = """
    SELECT asset_class, codneg, count(*) AS quote_count,
           min(data_pregao) AS first_date, max(data_pregao) AS last_date
    FROM (SELECT 'equity' AS asset_class, * FROM quotes
          WHERE codbdi IN (2, 96) AND tpmerc IN (10, 20)
          UNION ALL SELECT 'fii', * FROM quotes WHERE codbdi = 12
          UNION ALL SELECT 'options', * FROM quotes WHERE tpmerc IN (70, 80, 12, 13)
          UNION ALL SELECT 'bdr', * FROM quotes WHERE especi ILIKE '%DR%')
    WHERE codneg IS NOT NULL GROUP BY ALL
"""
