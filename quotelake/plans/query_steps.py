"""Plans that isolate each quote query argument and each company lookup step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.tickers import has_equity_format, has_valid_format, ticker_root
from quotelake.jobs.publish import publish
from quotelake.lake import Lake
from quotelake.market import Market
from quotelake.operators.master import LATEST_COLUMNS, ticker_entries_from_quotes
from quotelake.plans._markets import open_market
from quotelake.plans._sql import (
    HAS_EQUITY_SUFFIX,
    VALID_TICKER_FORMAT,
    build_master_sql,
)
from quotelake.sources.inputs import Inputs

_KEYS = "data_pregao, codneg, codisi"
_OPTIONS = "FROM quotes WHERE tpmerc IN (70, 80, 12, 13)"


def quotes_parquet_scan(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the quote history, then read one quarter of spot closes from three partitions."""
    lake = Lake(spark, output_root)
    publish(lake, Inputs(spark, data_dir).quotes())
    return Market.open(spark, lake.root).get_quotes(
        market="vista", start_date="2022-04-01", end_date="2022-06-30", columns="preult"
    )


QUOTES_PARQUET_SCAN_SQL = f"""
    SELECT {_KEYS}, preult FROM quotes
    WHERE tpmerc = 10 AND data_pregao BETWEEN '2022-04-01' AND '2022-06-30'
"""


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best bid and ask columns for all equity quotes."""
    market = open_market(spark, data_dir)
    return market.get_quotes(asset_class="equity", columns=["PREOFC", "PREOFV"])


SELECT_COLUMNS_SQL = f"""
    SELECT {_KEYS}, preofc, preofv FROM quotes WHERE codbdi IN (2, 96) AND tpmerc IN (10, 20)
"""


def filter_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closing prices for a stock's round-lot and odd-lot tickers."""
    return open_market(spark, data_dir).get_quotes(
        tickers=["zorv3", "zorv3f"], columns="preult"
    )


FILTER_TICKERS_SQL = (
    f"SELECT {_KEYS}, preult FROM quotes WHERE codneg IN ('ZORV3', 'ZORV3F')"
)


def filter_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spot closing prices on or after a start date."""
    market = open_market(spark, data_dir)
    return market.get_quotes(market=10, start_date="2023-07-01", columns="preult")


FILTER_TRADE_DATES_SQL = f"""
    SELECT {_KEYS}, preult FROM quotes WHERE tpmerc = 10 AND data_pregao >= '2023-07-01'
"""


def filter_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes for options expiring on or before a cutoff date."""
    market = open_market(spark, data_dir)
    return market.get_quotes(
        asset_class="options", expiry_max="2021-12-31", columns="datven"
    )


FILTER_EXPIRY_SQL = f"SELECT {_KEYS}, datven {_OPTIONS} AND datven <= '2021-12-31'"


def filter_bdi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter quotes by bulletin code to issuers in judicial or extrajudicial reorganization."""
    market = open_market(spark, data_dir)
    return market.get_quotes(bdi=["recuperação judicial", "07"], columns="nomres")


FILTER_BDI_SQL = f"SELECT {_KEYS}, nomres FROM quotes WHERE codbdi IN (7, 8)"


def filter_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter quotes by market type to forward contracts, including their term length."""
    return open_market(spark, data_dir).get_quotes(market="termo", columns="prazot")


FILTER_MARKET_SQL = f"SELECT {_KEYS}, prazot FROM quotes WHERE tpmerc = 30"


def filter_specification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter spot quotes by specification regex to units and the N1 and N2 listing segments."""
    market = open_market(spark, data_dir)
    return market.get_quotes(market=10, specification=["^unt", "N[12]"], columns=[])


FILTER_SPECIFICATION_SQL = f"""
    SELECT {_KEYS}, especi FROM quotes
    WHERE tpmerc = 10 AND regexp_matches(especi, '(?i)^unt|N[12]')
"""


def filter_ticker_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes for one ticker root: shares, odd lots, forwards and options."""
    return open_market(spark, data_dir).get_quotes(ticker_root="ferq", columns="tpmerc")


FILTER_TICKER_ROOT_SQL = (
    f"SELECT {_KEYS}, tpmerc, especi FROM quotes WHERE codneg LIKE 'FERQ%'"
)


def class_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all call, put and exercise quotes with their strike prices, unsorted."""
    market = open_market(spark, data_dir)
    return market.get_quotes(asset_class="options", columns="preexe", ordered=False)


CLASS_OPTIONS_SQL = f"SELECT {_KEYS}, preexe {_OPTIONS}"


def distinct_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tickers in `class_options`."""
    return class_options(spark, data_dir).select("codneg").distinct()


DISTINCT_TICKERS_SQL = f"SELECT DISTINCT codneg {_OPTIONS}"


RESULT_COUNTS_SQL = (
    f"SELECT count(*) quote_count, count(DISTINCT codneg) ticker_count {_OPTIONS}"
)


def latest_per_isin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ISIN's latest ticker, name and specification without aggregating its history."""
    return open_market(spark, data_dir).master.select("codisi", *LATEST_COLUMNS)


LATEST_PER_ISIN_SQL = (
    f"SELECT codisi, {', '.join(LATEST_COLUMNS)} FROM ({build_master_sql('quotes')})"
)


def ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ISIN's ticker history as the string used for searches."""
    return open_market(spark, data_dir).master.select("codisi", "tickers_historicos")


TICKER_HISTORY_SQL = (
    f"SELECT codisi, tickers_historicos FROM ({build_master_sql('quotes')})"
)


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ISIN's name history as the string used for searches."""
    return open_market(spark, data_dir).master.select("codisi", "nomes_historicos")


NAME_HISTORY_SQL = (
    f"SELECT codisi, nomes_historicos FROM ({build_master_sql('quotes')})"
)


def explode_ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker history with one row per (ISIN, ticker) pair."""
    return ticker_entries_from_quotes(open_market(spark, data_dir).quotes)


EXPLODE_TICKER_HISTORY_SQL = """
    SELECT DISTINCT codisi, codneg FROM quotes WHERE codisi IS NOT NULL AND codneg IS NOT NULL
"""


def valid_ticker_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history entries with a valid ticker format, as used by company lookups."""
    return explode_ticker_history(spark, data_dir).filter(
        has_valid_format(F.col("codneg"))
    )


VALID_TICKER_SHAPE_SQL = f"{EXPLODE_TICKER_HISTORY_SQL} AND {VALID_TICKER_FORMAT}"


def equity_ticker_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid history entries with an equity suffix, as used by company equity lookups."""
    return valid_ticker_shape(spark, data_dir).filter(
        has_equity_format(F.col("codneg"))
    )


EQUITY_TICKER_SUFFIX_SQL = f"{VALID_TICKER_SHAPE_SQL} AND {HAS_EQUITY_SUFFIX}"


def extract_ticker_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ticker root used to look up each ISIN's options."""
    root = ticker_root(F.col("ultimo_ticker")).alias("ticker_root")
    return open_market(spark, data_dir).master.select("codisi", root)


EXTRACT_TICKER_ROOT_SQL = f"""
    SELECT codisi, nullif(regexp_extract(ultimo_ticker, '^[A-Z]{{4}}'), '') AS ticker_root
    FROM ({build_master_sql("quotes")})
"""
