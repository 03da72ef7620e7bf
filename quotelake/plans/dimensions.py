"""Code lookup tables, the security master and the listings derived from it."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.jobs.publish import (
    publish,
    upsert_master,
    register_unknown_codes,
    write_code_tables,
    write_master,
)
from quotelake.lake import Lake
from quotelake.market import Market
from quotelake.operators import master
from quotelake.operators.summaries import code_usage, coverage_by_year
from quotelake.plans._markets import open_market
from quotelake.plans._sql import (
    HAS_EQUITY_SUFFIX,
    VALID_TICKER_FORMAT,
    build_master_sql,
)
from quotelake.sources.inputs import Inputs


def build_code_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the bulletin and market code tables and return the quote count for each code."""
    quotes = Inputs(spark, data_dir).quotes()
    lake = Lake(spark, output_root)
    write_code_tables(lake)
    return code_usage(quotes, lake.bulletin_codes.read(), lake.market_types.read())


BUILD_CODE_TABLES_SQL = f"""
    SELECT 'codbdi' AS code_table, codbdi AS code, descricao_codbdi AS description,
           (SELECT count(*) FROM quotes WHERE codbdi = codbdi_codes.codbdi) AS quote_count
    FROM {BULLETIN_CODES.relation}
    UNION ALL
    SELECT 'tpmerc', *, (SELECT count(*) FROM quotes WHERE tpmerc = tpmerc_codes.tpmerc)
    FROM {MARKET_TYPES.relation}
"""


def extend_code_tables(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Register codes missing from the lookup tables and fetch their quotes by description.

    If the output root has no dataset yet, the quote history is published there first.
    """
    lake = Lake(spark, output_root)
    if not lake.is_published():
        publish(lake, Inputs(spark, data_dir).quotes())
    new_codes = register_unknown_codes(lake)
    market = Market.open(spark, lake.root)
    columns = ["codbdi", "tpmerc", "preult", "voltot"]

    def fetch_quotes(filter_name: str, code_col: str) -> DataFrame:
        entries = new_codes.filter(new_codes.code_table == code_col).withColumnRenamed(
            "code", code_col
        )
        filters = {
            filter_name: [entry.description.lower() for entry in entries.collect()]
        }
        quotes = market.get_quotes(**filters, columns=columns, ordered=False)
        output_cols = ["code_table", "description", *quotes.columns]
        return quotes.join(entries.hint("broadcast"), code_col).select(output_cols)

    return fetch_quotes("bdi", "codbdi").union(fetch_quotes("market", "tpmerc"))


EXTEND_CODE_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{codes.column}' AS code_table, 'CÓDIGO ' || {codes.column} AS description,
               data_pregao, codneg, codisi, codbdi, tpmerc, preult, voltot
        FROM quotes WHERE {codes.column} NOT IN (SELECT {codes.column} FROM {codes.relation})"""
    for codes in (BULLETIN_CODES, MARKET_TYPES)
)


def security_master(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the master: each ISIN's latest attributes and ticker and name histories."""
    quotes = Inputs(spark, data_dir).quotes()
    return master.format_master_listing(write_master(Lake(spark, output_root), quotes))


SECURITY_MASTER_SQL = build_master_sql("quotes")


def publish_dataset(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Publish the quote history with its dimensions, read it back and return coverage by year."""
    lake = Lake(spark, output_root)
    publish(lake, Inputs(spark, data_dir).quotes())
    return coverage_by_year(Market.open(spark, lake.root).quotes)


PUBLISH_DATASET_SQL = """
    SELECT year(data_pregao)::INT AS trade_year, count(*) AS quote_count,
           count(DISTINCT data_pregao) AS session_count, count(DISTINCT codneg) AS ticker_count,
           count(DISTINCT codisi) AS isin_count, sum(voltot)::DECIMAL(28, 2) AS total_voltot
    FROM quotes GROUP BY ALL
"""


def refresh_security_master(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert quote updates into a materialized master and return the added or changed rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    write_master(lake, inputs.quotes())
    return upsert_master(lake, inputs.updates())


REFRESH_SECURITY_MASTER_SQL = f"""
    WITH before AS ({build_master_sql("quotes")}),
         after AS ({build_master_sql("(FROM quotes UNION ALL BY NAME FROM quote_updates)")})
    SELECT changed.*, IF(before.codisi IS NULL, 'added', 'changed') AS change_kind,
           before.ultimo_ticker AS previous_ticker
    FROM (FROM after EXCEPT FROM before) changed LEFT JOIN before ON before.codisi = changed.codisi
"""


def year_end_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build year-end snapshots of the master for research without look-ahead bias."""
    return master.year_end_masters(Inputs(spark, data_dir).quotes())


YEAR_END_MASTERS_SQL = f"""
    SELECT * FROM (SELECT DISTINCT year(data_pregao)::INT AS snapshot_year FROM quotes),
    LATERAL ({build_master_sql("(FROM quotes WHERE year(data_pregao) <= snapshot_year)")})
"""


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current tickers of all instruments, sorted and numbered."""
    return open_market(spark, data_dir).list_tickers(marker=None)


LIST_TICKERS_SQL = f"""
    SELECT ultimo_ticker, row_number() OVER (ORDER BY ultimo_ticker) AS list_position
    FROM ({build_master_sql("quotes")}) WHERE ultimo_ticker IS NOT NULL GROUP BY ultimo_ticker
"""


def list_share_tickers(
    spark: SparkSession, data_dir: str, marker: str = master.SHARE_MARKER
) -> DataFrame:
    """List current tickers whose latest specification contains `marker`, sorted and numbered."""
    return open_market(spark, data_dir).list_tickers(marker)


LIST_SHARE_TICKERS_SQL = f"""
    SELECT ultimo_ticker, row_number() OVER (ORDER BY ultimo_ticker) AS list_position
    FROM ({build_master_sql("quotes")})
    WHERE ultimo_ticker IS NOT NULL AND contains(ultima_especificacao, 'ACÕES')
    GROUP BY ultimo_ticker
"""


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ISIN's tickers with their root and eligibility for company lookups."""
    return master.ticker_directory(Inputs(spark, data_dir).quotes())


TICKER_DIRECTORY_SQL = f"""
    SELECT DISTINCT codisi, codneg,
           nullif(regexp_extract(codneg, '^[A-Z]{{4}}'), '') AS ticker_root,
           {VALID_TICKER_FORMAT} AS valid_shape, valid_shape AND {HAS_EQUITY_SUFFIX} AS equity_shape,
           codneg IS NOT DISTINCT FROM ultimo_ticker AS is_latest
    FROM quotes JOIN ({build_master_sql("quotes")}) USING (codisi) WHERE codneg IS NOT NULL
"""
