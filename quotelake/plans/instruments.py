"""Instrument lifecycle queries: renames, ticker reuse, listings and suspensions."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import identity, sessions
from quotelake.plans._sql import HAS_KEY
from quotelake.sources.inputs import Inputs

_SPOT = f"FROM quotes WHERE tpmerc = 10 AND {HAS_KEY} AND codisi IS NOT NULL"


def backfill_missing_isins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values for missing ISINs from the ticker's last known ISIN as of the trade date."""
    return identity.infer_missing_isins(Inputs(spark, data_dir).quotes())


BACKFILL_MISSING_ISINS_SQL = """
    WITH dated AS (FROM quotes WHERE codneg IS NOT NULL AND data_pregao IS NOT NULL),
         missing AS (SELECT codneg, data_pregao, count(*) AS missing_count
                     FROM dated WHERE codisi IS NULL GROUP BY ALL),
         known AS (SELECT codneg AS ticker, data_pregao AS source_date, min(codisi) AS proposed_isin
                   FROM dated WHERE codisi IS NOT NULL GROUP BY ALL)
    SELECT missing.*, proposed_isin, source_date
    FROM missing ASOF LEFT JOIN known ON ticker = codneg AND source_date <= data_pregao
"""


def asset_identity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each ISIN's tickers and names."""
    return identity.identity_periods(Inputs(spark, data_dir).quotes())


ASSET_IDENTITY_PERIODS_SQL = """
    WITH daily AS (
        SELECT codisi, field_name, data_pregao, min(value) AS field_value
        FROM quotes UNPIVOT (value FOR field_name IN (codneg, nomres))
        WHERE tpmerc = 10 AND codisi IS NOT NULL AND data_pregao IS NOT NULL GROUP BY ALL
    ), runs AS (
        SELECT *, rank() OVER (PARTITION BY codisi, field_name ORDER BY data_pregao)
            - rank() OVER (PARTITION BY codisi, field_name, field_value ORDER BY data_pregao) AS run
        FROM daily
    )
    SELECT codisi, field_name, field_value, min(data_pregao) valid_from, max(data_pregao) last_seen,
           lead(valid_from) OVER (PARTITION BY codisi, field_name ORDER BY valid_from) valid_until
    FROM runs GROUP BY codisi, field_name, field_value, run
"""


def reused_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers mapped to multiple ISINs, for which a ticker lookup mixes instruments."""
    return identity.reused_tickers(Inputs(spark, data_dir).quotes())


REUSED_TICKERS_SQL = """
    WITH spans AS (
        SELECT codneg, codisi, min(data_pregao) AS first_date, max(data_pregao) AS last_date,
               count(DISTINCT data_pregao) AS session_count
        FROM quotes WHERE data_pregao IS NOT NULL GROUP BY ALL
    )
    SELECT a.*, bool_or(a.first_date <= b.last_date AND b.first_date <= a.last_date) is_concurrent
    FROM spans a JOIN spans b ON a.codneg = b.codneg AND a.codisi != b.codisi GROUP BY ALL
"""


def instrument_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ISINs into lineages: connected components linked by shared tickers."""
    return identity.build_isin_lineages(Inputs(spark, data_dir).quotes())


INSTRUMENT_LINEAGE_SQL = f"""
    WITH RECURSIVE pairs AS (SELECT DISTINCT codisi, codneg {_SPOT}),
    reach(origin, codisi) AS (
        SELECT codisi, codisi FROM pairs
        UNION
        SELECT origin, b.codisi
        FROM reach JOIN pairs a ON a.codisi = reach.codisi JOIN pairs b ON b.codneg = a.codneg
    )
    SELECT origin AS codisi, min(pairs.codisi) AS lineage_id,
           count(DISTINCT pairs.codisi) AS isin_count, count(DISTINCT codneg) AS ticker_count
    FROM reach JOIN pairs ON pairs.codisi = reach.codisi GROUP BY origin
"""


def current_ticker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spot ticker to its current ticker, following chains of renames and ISIN changes."""
    return identity.ticker_successors(Inputs(spark, data_dir).quotes())


CURRENT_TICKER_MAP_SQL = f"""
    WITH RECURSIVE steps AS (
        FROM (SELECT codneg AS ticker, first(codisi ORDER BY data_pregao DESC, codisi) AS isin
              {_SPOT} GROUP BY ALL)
        JOIN (SELECT codisi AS isin, first(codneg ORDER BY data_pregao DESC, codneg) AS successor
              {_SPOT} GROUP BY ALL) USING (isin)
    ), walk(codneg, ticker, hop_count) AS (
        SELECT ticker, ticker, 0 FROM steps
        UNION ALL
        SELECT codneg, successor, hop_count + 1
        FROM walk JOIN steps USING (ticker) WHERE successor != ticker
    )
    SELECT codneg, ticker AS current_ticker, isin AS current_isin, hop_count
    FROM walk JOIN steps USING (ticker) WHERE successor = ticker
"""


def listings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the instruments that enter, trade in and leave the market each month."""
    return identity.listings_by_month(Inputs(spark, data_dir).quotes())


LISTINGS_BY_MONTH_SQL = """
    WITH traded AS (
        SELECT DISTINCT codisi, date_trunc('month', data_pregao)::DATE AS trade_month
        FROM quotes WHERE codisi IS NOT NULL AND data_pregao IS NOT NULL
    )
    SELECT trade_month, traded_count, count(*) FILTER (since = trade_month) AS entered_count,
           count(*) FILTER (till = trade_month) AS left_count, count(*) AS listed_count
    FROM (SELECT trade_month, count(*) AS traded_count FROM traded GROUP BY ALL)
    JOIN (SELECT min(trade_month) AS since, max(trade_month) AS till FROM traded GROUP BY codisi)
      ON trade_month BETWEEN since AND till
    GROUP BY ALL
"""


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspensions and data gaps per ticker: 5+ consecutive sessions without a spot quote."""
    return sessions.trading_gaps(Inputs(spark, data_dir).quotes())


TRADING_GAPS_SQL = f"""
    SELECT codneg, data_pregao AS last_before, lead(data_pregao) OVER ticker AS first_after,
           lead(session_no) OVER ticker - session_no - 1 AS missed_sessions
    FROM (SELECT DISTINCT codneg, data_pregao, dense_rank() OVER (ORDER BY data_pregao) session_no
          FROM quotes WHERE tpmerc = 10 AND {HAS_KEY})
    WINDOW ticker AS (PARTITION BY codneg ORDER BY data_pregao)
    QUALIFY missed_sessions >= 5
"""
