"""Ad hoc and batch searches of the security master."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.search import (
    find_search_matches,
    resolve_searches,
    suggest_names,
)
from quotelake.plans._markets import open_market_with_master
from quotelake.plans._sql import build_matches_sql
from quotelake.sources.inputs import Inputs


def find_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search by partial name, former ticker and ISIN. A dot in a term is matched literally."""
    market = open_market_with_master(spark, data_dir)
    return market.find_assets("aço", "bebq3", "qmzorvacnor2", "ferq.")


FIND_ASSETS_SQL = f"""
    SELECT * EXCLUDE (by_ticker, by_name, by_isin)
    FROM ({build_matches_sql("SELECT unnest(['aço', 'bebq3', 'qmzorvacnor2', 'ferq.']) AS term")})
"""


def asset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up one asset per sample term, warning about ambiguous and unmatched terms."""
    market = open_market_with_master(spark, data_dir)
    return market.asset_info("ferq4", "bebq3", "banco", "Companhia Sem Registro")


ASSET_INFO_SQL = f"""
    SELECT * EXCLUDE (by_ticker, by_name, by_isin), count(*) OVER (PARTITION BY term) match_count
    FROM ({build_matches_sql("SELECT unnest(['ferq4', 'bebq3', 'banco', 'Companhia Sem Registro']) term")})
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY ultimo_ticker, codisi) = 1
"""


def batch_find_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each logged search term, with flags for the fields that matched."""
    market = open_market_with_master(spark, data_dir)
    return find_search_matches(Inputs(spark, data_dir).searches(), market.master)


BATCH_FIND_ASSETS_SQL = f"""
    SELECT term AS term_upper, codisi, ultimo_ticker, by_ticker, by_name, by_isin, n AS search_count
    FROM ({build_matches_sql("SELECT upper(term) AS term, count(*) AS n FROM asset_searches GROUP BY 1")})
"""


def batch_asset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first match per logged search, retaining ambiguous and unmatched searches."""
    market = open_market_with_master(spark, data_dir)
    return resolve_searches(Inputs(spark, data_dir).searches(), market.master)


BATCH_ASSET_INFO_SQL = f"""
    SELECT search_id, count(codisi) OVER (PARTITION BY search_id) AS match_count,
           codisi, ultimo_ticker, ultimo_nome, ultima_especificacao
    FROM asset_searches
    LEFT JOIN ({build_matches_sql("SELECT DISTINCT term FROM asset_searches")}) USING (term)
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY ultimo_ticker, codisi) = 1
"""


def fuzzy_asset_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three issuer names within edit distance 2 of each unmatched logged term."""
    market = open_market_with_master(spark, data_dir)
    return suggest_names(Inputs(spark, data_dir).searches(), market.master)
