"""DuckDB SQL fragments shared by the reference queries."""

HAS_KEY = "data_pregao IS NOT NULL AND codneg IS NOT NULL AND tpmerc IS NOT NULL"
VALID_CLOSE = "0 < premin AND premin <= preult AND preult <= premax"
VALID_TICKER_FORMAT = "regexp_full_match(codneg, '[A-Z]{4}[0-9]{1,2}')"
HAS_EQUITY_SUFFIX = "regexp_matches(codneg, '(3|4|5|6|11)$')"

CLOSES = f"""
    SELECT codneg, data_pregao, max(preult) AS close_price
    FROM quotes WHERE tpmerc = 10 AND {HAS_KEY} AND {VALID_CLOSE} GROUP BY ALL
"""

RATIOS = f"""
    WITH closes AS (SELECT *, dense_rank() OVER (ORDER BY data_pregao) session_no FROM ({CLOSES}))
    SELECT today.*, before.close_price AS previous_close,
           (today.close_price * 100)::DOUBLE / (before.close_price * 100)::DOUBLE AS ratio
    FROM closes today LEFT JOIN closes before
      ON before.codneg = today.codneg AND before.session_no = today.session_no - 1
"""


def build_master_sql(quotes_relation: str) -> str:
    """Build SQL that derives the security master from a relation of quotes."""
    latest_first = "ORDER BY data_pregao DESC NULLS LAST, codneg, nomres, especi"
    return f"""
        SELECT codisi,
               first(codneg {latest_first}) AS ultimo_ticker,
               first(nomres {latest_first}) AS ultimo_nome,
               first(especi {latest_first}) AS ultima_especificacao,
               coalesce(string_agg(DISTINCT codneg, ' | ' ORDER BY codneg), '') tickers_historicos,
               coalesce(string_agg(DISTINCT nomres, ' | ' ORDER BY nomres), '') nomes_historicos
        FROM {quotes_relation} WHERE codisi IS NOT NULL GROUP BY codisi
    """


def build_matches_sql(terms_sql: str) -> str:
    """Build SQL that selects the master rows matching each ``term`` returned by `terms_sql`."""
    return rf"""
        SELECT *,
               regexp_matches(tickers_historicos, '\b' || regexp_escape(upper(term)) || '\b')
                   AS by_ticker,
               contains(nomes_historicos, upper(term)) AS by_name,
               codisi = upper(term) AS by_isin
        FROM ({terms_sql}) terms, ({build_master_sql("quotes")}) master
        WHERE by_ticker OR by_name OR by_isin
    """


def build_latest_updates_sql(updates_relation: str) -> str:
    """Build SQL that deduplicates updates, keeping the latest received for each quote key."""
    return f"""
        SELECT * FROM {updates_relation} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY data_pregao, codneg, tpmerc, prazot
            ORDER BY received_at DESC, update_id DESC) = 1
    """
