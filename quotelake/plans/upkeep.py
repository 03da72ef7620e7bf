"""Upserts, deduplication and data quality checks for the stored quote history."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.jobs import maintain
from quotelake.lake import Lake
from quotelake.operators.versions import restatements
from quotelake.plans._sql import HAS_KEY, build_latest_updates_sql
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.inputs import Inputs

_KEY_JOIN_CONDITION = """q.data_pregao = w.data_pregao AND q.codneg = w.codneg AND q.tpmerc = w.tpmerc
    AND q.prazot IS NOT DISTINCT FROM w.prazot"""


def upsert_quote_updates(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected quotes into a copy of the history and return all its rows."""
    inputs = Inputs(spark, data_dir)
    lake = Lake(spark, output_root)
    lake.quotes.replace(inputs.quotes())
    maintain.upsert(lake, inputs.updates())
    return lake.traced_quotes.read().selectExpr(*QUOTE_COLUMNS, "update_id")


UPSERT_QUOTE_UPDATES_SQL = f"""
    WITH w AS ({build_latest_updates_sql("quote_updates")})
    SELECT *, NULL AS update_id FROM quotes q WHERE NOT EXISTS (FROM w WHERE {_KEY_JOIN_CONDITION})
    UNION ALL SELECT * EXCLUDE (update_id, received_at), update_id FROM w
"""


def restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored prices and traded values that the received corrections would change."""
    inputs = Inputs(spark, data_dir)
    return restatements(inputs.quotes(), inputs.updates())


RESTATEMENT_REPORT_SQL = f"""
    SELECT DISTINCT * FROM (
        SELECT q.data_pregao, q.codneg, q.tpmerc, q.prazot,
               unnest(['preabe', 'premax', 'premin', 'premed', 'preult', 'voltot']) AS field_name,
               unnest([q.preabe, q.premax, q.premin, q.premed, q.preult, q.voltot]) AS old_value,
               unnest([w.preabe, w.premax, w.premin, w.premed, w.preult, w.voltot]) AS new_value,
               update_id
        FROM quotes q JOIN ({build_latest_updates_sql("quote_updates")}) w ON {_KEY_JOIN_CONDITION})
    WHERE old_value IS DISTINCT FROM new_value
"""


def deduplicate_quotes(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write the history deduplicated by quote key, with copy and version counts for each key."""
    return maintain.deduplicate(
        Lake(spark, output_root), Inputs(spark, data_dir).quotes()
    )


DEDUPLICATE_QUOTES_SQL = f"""
    SELECT *, count(*) OVER same_key AS copy_count,
           count(DISTINCT quotes) OVER same_key AS version_count
    FROM quotes WHERE {HAS_KEY}
    WINDOW same_key AS (PARTITION BY data_pregao, codneg, tpmerc, prazot)
    QUALIFY 1 = row_number() OVER (
        same_key ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in ("voltot", *QUOTE_COLUMNS))})
"""


def quote_quality_report(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count the violations of each data quality rule by year and quarantine the failing rows."""
    return maintain.check_quality(
        Lake(spark, output_root), Inputs(spark, data_dir).quotes()
    )


QUOTE_QUALITY_REPORT_SQL = f"""
    SELECT trade_year, rule_name, count(*) AS quote_count,
           count(*) FILTER (is_broken) AS violation_count
    FROM (SELECT year(data_pregao)::INT AS trade_year,
                 tipreg IS NULL OR tipreg != 1 AS not_a_quote,
                 NOT ({HAS_KEY}) AS missing_key,
                 codisi IS NULL AS missing_isin,
                 codbdi NOT IN (SELECT codbdi FROM {BULLETIN_CODES.relation})
                     OR tpmerc NOT IN (SELECT tpmerc FROM {MARKET_TYPES.relation}) AS unlisted_code,
                 preult IS NULL OR preult <= 0 AS no_close,
                 preabe NOT BETWEEN premin AND premax OR premed NOT BETWEEN premin AND premax
                     OR preult NOT BETWEEN premin AND premax AS outside_range,
                 preofc > preofv AND preofv > 0 AS crossed_offers,
                 totneg <= 0 OR quatot <= 0 OR voltot <= 0 AS no_trading
          FROM quotes)
    UNPIVOT INCLUDE NULLS (is_broken FOR rule_name IN (COLUMNS(* EXCLUDE trade_year)))
    GROUP BY ALL
"""
