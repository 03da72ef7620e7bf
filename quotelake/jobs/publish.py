"""Publish the four tables that queries read: quotes, the security master and both code tables."""

from pyspark.sql import DataFrame

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.lake import Lake
from quotelake.operators.master import build_master, master_changes, merge_masters
from quotelake.workspace import checkpoint

UNKNOWN_CODE_PREFIX = "CÓDIGO "


def publish(lake: Lake, quotes: DataFrame) -> None:
    """Overwrite the lake's quote table and rebuild the dimension tables."""
    lake.quotes.replace(quotes)
    write_dimensions(lake)


def write_dimensions(lake: Lake) -> None:
    """Rebuild the security master from the stored quotes and overwrite both code tables."""
    write_master(lake, lake.quotes.read())
    write_code_tables(lake)


def write_code_tables(lake: Lake) -> None:
    lake.bulletin_codes.replace(BULLETIN_CODES.to_frame(lake.spark).coalesce(1))
    lake.market_types.replace(MARKET_TYPES.to_frame(lake.spark).coalesce(1))


def register_unknown_codes(lake: Lake) -> DataFrame:
    """Add placeholders, such as 'CÓDIGO 13', for quote codes missing from the stored code tables.

    Returns the new entries as ``code_table, code, description``.
    """
    used_codes = checkpoint(lake.quotes.read().select("codbdi", "tpmerc").distinct())
    additions = []
    for table in (lake.bulletin_codes, lake.market_types):
        code_column = table.columns[0]
        unknown_codes = (
            used_codes.select(code_column)
            .dropna()
            .subtract(table.read().select(code_column))
        )
        entries = checkpoint(
            unknown_codes.selectExpr(
                code_column, f"'{UNKNOWN_CODE_PREFIX}' || {code_column}"
            )
        )
        table.append(entries.toDF(*table.columns))
        additions.append(entries.selectExpr(f"'{code_column}'", "*"))
    return DataFrame.union(*additions).toDF("code_table", "code", "description")


def write_master(lake: Lake, quotes: DataFrame) -> DataFrame:
    """Rebuild the security master from `quotes` and return the stored table."""
    lake.master.replace(build_master(quotes))
    return lake.master.read()


def upsert_master(lake: Lake, new_quotes: DataFrame) -> DataFrame:
    """Upsert security master rows from `new_quotes` and return those inserted or updated."""
    updates = checkpoint(build_master(new_quotes))
    changes = checkpoint(master_changes(lake.master.read(), updates))
    lake.master.merge(updates, merge_masters)
    return changes
