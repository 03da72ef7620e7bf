"""Builders for small test inputs. All companies, tickers and files are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotelake import FileTable
from quotelake.schema import FILE_SCHEMA, QUOTE_COLUMNS, QUOTE_SCHEMA, RECORD_LAYOUT

NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)


def day(number: int) -> date:
    return date(2022, 1, 1) + timedelta(int(number))


def make_quote(**fields) -> dict:
    """Build a quote with null defaults. Dates may be ISO strings and amounts any numeric type."""
    row = dict.fromkeys(QUOTE_COLUMNS) | {"tipreg": 1} | fields
    for field in RECORD_LAYOUT:
        value = row[field.name]
        if isinstance(value, str) and field.sql_type == "date":
            row[field.name] = date.fromisoformat(value)
        elif value is not None and field.sql_type.startswith("decimal"):
            row[field.name] = round(Decimal(str(value)), 2)
    return row


def make_spot_quote(ticker: str, day_no: int, close: float | str, **fields) -> dict:
    """Build a valid spot quote whose open, high, low and average prices all equal `close`."""
    prices = dict.fromkeys(("preabe", "premax", "premin", "premed", "preult"), close)
    defaults = {
        "codbdi": 2,
        "tpmerc": 10,
        "fatcot": 1,
        "dismes": 100,
        "codisi": f"ISIN{ticker}",
    }
    totals = {"totneg": 10, "quatot": 100, "voltot": 1000}
    return make_quote(
        codneg=ticker, data_pregao=day(day_no), **(prices | defaults | totals | fields)
    )


def update(update_id: int, minute: int, row: dict) -> dict:
    return {
        "update_id": update_id,
        "received_at": NOON + timedelta(minutes=minute),
        **row,
    }


def notice(
    action_id: int, isin: str, ex_date: date, kind: str, ratio=None, cash=None
) -> dict:
    terms = {"ratio": ratio, "cash_amount": cash}
    amounts = {
        name: Decimal(str(value)) for name, value in terms.items() if value is not None
    }
    header = {"action_id": action_id, "announced_at": NOON}
    return header | {"codisi": isin, "ex_date": ex_date, "kind": kind} | amounts


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: str = QUOTE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_as_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def format_record(row: Mapping, **overrides: str) -> str:
    """Format a quote as a fixed-width line, using raw text for the fields in `overrides`."""
    parts = []
    for field in RECORD_LAYOUT:
        value = overrides.get(field.name, row[field.name])
        if value is None:
            value = "99991231" if field.name == "datven" else ""
        elif isinstance(value, date):
            value = value.strftime("%Y%m%d")
        elif not isinstance(value, str):
            value = f"{int(value * 100 if isinstance(value, Decimal) else value):0{field.width}d}"
        parts.append(value.ljust(field.width))
    return "".join(parts)


def make_text_file(lines: Iterable[str], line_ending: str = "\r\n") -> bytes:
    lines = list(lines)
    all_lines = ["00HEADER", *lines, f"99TRAILER{len(lines):011d}"]
    return "".join(line + line_ending for line in all_lines).encode("latin-1")


def make_ticker_file(*tickers: str) -> bytes:
    """Build a valid file with one quote per ticker."""
    return make_text_file(
        format_record(make_spot_quote(ticker, 0, 1)) for ticker in tickers
    )


def make_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_file_rows(files: Mapping[str, bytes]) -> list[dict]:
    """Build file rows with modification times one day apart, in the given order."""
    return [
        {
            "file_name": name,
            "modified_at": NOON + timedelta(index),
            "file_bytes": content,
        }
        for index, (name, content) in enumerate(files.items())
    ]


def make_file_table(spark: SparkSession, files: Mapping[str, bytes]) -> FileTable:
    return FileTable(make_dataframe(spark, make_file_rows(files), FILE_SCHEMA))
