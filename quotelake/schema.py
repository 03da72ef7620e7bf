"""The quote record layout and the schemas of the input tables."""

from typing import NamedTuple

PRICE_TYPE = "decimal(13,2)"
VALUE_TYPE = "decimal(18,2)"
VALUE_TOTAL_TYPE = "decimal(28,2)"


class Field(NamedTuple):
    """A field of the fixed-width record. ``start`` is a 1-based character position."""

    name: str
    start: int
    width: int
    sql_type: str


# The exchange's fixed-width record format, ordered by field position.
RECORD_LAYOUT = (
    Field("tipreg", 1, 2, "int"),  # record type
    Field("data_pregao", 3, 8, "date"),  # trading date
    Field("codbdi", 11, 2, "int"),  # bulletin code
    Field("codneg", 13, 12, "string"),  # ticker
    Field("tpmerc", 25, 3, "int"),  # market type
    Field("nomres", 28, 12, "string"),  # issuer's short name
    Field("especi", 40, 10, "string"),  # specification
    Field("prazot", 50, 3, "int"),  # term of a forward, in days
    Field("modref", 53, 4, "string"),  # currency
    Field("preabe", 57, 13, PRICE_TYPE),  # open
    Field("premax", 70, 13, PRICE_TYPE),  # high
    Field("premin", 83, 13, PRICE_TYPE),  # low
    Field("premed", 96, 13, PRICE_TYPE),  # average
    Field("preult", 109, 13, PRICE_TYPE),  # close
    Field("preofc", 122, 13, PRICE_TYPE),  # best bid
    Field("preofv", 135, 13, PRICE_TYPE),  # best ask
    Field("totneg", 148, 5, "int"),  # number of trades
    Field("quatot", 153, 18, "bigint"),  # quantity traded
    Field("voltot", 171, 18, VALUE_TYPE),  # value traded
    Field("preexe", 189, 13, PRICE_TYPE),  # strike
    Field("indopc", 202, 1, "int"),  # strike correction indicator
    Field("datven", 203, 8, "date"),  # expiry
    Field("fatcot", 211, 7, "int"),  # quotation factor (units per quoted price)
    Field("ptoexe", 218, 13, "bigint"),  # strike in points
    Field("codisi", 231, 12, "string"),  # ISIN
    Field("dismes", 243, 3, "int"),  # distribution number
)
RECORD_LENGTH = 245
RECORD_ENCODING = "ISO-8859-1"

QUOTE_COLUMNS = tuple(field.name for field in RECORD_LAYOUT)

# The natural key of a quote. Only forwards have a term, so a key with a null term is valid.
QUOTE_KEY = ("data_pregao", "codneg", "tpmerc", "prazot")

QUOTE_SCHEMA = ", ".join(f"{field.name} {field.sql_type}" for field in RECORD_LAYOUT)
RECORD_SCHEMA = f"source_file string, {QUOTE_SCHEMA}"
UPDATE_SCHEMA = f"update_id bigint, received_at timestamp, {QUOTE_SCHEMA}"
FILE_SCHEMA = "file_name string, modified_at timestamp, file_bytes binary"
ACTION_SCHEMA = (
    "action_id bigint, announced_at timestamp, codisi string, ex_date date, kind string, "
    "ratio decimal(18,6), cash_amount decimal(18,6)"
)
SEARCH_SCHEMA = "search_id bigint, searched_at timestamp, term string"
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, tickers array<string>, entity string, "
    "asset_class string, ticker_root string, isins array<string>, bdi array<string>, "
    "market array<string>, specification array<string>, start_date date, end_date date, "
    "expiry_min date, expiry_max date, wanted_columns array<string>"
)

# The user-facing columns of the security master. The stored table also holds the state needed for
# a refresh: the latest quote date and the ticker and name histories as arrays.
MASTER_COLUMNS = (
    "codisi",
    "ultimo_ticker",
    "ultimo_nome",
    "ultima_especificacao",
    "tickers_historicos",
    "nomes_historicos",
)
MASTER_SCHEMA = (
    ", ".join(f"{name} string" for name in MASTER_COLUMNS)
    + ", latest_date date, ticker_list array<string>, name_list array<string>"
)
