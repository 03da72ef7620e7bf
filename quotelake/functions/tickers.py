"""Ticker symbol parsing, validation and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ticker is a root plus a class number. The equity suffixes denote common shares, preferred
# shares and units.
ROOT_LENGTH = 4
ROOT_PATTERN = "[A-Z]{4}"
CLASS_NUMBER_PATTERN = "[0-9]{1,2}"
EQUITY_SUFFIXES = ("3", "4", "5", "6", "11")


def ticker_root(ticker: Column) -> Column:
    """Extract the ticker's four-letter uppercase prefix, or null if it has none."""
    return F.regexp_substr(ticker, F.lit(f"^{ROOT_PATTERN}"))


def has_valid_format(ticker: Column) -> Column:
    """True if the ticker is just a root and class number. Excludes odd lots, forwards and options."""
    return ticker.rlike(rf"^{ROOT_PATTERN}{CLASS_NUMBER_PATTERN}\z")


def has_equity_format(ticker: Column) -> Column:
    """True if the ticker has a valid format and a share or unit suffix."""
    return has_valid_format(ticker) & ticker.rlike(
        rf"(?:{'|'.join(EQUITY_SUFFIXES)})\z"
    )


def normalize_tickers(tickers: Column) -> Column:
    """Uppercase, deduplicate and sort a ticker array for matching, dropping nulls."""
    upper_cased = F.transform(F.array_compact(tickers), lambda ticker: F.upper(ticker))
    return F.sort_array(F.array_distinct(upper_cased))
