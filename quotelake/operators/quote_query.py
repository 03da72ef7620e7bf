"""Quote query parameters, their validation and the filters built from them."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.errors import InvalidQueryError
from quotelake.functions.predicates import (
    ASSET_CLASSES,
    in_asset_class,
    matches_specification,
)
from quotelake.functions.tickers import has_equity_format, ticker_root
from quotelake.operators.master import valid_ticker_entries
from quotelake.operators.search import matches_term
from quotelake.schema import QUOTE_COLUMNS
from quotelake.sources.partitioning import QUOTE_PARTITIONINGS
from quotelake.workspace import stage

# Columns included in every result, and the defaults added unless the caller specifies others.
KEY_COLUMNS = ("data_pregao", "codneg", "codisi")
DEFAULT_COLUMNS = ("preabe", "premax", "premin", "preult", "voltot", "quatot")

ANSWER_ORDER = ("codneg", "data_pregao")
SELECTORS = (
    "tickers",
    "entity",
    "isins",
    "bdi",
    "market",
    "asset_class",
    "ticker_root",
)

# Maximum number of entity tickers pushed down to the Parquet scan; larger sets use a semi join.
MAX_PUSHED_TICKERS = 200


@dataclass(kw_only=True)
class QuoteQuery:
    """A validated quote query. A quote must match every filter provided.

    List arguments also accept a single value. An empty list matches nothing, except that an empty
    `specification` applies no filter and empty `columns` selects the three key columns.

    Attributes:
        tickers: Tickers (case-insensitive).
        entity: A company search term. Selects all validly formatted tickers in the history of the
            matching ISINs, unless `tickers` is given. For the 'options' asset class, selects the
            ticker root of the first match, unless `ticker_root` is given.
        asset_class: 'equity', 'fii' (real-estate funds), 'bdr' (depositary receipts) or 'options'.
        ticker_root: Ticker prefix (case-insensitive).
        isins: ISINs, exactly as stored.
        bdi: Bulletin codes, as numbers or descriptions.
        market: Market types, as numbers or descriptions.
        specification: Case-insensitive regexes; at least one must match within ``especi``.
        start_date, end_date: Inclusive bounds on the session date.
        expiry_min, expiry_max: Inclusive bounds on the expiry date.
        columns: Columns to return in addition to session date, ticker and ISIN.
    """

    tickers: str | Iterable[str] | None = None
    entity: str | None = None
    asset_class: str | None = None
    ticker_root: str | None = None
    isins: str | Iterable[str] | None = None
    bdi: int | str | Iterable[int | str] | None = None
    market: int | str | Iterable[int | str] | None = None
    specification: str | Iterable[str] | None = None
    start_date: date | str | None = None
    end_date: date | str | None = None
    expiry_min: date | str | None = None
    expiry_max: date | str | None = None
    columns: str | Iterable[str] | None = None

    def __post_init__(self) -> None:
        self.tickers = _convert_values(self.tickers, lambda ticker: str(ticker).upper())
        self.entity = self.entity or None
        self.asset_class = (self.asset_class or "").lower() or None
        self.ticker_root = (self.ticker_root or "").upper() or None
        self.isins = _convert_values(self.isins, str)
        self.bdi = _convert_values(self.bdi, BULLETIN_CODES.resolve)
        self.market = _convert_values(self.market, MARKET_TYPES.resolve)
        self.specification = _convert_values(self.specification or None, str)
        self.start_date, self.end_date = _as_date(self.start_date), _as_date(
            self.end_date
        )
        self.expiry_min, self.expiry_max = _as_date(self.expiry_min), _as_date(
            self.expiry_max
        )
        self.columns = _convert_values(self.columns, _normalize_column_name)

        if all(getattr(self, name) is None for name in SELECTORS):
            raise InvalidQueryError(
                f"a quote query needs one of: {', '.join(SELECTORS)}"
            )
        if self.asset_class not in (None, *ASSET_CLASSES):
            supported = ", ".join(ASSET_CLASSES)
            raise InvalidQueryError(
                f"unknown asset class {self.asset_class!r}; use {supported}"
            )

    @property
    def answer_columns(self) -> list[str]:
        requested = DEFAULT_COLUMNS if self.columns is None else self.columns
        with_especi = (
            self.specification or self.ticker_root or self.asset_class == "bdr"
        )
        return list(
            dict.fromkeys(
                [*KEY_COLUMNS, *requested, *(["especi"] if with_especi else [])]
            )
        )

    def conditions(self) -> Iterator[Column]:
        """Yield all filters except the entity filter, on untransformed columns for pushdown."""
        filter_values = (self.tickers, self.isins, self.bdi, self.market)
        for name, values in zip(
            ("codneg", "codisi", "codbdi", "tpmerc"), filter_values
        ):
            if values is not None:
                yield F.col(name).isin(values)
        yield from _range_predicates("data_pregao", self.start_date, self.end_date)
        yield from _range_predicates("datven", self.expiry_min, self.expiry_max)
        if self.asset_class:
            yield in_asset_class(self.asset_class)
        if self.ticker_root:
            yield F.col("codneg").startswith(self.ticker_root)
        if self.specification:
            predicates = [
                matches_specification(F.lit(pattern)) for pattern in self.specification
            ]
            yield F.array_contains(F.array(*predicates), True)


def select_quotes(quotes: DataFrame, master: DataFrame, query: QuoteQuery) -> DataFrame:
    """Return the matching quotes, unsorted. Entity lookups against the master run eagerly."""
    for pattern in query.specification or ():
        _check_pattern(quotes.sparkSession, pattern)
    for condition in (*query.conditions(), *_partition_filters(quotes, query)):
        quotes = quotes.filter(condition)

    if query.entity and query.asset_class == "options":
        quotes = quotes.filter(_entity_root_predicate(master, query))
    elif query.entity and query.tickers is None:
        quotes = _filter_by_entity_tickers(quotes, master, query)
    return quotes.select(query.answer_columns)


def as_list(values: Any) -> list:
    """Convert an iterable or a single value to a list, treating a string as a single value."""
    return (
        [values]
        if isinstance(values, str) or not isinstance(values, Iterable)
        else list(values)
    )


def _check_pattern(spark: SparkSession, pattern: str) -> None:
    """Compile the regex in the JVM so an invalid one fails on the driver, not in every task."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        raise InvalidQueryError(f"{pattern!r} is not a regular expression") from None


def _partition_filters(quotes: DataFrame, query: QuoteQuery) -> Iterator[Column]:
    """Yield partition pruning filters for the date range, since Spark cannot infer them."""
    for partitioning in QUOTE_PARTITIONINGS:
        if partitioning.column in quotes.columns:
            bounds = (
                day and partitioning.of(day)
                for day in (query.start_date, query.end_date)
            )
            yield from _range_predicates(partitioning.column, *bounds)


def _entity_root_predicate(master: DataFrame, query: QuoteQuery) -> Column:
    matches = master.filter(matches_term(query.entity))
    match_count, root = matches.agg(
        F.count("*"), ticker_root(F.min("ultimo_ticker"))
    ).first()
    root = query.ticker_root or root
    return F.col("codneg").startswith(root) if match_count and root else F.lit(False)


def _filter_by_entity_tickers(
    quotes: DataFrame, master: DataFrame, query: QuoteQuery
) -> DataFrame:
    tickers = valid_ticker_entries(master.filter(matches_term(query.entity))).select(
        "codneg"
    )
    if query.asset_class == "equity":
        tickers = tickers.filter(has_equity_format(F.col("codneg")))
    tickers = tickers.distinct()
    collected_tickers = [row.codneg for row in tickers.take(MAX_PUSHED_TICKERS + 1)]
    if len(collected_tickers) <= MAX_PUSHED_TICKERS:
        return quotes.filter(F.col("codneg").isin(collected_tickers))
    return quotes.join(stage(tickers), "codneg", "left_semi")


def _range_predicates(
    column: str, lower_bound: Any, upper_bound: Any
) -> Iterator[Column]:
    if lower_bound is not None:
        yield F.col(column) >= lower_bound
    if upper_bound is not None:
        yield F.col(column) <= upper_bound


def _convert_values(values: Any, convert: Callable[[Any], Any]) -> list | None:
    if values is None:
        return None
    return [convert(value) for value in as_list(values)]


def _as_date(value: date | str | None) -> date | None:
    try:
        return None if value is None else datetime.fromisoformat(str(value)).date()
    except ValueError:
        raise InvalidQueryError(
            f"{value!r} is not a date of the form YYYY-MM-DD"
        ) from None


def _normalize_column_name(name: str) -> str:
    if str(name).lower() not in QUOTE_COLUMNS:
        raise InvalidQueryError(f"{name!r} is not a quote column")
    return name.lower()
