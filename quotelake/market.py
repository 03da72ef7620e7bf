"""The entry point for querying quotes and assets."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.functions.ordering import ascending
from quotelake.lake import Lake
from quotelake.operators.master import (
    MASTER_ORDER,
    SHARE_MARKER,
    build_master,
    current_tickers,
)
from quotelake.operators.quote_query import (
    ANSWER_ORDER,
    QuoteQuery,
    as_list,
    select_quotes,
)
from quotelake.operators.ranking import sort_with_rank
from quotelake.operators.search import first_matches, search
from quotelake.schema import MASTER_COLUMNS
from quotelake.sources.paths import escape_glob
from quotelake.workspace import checkpoint

log = logging.getLogger(__name__)


class Market:
    """A quote history with its security master. Every query returns a DataFrame.

    Use `Market.open` for a stored dataset. Given only quotes, the master is derived from them on
    demand, and code descriptions come from the exchange's own code lists.
    """

    def __init__(
        self,
        quotes: DataFrame,
        master: DataFrame | None = None,
        bulletin_codes: DataFrame | None = None,
        market_types: DataFrame | None = None,
    ):
        self.quotes = quotes
        self._stored_master = master
        self._stored_codes = {"bdi": bulletin_codes, "market": market_types}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Market":
        """Open a dataset. Raises `MissingTableError` if one of its four tables is missing."""
        lake = Lake(spark, root)
        tables = (lake.quotes, lake.master, lake.bulletin_codes, lake.market_types)
        return cls(*(table.read() for table in tables))

    @cached_property
    def master(self) -> DataFrame:
        return (
            build_master(self.quotes)
            if self._stored_master is None
            else self._stored_master
        )

    def get_quotes(self, *, ordered: bool = True, **query_args) -> DataFrame:
        """Return the quotes matching `query_args`, which are documented in `QuoteQuery`.

        Rows are sorted by ticker and session, nulls last; ``ordered=False`` skips the sort.
        """
        for name, codes in (("bdi", BULLETIN_CODES), ("market", MARKET_TYPES)):
            if (lookup_df := self._stored_codes[name]) is not None and query_args.get(
                name
            ) is not None:
                query_args[name] = codes.resolve_in(
                    lookup_df, as_list(query_args[name])
                )
        query = QuoteQuery(**query_args)
        result_df = select_quotes(
            self.quotes, self.master if query.entity else None, query
        )
        if not ordered:
            return result_df
        # The other columns make the order deterministic and let the sort split a skewed key.
        sort_order = ascending(*dict.fromkeys([*ANSWER_ORDER, *query.answer_columns]))
        # A sort reads its input twice. For a few instruments it is cheaper to shuffle their quotes
        # first than to scan the history again; for a whole market it is not.
        if query.tickers or query.entity or query.isins or query.ticker_root:
            result_df = result_df.hint("rebalance", *ANSWER_ORDER)
        return result_df.orderBy(sort_order)

    def export_quotes(self, folder: str, **query_args) -> DataFrame:
        """Write sorted results with a ``sort_rank`` to a new Parquet folder and read them back."""
        result_df = self.get_quotes(ordered=False, **query_args)
        ranked_df = sort_with_rank(result_df, ANSWER_ORDER, "sort_rank")
        ranked_df.write.parquet(folder)
        return ranked_df.sparkSession.read.schema(ranked_df.schema).parquet(
            escape_glob(folder)
        )

    def find_assets(self, *terms: str) -> DataFrame:
        """Return the assets that match each term by name, current or former ticker, or ISIN."""
        matches_df = search(self.master.select(*MASTER_COLUMNS), terms)
        return matches_df.orderBy(ascending("term", *MASTER_ORDER))

    def asset_info(self, *terms: str) -> DataFrame:
        """Return each term's first match. Logs a warning if a term has several matches or none."""
        matches_df = checkpoint(
            first_matches(search(self.master, terms), "term", MASTER_COLUMNS)
        )
        match_counts = dict(matches_df.select("term", "match_count").collect())
        for term in terms:
            if term not in match_counts:
                log.warning("no asset matches %r", term)
            elif match_counts[term] > 1:
                log.warning(
                    "%d assets match %r; taking the first", match_counts[term], term
                )
        return matches_df

    def list_tickers(self, marker: str | None = SHARE_MARKER) -> DataFrame:
        """List current tickers whose specification contains `marker`, sorted; None lists all."""
        return current_tickers(self.master, marker)
