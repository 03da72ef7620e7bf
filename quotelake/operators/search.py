"""Search operators for the security master.

Terms are upper-cased and matched literally. A term matches an ISIN if it is a whole word of the
ticker history, a substring of the name history, or the ISIN itself.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.ordering import nulls_last_key
from quotelake.functions.text import (
    split_characters,
    contains_word,
    inner_tokens,
    leading_tokens,
)
from quotelake.operators.joins import as_skew_join_lookup
from quotelake.operators.master import LATEST_COLUMNS, MASTER_ORDER
from quotelake.workspace import stage

# Maximum join key lengths: two tickers plus their separator, and the width of a name. These
# affect only performance, since a longer term is verified in full against its candidate matches.
_MAX_KEY_TOKENS = 3
_MAX_KEY_CHARACTERS = 12

# Long histories are split into chunks of this many tokens or characters and indexed in parallel.
_CHUNK_UNITS = 2048


def matches_term(term: str) -> Column:
    """Return a predicate for the master rows that match the term."""
    term_upper = F.lit(term.upper())
    return (
        _matches_ticker_history(term_upper)
        | _matches_name_history(term_upper)
        | (F.col("codisi") == term_upper)
    )


def search(master: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Match a small list of terms in one scan, returning master rows tagged with their ``term``."""
    matched_terms = F.array(
        *(F.when(matches_term(term), term) for term in dict.fromkeys(terms))
    )
    return master.select(
        F.explode(F.array_compact(matched_terms.cast("array<string>"))).alias("term"),
        "*",
    )


def join_terms(terms: DataFrame, master: DataFrame) -> DataFrame:
    """Match any number of distinct, non-null ``term_upper`` values against the master.

    Returns each term with the ISINs that it matches, their latest attributes and the flags
    ``by_ticker``, ``by_name`` and ``by_isin``. Terms are equi-joined to an n-gram index of the
    histories, so the cost scales with the number of matches rather than terms times ISINs.
    The master is read twice and should be materialized.
    """
    term = F.col("term_upper")
    keys = _explode_search_fields(
        leading_tokens(term, _MAX_KEY_TOKENS),
        F.left(term, F.lit(_MAX_KEY_CHARACTERS)),
        term,
    )
    term_keys = terms.select(term, keys.alias("field", "key"))
    # The optimizer estimates the index to be as small as the master and would broadcast it. Force
    # a sort-merge join instead, after a semi join prunes the many n-grams that match no term.
    key_hashes = stage(
        term_keys.select(F.xxhash64("field", "key").alias("asked")).distinct()
    )
    ngrams = _build_ngram_index(master).join(
        key_hashes, F.expr("xxhash64(field, key) = asked"), "left_semi"
    )

    # Per field: true if the full term matched, false if only its prefix key did, otherwise null.
    candidates = (
        ngrams.hint("merge")
        .join(term_keys, ["key", "field"])
        .groupBy("term_upper", "codisi")
        .agg(
            *(
                F.expr(
                    f"max(IF(field = '{field}', key = term_upper, NULL)) AS by_{field}"
                )
                for field in ("ticker", "name", "isin")
            )
        )
    )

    def is_verified_match(flag_col: str, full_match: Column) -> Column:
        return F.col(flag_col).isNotNull() & (F.col(flag_col) | full_match)

    match_flags = {
        "by_ticker": is_verified_match("by_ticker", _matches_ticker_history(term)),
        "by_name": is_verified_match("by_name", _matches_name_history(term)),
        "by_isin": F.col("by_isin").isNotNull(),
    }
    # Histories can be very large, so join them only to terms that are longer than their key.
    master_lookup = master.selectExpr(
        "*", "explode(array(false, true)) AS is_long"
    ).selectExpr(
        "codisi",
        "is_long",
        *LATEST_COLUMNS,
        *(
            f"IF(is_long, {name}, '') {name}"
            for name in ("tickers_historicos", "nomes_historicos")
        ),
    )
    return (
        candidates.withColumn(
            "is_long", F.expr("by_ticker IS FALSE OR by_name IS FALSE")
        )
        .join(master_lookup, ["codisi", "is_long"])
        .withColumns(match_flags)
        .filter("by_ticker OR by_name OR by_isin")
        .select("term_upper", "codisi", *LATEST_COLUMNS, *match_flags)
    )


def first_matches(
    matches: DataFrame, term_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return each term's ``match_count`` and the `columns` of its first match in listing order."""
    first_match = F.min_by(F.struct(*columns), nulls_last_key(*MASTER_ORDER))
    return (
        matches.groupBy(term_col)
        .agg(first_match.alias("first"), F.count("*").alias("match_count"))
        .select(term_col, "first.*", "match_count")
    )


def count_search_terms(searches: DataFrame) -> DataFrame:
    """Return the ``search_count`` for each ``term_upper`` in a search log."""
    return (
        searches.filter("term IS NOT NULL")
        .groupBy(F.upper("term").alias("term_upper"))
        .agg(F.count("*").alias("search_count"))
    )


def find_search_matches(searches: DataFrame, master: DataFrame) -> DataFrame:
    """Return all matches for each logged term, with the match flags and search count."""
    terms = count_search_terms(searches)
    matches = join_terms(terms, master).select(
        "term_upper", "codisi", "ultimo_ticker", "by_ticker", "by_name", "by_isin"
    )
    return matches.join(as_skew_join_lookup(terms), "term_upper")


def resolve_searches(searches: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per logged search, with its match count and first match."""
    columns = ["codisi", *LATEST_COLUMNS]
    resolved_terms = first_matches(
        join_terms(count_search_terms(searches), master), "term_upper", columns
    )
    return (
        searches.select("search_id", F.upper("term").alias("term_upper"))
        .join(as_skew_join_lookup(resolved_terms), "term_upper", "left")
        .selectExpr("search_id", "coalesce(match_count, 0) AS match_count", *columns)
    )


def suggest_names(
    searches: DataFrame,
    master: DataFrame,
    max_distance: int = 2,
    max_suggestions: int = 3,
) -> DataFrame:
    """Suggest the closest issuer names by edit distance for each unmatched logged term.

    Uses symmetric deletion: strings within distance d become equal after deleting at most d
    characters from each, as do their n-character prefixes. Joining on deletion variants therefore
    finds every such pair with few false positives; the distance is then computed on full strings.
    """
    terms = count_search_terms(searches).select("term_upper")
    unmatched_terms = terms.subtract(
        join_terms(terms, master).select("term_upper").distinct()
    )
    names = master.select(F.explode("name_list").alias("nomres")).distinct()
    distance_window = Window.partitionBy("term_upper").orderBy(
        "edit_distance", "nomres"
    )
    return (
        _deletion_variants(unmatched_terms, "term_upper", max_distance)
        .join(
            _deletion_variants(names, "nomres", max_distance).hint("merge"), "variant"
        )
        .select("term_upper", "nomres")
        .distinct()
        .withColumn("edit_distance", F.levenshtein("term_upper", "nomres"))
        .filter(F.col("edit_distance") <= max_distance)
        .withColumn("suggestion_no", F.row_number().over(distance_window))
        .filter(F.col("suggestion_no") <= max_suggestions)
        .select("term_upper", "suggestion_no", "nomres", "edit_distance")
    )


def _build_ngram_index(master: DataFrame) -> DataFrame:
    """Return ``codisi, field, key`` for every n-gram up to the maximum key length.

    Ticker histories are tokenized into words and separators, so each n-gram starts and ends on a
    word boundary. Name histories are split into characters. Both also produce an empty n-gram,
    unlike the ISIN, which is indexed as a single token.
    """
    ticker_tokens = inner_tokens(F.col("tickers_historicos"))
    name_chars = split_characters(F.col("nomes_historicos"))
    max_length = f"IF(field = 'ticker', {_MAX_KEY_TOKENS}, {_MAX_KEY_CHARACTERS})"
    unit_count = "greatest(size(units), 1)"
    ngram_lengths = f"sequence(int(at > 1 OR field = 'isin'), least({max_length}, size(units) - at + 1))"
    return (
        master.select(
            "codisi",
            _explode_search_fields(ticker_tokens, name_chars, F.array("codisi")).alias(
                "field", "units"
            ),
        )
        .filter("field != 'ticker' OR size(units) > 0")
        .selectExpr("*", f"explode(sequence(1, {unit_count}, {_CHUNK_UNITS})) AS chunk")
        .withColumn(
            "units", F.expr(f"slice(units, chunk, {_CHUNK_UNITS} + {max_length} - 1)")
        )
        .hint("rebalance", "codisi", "chunk")
        .selectExpr(
            "*", f"explode(sequence(1, least({unit_count}, {_CHUNK_UNITS}))) AS at"
        )
        .selectExpr("*", f"explode({ngram_lengths}) AS n")
        .selectExpr("codisi", "field", "concat_ws('', slice(units, at, n)) AS key")
    )


def _deletion_variants(df: DataFrame, text_col: str, max_deletions: int) -> DataFrame:
    """Pair each string with every hashed ``variant`` of its prefix, up to `max_deletions` shorter."""
    prefix = f"left({text_col}, {_MAX_KEY_CHARACTERS + max_deletions})"
    variants = df.selectExpr(text_col, f"{prefix} AS variant", "1 AS at")
    for _ in range(max_deletions):
        # Deletions are applied left to right; the position past the end is a no-op.
        variants = variants.selectExpr(
            text_col, "variant", "explode(sequence(at, length(variant) + 1)) AS at"
        ).selectExpr(
            text_col, "overlay(variant PLACING '' FROM at FOR 1) AS variant", "at"
        )
    return variants.selectExpr(text_col, "xxhash64(variant) AS variant")


def _matches_ticker_history(term: Column) -> Column:
    return contains_word(F.col("tickers_historicos"), term)


def _matches_name_history(term: Column) -> Column:
    return F.col("nomes_historicos").contains(term)


def _explode_search_fields(ticker: Column, name: Column, isin: Column) -> Column:
    """Explode the three search fields into (field name, value) rows."""
    field_map = F.create_map(
        F.lit("ticker"), ticker, F.lit("name"), name, F.lit("isin"), isin
    )
    return F.explode(field_map)
