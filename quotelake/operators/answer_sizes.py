"""Result sizes for a batch of quote queries, computed without materializing the results.

Requests that differ only in date range share one *filter*. Each filter is equi-joined to the quotes
on its most selective argument, and the matches are partially aggregated in the same task into daily
totals and per-ticker day bitmaps. Every date range is then evaluated against a summary whose size
depends only on the number of dates.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.predicates import ASSET_CLASSES, matches_specification, within
from quotelake.functions.tickers import ROOT_LENGTH
from quotelake.operators.quote_query import SELECTORS
from quotelake.operators.requests import (
    date_bucket,
    date_range_buckets,
    resolve_entities,
    selects_by_entity_tickers,
    with_entity_tickers,
)
from quotelake.schema import VALUE_TOTAL_TYPE
from quotelake.session import with_setting
from quotelake.workspace import Stage, checkpoint, scratch, stage

_FILTER_ARGUMENTS = (*SELECTORS, "specification", "expiry_min", "expiry_max")
_FILTER_COLUMNS = (
    "data_pregao",
    "codneg",
    "codisi",
    "codbdi",
    "tpmerc",
    "especi",
    "datven",
)
_REQUEST_KEY = ["filter_id", "first_day", "last_day"]

# Days are counted from the Unix epoch. A null date maps to a sentinel below all real days, which
# only a fully unbounded range includes.
_NO_DAY, _LAST_DAY = -(2**32), 2**32
_DAYS_PER_WORD = 64
# Salt the summary join to avoid skew when many date ranges share a filter.
_SUMMARY_SALT_BUCKETS = 8

# Each task aggregates its quotes in memory, so the partition count scales with the input size.
_QUOTES_PER_TASK = 250_000
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SCAN_PARTITION_SIZE_CONF = "spark.sql.files.maxPartitionBytes", "16m"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"
# Filter keys are hashed into this many buckets to bound the broadcast size.
_KEY_HASH_BUCKETS = 1 << 18

# Filter-side join keys.
_FILTER_KEYS = f"""
    CASE WHEN tickers IS NOT NULL THEN transform(tickers, value -> 'ticker ' || value)
         WHEN isins IS NOT NULL THEN transform(isins, value -> 'isin ' || value)
         WHEN ticker_root IS NOT NULL THEN array('root ' || left(ticker_root, {ROOT_LENGTH}))
         WHEN bdi IS NOT NULL THEN transform(bdi, value -> 'bdi ' || value)
         WHEN market IS NOT NULL THEN transform(market, value -> 'market ' || value)
         ELSE array('class ' || asset_class)
    END
"""
_HAS_INSTRUMENT_FILTER = (
    f"coalesce(tickers, isins) IS NOT NULL OR length(ticker_root) >= {ROOT_LENGTH}"
)

# Quote-side join keys, for instrument filters and for market-wide filters.
_ISIN_KEY = "'isin ' || codisi"
_INSTRUMENT_KEYS = (
    "'ticker ' || codneg",
    _ISIN_KEY,
    f"'root ' || left(codneg, {ROOT_LENGTH})",
)
_MARKET_WIDE_KEYS = (
    *(
        f"IF(length(codneg) >= {length}, 'root ' || left(codneg, {length}), NULL)"
        for length in range(1, ROOT_LENGTH)
    ),
    "'bdi ' || codbdi",
    "'market ' || tpmerc",
    *(
        f"IF({condition}, 'class {name}', NULL)"
        for name, condition in ASSET_CLASSES.items()
    ),
)


def answer_sizes(
    requests: DataFrame, quotes: DataFrame, master: DataFrame
) -> DataFrame:
    """Return the quote count, distinct ticker count and total traded value for each request.

    `requests` must be rows marked 'ok' by the validation in `quotelake.operators.requests`.
    """
    requests = requests.selectExpr(
        "*",
        f"unhex(left(sha2(to_json(struct({', '.join(_FILTER_ARGUMENTS)})), 256), 32)) AS filter_id",
        f"coalesce(unix_date(start_date), {_NO_DAY} + int(end_date IS NOT NULL)) AS first_day",
        f"coalesce(unix_date(end_date), {_LAST_DAY}) AS last_day",
    )
    spark = quotes.sparkSession
    probes = _build_probes(checkpoint(_build_filters(requests)), master)
    partition_count = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), quotes.count() // _QUOTES_PER_TASK
    )
    with (
        scratch(spark) as materialize,
        with_setting(spark, _SHUFFLE_PARTITIONS_KEY, str(partition_count)),
        with_setting(spark, *_SCAN_PARTITION_SIZE_CONF),
        with_setting(spark, *_ADVISORY_PARTITION_SIZE_CONF),
    ):
        sizes = stage(
            _aggregate_date_ranges(
                _summarize_matches(_matches(quotes, probes, materialize)), requests
            )
        )
    return (
        requests.join(sizes, _REQUEST_KEY, "left")
        .select("request_id", "quote_count", "ticker_count", "total_voltot")
        .fillna(0, ["quote_count", "ticker_count"])
    )


def _build_filters(requests: DataFrame) -> DataFrame:
    """Return distinct filters with their overall date bounds and a flag for multiple ranges."""
    return requests.groupBy("filter_id", *_FILTER_ARGUMENTS).agg(
        F.expr(
            "IF(every(start_date IS NOT NULL), min(start_date), NULL) AS start_date"
        ),
        F.expr("IF(every(end_date IS NOT NULL), max(end_date), NULL) AS end_date"),
        F.expr(
            "min(first_day) < max(first_day) OR min(last_day) < max(last_day) AS needs_days"
        ),
    )


def _build_probes(filters: DataFrame, master: DataFrame) -> DataFrame:
    """Resolve entities and return one row per filter, join ``key`` and date bucket (``slot``)."""
    tickers, roots = resolve_entities(filters, master)
    ticker_filters = with_entity_tickers(filters, tickers).withColumn(
        "tickers", F.array("codneg")
    )
    selects_by_root = F.expr("entity IS NOT NULL AND asset_class <=> 'options'")
    root_filters = (
        filters.filter(selects_by_root)
        .join(roots, "entity")
        .withColumn("ticker_root", F.coalesce("ticker_root", "entity_root"))
        .filter("ticker_root IS NOT NULL")
    )
    return (
        filters.filter(~selects_by_entity_tickers() & ~selects_by_root)
        .unionByName(ticker_filters.select(filters.columns))
        .unionByName(root_filters.select(filters.columns))
        .withColumn("names_instruments", F.expr(f"({_HAS_INSTRUMENT_FILTER}) IS TRUE"))
        .withColumn("key", F.expr(f"explode(array_distinct({_FILTER_KEYS}))"))
        .drop("tickers", "entity")
        .withColumn("slot", F.explode(date_range_buckets()))
    )


def _matches(quotes: DataFrame, probes: DataFrame, materialize: Stage) -> DataFrame:
    """Join quotes to matching filters. Each row represents ``n`` quotes and their total ``value``.

    Including the date bucket in the join key spreads hot keys across partitions.
    """
    measures = quotes.selectExpr(*_FILTER_COLUMNS, "1L AS n", "voltot AS value")
    # There are few market-wide filters, so joining them separately rarely shuffles the quotes.
    probes = materialize(probes)
    market_probes = materialize(probes.filter("NOT names_instruments"))
    instrument_probes = probes.filter("names_instruments")
    return (
        _join_by_root(
            _prefilter_quotes(measures, instrument_probes, materialize),
            instrument_probes,
            materialize,
        )
        .unionByName(
            _join_probes(_explode_join_keys(measures, _MARKET_WIDE_KEYS), market_probes)
        )
        .filter(_residual_predicate())
    )


def _prefilter_quotes(
    measures: DataFrame, probes: DataFrame, materialize: Stage
) -> DataFrame:
    """Keep quotes that share a key hash bucket with a probe. Collisions cause false positives."""

    def hash_bucket(key: str) -> Column:
        return F.expr(f"pmod(xxhash64({key}), {_KEY_HASH_BUCKETS})")

    buckets = F.broadcast(
        materialize(probes.select(hash_bucket("key").alias("cell")).distinct())
    )
    return measures.filter(
        reduce(
            operator.or_, (hash_bucket(key).isin(buckets) for key in _INSTRUMENT_KEYS)
        )
    )


def _join_by_root(
    measures: DataFrame, probes: DataFrame, materialize: Stage
) -> DataFrame:
    """Join quotes to instrument probes, shuffling each quote once for all its join keys.

    Quotes are partitioned by ticker root and date bucket, and each probe is routed to the
    partitions that can contain its key. Thousands of filters may select the same instrument, so
    quotes are pre-aggregated by the filter columns. Skewed partitions fall back to `_join_by_key`.
    """
    # Partial and final aggregation run in the same task, so halve the rows per partition.
    partition_count = 2 * int(measures.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))

    def partition_id(ticker: str) -> Column:
        return F.expr(
            f"int(pmod(hash(left({ticker}, {ROOT_LENGTH})) + bigint(slot), {partition_count}))"
        )

    routed_quotes = measures.withColumn("slot", date_bucket()).withColumn(
        "task", partition_id("codneg")
    )
    isin_counts = materialize(
        routed_quotes.groupBy(F.expr(_ISIN_KEY).alias("key"), "slot", "task").count()
    )
    is_isin_key = F.col("key").startswith("isin ")
    symbol = "substr(key, instr(key, ' ') + 1)"
    routed_probes = materialize(
        probes.filter(is_isin_key)
        .join(isin_counts.drop("count").hint("merge"), ["key", "slot"])
        .unionByName(
            probes.filter(~is_isin_key).withColumn("task", partition_id(symbol))
        )
    )
    row_counts = isin_counts.select("task", "count").union(
        routed_probes.select("task", F.lit(1))
    )
    row_counts = row_counts.groupBy("task").agg(F.sum("count").alias("load"))
    skewed_ids = [
        row.task
        for row in row_counts.filter(F.col("load") > _QUOTES_PER_TASK).collect()
    ]
    is_skewed = F.col("task").isin(skewed_ids)

    def repartition_unskewed(df: DataFrame) -> DataFrame:
        return df.filter(~is_skewed).repartitionById(partition_count, "task")

    aggregated = (
        repartition_unskewed(routed_quotes)
        .groupBy("task", *_FILTER_COLUMNS)
        .agg(*_sum_aggregates())
    )
    filters = repartition_unskewed(routed_probes).hint("shuffle_hash")
    joined = _join_probes(
        _explode_join_keys(aggregated, _INSTRUMENT_KEYS), filters, "task"
    ).drop("task")
    return (
        joined.unionByName(
            _join_by_key(routed_quotes.filter(is_skewed), probes, materialize)
        )
        if skewed_ids
        else joined
    )


def _join_by_key(
    measures: DataFrame, probes: DataFrame, materialize: Stage
) -> DataFrame:
    """Join quotes to probes in two shuffles, allowing map-side aggregation and skew splitting."""
    aggregated = materialize(measures.groupBy(*_FILTER_COLUMNS).agg(*_sum_aggregates()))
    # Force a sort-merge join: materialized probes compress so well that even millions of rows look
    # small enough to broadcast.
    return _join_probes(
        _explode_join_keys(aggregated, _INSTRUMENT_KEYS), probes.hint("merge")
    )


def _explode_join_keys(measures: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return measures.withColumn("key", F.expr(f"explode(array({', '.join(keys)}))"))


def _join_probes(
    keyed_quotes: DataFrame, probes: DataFrame, *extra_keys: str
) -> DataFrame:
    return keyed_quotes.withColumn("slot", date_bucket()).join(
        probes, ["key", "slot", *extra_keys]
    )


def _summarize_matches(matches: DataFrame) -> DataFrame:
    """Aggregate quote count and value per filter and ``day``, and ticker count by ``previous_day``.

    A filter with a single date range needs no daily breakdown, so its day columns are null.
    """
    word_start = f"day - pmod(day, {_DAYS_PER_WORD})"
    bit_offset = f"int(pmod(day, {_DAYS_PER_WORD}))"
    # Emit two rows per match: one sets a bit in the ticker's day bitmap, and the other, with a null
    # ticker, contributes to the daily totals.
    stack_sql = f"""
        stack(2, codneg, {word_start}, shiftleft(1L, coalesce({bit_offset}, 0)), 0L, NULL,
                 NULL, day, 1L, n, value) AS (codneg, day, bits, n, value)
    """
    day = F.when(
        F.col("needs_days"), F.coalesce(F.unix_date("data_pregao"), F.lit(_NO_DAY))
    )
    previous_day = "lag(nvl2(codneg, day, NULL)) OVER (PARTITION BY filter_id, codneg ORDER BY day)"
    return (
        matches.withColumn("day", day)
        .selectExpr("filter_id", stack_sql)
        .groupBy("filter_id", "codneg", "day")
        .agg(F.bit_or("bits").alias("bits"), *_sum_aggregates())
        .repartition("filter_id", "codneg")
        .withColumn(
            "bit",
            F.expr(f"explode(sequence(0, IF(bits = 1, 0, {_DAYS_PER_WORD - 1})))"),
        )
        .filter("IF(codneg IS NULL, bit = 0, getbit(bits, bit) = 1)")
        .withColumn("day", F.expr("day + bit"))
        .withColumn("previous_day", F.expr(previous_day))
        .groupBy("filter_id", "day", "previous_day")
        .agg(F.count("codneg").alias("tickers"), *_sum_aggregates())
    )


def _aggregate_date_ranges(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute totals per distinct request. Ranges with the same start day are joined as a group.

    A ticker is counted once, on its first day in the range: the row whose previous day is null or
    before the range. At most one summary row per ticker and one per day then remain to be compared
    with the end days.
    """
    range_starts = (
        requests.groupBy("filter_id", "first_day")
        .agg(F.collect_set("last_day").alias("last_days"))
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_SUMMARY_SALT_BUCKETS - 1)))
        )
    )
    return (
        summaries.withColumn(
            "salt", F.expr(f"pmod(hash(day), {_SUMMARY_SALT_BUCKETS})")
        )
        .join(range_starts.hint("merge"), ["filter_id", "salt"])
        .filter("(day >= first_day AND previous_day < first_day) IS NOT FALSE")
        .withColumn("last_day", F.explode("last_days"))
        .filter("day IS NULL OR day <= last_day")
        .groupBy(_REQUEST_KEY)
        .agg(
            F.sum("n").alias("quote_count"),
            F.sum("tickers").alias("ticker_count"),
            F.sum("value").cast(VALUE_TOTAL_TYPE).alias("total_voltot"),
        )
    )


def _sum_aggregates() -> list[Column]:
    return [F.sum("n").alias("n"), F.sum("value").alias("value")]


def _residual_predicate() -> Column:
    asset_class_cases = " ".join(
        f"WHEN '{name}' THEN {sql}" for name, sql in ASSET_CLASSES.items()
    )
    predicates = {
        "isins": "array_contains(isins, codisi)",
        "ticker_root": "startswith(codneg, ticker_root)",
        "bdi": "array_contains(bdi, codbdi)",
        "market": "array_contains(market, tpmerc)",
        "asset_class": f"CASE asset_class {asset_class_cases} END",
    }
    return (
        within("data_pregao", "start_date", "end_date")
        & within("datven", "expiry_min", "expiry_max")
        & F.expr(
            " AND ".join(
                f"({name} IS NULL OR {sql})" for name, sql in predicates.items()
            )
        )
        & (F.isnull("specification") | F.exists("specification", matches_specification))
    )
