"""Data quality rules for quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.codes import BULLETIN_CODES, MARKET_TYPES
from quotelake.functions.predicates import matching_condition_names

# Maps each rule to the SQL predicate that detects a violation. A null result is not a violation.
VIOLATION_PREDICATES = {
    "not_a_quote": "tipreg IS DISTINCT FROM 1",
    "missing_key": "data_pregao IS NULL OR codneg IS NULL OR tpmerc IS NULL",
    "missing_isin": "codisi IS NULL",
    "unlisted_code": " OR ".join(
        f"{codes.column} NOT IN {tuple(codes.descriptions)}"
        for codes in (BULLETIN_CODES, MARKET_TYPES)
    ),
    "no_close": "preult IS NULL OR preult <= 0",
    "outside_range": (
        "least(preabe, premed, preult) < premin OR greatest(preabe, premed, preult) > premax"
    ),
    "crossed_offers": "preofv > 0 AND preofc > preofv",
    "no_trading": "totneg <= 0 OR quatot <= 0 OR voltot <= 0",
}


def violating_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes that violate any rule, listing the violated rules in ``rule_names``."""
    flagged = quotes.filter(
        " OR ".join(f"({sql})" for sql in VIOLATION_PREDICATES.values())
    )
    return flagged.withColumn(
        "rule_names", F.array_compact(matching_condition_names(VIOLATION_PREDICATES))
    )


def violations_by_year(quotes: DataFrame, violations: DataFrame) -> DataFrame:
    """Count quotes and violations per year and rule, given the output of `violating_quotes`."""
    combined = quotes.select("data_pregao").unionByName(
        violations.select("data_pregao", F.explode("rule_names").alias("broken")),
        allowMissingColumns=True,
    )
    rule_counts = (
        F.expr(f"count_if(broken = '{rule}') AS {rule}")
        for rule in VIOLATION_PREDICATES
    )
    return (
        combined.groupBy(F.year("data_pregao").alias("trade_year"))
        .agg(F.expr("count_if(broken IS NULL) AS quote_count"), *rule_counts)
        .unpivot(
            ["trade_year", "quote_count"],
            list(VIOLATION_PREDICATES),
            "rule_name",
            "violation_count",
        )
        .select("trade_year", "rule_name", "quote_count", "violation_count")
    )
