"""Prediction of missing bulletin codes.

The model backs off through frequency tables, from ticker level to market level. Each quote gets the
most frequent code from the most specific table that matches its features.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.predicates import has_key
from quotelake.functions.tickers import ROOT_LENGTH
from quotelake.operators.joins import as_skew_join_lookup
from quotelake.workspace import checkpoint

_FEATURE_SETS = (
    ("tpmerc", "codneg"),
    ("tpmerc", "kind", "ticker_class"),
    ("tpmerc", "kind"),
    ("tpmerc",),
)


def predict_bulletin_codes(quotes: DataFrame, test_from: date) -> DataFrame:
    """Train on labelled quotes before `test_from` and return the rest with ``predicted_codbdi``."""
    columns = ["data_pregao", "codneg", "tpmerc", "especi", "codbdi"]
    quotes = quotes.filter(has_key()).select(columns)
    is_training = (F.col("data_pregao") < test_from) & F.col("codbdi").isNotNull()
    counts = _with_features(
        checkpoint(quotes.filter(is_training).groupBy(columns[1:]).count())
    )

    test_set = _with_features(quotes.filter(~is_training).distinct())
    prediction_columns = []
    for level, features in enumerate(_FEATURE_SETS):
        prediction_columns.append(f"guess_{level}")
        lookup = _get_most_frequent_codes(counts, features).toDF(
            *features, prediction_columns[-1]
        )
        test_set = test_set.join(as_skew_join_lookup(lookup), list(features), "left")
    prediction = F.coalesce(
        *prediction_columns, _get_most_frequent_codes(counts, ()).scalar()
    )
    return test_set.select(*columns, prediction.alias("predicted_codbdi"))


def compute_error_rate(predictions: DataFrame) -> DataFrame:
    """Return one row with the ``error_rate`` over predictions whose true code is known."""
    return predictions.selectExpr("avg(int(predicted_codbdi != codbdi)) AS error_rate")


def _with_features(quotes: DataFrame) -> DataFrame:
    """Add the first word of the specification, and the class number or letter after the root."""
    return quotes.withColumns(
        {
            "kind": F.substring_index("especi", " ", 1),
            "ticker_class": F.regexp_extract(
                "codneg", f"^.{{{ROOT_LENGTH}}}([0-9]+|.?)", 1
            ),
        }
    )


def _get_most_frequent_codes(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    return (
        counts.groupBy(*features, "codbdi")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*features)
        .agg(F.expr("min_by(codbdi, struct(-votes, codbdi))"))
    )
