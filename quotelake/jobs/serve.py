"""Batch processing of a quote query log."""

from pyspark.sql import DataFrame

from quotelake.lake import Lake
from quotelake.market import Market
from quotelake.operators.answer_sizes import answer_sizes
from quotelake.operators.requests import validated
from quotelake.workspace import checkpoint


def compute_response_sizes(
    lake: Lake, market: Market, requests: DataFrame
) -> DataFrame:
    """Return each valid request's response size, and quarantine invalid requests with a reason."""
    requests_with_status = checkpoint(validated(requests))
    quarantine_table = lake.table(
        "quarantine/rejected_requests", "request_id bigint, status string"
    )
    quarantine_table.replace(requests_with_status.filter("status != 'ok'"))
    return answer_sizes(
        requests_with_status.filter("status = 'ok'"), market.quotes, market.master
    )
