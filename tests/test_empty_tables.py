"""Test how built-in queries behave when there is no input data."""

import pytest

from quotelake import MissingTableError
from quotelake.plans import dimensions, streams


@pytest.mark.parametrize(
    "query", [dimensions.security_master, streams.stream_quote_upsert]
)
def test_raises_on_missing_table(spark, tmp_path, query):
    with pytest.raises(MissingTableError, match="'quote"):
        query(spark, str(tmp_path))
