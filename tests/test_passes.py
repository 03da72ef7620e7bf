"""Check the number of scans and shuffles in the physical plans of quote queries."""

import pytest

from quotelake.market import Market
from quotelake.operators.sessions import filled_closes, session_moves
from quotelake.sources.inputs import Inputs
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("operator", [session_moves, filled_closes])
def test_closes_and_trading_calendar_share_one_scan(spark, sample_dir, operator):
    result_df = operator(Inputs(spark, sample_dir).quotes())
    result_df.collect()
    final_plan = get_physical_plan(result_df, "simple").partition(
        "\n+- == Initial Plan =="
    )[0]
    assert final_plan.count("FileScan") == 1


@pytest.mark.parametrize(
    ("arguments", "shuffles"),
    [({"asset_class": "equity"}, 1), ({"tickers": ["zorv3"]}, 2)],
)
def test_only_small_results_are_repartitioned_before_sort(
    spark, sample_dir, arguments, shuffles
):
    result_df = Market(Inputs(spark, sample_dir).quotes()).get_quotes(**arguments)
    assert get_physical_plan(result_df, "simple").count("Exchange") == shuffles
