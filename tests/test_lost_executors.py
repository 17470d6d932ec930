"""Test that jobs using sampled range boundaries or randomness are deterministic after executor loss."""

import pytest

from holdfast.catalog import get_all_jobs
from tests.support.results import assert_same_rows
from tests.support.stops import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["pro_periods", "stratified_split", "top_risk_fraction"]
)
def test_recomputing_lost_stages_returns_same_rows(spread_spark, awkward_dir, name):
    result_df = get_all_jobs()[name](spread_spark, awkward_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spread_spark)
    assert_same_rows(result_df, expected)
