"""Test that mrr_at_risk partitions its merchant join. All merchants are synthetic."""

import pytest

from holdfast.plans.modelling.jobs import mrr_at_risk
from holdfast.sources import sizing
from tests.support.folders import create_data_folder


def test_large_merchant_table_is_not_broadcast(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8 << 10)
    data_dir = create_data_folder(
        tmp_path,
        dim_merchants=[
            (n, "2024-01-01", None, "ads", None, 1) for n in range(1, 6_000)
        ],
        fact_subscription_events=[
            *((n, n, "2024-10-01", "upgrade", 29.0, "pro") for n in range(40)),
            *((100 + n, n, "2024-12-15", "cancel", None, None) for n in range(20, 40)),
        ],
    )
    mrr_df = mrr_at_risk(spark, data_dir)
    rows_by_channel = {row.acquisition_channel: row for row in mrr_df.collect()}
    assert {channel: row.mrr for channel, row in rows_by_channel.items()} == {
        "ads": 19 * 29.0,
        None: 29.0,
    }
    loss_per_merchant = rows_by_channel[None].expected_lost_mrr
    assert loss_per_merchant > 0 and rows_by_channel[
        "ads"
    ].expected_lost_mrr == pytest.approx(19 * loss_per_merchant)
    mrr_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
