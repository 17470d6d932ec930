"""Test lifetime value and win-back rates against hand-calculated results."""

from datetime import date, timedelta

import pytest

from holdfast.plans.retention.jobs import channel_lifetime_value, winback_rates
from tests.support.folders import create_data_folder
from tests.support.results import to_sorted_tuples


def test_new_and_old_channels_with_same_hazards_have_equal_expected_paid_days(
    spark, tmp_path
):
    old_start = date(2023, 1, 1)
    new_start = date(2025, 1, 1)
    subscriptions = [("old", old_start, 30.0, days) for days in (10, 10, 100, None)]
    subscriptions += [("young", new_start, 15.0, days) for days in (10, None)]
    billing_events = []
    for merchant_id, (_, start, price, days) in enumerate(subscriptions):
        billing_events.append((merchant_id, str(start), "upgrade", price, "pro"))
        if days:
            billing_events.append(
                (merchant_id, str(start + timedelta(days)), "cancel", price, "pro")
            )
    data_dir = create_data_folder(
        tmp_path,
        dim_merchants=[
            (n, row[1], None, row[0], None, 1) for n, row in enumerate(subscriptions)
        ],
        fact_subscription_events=[(n, *row) for n, row in enumerate(billing_events)],
    )
    paid_days = 10 + 90 / 2 + 265 / 4
    ltv_df = channel_lifetime_value(spark, data_dir)
    assert to_sorted_tuples(
        ltv_df, "acquisition_channel", "expected_paid_days", "expected_revenue"
    ) == [
        ("old", pytest.approx(paid_days), pytest.approx(paid_days)),
        ("young", pytest.approx(paid_days), pytest.approx(paid_days / 2)),
    ]


def test_winback_rates_count_merchant_once_per_cancellation_month(spark, tmp_path):
    event_types = ["upgrade", "cancel", "upgrade", "cancel"]
    billing_events = [
        (n, 1, f"2024-03-0{n}", event_type, 29.0, "pro")
        for n, event_type in enumerate(event_types, 1)
    ]
    rates_df = winback_rates(
        spark, create_data_folder(tmp_path, fact_subscription_events=billing_events)
    )
    assert to_sorted_tuples(rates_df) == [
        (date(2024, 3, 1), days, 1, 1, 1.0) for days in (30, 60, 90)
    ]
