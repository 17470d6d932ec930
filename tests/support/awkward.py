"""Generate a small, seeded synthetic dataset that consists mostly of edge cases.

Timestamps use a coarse grid, so events often tie or fall exactly on a boundary. The data is skewed:
one hot merchant has a third of the fact rows. Some fact rows have no matching merchant.
"""

import csv
import io
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import count

from holdfast.sources.schemas import STORED_TABLES

HOT_MERCHANT_ID = 1
_MERCHANT_IDS = range(1, 61)
_UNKNOWN_MERCHANT_IDS = (900, 901)

_SECOND_OFFSETS = (-1, 0, 0, 0, 1, 1800, 1801, 3600, 3601, 7200, 9000, 43200, 84600)
_DAY_OFFSETS = (
    *(-2, 0, 1, 7, 14, 15, 15, 16, 28, 29, 30, 31),
    *(42, 44, 45, 45, 46, 59, 60, 75, 89, 90, 90, 91),
)
_INVALID_TIMESTAMPS = (
    "",
    "soon",
    "2024-02-30",
    "2024-05-05 24:00:00",
    "2024-05-05 10:00+15:00",
    "2024-5-5",
)
_BILLING_TYPES = (
    *(
        "upgrade_pro",
        " UPGRADE",
        "Subscription\nStart",
        "upgrade_pro",
        "Trial",
        "trial_upgraded",
    ),
    *("cancel", "upgrade_CANCELLED", "renewal", "KÜNDIGUNG", ""),
)
_APP_TYPES = (
    *("dashboard_view", "Dashboard_Integration", "sms_sent", "SMS→Sent", "smsSent"),
    *(
        "sms_failed",
        "SmsFailure",
        "sms_sent>sms_failed",
        "integration_error",
        "INTEGRATION",
    ),
    *("sms__sent", "İNTEGRATION", ""),
)
_METADATA = (
    *(
        '{"provider":"a","reason":"busy","error":"timeout"}',
        '{"provider":"b","reason":""}',
    ),
    *(
        '{"provider":"a"}',
        '{"reason":"caf\\u00e9","error":503}',
        '{"detail":{"provider":"a"}}',
    ),
    *(
        '{\r\n "provider": "b", "error": "a \\"b\\", \\\\c"\r}',
        '{"provider":"a"} x',
        '{"provi',
    ),
    *("[]", "", None),
)
_AMOUNTS = (0.0, 0.01, 1.25, 7.25, 14.5, 29.0, -3.5)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for the stored and staged tables and raw CSV lines, keyed by table name."""
    rng = random.Random(seed)
    install_dates = {
        merchant_id: date(2024, 2, 1) + timedelta(days=rng.randrange(340))
        for merchant_id in (*_MERCHANT_IDS, *_UNKNOWN_MERCHANT_IDS, 70, 71)
    }

    def sample_merchant_id() -> int:
        return (
            HOT_MERCHANT_ID if rng.random() < 1 / 3 else rng.choice(list(install_dates))
        )

    def sample_date(merchant_id: int) -> date:
        offset = rng.choice(_DAY_OFFSETS) if rng.random() < 0.8 else rng.randrange(400)
        return install_dates[merchant_id] + timedelta(days=offset)

    def sample_timestamp_str(merchant_id: int) -> str:
        day_start = datetime.combine(sample_date(merchant_id), datetime.min.time())
        timestamp = day_start + timedelta(seconds=rng.choice(_SECOND_OFFSETS))
        format_variants = (
            f"{timestamp:%Y-%m-%dT%H:%M:%S}.999Z",
            f"{timestamp + timedelta(hours=13):%Y-%m-%dT%H:%M:%S}+13:00",
            f"{timestamp - timedelta(minutes=30):%Y-%m-%d %H:%M}-00:30",
            f"{timestamp:%Y-%m-%d}",
            rng.choice(_INVALID_TIMESTAMPS),
        )
        return rng.choice(format_variants) if rng.random() < 0.4 else str(timestamp)

    def build_merchant_row(merchant_id: int) -> tuple:
        return (
            merchant_id,
            install_dates[merchant_id],
            rng.choice(("NZ", "nz", "NA", None)),
            rng.choice(("partner", "None", "ads ", None)),
            rng.choice(("Toys", '12" Records, Used', "雑貨", "😀", "～", "", None)),
            rng.choice((1, 0, None)),
        )

    def build_billing_row(key: int) -> tuple:
        merchant_id = sample_merchant_id()
        price = rng.choice((29.0, 14.5, 0.0, None))
        plan = rng.choice(("PRO", "free", "ＰＲＯ", None))
        return (
            key,
            merchant_id,
            sample_timestamp_str(merchant_id),
            rng.choice(_BILLING_TYPES),
            price,
            plan,
        )

    def build_app_row(key: int) -> tuple:
        merchant_id = sample_merchant_id()
        return (
            key,
            merchant_id,
            sample_timestamp_str(merchant_id),
            rng.choice(_APP_TYPES),
            rng.choice(_METADATA),
        )

    def build_sales_row(key: int) -> tuple:
        merchant_id = sample_merchant_id()
        return key, merchant_id, sample_date(merchant_id), rng.choice(_AMOUNTS)

    def shuffle_even_keys(size: int) -> list[int]:
        return rng.sample(range(0, 2 * size, 2), size)

    delivery_ids = count()

    def to_staged_rows(rows: list[tuple]) -> list[tuple]:
        deliveries = []
        for row in rows:
            received_at = datetime(2024, 6, 1) + timedelta(days=30 * rng.randrange(9))
            values = [None if rng.random() < 0.05 else value for value in row]
            deliveries += [(next(delivery_ids), received_at, *values)] * rng.choice(
                (1, 1, 1, 2)
            )
        return rng.sample(deliveries, len(deliveries))

    merchants = [build_merchant_row(merchant_id) for merchant_id in _MERCHANT_IDS]
    events = [build_app_row(key) for key in shuffle_even_keys(4000)]
    duplicate_events = [
        (rng.randrange(1, 8000, 2), *event[1:4], "again") for event in events[:80]
    ]
    merchant_versions = [
        build_merchant_row(rng.choice((1, 2, 3, 4, 70, 71))) for _ in range(20)
    ] + merchants[8:12]
    tables = {
        "dim_merchants": merchants,
        "fact_subscription_events": [
            build_billing_row(key) for key in shuffle_even_keys(600)
        ],
        "fact_app_events": events,
        "fact_recovered_sales_daily": [
            build_sales_row(key) for key in shuffle_even_keys(1200)
        ],
        "staged_merchants": to_staged_rows(merchant_versions),
        "staged_subscription_events": to_staged_rows(
            [build_billing_row(rng.randrange(60)) for _ in range(60)]
        ),
        "staged_app_events": to_staged_rows(
            [build_app_row(rng.randrange(90)) for _ in range(90)] + duplicate_events
        ),
        "staged_recovered_sales": to_staged_rows(
            [build_sales_row(rng.randrange(60)) for _ in range(60)]
        ),
    }
    lines = [
        (f"{spec.name}.csv", spec.name, _to_csv_line(rng, row))
        for spec in STORED_TABLES
        for row in (spec.columns, *rng.choices(tables[spec.name], k=120))
    ]
    return tables | {
        "raw_csv_lines": [
            (line_number, *line) for line_number, line in enumerate(lines)
        ]
    }


def _to_csv_line(rng: random.Random, row: Iterable) -> str:
    """Serialise a row as a CSV record, often deliberately truncating or corrupting it."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(row)
    line = buffer.getvalue().removesuffix("\r\n")
    position = rng.randrange(len(line))
    corrupted = (
        line[:position] + rng.choice(('"', ",", " ", "-", "")) + line[position + 1 :]
    )
    return rng.choice((line, line, corrupted, line[:position], line.rpartition(",")[0]))
