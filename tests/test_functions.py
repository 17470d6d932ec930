"""Test column expressions against hand-written cases and Python's standard library parsers."""

import csv
import io
import json
from collections.abc import Callable, Iterable
from datetime import date, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, lit, transform

from holdfast.functions import canonical, health, timestamps
from holdfast.functions.csv_text import field_text, split_record, parse_typed_value
from holdfast.functions.json_text import extract_string_member
from holdfast.runtime import create_small_df

# Each Hypothesis example triggers a Spark job, so generate a whole batch of rows per example.
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def apply_column_function(
    spark, function: Callable[[Column], Column], values: Iterable, data_type="string"
) -> list:
    df = create_small_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_function_outputs(
    spark, function: Callable[[Column], Column], cases: dict, data_type="string"
) -> None:
    assert (
        dict(
            zip(
                cases,
                apply_column_function(spark, function, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


def test_iso_timestamps_are_normalized_to_utc_and_truncated_to_seconds(spark):
    cases = {
        "2024-03-05": datetime(2024, 3, 5),
        "2024-03-05 07:08": datetime(2024, 3, 5, 7, 8),
        "2024-03-05T07:08Z": datetime(2024, 3, 5, 7, 8),
        "2024-03-05T07:08:09": datetime(2024, 3, 5, 7, 8, 9),
        "2024-03-05 07:08:09.9999999999Z": datetime(2024, 3, 5, 7, 8, 9),
        "2024-03-05 07:08+14:59": datetime(2024, 3, 4, 16, 9),
        "2024-02-29T23:45:00.5-00:30": datetime(2024, 3, 1, 0, 15),
        "2024-09-08 00:30:00": datetime(2024, 9, 8, 0, 30),
        "1969-12-31 23:59:59.9": datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_function_outputs(spark, timestamps.normalize_timestamp, cases)


def test_invalid_timestamps_return_null(spark):
    invalid_timestamps = [
        *("", "2024", "2024-3-5", "1712345678", "now", "07:08:09", "0000-00-00", None),
        *(
            "2023-02-29",
            "2024-13-01",
            "2024-03-05 24:00:00",
            "2024-03-05 07:60",
            "2024-03-05 07",
        ),
        *(
            "2024-03-05 23:59:60",
            "2024-03-05 07:08:09.",
            "2024-03-05 07:08.5",
            "2024-03-05Z",
        ),
        *(
            "2024-03-05 07:08+15:00",
            "2024-03-05 07:08+01:60",
            "2024-03-05 07:08:09+0100",
        ),
        *(
            " 2024-03-05",
            "2024-03-05 ",
            "2024-03-05\n",
            "2024-03-05t07:08",
            "２０２４-03-05",
        ),
        *("2024-03-05 07:08:9Z", "2024-03-05 07:08:9 ", "+2024-03-05 7:08:09"),
        "2024-03-05 7:08:09.",
    ]
    assert_function_outputs(
        spark, timestamps.normalize_timestamp, dict.fromkeys(invalid_timestamps)
    )


def test_full_days_between_across_dst_transition(spark):
    end_ts = lit("2024-09-09").cast("timestamp_ntz")
    cases = {
        datetime(2024, 9, 8, 23): 0,
        datetime(2024, 9, 8): 1,
        datetime(2024, 9, 7, 0, 0, 1): 1,
    }
    assert_function_outputs(
        spark,
        lambda ts: timestamps.full_days_between(ts, end_ts),
        cases,
        "timestamp_ntz",
    )


def test_weeks_start_at_monday_midnight(spark):
    def ceil_to_monday(ts):
        return timestamps.monday_of_week(ceil(timestamps.to_fractional_weeks(ts)))

    cases = {
        datetime(2025, 1, 27): date(2025, 1, 27),
        datetime(2025, 1, 27, 0, 0, 1): date(2025, 2, 3),
    }
    assert_function_outputs(spark, ceil_to_monday, cases, "timestamp_ntz")


def test_canonical_subscription_type_uses_first_matching_rule(spark):
    cases = {
        "Trial_Cancelled": "cancel",
        "trial_upgraded": "trial_start",
        "Subscription😀Started": "upgrade_pro",
        "subscriptionStart": "subscriptionstart",
        " KÜNDIGUNG": " kÜndigung",
    }
    assert_function_outputs(spark, canonical.canonical_subscription_type, cases)


def test_canonical_app_type_uses_first_matching_rule(spark):
    cases = {
        "Dashboard_Integration_Error": "dashboard_view",
        "sms_sent>sms_failed": "sms_failed",
        "SmsFailure": "sms_failed",
        "SMS\nSENT": "sms_sent",
        "sms_fail": "sms_fail",
        "sms__sent": "sms__sent",
        "ſms_sent": "ſms_sent",
        "İNTEGRATION": "İntegration",
        "": "",
    }
    assert_function_outputs(spark, canonical.canonical_app_type, cases)


def test_plan_tiers(spark):
    cases = {
        " Professional ": "pro",
        "free+promo": "pro",
        "FREE ": "free",
        "ＰＲＯ": None,
        None: None,
    }
    assert_function_outputs(spark, canonical.plan_tier, cases)


def test_scorecard_risk_stays_within_bounds(spark):
    risks = apply_column_function(
        spark,
        lambda roi: health.scorecard_risk(roi=roi),
        [-1e308, 1.0, 1e308],
        "double",
    )
    assert risks == pytest.approx([0.95, 0.634135591, 0.03])


def extract_json_string(document: str | None, key: str) -> str | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            document or "",
            object_pairs_hook=lambda pairs: dict(pairs[::-1]),
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    value = parsed.get(key) if isinstance(parsed, dict) else None
    return value if isinstance(value, str) else None


def assert_json_extraction_matches_python(spark, documents):
    cases = {document: extract_json_string(document, "r") for document in documents}
    assert_function_outputs(spark, lambda text: extract_string_member(text, "r"), cases)


def test_extracts_only_string_members_of_valid_json_objects(spark):
    # Synthetic test data, including deliberately malformed JSON.
    documents = [
        *('{"r":"a"}', ' {\n"r" : ""} ', '{"\\u0072":"\\"\\u00e9"}', '{"R":"a"}'),
        *('{"r":5}', '{"r":"5"}', '{"r":["a"]}', '{"r":true}', '{"x":{"r":"a"}}'),
        *(
            '{"r":"a","r":"b"}',
            '{"r":1,"r":"b"}',
            '{"r":null,"r":"b"}',
            '{"x":"r","r":""}',
        ),
        *('{"r":"a","x":{"k":1,"k":2}}', '"r"', "null", '[{"r":"a"}]', '{"r":"a"'),
        *(
            '{"r":"a"} x',
            '{"r":"a"}{}',
            '{"r":"a"},{"end":""}]',
            '{"r":"a"},{}',
            '5,{"r":"a"}',
        ),
        *(
            "{'r':'a'}",
            '{"r":"a",}',
            '{"r":"a","x":NaN}',
            '{"r":"a","x":01}',
            '{"r":"a\tb"}',
            "",
        ),
        *(
            '{"x":"\\q","r":"a"}',
            '{"r":"a","x":tru}',
            '{"r":"a"/*c*/}',
            '{"r":"a","x":"\t"}',
            None,
        ),
        json.dumps({"trace": 'at "step"\n' * 20_000, "r": "deep"}),
    ]
    assert_json_extraction_matches_python(spark, documents)


@st.composite
def damaged_json(draw) -> str:
    """Generate a synthetic JSON object with at most one character inserted, deleted or replaced."""
    value_strategy = st.sampled_from(["a", "", 'q"\\', 5, None, [], {"r": "inner"}])
    text = json.dumps(
        draw(st.dictionaries(st.sampled_from("rx"), value_strategy, min_size=1))
    )
    start = draw(st.integers(0, len(text)))
    replacement = draw(st.sampled_from(["", "", *'"\\,:{}[] \t1']))
    return text[:start] + replacement + text[start + draw(st.integers(0, 1)) :]


@HYPOTHESIS_SETTINGS
@given(st.lists(damaged_json(), min_size=60, max_size=60))
def test_malformed_json_extraction_matches_python(spark, documents):
    assert_json_extraction_matches_python(spark, documents)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a,"\r\n\\ é😀', max_size=6), min_size=2, max_size=4),
        min_size=30,
    )
)
def test_split_record_round_trips_csv_writer_output(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [to_csv_line(record) for record in records]
    parsed_records = apply_column_function(
        spark, lambda text: transform(split_record(text), field_text), lines
    )
    assert parsed_records == [[field or None for field in record] for record in records]


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Synthetic, deliberately malformed CSV records.
    lines = ['1,"open', '1,a"b', '1,"a"b', '1, "a"', "1,a\nb"]
    assert_function_outputs(spark, split_record, dict.fromkeys(lines))


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("int", {"-07": -7, "2147483648": None, "+1": None, " 1": None, "1.0": None}),
        ("bigint", {str(-(2**63)): -(2**63), str(2**63): None}),
        ("double", {"-1.50": -1.5, "3": 3.0, "9" * 400: None}),
        ("double", {"1e3": None, "NaN": None, "1d": None}),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
        ),
    ],
)
def test_parse_typed_value_enforces_strict_format_and_range(spark, kind, cases):
    assert_function_outputs(spark, lambda text: parse_typed_value(text, kind), cases)
