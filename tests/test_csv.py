"""Tests for loading raw CSV records and exporting tables as CSV."""

import csv
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from holdfast.plans.ingestion.jobs import (
    check_constraints,
    export_raw_csv,
    load_raw_csv,
)
from holdfast.plans.scoring.jobs import scorecard_risk
from holdfast.runtime import create_small_df
from holdfast.sources.csv_files import read_csv, write_csv
from holdfast.sources.data_folder import DataFolder
from holdfast.sources.schemas import APP_EVENTS
from tests.support.folders import create_data_folder
from tests.support.results import (
    assert_same_rows,
    get_expected_result,
    to_sorted_tuples,
)

# Synthetic records, many deliberately corrupted, each paired with its expected load status.
CSV_LINES_BY_TABLE = {
    "dim_merchants": [
        (
            "merchant_id,install_date,country,acquisition_channel,industry,is_active",
            "header",
        ),
        ('"1",2024-01-05,NA, ads ,"Food, ""Drink"""', "loaded"),
        ('2,2024-01-06,"",,Toys,', "loaded"),
        ("3,,NZ,ads,Toys,1", "missing_value"),
        ("3,2024-02-30,NZ,ads,Toys,1", "malformed"),
        ("4,2024-01-07,NZ,ads,Toys,1,surplus", "malformed"),
        ("4,2024-01-07,NZ,ads,Toys,0", "loaded"),
        ("04,2024-01-08,NZ,ads,Toys,1", "duplicate_key"),
        ("#5,2024-01-07,NZ,ads,Toys,1", "malformed"),
        (",not a date,NZ,ads,Toys,1", "malformed"),
        ("", "malformed"),
    ],
    "fact_app_events": [
        ('1,3,2024-01-05,login,"{}"', "unknown_merchant"),
        ("1,1,2024-01-05,login,", "duplicate_key"),
        ('2,1,whenever,login,"{\r\n""a"": ""\\""}"', "loaded"),
        ("3,1,2024-01-05,login", "malformed"),
        ('4,1,2024-01-05,login,"cut off', "malformed"),
        ('5,1,2024-01-05,"",x', "missing_value"),
    ],
    "fact_subscription_events": [
        ("1,2,2024-01-05,cancel,,pro", "loaded"),
        ("2,2,2024-01-05,cancel,2.9e1,pro", "malformed"),
    ],
    "fact_recovered_sales_daily": [
        ("1,1,2024-01-05", "loaded"),
        ("2,1,2024-01-05,", "missing_value"),
        ("3,4,2024-01-05,-1.50", "loaded"),
        ('4,1,2024-01-05,"12,50"', "malformed"),
        ("5,1", "malformed"),
    ],
    "fact_unheard_of": [("1,1,2024-01-05,1.0", "malformed")],
}
CASES = [
    (table, line, status)
    for table, lines in CSV_LINES_BY_TABLE.items()
    for line, status in lines
]


@pytest.fixture(scope="module")
def lines_dir(tmp_path_factory):
    lines = [
        (i, f"{table}.csv", table, line) for i, (table, line, _) in enumerate(CASES)
    ]
    return create_data_folder(
        tmp_path_factory.mktemp("lines"), raw_csv_lines=lines[::-1]
    )


def test_lines_are_loaded_or_quarantined_and_reload_overwrites_output(
    spread_spark, lines_dir, empty_dir, out_dir
):
    result_df = load_raw_csv(spread_spark, lines_dir, out_dir)
    assert to_sorted_tuples(result_df, "line_id", "status") == [
        (i, case[2]) for i, case in enumerate(CASES)
    ]
    assert_same_rows(result_df, get_expected_result(lines_dir, "load_raw_csv"))

    loaded_tables = DataFolder(spread_spark, f"{out_dir}/loaded")
    assert to_sorted_tuples(loaded_tables.merchants.drop("install_date")) == [
        (1, "NA", " ads ", 'Food, "Drink"', 1),
        (2, None, None, "Toys", None),
        (4, "NZ", "ads", "Toys", 0),
    ]
    assert to_sorted_tuples(loaded_tables.app_events) == [
        (2, 1, "whenever", "login", '{\r\n"a": "\\"}')
    ]
    assert to_sorted_tuples(loaded_tables.sales, "id", "recovered_sales_nzd") == [
        (1, 0.0),
        (3, -1.5),
    ]
    assert to_sorted_tuples(
        spread_spark.read.parquet(f"{out_dir}/loaded/quarantined_lines")
    ) == [
        (i, f"{table}.csv", table, line, status)
        for i, (table, line, status) in enumerate(CASES)
        if status not in ("header", "loaded")
    ]

    load_raw_csv(spread_spark, empty_dir, out_dir)
    assert loaded_tables.merchants.count() == 0


def test_export_round_trips_through_spark_and_python_csv_readers(
    spark, tmp_path, awkward_dir, out_dir
):
    texts = [
        *(
            '"',
            '""',
            "\\",
            'a\\"b',
            "a,b",
            "\n",
            "a\r\nb",
            "\r",
            "a\rb",
            " x ",
            "\t",
            "#",
            "\0",
        ),
        *(
            "NA",
            "null",
            "\\N",
            "\ufeffx",
            "\u2028",
            "雑貨😀",
            'long "trace",\n' * 5000,
            "",
            None,
        ),
    ]
    amounts = [0.1 + 0.2, -0.0, 1e-7, 123456789.01, 1.7e308]
    data_dir = create_data_folder(
        tmp_path / "data",
        fact_app_events=[
            (i, 1, "2024-01-05", text or "", text) for i, text in enumerate(texts)
        ],
        fact_recovered_sales_daily=[
            (i, 1, "0987-06-05", amount) for i, amount in enumerate(amounts)
        ],
    )
    export_raw_csv(spark, awkward_dir, out_dir)
    exported_df = export_raw_csv(spark, data_dir, out_dir)
    assert to_sorted_tuples(exported_df) == to_sorted_tuples(
        get_expected_result(data_dir, "export_raw_csv")
    )

    (csv_path,) = Path(out_dir, "csv", "fact_app_events.csv").glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        records = list(csv.DictReader(csv_file))
    assert [record["metadata"] for record in records] == [text or "" for text in texts]


TEXT_STRATEGY = st.text(min_size=1) | st.text('\0"\\,\r\n \x1a\ufeffa', min_size=1)


@given(texts=st.lists(TEXT_STRATEGY, min_size=60))
@example(texts=['{"a":"x\0"}', '"\0', "\0\0"])
@settings(max_examples=10, deadline=None, derandomize=True)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    export_dir = str(tmp_path_factory.mktemp("export"))
    rows = [(i, 1, text, text[::-1], text) for i, text in enumerate(texts)]
    write_csv(
        create_small_df(spark, rows, APP_EVENTS.schema).coalesce(1),
        APP_EVENTS,
        export_dir,
    )
    assert to_sorted_tuples(read_csv(spark, APP_EVENTS, export_dir)) == rows


def test_jobs_accept_csv_input(spark, awkward_dir, out_dir):
    export_raw_csv(spark, awkward_dir, out_dir)
    risk_df = scorecard_risk(spark, f"{out_dir}/csv")
    assert_same_rows(risk_df, get_expected_result(awkward_dir, "scorecard_risk"))
    checks_df = check_constraints(spark, f"{out_dir}/csv").where(
        "table_name = 'dim_merchants'"
    )
    assert to_sorted_tuples(checks_df, "n_rows", "n_violations") == [(60, 0), (60, 0)]
