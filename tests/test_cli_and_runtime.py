"""Tests for the CLI, output directory resolution and concurrent actions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from holdfast import cli
from holdfast.catalog import get_all_jobs
from holdfast.config import FeatureConfig, TrainingConfig
from holdfast.plans.modelling.jobs import score_merchants
from holdfast.runtime import run_concurrently, resolve_output_dir, get_shared_dir


def test_list_command_prints_all_jobs(capsys):
    cli.main(["list"])
    listed_jobs = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert set(get_all_jobs()) <= listed_jobs


def test_run_command_writes_and_prints_result(spark, awkward_dir, out_dir, capsys):
    settings = ["--set", "prediction_days=[7, 14]", "--set", "pro_price=10"]
    cli.main(
        ["run", "features_by_prediction_day", awkward_dir, "--out", out_dir, *settings]
    )
    assert "prediction_day" in capsys.readouterr().out
    result_df = spark.read.parquet(f"{out_dir}/results/features_by_prediction_day")
    assert dict(result_df.groupBy("prediction_day").count().collect()) == {
        7: 60,
        14: 60,
    }


def test_settings_map_to_job_parameters_and_config_fields():
    settings = {"train_before": date(2024, 6, 1), "prediction_day": 30}
    assert cli.build_job_arguments(score_merchants, settings, "out") == {
        "out_dir": "out",
        "train_before": date(2024, 6, 1),
        "config": FeatureConfig(prediction_day=30),
    }


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "nothing", "data"], "no job named nothing"),
        (["run", "sales_gaps", "data", "--set", "seed=1"], "no setting named seed"),
        (
            ["run", "roc_auc", "data", "--set", "window_days=many"],
            "does not set a number",
        ),
        (["run", "roc_auc", "data", "--set", "window_days=0"], "must be positive"),
    ],
)
def test_invalid_arguments_are_reported_before_spark_starts(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("job", ["monthly_usage", "stream_error_bursts"])
def test_missing_table_error_includes_table_name(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="fact_app_events"):
        cli.main(["run", job, str(tmp_path)])


def test_training_config_rejects_test_fraction_of_one():
    with pytest.raises(ValueError, match="test_fraction"):
        TrainingConfig(test_fraction=1.0)


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_output_dir_defaults_to_unique_path_in_shared_storage():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "/shared/"})
    first_dir = resolve_output_dir(session, None)
    second_dir = resolve_output_dir(session, None)
    assert first_dir != second_dir and first_dir.startswith("/shared/holdfast-")
    assert resolve_output_dir(session, "/chosen") == "/chosen"


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_dir(make_fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(make_fake_session(master, {}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
