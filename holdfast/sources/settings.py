"""Persist the settings used to produce an output, so it is never reused with different ones."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from holdfast.sources.files import exists, read_text, write_text

# Spark's readers skip files whose names start with an underscore.
_SETTINGS_FILE = "_settings.json"


def check_settings(
    spark: SparkSession, directory: str, settings: Mapping[str, Any]
) -> bool:
    """Return whether ``directory`` has saved settings. Raise ``ValueError`` on a mismatch."""
    path = f"{directory}/{_SETTINGS_FILE}"
    # An interrupted write can leave the file empty, but in that case no output exists yet.
    saved_settings = json.loads(exists(spark, path) and read_text(spark, path) or "{}")
    mismatches = [
        f"{name}={value}"
        for name, value in saved_settings.items()
        if settings.get(name) != value
    ]
    if mismatches:
        raise ValueError(
            f"{directory} was made with {', '.join(mismatches)}; use those or a new folder"
        )
    return bool(saved_settings)


def save_or_check_settings(
    spark: SparkSession, directory: str, settings: Mapping[str, Any]
) -> None:
    """Save ``settings`` in ``directory``, or validate them against those already saved."""
    if not check_settings(spark, directory, settings):
        write_text(
            spark, f"{directory}/{_SETTINGS_FILE}", json.dumps(settings, indent=2)
        )
