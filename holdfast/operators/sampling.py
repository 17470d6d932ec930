"""Seeded merchant sampling and splitting, independent of row order and partitioning."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from holdfast.config import SEED
from holdfast.operators.ordered import with_row_number
from holdfast.runtime import checkpoint
from holdfast.sources.schemas import LABEL

TRAIN = "train"
TEST = "test"


def random_sort_keys(seed: int) -> list[Column]:
    """Return pseudo-random merchant sort keys. Unlike ``rand``, a hash is stable across retries."""
    return [xxhash64(lit(seed).cast("long"), "merchant_id"), col("merchant_id")]


def sample_rows(df: DataFrame, size: int = 10, seed: int = SEED) -> DataFrame:
    """Sample ``size`` merchant rows without replacement, numbered in the ``draw`` column."""
    # Each task keeps only its top rows, so the unpartitioned window sees at most ``size`` rows.
    sort_keys = random_sort_keys(seed)
    row_number = F.row_number().over(Window.orderBy(*sort_keys))
    return df.orderBy(*sort_keys).limit(size).select(row_number.alias("draw"), "*")


def repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition and sort by ``merchant_id``, then checkpoint to fix the row layout.

    MLlib samples by partition and row position, so a seeded fit is reproducible only if the layout
    is deterministic.
    """
    return checkpoint(
        df.repartition(num_partitions, "merchant_id").sortWithinPartitions(
            "merchant_id"
        )
    )


def count_labels(cohort: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in the cohort."""
    return dict(cohort.groupBy(LABEL).count().collect())


def lookup_by_label(values: Mapping[int, float]) -> Column:
    """Map each row's label to its entry in ``values``, defaulting to 0."""
    return when(col(LABEL) == 1, values.get(1, 0)).otherwise(values.get(0, 0))


def allocate_holdout_quotas(
    label_counts: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate test rows to labels by the largest remainder method; ties go to the lower label."""
    total = sum(label_counts.values())
    n_test = math.ceil(test_fraction * total)
    quotas = {label: n_test * count // total for label, count in label_counts.items()}
    by_remainder = sorted(
        label_counts, key=lambda label: (-(n_test * label_counts[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    cohort: DataFrame, test_fraction: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Add a train/test ``split`` column, holding out exactly ``label_test_rows`` rows per label."""
    quota = lookup_by_label(
        allocate_holdout_quotas(count_labels(cohort), test_fraction)
    ).cast("long")
    return with_row_number(cohort, random_sort_keys(seed), by=[LABEL]).select(
        *cohort.columns,
        quota.alias("label_test_rows"),
        when(col("position") <= quota, TEST).otherwise(TRAIN).alias("split"),
    )


def assign_stratified_folds(
    cohort: DataFrame, num_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigning each label's shuffled rows round-robin."""
    fold = (col("position") - 1) % num_folds + 1
    shuffled = with_row_number(cohort, random_sort_keys(seed), by=[LABEL])
    return shuffled.select(*cohort.columns, fold.cast("int").alias("fold"))


def compute_balanced_weights(label_counts: Mapping[int, int]) -> dict[int, float]:
    """Return class weights that give each label equal total weight and average 1 across rows."""
    return {
        label: sum(label_counts.values()) / (len(label_counts) * count)
        for label, count in label_counts.items()
    }


def with_balanced_weights(cohort: DataFrame) -> DataFrame:
    """Add a ``weight`` column with each row's balanced class weight."""
    weight = lookup_by_label(compute_balanced_weights(count_labels(cohort)))
    return cohort.withColumn("weight", weight.cast("double"))
