"""Repeated aggregation over numeric columns, for iterative fits that need matrix-valued sums."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdfast.runtime import checkpoint

# Partial sums are tree-aggregated on the executors until they fit this limit or only one remains.
MAX_COLLECTED_BYTES = 8 << 20

Statistic = Callable[[np.ndarray], np.ndarray]


class NumericRows:
    """Numeric rows packed once into checkpointed matrix blocks, with nulls stored as NaN.

    Each pass then transfers a few large blocks to Python instead of converting every row again.
    """

    def __init__(self, df: DataFrame) -> None:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = batch.to_tensor(null_to_nan=True).to_numpy()
                yield pa.record_batch({"block": [matrix.tobytes()]})

        doubles_df = df.selectExpr(
            *(f"double({name}) AS {name}" for name in df.columns)
        )
        self._width = len(df.columns)
        self._blocks = checkpoint(doubles_df.mapInArrow(pack_batches, "block binary"))
        self._partitions = self._blocks.rdd.getNumPartitions()

    def total(self, statistic: Statistic, size: int) -> np.ndarray:
        """Sum ``statistic``, which returns a vector of length ``size``, over all blocks.

        Pass a nested function that uses only NumPy and local values. It is then pickled by value,
        so executors do not need this package installed.
        """
        sums_df = _sum_per_partition(self._blocks, self._width, statistic, size)
        n_partitions = self._partitions
        while n_partitions > 1 and n_partitions * size * 8 > MAX_COLLECTED_BYTES:
            n_partitions = math.isqrt(n_partitions)
            sums_df = _sum_per_partition(
                sums_df.repartition(n_partitions), size, np.ravel, size
            )
        return sum(
            (np.frombuffer(row.block) for row in sums_df.collect()), np.zeros(size)
        )


def _sum_per_partition(
    blocks_df: DataFrame, n_cols: int, statistic: Statistic, size: int
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for block in batch["block"]:
                total += statistic(np.frombuffer(block.as_py()).reshape(-1, n_cols))
        yield pa.record_batch({"block": [total.tobytes()]})

    return blocks_df.mapInArrow(sum_batches, "block binary")
