"""Mix sources according to target weights, producing shards of fixed-length word blocks.

Each source's documents are concatenated in a seeded order and split into blocks. Every output
shard samples its number of blocks per source from a multinomial distribution. A source's draws are
numbered consecutively across shards, and a per-epoch pseudorandom permutation maps each draw number
to a block index, so blocks are sampled without replacement within an epoch. The plan holds only
numeric data until the final join on block index, and any shard can be rebuilt from the seed.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from holdfast.llm.documents import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    find_all_matches,
    null_to_empty,
)
from holdfast.llm.permutations import permute
from holdfast.llm.scratch import get_shuffle_partitions, materialise
from holdfast.operators.ordered import SLICE_COLUMN, with_cumulative_aggregates
from holdfast.runtime import nested_literal, create_small_df

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

_SLICES_PER_PARTITION = 16
_SHARDS_PER_SLICE = 4096
_BLOCK_COLUMNS = ("shard", "slot", "source", "epoch", "block", "n_words")


@dataclass(frozen=True)
class MixRules:
    """Configuration for source mixing.

    The mix targets ``volume`` times the corpus word count and uses each source at most
    ``max_epochs`` times. The source table is broadcast, so exceeding ``max_sources`` is an error.
    """

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0
    max_sources: int = 100_000


@dataclass(frozen=True)
class MixPlan:
    """Document layout and block assignments for a mix.

    ``layout`` holds each document's word ``offset`` within its source. ``slots`` maps each
    ``shard`` and ``slot`` to a ``source_index``, ``block``, ``epoch`` and word count ``n_words``.
    """

    layout: DataFrame
    slots: DataFrame
    block_words: int

    def blocks(self) -> DataFrame:
        """Return one row per ``shard`` and ``slot`` with its passages' ``doc_ids`` and ``texts``.

        Whitespace within passages is preserved. Only a source's last block and its last draw may
        have fewer than ``block_words`` words.
        """
        return self._packed().selectExpr(
            *_BLOCK_COLUMNS, "passages.doc_id AS doc_ids", "passages.text AS texts"
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words ``taken``, with its source's size and target.

        This builds the blocks and computes ``taken`` by counting the words in their passages.
        """
        # IDs may be null or duplicated, so identify documents by their position in the layout.
        join_keys = ["source_index", SLICE_COLUMN, "rank"]
        word_counts = (
            self._packed(SLICE_COLUMN, "rank")
            .select("source_index", inline("passages"))
            .groupBy(*join_keys)
            .agg(F.sum(regexp_count("text", lit(WORD_PATTERN))).alias("taken"))
        )
        return (
            self.layout.join(word_counts.hint("merge"), join_keys, "left")
            .select("doc_id", "size", "source_size", "target", "taken", "source")
            .fillna({"taken": 0})
        )

    def _packed(self, *extra_cols: str) -> DataFrame:
        """Collect each slot's ``passages`` in order, including ``extra_cols`` from the layout."""
        start, end = self._passage_bounds()
        words = F.slice("words", start - col("offset") + 1, end - start)
        passages = (
            self.layout.where("size > 0")
            .withColumn("words", _spaced_words("text"))
            .withColumn("block", explode(self._blocks_spanned()))
            .select(
                "source_index",
                "block",
                "source",
                "doc_id",
                *extra_cols,
                (start % self.block_words).alias("start"),
                (end - start).alias("size"),
                array_join(words, "").alias("text"),
            )
        )
        max_words = col("n_words") - col("start")
        truncated = array_join(F.slice(_spaced_words("text"), 1, max_words), "")
        text = when(col("size") > max_words, truncated).otherwise(col("text"))
        passage = struct("start", "doc_id", text.alias("text"), *extra_cols)
        return (
            passages.join(self.slots, ["source_index", "block"])
            .where(max_words > 0)
            .groupBy("source_index", *_BLOCK_COLUMNS)
            .agg(sort_array(collect_list(passage)).alias("passages"))
        )

    def _blocks_spanned(self) -> Column:
        block_size = self.block_words
        return expr(
            f"sequence(offset div {block_size}, (offset + size - 1) div {block_size})"
        )

    def _passage_bounds(self) -> tuple[Column, Column]:
        """Return the source-relative start and end of a document's overlap with a ``block``."""
        offset = col("offset")
        block_start = col("block") * self.block_words
        end = least(offset + col("size"), block_start + self.block_words)
        return greatest(offset, block_start), end


def plan_mix(
    docs: DataFrame, weights: Weights, rules: MixRules = MixRules()
) -> MixPlan:
    """Plan a document mix that meets the target word count of every ``source`` exactly.

    ``weights`` is either a mapping from source to weight (0 if absent) or a function that receives
    all sources, sorted by code point with null last. Null is treated as a regular source. Null and
    empty texts are skipped, long texts span multiple blocks, and duplicate rows count as separate
    documents. The result depends only on the rows, the weights and the rules.
    """
    # Slices are ranges of the seeded sort key, so the slice count does not affect the order.
    slice_bits = (_SLICES_PER_PARTITION * get_shuffle_partitions(docs)).bit_length()
    sort_key = xxhash64(lit(rules.seed), "doc_id", "text")
    sized_docs = docs.select(
        "doc_id",
        "text",
        struct(col("source").cast("string").alias("name")).alias("origin"),
        regexp_count(null_to_empty("text"), lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        sort_key.alias("lot"),
        shiftright(sort_key, 64 - slice_bits).alias(SLICE_COLUMN),
    )
    slices = materialise(
        sized_docs.groupBy("origin", SLICE_COLUMN).agg(F.sum("size").alias("words"))
    )
    names, sizes = _collect_source_sizes(slices, rules.max_sources)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    caps = [rules.max_epochs * size for size in sizes]
    targets = allocate_capped_targets(source_weights, caps, rules.volume * sum(sizes))
    sources = create_small_df(
        docs.sparkSession,
        zip(range(len(names)), names, sizes, targets, strict=True),
        "source_index int, source string, source_size long, target double",
    )

    slice_end = F.sum("words").over(Window.partitionBy("origin").orderBy(SLICE_COLUMN))
    slice_offsets = slices.withColumn("slice_start", slice_end - col("words")).join(
        broadcast(sources), col("origin.name").eqNullSafe(col("source"))
    )
    slice_window = Window.partitionBy("origin", SLICE_COLUMN).orderBy("lot", "doc_id")
    running_total = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    layout = sized_docs.join(slice_offsets, ["origin", SLICE_COLUMN]).withColumns(
        {
            "offset": col("slice_start") + running_total - col("size"),
            "rank": row_number().over(slice_window),
        }
    )
    return MixPlan(
        layout,
        _build_slots(docs.sparkSession, sizes, targets, rules),
        rules.block_words,
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, cycling weights 3, 1, 2 over the sorted sources."""

    def cycle_weights(sources: Sequence[Source]) -> list[int]:
        return list(itertools.islice(itertools.cycle((3, 1, 2)), len(sources)))

    return plan_mix(docs, cycle_weights, MixRules(volume=1.5, max_epochs=2))


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    targets = [0.0] * len(caps)
    active_sources = sorted(
        (i for i, w in enumerate(weights) if w), key=lambda i: caps[i] / weights[i]
    )
    remaining_weights = np.cumsum([weights[i] for i in reversed(active_sources)])[::-1]
    for source, remaining_weight in zip(active_sources, remaining_weights, strict=True):
        targets[source] = float(
            min(caps[source], total * weights[source] / remaining_weight)
        )
        total -= targets[source]
    return targets


def _spaced_words(text: str) -> Column:
    return find_all_matches(text, f"{WORD_PATTERN}{WHITESPACE_PATTERN}*")


def _collect_source_sizes(
    slices: DataFrame, max_sources: int
) -> tuple[list[Source], list[int]]:
    rows = slices.groupBy("origin.name").sum("words").limit(max_sources + 1).collect()
    if len(rows) > max_sources:
        raise ValueError(f"source has more than max_sources={max_sources} values")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    return [name for name, _ in rows], [size for _, size in rows]


def _build_slots(
    spark: SparkSession, sizes: Sequence[int], targets: Sequence[float], rules: MixRules
) -> DataFrame:
    block_size = rules.block_words
    quotas = [round(target) for target in targets]
    n_draws = [
        (
            quota // size * -(-size // block_size) + -(-(quota % size) // block_size)
            if size
            else 0
        )
        for size, quota in zip(sizes, quotas, strict=True)
    ]

    @arrow_udf("long")
    def permute_udf(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
        return pa.array(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    # A partial final block stays last in its epoch, so the number of words already drawn can be
    # derived from the draw number.
    n_blocks = f"((size + {block_size - 1}) div {block_size})"
    key = xxhash64(lit(rules.seed), "source_index", "epoch")
    remaining_words = f"quota - epoch * size - turn * {block_size}"
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(key, "turn"), "source_index", "draw"
    )
    return materialise(
        _compute_shard_counts(spark, n_draws, rules)
        .select(
            "shard",
            "source_index",
            _lookup_by_source(sizes).alias("size"),
            _lookup_by_source(quotas).alias("quota"),
            expr("explode(sequence(first_draw, first_draw + draws - 1)) AS draw"),
        )
        .selectExpr("*", f"draw div {n_blocks} AS epoch", f"draw % {n_blocks} AS turn")
        .withColumn("block", permute_udf("turn", expr(f"size div {block_size}"), key))
        .select(
            "shard",
            (row_number().over(shard_window) - 1).alias("slot"),
            "source_index",
            "epoch",
            "block",
            expr(
                f"least({block_size}, size - block * {block_size}, {remaining_words}) AS n_words"
            ),
        )
    )


def _compute_shard_counts(
    spark: SparkSession, n_draws: Sequence[int], rules: MixRules
) -> DataFrame:
    """Compute the ``draws`` count and ``first_draw`` index per ``shard`` and ``source_index``.

    Unconstrained sampling would miss the targets because of sampling variance. Each source is
    therefore capped at its target, and further shards are sampled in proportion to the shortfall,
    which shrinks to about its square root each round. The last shard receives the remainder.
    """
    drawn = np.zeros(len(n_draws), np.int64)
    round_dfs, first_shard = [], 0
    while (remaining := np.array(n_draws, np.int64) - drawn).sum() > rules.shard_blocks:
        n_shards = int(remaining.sum()) // rules.shard_blocks
        counts = _sample_multinomial(
            spark.range(first_shard, first_shard + n_shards), remaining, rules
        )
        sliced = counts.withColumn(SLICE_COLUMN, expr(f"shard div {_SHARDS_PER_SLICE}"))
        first_draw = _lookup_by_source(drawn.tolist()) + col("draws_before")
        round_dfs.append(
            materialise(
                with_cumulative_aggregates(
                    sliced, ["source_index"], ["shard"], {"draws": col("draws")}
                )
                .select(
                    "shard",
                    "source_index",
                    first_draw.alias("first_draw"),
                    least("draws", _lookup_by_source(n_draws) - first_draw).alias(
                        "draws"
                    ),
                )
                .where("draws > 0")
            )
        )
        for source, draws in (
            round_dfs[-1].groupBy("source_index").sum("draws").collect()
        ):
            drawn[source] += draws
        first_shard += n_shards

    last_shard_rows = [
        (first_shard, source, drawn[source], remaining[source])
        for source in remaining.nonzero()[0]
    ]
    counts = create_small_df(
        spark,
        last_shard_rows,
        "shard long, source_index int, first_draw long, draws long",
    )
    for round_df in round_dfs:
        counts = counts.unionByName(round_df)
    return counts


def _sample_multinomial(
    shards: DataFrame, weights: np.ndarray, rules: MixRules
) -> DataFrame:
    seed = rules.seed % 2**64
    shard_blocks = rules.shard_blocks
    probs = weights / weights.sum()

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                counts = np.random.default_rng([seed, shard]).multinomial(
                    shard_blocks, probs
                )
                sources = np.flatnonzero(counts).astype(np.int32)
                columns = [np.full(len(sources), shard), sources, counts[sources]]
                yield pa.record_batch(columns, ["shard", "source_index", "draws"])

    return shards.mapInArrow(sample_counts, "shard long, source_index int, draws long")


def _lookup_by_source(values: Sequence[int]) -> Column:
    return nested_literal(list(values), "array<long>")[col("source_index")]
