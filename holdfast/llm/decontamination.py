"""Detect benchmark items in documents, including copies with changed numbers, names and units.

Documents and items are normalised to templates, and their token windows are joined by hash. Aligned
windows form one occurrence of an item. A true copy substitutes the item's slots consistently: every
"Ann" is replaced by the same value. Text that only shares the phrasing does not.

Implemented entirely in Spark SQL. The benchmark's window hashes are broadcast and joined to the
corpus, so only matching windows are shuffled. A common phrase, such as "which of the following is
the best answer", does not cause a cross product of the documents and items that contain it.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from holdfast.llm.documents import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
)
from holdfast.llm.scratch import materialise
from holdfast.llm.templates import with_template
from holdfast.operators.skew import SALT_COLUMN, lookup_join, salted_join


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for contamination detection.

    An occurrence must cover ``min_tokens`` tokens of an item, or all of a shorter item, using
    windows of ``window_tokens`` tokens. An item shorter than one window is matched as a single
    window of its own length. A benchmark with more than ``broadcast_windows`` distinct windows is
    broadcast in blocks of that size, with one corpus scan per block.
    """

    window_tokens: int = 8
    min_tokens: int = 13
    min_consistency: float = 0.8
    broadcast_windows: int = 1_000_000

    @property
    def needed_tokens(self) -> Column:
        return least("item_tokens", lit(self.min_tokens))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in ``docs``.

    Each row has the ``DOCUMENT_KEY``, ``item_id``, ``item_share`` (the fraction of the item's
    tokens matched), a ``reparameterised`` flag and ``slot_consistency``. Consistency is the number
    of distinct slot values on the side with fewer, divided by the number of distinct substitutions,
    so a one-to-one mapping scores 1.
    """
    # Each inserted or deleted token slightly shifts the item's start offset in the document.
    pair_columns = [*DOCUMENT_KEY, "item_id", "item_hash", "item_tokens"]
    shift_window = Window.partitionBy(*pair_columns).orderBy("shift")
    starts_occurrence = (
        col("shift") - lag("shift").over(shift_window) > rules.window_tokens
    )
    tokens = (
        _find_window_matches(select_keyed_texts(docs), benchmark, rules)
        .withColumn("shift", col("position") - col("item_position"))
        .withColumn("opens", starts_occurrence)
        .withColumn("occurrence", count_if("opens").over(shift_window))
        .select(
            "*",
            posexplode(arrays_zip("shapes", "originals", "values")).alias("i", "token"),
        )
    )

    item_token = col("token.originals")
    doc_token = col("token.values")

    def count_distinct_in_slots(column: Column) -> Column:
        return size(collect_set(when(col("token.shapes") != item_token, column)))

    def count_covered_tokens(condition: Column) -> Column:
        """Take the lower of both sides' counts, as a window can match repetitive text many times."""
        positions = (
            when(condition, col(name) + col("i"))
            for name in ("position", "item_position")
        )
        return least(*(size(collect_set(position)) for position in positions))

    n_values = least(
        count_distinct_in_slots(item_token), count_distinct_in_slots(doc_token)
    )
    consistency = try_divide(
        n_values, count_distinct_in_slots(xxhash64(item_token, doc_token))
    )
    required_tokens = rules.needed_tokens
    is_consistent = col("slot_consistency") >= rules.min_consistency
    return (
        tokens.groupBy(*pair_columns, "occurrence")
        .agg(
            count_covered_tokens(lit(True)).alias("matched"),
            count_covered_tokens(expr("originals = values")).alias("verbatim"),
            coalesce(consistency, lit(1.0)).alias("slot_consistency"),
        )
        .where(
            (col("verbatim") >= required_tokens)
            | ((col("matched") >= required_tokens) & is_consistent)
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (col("matched") / col("item_tokens")).alias("item_share"),
            (col("verbatim") < col("matched")).alias("reparameterised"),
            "slot_consistency",
        )
    )


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Add ``item_ids``, their maximum ``item_share``, ``reparameterised`` and ``contaminated``.

    Matching ignores case, punctuation and whitespace. Null and empty texts on either side never
    match, long texts are not truncated, and duplicate rows get the same result. An item with a null
    id still marks a document as contaminated but is omitted from ``item_ids``.
    """
    per_document = (
        find_contamination(docs, benchmark, rules)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("item_share").alias("item_share"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return (
        join_on_document_key(docs, materialise(per_document))
        .withColumn("contaminated", col("item_share").isNotNull())
        .withColumn("item_ids", coalesce("item_ids", array()))
        .fillna({"item_share": 0.0, "reparameterised": False})
    )


def _find_window_matches(
    texts: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the matching windows of document-item pairs that share more than a common phrase."""
    all_item_windows = materialise(_build_item_windows(benchmark, rules.window_tokens))
    all_doc_windows = materialise(
        _find_benchmark_windows(texts, all_item_windows, rules)
    )
    item_windows, doc_windows = (
        df.where("NOT loose").drop("loose")
        for df in (all_item_windows, all_doc_windows)
    )
    loose_item_windows, loose_doc_windows = (
        df.where("loose").drop("loose") for df in (all_item_windows, all_doc_windows)
    )
    has_loose_windows = not loose_doc_windows.isEmpty()
    item_windows = materialise(
        _with_common_phrase_flag(item_windows, doc_windows, rules)
    )
    seed_matches = materialise(
        salted_join(
            doc_windows, item_windows.where("NOT stock"), ["key"], "document"
        ).drop(SALT_COLUMN)
    )

    candidate_pairs = seed_matches.select("document", "item_hash")
    common_windows = item_windows.where("stock")
    if has_loose_windows:
        candidate_pairs = materialise(
            candidate_pairs.union(
                _find_common_and_loose_pairs(
                    doc_windows, loose_doc_windows, common_windows, loose_item_windows
                )
            )
        )
    candidate_windows = salted_join(
        candidate_pairs.distinct(), common_windows, ["item_hash"], "document"
    ).drop(SALT_COLUMN)
    matches = seed_matches.unionByName(
        doc_windows.join(candidate_windows.hint("merge"), ["document", "key"])
    ).drop("stock")
    return (
        _with_loose_matches(materialise(matches), loose_doc_windows, loose_item_windows)
        if has_loose_windows
        else matches
    )


def _find_common_and_loose_pairs(
    doc_windows: DataFrame,
    loose_doc_windows: DataFrame,
    common_windows: DataFrame,
    loose_item_windows: DataFrame,
) -> DataFrame:
    """Return (``document``, ``item_hash``) pairs sharing both a common-phrase and a loose window.

    Neither kind of window yields a candidate pair alone, but together they can cover enough tokens
    to count as contamination.
    """

    def build_key_pairs(
        strict_windows: DataFrame, loose_windows: DataFrame, id_column: str
    ) -> DataFrame:
        loose_keys = loose_windows.select(
            id_column, col("key").alias("loose_key")
        ).distinct()
        return materialise(
            strict_windows.select(id_column, "key")
            .distinct()
            .join(loose_keys.hint("merge"), id_column)
        )

    doc_key_pairs = build_key_pairs(doc_windows, loose_doc_windows, "document")
    item_key_pairs = build_key_pairs(common_windows, loose_item_windows, "item_hash")
    joined = salted_join(
        doc_key_pairs, item_key_pairs, ["key", "loose_key"], "document"
    )
    return joined.select("document", "item_hash")


def _with_loose_matches(
    matches: DataFrame, loose_doc_windows: DataFrame, loose_item_windows: DataFrame
) -> DataFrame:
    """Add loose windows aligned with an existing match, as a run of slots matches at any offset."""
    alignments = matches.selectExpr(
        "document", "item_hash", "position - item_position AS shift"
    ).distinct()
    candidate_windows = (
        salted_join(alignments, loose_item_windows, ["item_hash"], "document")
        .withColumn("position", col("item_position") + col("shift"))
        .drop(SALT_COLUMN, "shift")
    )
    return matches.unionByName(
        loose_doc_windows.join(
            candidate_windows.hint("merge"), ["document", "key", "position"]
        )
    )


def _find_benchmark_windows(
    texts: DataFrame, item_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the windows of each distinct ``document`` that also occur in a benchmark item."""
    keys = materialise(item_windows.select("key").distinct())
    lengths = sorted(
        row[0] for row in item_windows.select(size("originals")).distinct().collect()
    )
    length = explode(lit(lengths or [rules.window_tokens]))
    doc_windows = _build_windows(
        with_template(texts), length, rules.window_tokens
    ).drop("shapes", "n_tokens")
    n_blocks = max(math.ceil(keys.count() / rules.broadcast_windows), 1)
    blocks = [
        keys.where(pmod("key", lit(n_blocks)) == block) for block in range(n_blocks)
    ]
    block_matches = [
        materialise(doc_windows.join(broadcast(block), "key")) for block in blocks
    ]
    deduplicated = reduce(DataFrame.unionByName, block_matches).distinct()
    return deduplicated.withColumn("document", xxhash64(*DOCUMENT_KEY))


def _with_common_phrase_flag(
    item_windows: DataFrame, doc_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the item windows found in the corpus, flagging each item's common phrase as ``stock``.

    The common phrase is the item's most frequent run of windows that is too short to count as
    contamination. Every real occurrence therefore includes at least one window outside it.
    """
    key_counts = materialise(doc_windows.groupBy("key").agg(count("*").alias("uses")))
    item_partition = Window.partitionBy("item_hash")
    max_run_offset = max(rules.min_tokens - rules.window_tokens - 1, 0)
    run_frame = item_partition.orderBy("item_position").rangeBetween(0, max_run_offset)
    phrase_start = F.max(struct("uses", "item_position")).over(item_partition)[
        "item_position"
    ]
    offset = col("item_position") - phrase_start
    return (
        lookup_join(item_windows, key_counts, "key", spread_by="item_hash")
        .withColumn("uses", F.sum("uses").over(run_frame))
        .withColumn(
            "stock",
            (offset >= 0) & (offset + rules.window_tokens < rules.needed_tokens),
        )
        .drop("uses")
    )


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(
        "item_id", xxhash64("item_id", "text").alias("item_hash"), "text"
    )
    # Names cannot be detected in an all-lowercase or all-uppercase copy, so also match unmasked.
    variants = with_template(items).unionByName(with_template(items, mask_names=False))
    column_renames = {
        "position": "item_position",
        "n_tokens": "item_tokens",
        "values": "originals",
    }
    length = least(greatest(size("values"), lit(1)), lit(window_size))
    return (
        _build_windows(variants, length, window_size)
        .withColumnsRenamed(column_renames)
        .distinct()
    )


def _build_windows(templated: DataFrame, length: Column, window_size: int) -> DataFrame:
    """Return one row per window with its ``position``, join ``key``, and template and token hashes.

    Windows have ``length`` tokens, up to ``window_size``. A window that is mostly slots, such as
    part of a table, would produce too many false matches by template, so it is keyed by its tokens
    instead. At full size it also gets a second, ``loose`` row keyed by its template, which is only
    used to extend other matches.
    """
    passthrough_columns = [
        name for name in templated.columns if name not in ("template", "tokens")
    ]
    position = col("position")
    hashed = templated.select(
        *passthrough_columns,
        transform("template", lambda token: xxhash64(token)).alias("shapes"),
        transform("tokens", lambda token: xxhash64(token)).alias("values"),
    ).withColumn("length", length)
    template_hashes, token_hashes = (
        [when(col("length") > i, col(name)[position + i]) for i in range(window_size)]
        for name in ("shapes", "values")
    )
    n_literals = sum(
        when(a == b, 1).otherwise(0)
        for a, b in zip(template_hashes, token_hashes, strict=True)
    )
    needs_loose_row = col("vague") & (col("length") == window_size)
    key = when(expr("vague AND NOT loose"), xxhash64(*token_hashes)).otherwise(
        xxhash64(*template_hashes)
    )
    last_start = size("values") - col("length")
    return (
        hashed.withColumn(
            "position", explode(when(last_start >= 0, sequence(lit(0), last_start)))
        )
        .withColumn("vague", 2 * n_literals < window_size - 2)
        .withColumn(
            "loose",
            explode(when(needs_loose_row, lit([False, True])).otherwise(lit([False]))),
        )
        .select(
            *passthrough_columns,
            size("values").alias("n_tokens"),
            "position",
            "loose",
            key.alias("key"),
            *(
                F.slice(name, position + 1, "length").alias(name)
                for name in ("shapes", "values")
            ),
        )
    )
