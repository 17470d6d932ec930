"""Flatten reply trees into linear conversations.

A prompt may have several answers, each with its own follow-ups. Every root-to-leaf path is one
possible conversation. Paths are found by pointer jumping: each self-join doubles the jump distance,
so a depth of 1,000 takes ten joins and no tree is collected into a single task. Only ids and scores
go through these joins; the texts are joined to the selected paths at the end.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    lit,
    named_struct,
    nanvl,
    nullif,
    shiftright,
    struct,
    zeroifnull,
)

from holdfast.llm.scratch import materialise
from holdfast.operators.skew import salted_join

_PATH_COLUMNS = ("tree_id", "branch", "branch_score")


def turns_to_trees(turns: DataFrame) -> DataFrame:
    """Convert a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` into single-path trees.

    Every row, including duplicates, becomes a message whose parent is the previous row. Rows are
    ordered by turn, then role, then text, with nulls last in each. Rows with a null ``conv_id``
    form one conversation.
    """
    sort_keys = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    return turns.select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        nullif(row_number - 1, lit(0)).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top ``branches`` root-to-leaf paths, or of all if ``None``.

    Messages have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. The
    result has ``tree_id``, ``branch`` (1 is best), ``branch_score``, ``turn`` (from 0),
    ``message_id``, ``role`` and ``text``.

    Paths are ranked by mean score (null counts as 0), then by descending length, then by leaf id.
    A message whose parent is null or missing is a root. Messages are deduplicated by id within a
    tree, keeping the highest score; null is treated as a valid id. Messages in or descended from a
    cycle have no root and are dropped.
    """
    score = nanvl(zeroifnull("score"), lit(0.0))
    payload = struct(score.alias("score"), "role", "text", "parent_id")
    nodes = materialise(
        messages.groupBy(_node_key("tree_id", "message_id").alias("node"))
        .agg(F.max(payload).alias("best"))
        .select("node", "best.*")
    )
    parent_key = _node_key(
        "node.tree_id", col("parent_id").cast(messages.schema["message_id"].dataType)
    )
    replies = nodes.where("parent_id IS NOT NULL").select(
        "node", "score", parent_key.alias("parent")
    )
    parent_lookup = nodes.selectExpr("node AS parent", "node AS ancestor")
    roots = nodes.where("parent_id IS NULL").select("node", "score")
    linked_replies = salted_join(replies, parent_lookup, ["parent"], "node", "left")
    initial_paths = linked_replies.unionByName(roots, allowMissingColumns=True)
    rooted_paths, jump_tables = _accumulate_to_root(
        materialise(
            initial_paths.selectExpr("node", "ancestor", "1 AS length", "score")
        )
    )

    parents = replies.select(col("parent").alias("node")).distinct()
    sort_keys = desc("branch_score"), desc("turn"), "node"
    leaves = (
        rooted_paths.join(parents, "node", "left_anti")
        .selectExpr(
            "node",
            "node.tree_id",
            "score / length AS branch_score",
            "length - 1 AS turn",
        )
        .withColumn(
            "branch",
            F.row_number().over(Window.partitionBy("tree_id").orderBy(*sort_keys)),
        )
    )
    selected_leaves = (
        leaves if branches is None else leaves.where(col("branch") <= branches)
    )
    turns = _expand_paths(materialise(selected_leaves), jump_tables).join(
        nodes.hint("merge"), "node"
    )
    return turns.select(*_PATH_COLUMNS, "turn", "node.message_id", "role", "text")


def _node_key(tree_id: str, message_id: Column | str) -> Column:
    """Build a message's join key as a struct, because struct fields are compared null-safely."""
    return named_struct(lit("tree_id"), tree_id, lit("message_id"), message_id)


def _accumulate_to_root(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Accumulate each node's path ``length`` and total ``score`` until its ``ancestor`` is null.

    Returns the nodes that reached a root, and jump tables of each node's ancestor 1, 2, 4, ...
    levels up. Only pending nodes and their ancestors enter the next join, so one deep tree adds no
    work for the others. Every join resolves at least one node unless only cycles remain.
    """
    rooted_dfs = []
    jump_tables = []
    prev_n_pending = None
    while True:
        resolved = paths.where("ancestor IS NULL")
        pending = paths.where("ancestor IS NOT NULL")
        rooted_dfs.append(resolved.where(2 * col("length") > 2 ** len(jump_tables)))
        n_pending = pending.count()
        if n_pending in (0, prev_n_pending):
            return reduce(DataFrame.unionByName, rooted_dfs), jump_tables
        jump_tables.append(pending.select("node", "ancestor"))
        ancestor_paths = paths.select(
            col("node").alias("ancestor"), struct("*").alias("above")
        )
        extended = salted_join(
            pending, ancestor_paths, ["ancestor"], spread_by="node"
        ).selectExpr(
            "node",
            "above.ancestor",
            "length + above.length AS length",
            "score + above.score AS score",
        )
        referenced_ancestors = pending.select(col("ancestor").alias("node")).distinct()
        paths = materialise(
            extended.unionByName(
                resolved.join(referenced_ancestors, "node", "left_semi")
            )
        )
        prev_n_pending = n_pending


def _expand_paths(leaves: DataFrame, jump_tables: Sequence[DataFrame]) -> DataFrame:
    """Expand each leaf into a row per ``node`` and ``turn`` on its path, longest jump first.

    A leaf is added at the longest jump that fits its depth. A node has at most one row per selected
    branch; when there are many, AQE splits the skewed join partitions.
    """
    path_nodes = leaves.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = path_nodes.unionByName(
            leaves.where(shiftright("turn", level) == 1)
        )
        stack_expr = (
            f"stack(2, node, turn, ancestor, turn - {2**level}) AS (node, turn)"
        )
        joined = path_nodes.join(jump_table, "node", "left")
        path_nodes = joined.selectExpr(*_PATH_COLUMNS, stack_expr).where("turn >= 0")
    return path_nodes.unionByName(leaves.where("turn = 0"))
