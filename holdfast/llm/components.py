"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr

from holdfast.llm.scratch import materialise
from holdfast.operators.skew import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given edges between ``node`` and ``other``.

    A component is identified by its minimum node, which is omitted from the output. Path lengths
    shrink geometrically, and no step collects all of a node's neighbours in a single task.
    """
    edges = materialise(_orient_edges(input_edges, "node", "other"))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.toDF("node", "component")


def _orient_edges(df: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct edges directed from the ``high`` to the ``low`` node, without self-loops."""
    pairs = df.select(src, dst).toDF("a", "b").where("a != b")
    return pairs.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, "low", spread_by="high", how="left")
    return _orient_edges(joined, "high", coalesce("least", "low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_neighbours(edges), "high", spread_by="low")
    return _orient_edges(joined, expr("if(low = least, high, low)"), "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    is_unconverged = bool_or("points_down") & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .where("tangled")
        .count()
        == 0
    )
