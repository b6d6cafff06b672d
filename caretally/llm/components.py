"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretally.llm.lookups import lookup_join
from caretally.sources.parquet import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for an edge list given as two id columns.

    ``component_id`` is the smallest id in the component, and that node gets no row of its own. Each
    iteration hooks every node to its smallest neighbour and moves all edges one level up the
    resulting trees, halving their height, until only star graphs remain. The edge count never
    grows, and every iteration is materialized.
    """
    edges = _orient_edges(edge_list)
    while True:
        endpoints = edges.select(F.col("child").alias("node"), "parent").union(
            edges.select("parent", F.lit(None))
        )
        inner_nodes = stage(
            endpoints.groupBy("node")
            .agg(F.min("parent").alias("hook"), F.count("*").alias("degree"))
            .filter("hook IS NOT NULL AND degree > 1")
            .drop("degree")
        )
        if inner_nodes.isEmpty():
            return edges.toDF("doc_id", "component_id")
        for join_key in ("child", "parent"):
            edges = lookup_join(
                edges, inner_nodes.toDF(join_key, f"{join_key}_hook"), join_key, "left"
            )
        edges = _orient_edges(
            edges.selectExpr(
                "IF(child_hook < parent, child_hook, child)",
                "coalesce(parent_hook, parent)",
            )
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter("a <> b")
    return stage(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS child", "least(a, b) AS parent"
        ).distinct()
    )
