"""Connected components (union-find) over an edge list, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from demandcast.llm.staging import staged


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node, where the root is the smallest node in its component.

    ``input_edges`` has two columns of node ids. Each iteration hooks every node to its smallest neighbour and
    applies pointer jumping, while all other edges are rewired to the parents of their endpoints. Path lengths
    halve, so the iteration count is logarithmic, and high-degree nodes are only ever aggregated or joined.
    """
    edges = _orient_edges(input_edges, *map(col, input_edges.columns), moved=lit(True))
    parents = edges.select("node", col("root").alias("parent"))
    while not edges.filter("moved").isEmpty():
        parents = staged(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "parents"
        )
        root_parents = parents.select(
            col("node").alias("root"), col("parent").alias("above")
        )
        edges_with_parents = edges.join(parents, "node").join(
            root_parents, "root", "left"
        )
        is_parent_edge = col("root") == col("parent")
        edges = _orient_edges(
            edges_with_parents,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above", "root"),
            moved=~is_parent_edge | col("above").isNotNull(),
        )
    return parents.withColumnRenamed("parent", "root")


def add_component_root(
    df: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the component root of ``node_col``, defaulting to the node itself."""
    roots = components.select(
        col("node").alias(node_col), col("root").alias(output_col)
    )
    return df.join(roots, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, *, moved: Column
) -> DataFrame:
    """Direct each edge from its larger to its smaller endpoint, dropping self-loops. The edge count never grows."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return staged(
        df.filter(src != dst).select(*endpoints, moved.alias("moved")), "links"
    )
