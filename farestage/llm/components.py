"""Distributed connected components of an edge list. No component is collected on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
)

from farestage.scratch import LoopScratch, materialize


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` of edges ``a``, ``b`` to its ``root``, the smallest node in its component.

    Root nodes get no row of their own. Each iteration hooks every node to its smallest neighbour,
    shortcuts it to that neighbour's parent, and moves its other edges to the parents (Liu and
    Tarjan, 2019). The edge count never grows, and each iteration halves the depth of a chain.
    """
    oriented_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges_df = oriented_df.filter(col("node") != col("root"))
    scratch = LoopScratch(pairs_df.sparkSession)
    while True:
        with scratch.step():
            edges_df = materialize(edges_df)
            parents_df = materialize(_find_parents(edges_df))
        if parents_df.filter(~col("is_leaf")).count() == 0:
            return parents_df.select("node", col("parent").alias("root"))
        edges_df = _contract_edges(edges_df, parents_df.drop("is_leaf"))


def merge_components(roots_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Update a :func:`find_connected_components` result with new edges between its roots."""
    new_roots_df = find_connected_components(pairs_df)
    joined_df = roots_df.join(new_roots_df.toDF("root", "above"), "root", "left")
    return new_roots_df.union(joined_df.select("node", coalesce("above", "root")))


def with_root(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    return df.join(roots_df, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_parents(edges_df: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour as its parent, if smaller than it, and flag leaves."""
    node, root = col("node"), col("root")
    directions = (
        struct(a.alias("node"), b.alias("other"))
        for a, b in ((node, root), (root, node))
    )
    return (
        edges_df.select(inline(array(*directions)))
        .groupBy("node")
        .agg(
            F.min("other").alias("parent"),
            (F.min("other") == F.max("other")).alias("is_leaf"),
        )
        .filter(col("parent") < node)
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    joined_df = edges_df.join(parents_df, "node").join(
        parents_df.toDF("root", "above"), "root", "left"
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    return joined_df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
