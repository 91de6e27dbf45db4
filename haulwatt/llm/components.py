"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatt.llm.frames import with_group_extreme
from haulwatt.sources.workspace import materialize


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return with_group_extreme(
        edges_df, "node", F.min, F.col("other"), "lowest", spread=F.col("other")
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges_df.select(F.inline(F.array(F.struct("node", "other"), reverse_edge)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours_df.select(
        F.col("other").alias("node"), F.least("node", "lowest").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges_df).select(
        source_node.alias("node"), F.col("lowest").alias("other")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("lowest"))
    )
    return (
        nodes_df.filter(
            (F.col("lowest") < F.col("node")) & (F.col("degree") > 1)
        ).count()
        == 0
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges between ``node`` and ``other``.

    Roots have no output row of their own. The number of iterations is logarithmic in the component size, no task
    holds a node's whole neighbourhood, and each iteration is checkpointed to the shared folder.
    """
    oriented_df = edges_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = materialize(
        oriented_df.filter(F.col("node") != F.col("other")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)).distinct())
    return edges_df.withColumnRenamed("other", "root")
