"""Connected components using union-find within each task, then distributed graph contraction."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from riskloom.session import StagedTable, stage, stage_with_size


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each item to its set's smallest member.

    By emitting (item, root) pairs, a task outputs one edge per item, however many edges it found.
    """
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_component_min(
    members_df: DataFrame, edges_df: DataFrame, value_col: str
) -> DataFrame:
    """Add a ``least`` column with the minimum of ``value_col`` in each row's connected component.

    Rows are connected if they share a ``node`` (BIGINT), or if ``edges_df`` (``node``, ``other``)
    contains a path between their nodes. A row with a null node forms its own component.
    """
    rooted_df = _replace_with_parents(
        members_df.withColumn("component", col("node")),
        "component",
        _find_roots(edges_df),
    )
    by_component = rooted_df.filter(col("component").isNotNull()).groupBy("component")
    stats_df = by_component.agg(
        F.min(value_col).alias("least"), count("*").alias("n_members")
    )
    component_mins = stage_with_size(stats_df.filter("n_members > 1").drop("n_members"))
    joined_df = rooted_df.join(component_mins.join_side, "component", "left")
    return joined_df.select(
        *members_df.columns, coalesce("least", value_col).alias("least")
    )


def _find_roots(edges_df: DataFrame) -> StagedTable:
    """Map each non-root node (``child``) to its root, the smallest node in its component.

    Each pass hooks every node to its smallest neighbour and contracts the resulting trees. Two
    passes at least halve the node count, and neighbours are only ever aggregated with ``min``.
    """
    remaining_edges = _orient_edges(edges_df)
    parents_df = remaining_edges.rows.toDF("child", "parent").limit(0)
    while remaining_edges.n_rows:
        min_neighbours_df = remaining_edges.rows.groupBy("node").agg(F.min("other"))
        forest = _compress_paths(min_neighbours_df.toDF("child", "parent"))
        parents_df = parents_df.union(forest.rows)
        remaining_edges = _orient_edges(
            _replace_with_parents(
                _replace_with_parents(remaining_edges.rows, "node", forest),
                "other",
                forest,
            )
        )
    return _compress_paths(parents_df)


def _orient_edges(edges_df: DataFrame) -> StagedTable:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return stage_with_size(edges_df.filter("node <> other").select(*endpoints))


def _replace_with_parents(
    df: DataFrame, node_col: str, forest: StagedTable
) -> DataFrame:
    """Replace each node in ``node_col`` with its parent, if any, and flag it in ``moved``."""
    parents_df = forest.join_side.toDF(node_col, "above")
    updates = {node_col: coalesce("above", node_col), "moved": col("above").isNotNull()}
    return df.join(parents_df, node_col, "left").withColumns(updates).drop("above")


def _compress_paths(parents_df: DataFrame) -> StagedTable:
    """Point every child at its root using pointer jumping. Each pass divides the depth by three."""
    forest = stage_with_size(parents_df)
    n_updated = forest.n_rows
    while n_updated:
        observation = Observation()
        compressed_df = _replace_with_parents(
            _replace_with_parents(forest.rows, "parent", forest), "parent", forest
        )
        observed_df = compressed_df.observe(
            observation, count_if("moved").alias("moved")
        )
        forest = replace(forest, rows=stage(observed_df.select("child", "parent")))
        n_updated = observation.get["moved"]
    return forest
