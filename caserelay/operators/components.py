"""Connected components of an undirected graph.

Applies randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020) until no edges remain. Each iteration merges every node into the neighbour with the
lowest hash, removing a steady fraction of the nodes in both long chains and large stars. The first
iteration orders by node ID instead, because most input components are stars centred on their
minimum node and so collapse in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from caserelay.operators.skew import salted_lookup_join, join_with_summary
from caserelay.storage.scratch import materialize


def link_by_shared_values(
    node_values: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that share the same values in ``value_cols``.

    Each ``node`` is linked to the minimum node with that value, so the edge count for a common
    value is linear rather than quadratic.
    """
    node_values = materialize(node_values.select("node", *value_cols), "holdings")
    node_bounds = node_values.groupBy(*value_cols).agg(
        F.min("node").alias("a"), F.max("node").alias("last")
    )
    shared_values = node_bounds.filter(col("a") != col("last")).drop("last")
    return salted_lookup_join(node_values, shared_values, value_cols, ["node"]).select(
        "a", col("node").alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked to another with the representative node of its ``component``."""
    contractions = []
    edges = _distinct_edges(edges)
    while not contractions or not edges.isEmpty():
        contractions.append(_assign_groups(edges, seed=len(contractions)))
        edges = _distinct_edges(_contract_edges(edges, contractions[-1]))

    labels = contractions.pop().select("node", col("group").alias("component"))
    for groups in reversed(contractions):
        group_labels = labels.withColumnRenamed("node", "group")
        joined = salted_lookup_join(groups, group_labels, ["group"], ["node"], "left")
        component = coalesce("component", "group").alias("component")
        labels = materialize(joined.select("node", component), "components")
    return labels


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct(), "edges"
    )


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's ``group`` to itself or a neighbour, whichever has the lowest sort key."""

    def sort_key(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("group")
    )
    assignments = candidates.groupBy("node").agg(
        min_by("group", sort_key("group")).alias("group"), count("*").alias("holders")
    )
    return materialize(assignments, "groups")


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their groups."""
    with_group_a = join_with_summary(
        edges, groups.toDF("a", "group_a", "holders"), "a", ["b"]
    ).drop("holders")
    with_both_groups = join_with_summary(
        with_group_a, groups.toDF("b", "group_b", "holders"), "b", ["a"]
    )
    return with_both_groups.select(col("group_a").alias("a"), col("group_b").alias("b"))
