"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). In each iteration, every node merges into the node with the lowest hash among
itself and its neighbours. This removes a constant fraction of the nodes, even in a long chain, so
the iteration count is logarithmic and each iteration is cheaper than the last. Overhead would
dominate the final few, so a single task finishes once at most ``LAST_EDGES`` edges remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from skyledger.operators.joins import lookup
from skyledger.sources.scratch import materialize
from skyledger.sources.shipping import ship_library

LAST_EDGES = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected edges (``a``, ``b``) with its ``component`` and ``size``.

    Nodes are integers. ``component`` is the lowest node id in the component, and ``size`` is its
    node count. Self-loops are ignored.
    """
    merge_dfs = []
    edges = materialize(_normalize_edges(edges))
    while edges.count() > LAST_EDGES:
        merge_dfs.append(materialize(_merge_targets(edges, salt=len(merge_dfs))))
        for endpoint in ("a", "b"):
            remapped_df = lookup(
                edges,
                merge_dfs[-1].withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = remapped_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges))

    ship_library(edges.sparkSession)
    labels_df = (
        edges.coalesce(1)
        .groupBy()
        .applyInArrow(_compute_local_components, "node long, component long")
    )
    for merge_df in reversed(merge_dfs):
        joined_df = lookup(merge_df, labels_df.toDF("component", "final"), "component")
        labels_df = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    labels_df = materialize(labels_df)
    stats_df = labels_df.groupBy("component").agg(F.min("node"), count("*"))
    components_df = lookup(
        labels_df, stats_df.toDF("component", "lowest", "size"), "component", "inner"
    )
    return components_df.selectExpr("node", "lowest AS component", "size")


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add the edges (``a``, ``b``) to an in-memory disjoint-set forest and return each node's root.

    Nodes are indices into ``roots``, initially ``np.arange(nodes)``. A set's root is its lowest node.
    """
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = ("bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b")
    return edges.filter("a <> b").selectExpr(*sorted_endpoints).distinct()


def _merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    a_has_lower_hash = xxhash64(lit(salt), "a") < xxhash64(lit(salt), "b")
    candidates_df = edges.select(
        explode(array("a", "b")).alias("node"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("target"),
    )
    min_hash_target = min_by("target", xxhash64(lit(salt), "target"))
    return candidates_df.groupBy("node").agg(min_hash_target.alias("component"))


def _compute_local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "component": nodes[roots]})
