"""Local and distributed connected components for graphs with integer vertex ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from tillroll.llm.documents import join_on_integer_key
from tillroll.operators.joins import Lookup, build_lookup
from tillroll.runtime.scratch import checkpoint_with_metrics

_NARROW_ROWS_PER_TASK = 1_000_000


def in_few_tasks(narrow_df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce to no more partitions than ``row_count`` narrow rows of ids need.

    The session's partition count is tuned for text, and each partition costs a task and a file per
    iteration.
    """
    parallelism = narrow_df.sparkSession.sparkContext.defaultParallelism
    return narrow_df.coalesce(max(parallelism, row_count // _NARROW_ROWS_PER_TASK))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a minimal equivalent set, linking each id to its component's minimum id."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(ids))
    return ids[is_leaf], ids[roots[is_leaf]]


def _with_parent(edges: DataFrame, parents: Lookup, vertex_col: str) -> DataFrame:
    parent_col = f"{vertex_col}_parent"
    joined = join_on_integer_key(
        edges,
        parents.narrowed(lambda df: df.toDF(vertex_col, parent_col)),
        vertex_col,
        "left",
    )
    return joined.withColumn(parent_col, coalesce(parent_col, vertex_col))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the two columns of ``edges`` with the minimum id of its ``component``.

    In each iteration, every vertex takes its smallest neighbour as its parent, parent edges are
    shortcut to the grandparent, and other edges are redirected to their endpoints' parents. After
    O(log^2 n) iterations only stars remain (Liu and Tarjan, "Simple Concurrent Labeling Algorithms
    for Connected Components", 2019). The edge count never grows and adjacency lists are never
    collected, so a giant component does not cause skew.
    """
    high = greatest(*edges.columns).alias("high")
    low = least(*edges.columns).alias("low")
    edges, n_edges = checkpoint_with_metrics(
        edges.select(high, low).filter("high > low"), count("*")
    )
    edges = in_few_tasks(edges, n_edges)
    n_changed = n_edges
    while n_changed:
        parents = build_lookup(
            in_few_tasks(edges.groupBy("high").agg(F.min("low")), n_edges)
        )
        is_parent_edge = col("low") == col("high_parent")
        source = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
        updated_edges = _with_parent(
            _with_parent(edges, parents, "high"), parents, "low"
        ).select(
            greatest(source, "low_parent").alias("high"),
            least(source, "low_parent").alias("low"),
            (~is_parent_edge | (col("low") != col("low_parent"))).alias("moved"),
        )
        edges, n_changed = checkpoint_with_metrics(
            updated_edges.filter("high > low"), count_if("moved")
        )
    vertex_id = explode(array("high", "low")).alias("id")
    return edges.select(vertex_id, col("low").alias("component")).distinct()
