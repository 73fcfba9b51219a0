"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al. 2014).

Each step is a min aggregation by key and a join, so no task has to collect a node's adjacency list. Between
iterations, each task also merges the edges within its partition, which greatly reduces the iteration count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import store
from isotherm.operators.skew import join_dimension

# Number of Arrow batches of edges that a task merges at a time.
_BATCHES_PER_MERGE = 100


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node ID in its ``component``, given edges as two long columns.

    The smallest node of each component has no output row. Self-loops and edges with a null endpoint are ignored.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr(
        "greatest(one, other) as node", "least(one, other) as parent"
    )
    while True:
        edges, n_edges = store(
            edges.distinct().mapInArrow(_merge_locally, "node long, parent long")
        )
        if n_edges < 2 or _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges, n_edges), n_edges)


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find within a partition, replacing edges with star graphs that preserve connectivity."""
    while buffered := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(buffered)
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"node": nodes, "parent": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    min_neighbors = edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    joined = join_dimension(
        edges, min_neighbors, ["parent"], "node", "left", rows=n_edges
    )
    return joined.selectExpr("node", "coalesce(least, parent) as parent")


def _small_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("parent").alias("least"))
    joined = join_dimension(edges, min_neighbors, ["node"], "parent", rows=n_edges)
    return joined.selectExpr(
        "if(parent = least, node, parent) as node", "least as parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a parent appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) as (id, is_child)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(is_child) and count(*) > 1").alias("busy"))
        .filter("busy")
        .isEmpty()
    )
