"""Connected components, both in memory and distributed."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.frames import broadcast_if_small, checkpoint_to_parquet


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a spanning forest that links each node to the smallest node in its component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_roots], nodes[roots[non_roots]]


def _remap_to_roots(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``root`` in ``mapping``, leaving unmatched nodes unchanged."""
    mapping = mapping.select(F.col("node").alias(column), F.col("root").alias("moved"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("moved", column))
        .select(*df.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for edges ``(a, b)``, where the root is the representative of the node's component.

    Roots themselves are omitted. Each iteration contracts every node into whichever of itself and its neighbours has
    the smallest reseeded hash, which shrinks even a long chain by a constant fraction (Bögeholz, Brand and Todor, 2020).
    High-degree nodes are handled by partial aggregates and joins, so no component has to fit in a single task.
    """
    edges = checkpoint_to_parquet(
        edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct()
    )
    contractions = []
    for iteration in count():
        if not (n_edges := edges.count()):
            break
        symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "other")
        node_key, neighbour_key = (
            F.struct(F.xxhash64(F.lit(iteration), name), F.col(name).alias("id"))
            for name in symmetric_edges.columns
        )
        local_roots = symmetric_edges.groupBy("node").agg(
            F.min(F.least(node_key, neighbour_key))["id"].alias("root")
        )
        mapping = checkpoint_to_parquet(
            local_roots.filter(F.col("node") != F.col("root"))
        )
        contractions.append((mapping, n_edges))
        mapping = broadcast_if_small(mapping, n_edges)
        contracted = _remap_to_roots(
            _remap_to_roots(edges, "a", mapping), "b", mapping
        ).filter(F.col("a") != F.col("b"))
        edges = checkpoint_to_parquet(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )

    # Later mappings are smaller, so compose them first. An iteration's edge count bounds the size of its mapping.
    roots = edges.toDF("node", "root")
    max_root_rows = 0
    for mapping, n_edges in reversed(contractions):
        unmatched = roots.join(
            broadcast_if_small(mapping, n_edges), "node", "left_anti"
        )
        roots = (
            checkpoint_to_parquet(
                _remap_to_roots(
                    mapping, "root", broadcast_if_small(roots, max_root_rows)
                ).union(unmatched)
            )
            if max_root_rows
            else mapping
        )
        max_root_rows += n_edges
    return roots.filter(F.col("node") != F.col("root"))
