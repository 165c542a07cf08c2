"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from swathbook.operators.staging import stage

MAX_LOCAL_EDGES = 200_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration contracts every node into its minimum-hash neighbour. This shrinks even long chains by a
    constant factor, so the number of iterations is logarithmic. Iterations are staged, and high-degree nodes are
    partially aggregated before the shuffle. Once at most ``max_local_edges`` remain, a single task resolves them.
    Nodes with only self-loops are omitted.
    """
    edges = _stage_edges(edges)
    contractions = []
    while not contractions or edges.count() > max_local_edges:
        leaders = stage(_find_min_hash_neighbours(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("leader", endpoint)
            )
        edges = _stage_edges(edges)

    labels = _resolve_remaining_edges(edges)
    for leaders in reversed(contractions):
        labelled = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labelled.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Reduce the edges ``(a, b)`` to one per non-root node in each batch, preserving connectivity.

    The result is staged because a retried task may batch its edges differently, and mixing parts of two different
    forests can lose connectivity.
    """

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            nodes, roots = local_connected_components(*batch.to_numpy().T)
            yield pd.DataFrame({"a": nodes, "b": roots})[nodes != roots]

    return stage(edges.mapInPandas(reduce_batches, edges.schema))


def _stage_edges(edges: DataFrame) -> DataFrame:
    normalised = edges.where("a != b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return stage(normalised.distinct())


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``leader``: the node with the minimum hash among itself and its neighbours."""
    hashed_nodes = [
        struct(xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*hashed_nodes).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute components in memory, returning the distinct nodes and the minimum node in each one's component."""
    codes, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    src, dst = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _resolve_remaining_edges(edges: DataFrame) -> DataFrame:
    def resolve_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if edge_arrays := [batch.to_numpy() for batch in batches]:
            nodes, roots = local_connected_components(*np.concatenate(edge_arrays).T)
            yield pd.DataFrame({"a": nodes, "b": roots})

    return (
        edges.coalesce(1)
        .mapInPandas(resolve_partition, edges.schema)
        .toDF("node", "component")
    )
