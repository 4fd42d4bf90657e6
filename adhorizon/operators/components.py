"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014); the number of
passes is logarithmic in the length of the longest path. After each pass every task also contracts
the edges in its own partition, in bounded chunks, which eliminates most of the passes.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adhorizon.operators.skew import with_group_aggregates
from adhorizon.runtime import materialise, register_pickle_by_value

register_pickle_by_value(__name__)

# Arrow batches contracted together; a batch has at most spark.sql.execution.arrow.maxRecordsPerBatch edges.
CHUNK_BATCHES = 100
# Larger partitions allow more local contraction. No pass increases the edge count.
EDGES_PER_TASK = 1_000_000


def compute_spanning_edges(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a ``(2, n)`` edge array to one edge from each non-root node to its component's minimum node."""
    codes, nodes = pd.factorize(edges.ravel(), sort=True)
    edges = codes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def _contract_edge_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    while chunk := list(islice(batches, CHUNK_BATCHES)):
        nodes, parents = compute_spanning_edges(pd.concat(chunk).to_numpy().T)
        yield pd.DataFrame({"node": nodes, "parent": parents})


def _contract_and_materialise(edges: DataFrame, n_partitions: int) -> DataFrame:
    distinct_edges = edges.where("node != parent").distinct().coalesce(n_partitions)
    return materialise(
        distinct_edges.mapInPandas(_contract_edge_chunks, distinct_edges.schema),
        "links",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    adjacency = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, neighbour)"
    )
    adjacency = with_group_aggregates(
        adjacency, ["centre"], "neighbour", smallest=(F.min, "neighbour")
    )
    return adjacency.where("neighbour > centre").selectExpr(
        "neighbour AS node", "least(centre, smallest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["node"], "parent", smallest=(F.min, "parent")
    )
    return smaller_neighbours.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    roots = edges.selectExpr("explode(array(node, parent)) AS node", "parent")
    return (
        roots.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .where("torn")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(node, parent)``, return each node with its component's minimum node as ``parent``.

    The minimum nodes themselves have no output row.
    """
    edges = materialise(
        edges.selectExpr(
            "greatest(node, parent) AS node", "least(node, parent) AS parent"
        ),
        "edges",
    )
    n_partitions = edges.count() // EDGES_PER_TASK + 1
    contracted = _contract_and_materialise(edges, n_partitions)
    while not _is_star_forest(contracted):
        contracted = _contract_and_materialise(
            _small_star(
                _contract_and_materialise(_large_star(contracted), n_partitions)
            ),
            n_partitions,
        )
    return contracted.distinct()
