"""Distributed connected components for graphs too large for a single machine.

Large-star and small-star steps alternate until every component is a star centered on its minimum
node (Kiveris et al., "Connected components in MapReduce and beyond"). The small-star step is
extended to a union-find over each batch of edges, which reduces the number of iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.batches import list_lengths, ship_library
from meterlake.sources.scratch import IterationCheckpointer

EDGE_SCHEMA = "node long, root long"


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node of its component.

    Each row of `adjacency` links a `node` to its `neighbours`; a node may have multiple rows.
    No task needs to hold a whole component in memory. Both sides of each join are materialized so
    that Spark can split the skewed partition of a high-degree root.
    """
    ship_library(adjacency.sparkSession)
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    edges = adjacency.select("node", "neighbours").mapInArrow(
        _contract_adjacency_lists, EDGE_SCHEMA
    )
    while True:
        sorted_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = edge_checkpointer.materialize(
            sorted_edges.mapInArrow(_contract_sorted_edges, EDGE_SCHEMA)
        )
        nodes = node_checkpointer.materialize(_summarize_nodes(edges))
        if nodes.filter("unsettled").isEmpty():
            return edges
        root_lookup = nodes.select(F.col("node").alias("root"), "least")
        edges = edges.join(root_lookup, "root", "left").select(
            "node", F.coalesce("least", "root").alias("root")
        )


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum root, flagging nodes that have several roots or are also roots."""
    root_nodes = edges.select(F.col("root").alias("node"), F.lit(None).alias("root"))
    return (
        edges.unionByName(root_nodes)
        .groupBy("node")
        .agg(F.min("root").alias("least"), (F.count("*") > 1).alias("unsettled"))
        .filter(F.col("least").isNotNull())
    )


def _contract_adjacency_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = np.repeat(batch["node"].to_numpy(), list_lengths(batch["neighbours"]))
        yield _contract_to_stars(nodes, batch["neighbours"].flatten().to_numpy())


def _contract_sorted_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each batch to stars, carrying the last edge over as its node may span batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        endpoints = [
            np.concatenate([part[column] for part in (*carryover, batch)])
            for column in ("node", "root")
        ]
        stars = _contract_to_stars(*endpoints)
        yield stars[:-1]
        carryover = [stars[-1:]]
    yield from carryover


def _contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to its component's minimum node, sorted by node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
