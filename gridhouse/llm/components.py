"""Distributed connected components for graphs that are too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhouse.llm.corpus import checkpoint
from gridhouse.llm.workers import Columns, map_partitions

EDGE_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each node to the minimum node ID in its component, given (``node``, ``root``) edges.

    The minimum node itself has no output row. Each iteration first contracts bounded chunks of
    edges within each task. Every node then takes its minimum neighbour as its parent, reconnects
    its other neighbours to that parent, and points to its grandparent (pointer jumping), which
    halves path lengths. Rows are never grouped by root, so a large component creates no hot key.
    """
    edges_df = checkpoint(edges_df)
    while True:
        num_partitions = max(math.ceil(edges_df.count() / links_per_task), 1)
        edges_df = checkpoint(
            _contract_edges(edges_df.coalesce(num_partitions), links_per_task)
        )
        parents_df = checkpoint(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        grandparents_df = parents_df.toDF("parent", "grandparent")
        shortcuts_df = parents_df.join(grandparents_df, "parent", "left").select(
            "node",
            F.coalesce("grandparent", "parent").alias("root"),
            F.col("grandparent").isNotNull().alias("moved"),
        )
        reconnected_df = (
            edges_df.join(parents_df, "node")
            .filter("root != parent")
            .selectExpr("root AS node", "parent AS root", "true AS moved")
        )
        next_edges_df = checkpoint(shortcuts_df.unionByName(reconnected_df))
        edges_df = next_edges_df.drop("moved")
        if next_edges_df.filter("moved").isEmpty():
            return edges_df


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return an edge from each non-root node to the minimum node reachable via the given edges."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = roots != np.arange(len(nodes))
    return {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}


def _contract_edges(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = [np.zeros((2, 0), np.int64)]
        for batch in batches:
            buffer.append(
                np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
            )
            if sum(edges.shape[1] for edges in buffer) >= chunk_size:
                yield build_star_edges(*np.hstack(buffer))
                del buffer[1:]
        yield build_star_edges(*np.hstack(buffer))

    return map_partitions(edges_df, contract_partition, EDGE_SCHEMA)
