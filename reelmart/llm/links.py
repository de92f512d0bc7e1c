"""Partition-local edge contraction that preserves connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.workers import ship_library

EDGE_SCHEMA = "node long, parent long"
MAX_EDGES_IN_MEMORY = 1 << 20


def condensed(links: DataFrame) -> DataFrame:
    """Contract each partition's edges to star graphs, saving most `connected_components` passes."""
    ship_library(links.sparkSession)
    return links.repartition("node").mapInArrow(_contract_edge_batches, EDGE_SCHEMA)


def contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to the smallest id in its component, preserving connectivity.

    Each input is a 2 x n array of node ids. Inputs are buffered and contracted together, flushing
    whenever the buffer exceeds `MAX_EDGES_IN_MEMORY`.
    """
    buffer, num_edges = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges > MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _build_star_edges(np.hstack(buffer))


def _contract_edge_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return contract_to_stars(
        np.stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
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
        {"node": nodes[is_non_root], "parent": nodes[root[is_non_root]]}
    )
