"""Find connected components of a document graph, within one task and across the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snapledger.operators.components import connected_components
from snapledger.sources.scratch import materialize

_EDGES_PER_BATCH = 1_000_000


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is its component's smallest node."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def find_non_root_members(edges: DataFrame) -> DataFrame:
    """Return each non-root `doc_id` with its `component_id`, the smallest id in its component.

    `edges` must be materialized. Each task contracts its own edges to stars, then distributed
    passes merge the stars from all tasks.
    """
    contracted = edges.mapInArrow(_contract_partition, "doc_id long, other_id long")
    non_roots = connected_components(contracted).filter("node != smallest")
    return materialize(
        non_roots.select("node", "smallest").toDF("doc_id", "component_id")
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges to stars with the same connectivity, in chunks that limit memory use."""
    for first_batch in batches:
        buffered, n_edges = [first_batch], first_batch.num_rows
        while n_edges < _EDGES_PER_BATCH and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_edges += batch.num_rows
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield pa.record_batch(
            list(contract_to_stars(*endpoints)), ["doc_id", "other_id"]
        )
