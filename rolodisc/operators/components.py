"""Connected components of an edge list with bigint columns ``node`` and ``other``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rolodisc.operators.joins import skew_join
from rolodisc.sources.scratch import release, stage, stage_and_count

# Number of edges a task buffers in memory at a time.
EDGES_PER_CHUNK = 1_000_000


def component_labels(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list a ``label``: an arbitrary node of its component."""
    edges = stage(edges.select("node", "other"))
    labels = label_stored_edges(edges)
    release(edges)
    return labels


def label_stored_edges(edges: DataFrame) -> DataFrame:
    """Compute ``component_labels`` without staging the input, which should be cheap to read twice.

    In each iteration, tasks find the local components of their partitions, and every node merges
    into the lowest-hash node found connected to it. The candidates include all its neighbours, so a
    constant fraction of nodes is eliminated for any topology, and paths need no more iterations
    than stars (Bögeholz, Brand and Todor, In-database connected component analysis, ICDE 2020).
    """
    edges = edges.select("node", "other")
    label_mappings = []
    staged_edges = []
    converged = False
    while not converged:
        labels, converged = _merge_local_components(edges, seed=len(label_mappings))
        label_mappings.append(labels)
        if not converged:
            edges, edge_count = stage_and_count(_contract(edges, labels))
            release(*staged_edges)
            staged_edges, converged = [edges], not edge_count
    release(*staged_edges)
    return follow_merges(label_mappings)


def follow_merges(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings to get the final ``label`` of each original node.

    Each mapping's labels are the next one's nodes. The mappings must be staged and are consumed.
    """
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        joined = skew_join(mapping, labels.toDF("label", "final"), "label", "left")
        old_labels = labels
        labels = stage(joined.selectExpr("node", "coalesce(final, label) label"))
        release(mapping, old_labels)
    return labels


def as_stars(
    edge_batches: Iterable[np.ndarray], seed: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reduce a task's edges to star graphs with the same connectivity, yielding ``(nodes, hubs)``.

    Each batch is an int64 array of shape ``(2, n)``. Chunks are reduced independently, so a node
    may be emitted more than once. Each hub maps to itself.
    """
    buffer, edge_count = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        edge_count += batch.shape[1]
        if edge_count >= EDGES_PER_CHUNK:
            yield _stars(np.hstack(buffer), seed)
            buffer, edge_count = [], 0
    if edge_count:
        yield _stars(np.hstack(buffer), seed)


def _stars(edges: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, endpoints = np.unique(_splitmix64(edges, seed), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    nodes = np.empty(len(hashes), np.int64)
    nodes[endpoints] = edges
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _splitmix64(nodes: np.ndarray, seed: int) -> np.ndarray:
    """Hash node ids with the SplitMix64 finaliser. It is bijective, so there are no collisions."""
    bits = nodes.view(np.uint64) + np.uint64(seed)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def _merge_local_components(edges: DataFrame, seed: int) -> tuple[DataFrame, bool]:
    """Stage each node's ``label`` and return the result with a convergence flag.

    If all chunks agree on each node's hub, no edge spans two labels and contraction is complete.
    """

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        for nodes, hubs in as_stars(arrays, seed):
            yield pa.record_batch(
                {"node": nodes, "hub": hubs, "rank": _splitmix64(hubs, seed)}
            )

    stars = edges.mapInArrow(
        find_local_components, "node bigint, hub bigint, rank bigint"
    )
    labels = stars.groupBy("node").agg(
        F.expr("min_by(hub, rank) AS label"), F.expr("min(hub) < max(hub) AS is_torn")
    )
    hub_conflicts = Observation()
    staged = stage(
        labels.observe(hub_conflicts, F.expr("count_if(is_torn) AS nodes")).drop(
            "is_torn"
        )
    )
    return staged, not hub_conflicts.get["nodes"]


def _contract(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("node", "one"), "node")
        .join(labels.toDF("other", "two"), "other")
        .filter("one != two")
        .selectExpr("greatest(one, two) AS node", "least(one, two) AS other")
        .distinct()
    )
