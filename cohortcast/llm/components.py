"""Connected components by iterative graph contraction.

In each iteration, every task contracts a bounded subset of the edges and picks a random root for each local component.
When a node is assigned several roots, those roots are connected by edges that form the next iteration's input. The edge
count never grows and only roots remain as nodes, so even a long chain converges in a logarithmic number of iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from cohortcast.llm.relational import join_spread
from cohortcast.llm.texts import splitmix64
from cohortcast.llm.workspace import Workspace


def connected_components(
    edges: DataFrame,
    workspace: Workspace,
    links_per_task: int = 1_000_000,
    seed: int = 0,
) -> DataFrame:
    """Map each `node` in a materialized edge list (`left`, `right`) to the representative node of its `component`."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), links_per_task):
                buffer.append(batch.slice(start, links_per_task))
                if sum(map(len, buffer)) >= links_per_task:
                    yield _find_local_roots(pa.Table.from_batches(buffer), seed)
                    buffer = []
        if buffer:
            yield _find_local_roots(pa.Table.from_batches(buffer), seed)

    coalesced_edges = edges.select("left", "right").coalesce(
        math.ceil(edges.count() / links_per_task) or 1
    )
    local_roots = workspace.table(
        coalesced_edges.mapInArrow(contract_partition, "node long, root long")
    )
    min_root = min_by("root", xxhash64("root", lit(seed)))
    assignments = workspace.table(
        local_roots.groupBy("node").agg(
            min_root.alias("component"), count("*").alias("roots")
        )
    )
    multi_root_nodes = join_spread(
        local_roots, assignments.filter("roots > 1"), ["node"], ["root"], counts="roots"
    )
    root_edges = workspace.table(
        multi_root_nodes.filter("root != component")
        .selectExpr("component AS left", "root AS right")
        .distinct()
    )
    if root_edges.isEmpty():
        return assignments.drop("roots")
    root_components = connected_components(
        root_edges, workspace, links_per_task, seed + 1
    ).toDF("component", "merged")
    joined = join_spread(assignments, root_components, ["component"], ["node"], "left")
    return workspace.table(
        joined.select("node", coalesce("merged", "component").alias("component"))
    )


def _find_local_roots(edges: pa.Table, seed: int) -> pa.RecordBatch:
    """Map each node to its local root: the node with the smallest hash that is reachable through these edges."""
    endpoints = np.concatenate([edges["left"].to_numpy(), edges["right"].to_numpy()])
    hashes = splitmix64(splitmix64(endpoints.view(np.uint64)) + np.uint64(seed))
    _, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    parent = np.arange(len(first_indices))
    left, right = np.split(node_indices, 2)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
