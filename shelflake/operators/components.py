"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration ranks the nodes in a new pseudo-random order, maps every node to its lowest-ranked locally
reachable node, and rewrites the edges between those representatives. The graph shrinks by a
constant factor per iteration, so even a long chain converges in a logarithmic number of iterations.

Local reachability is computed within one Arrow batch. It covers at least a node's neighbours, and
once few edges remain it covers the whole component, which saves the final iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, struct, xxhash64

from shelflake.operators.lookup import Lookup
from shelflake.sources.scratch import write_scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the undirected graph of edges ``(a, b)``.

    A component's ID is one of its nodes. Nodes that have only self-loops are excluded.
    """
    edges = _normalise_edges(edges)
    mappings: list[Lookup] = []
    while not mappings or not edges.isEmpty():
        mappings.append(Lookup(_choose_groups(edges, len(mappings)), ["node"]))
        edges = _normalise_edges(
            _relabel_endpoint(
                _relabel_endpoint(edges, "a", "b", mappings[-1]), "b", "a", mappings[-1]
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        members = _relabel_endpoint(
            mapping.table.toDF("member", "leader"), "leader", "member", labels
        )
        labels = Lookup(members.toDF("node", "component"), ["node"])
    return labels.table


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    # A checkpoint would keep the planner's size estimate. Every join multiplies that estimate, and
    # within a few iterations it has so many digits that planning takes longer than execution.
    return write_scratch_table(ordered.filter("a <> b").distinct(), "edges")


def _relabel_endpoint(
    edges: DataFrame, endpoint_col: str, other_col: str, mapping: Lookup
) -> DataFrame:
    """Replace one endpoint of each edge with its component label, if it has one."""
    joined = mapping.attach(
        edges.withColumnRenamed(endpoint_col, "node"), other_col, "left"
    )
    return joined.select(other_col, coalesce("component", "node").alias(endpoint_col))


def _choose_groups(edges: DataFrame, iteration: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    ranks = [
        xxhash64(lit(iteration), name).alias(f"{name}_rank") for name in ("a", "b")
    ]
    candidates = edges.select("a", "b", *ranks).mapInArrow(
        _find_local_representatives, f"node {node_type}, rank bigint, first {node_type}"
    )
    return candidates.groupBy("node").agg(
        F.min(struct("rank", "first"))["first"].alias("component")
    )


def _find_local_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in batches:
        endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(order)
        roots = find_component_roots(
            np.argsort(order)[codes].reshape(2, len(edges)), len(nodes)
        )
        yield pa.record_batch(
            {"node": nodes, "rank": ranks[order][roots], "first": nodes.take(roots)}
        )


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest 0-based ID in each node's component, by hooking and path compression."""
    root = np.arange(num_nodes)
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root
