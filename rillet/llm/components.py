"""Connected components for arbitrarily large graphs with 64-bit integer node ids."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from rillet.plans.joins import lookup_join
from rillet.plans.reuse import checkpointed

LINKS_PER_TASK = 1 << 18


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``(one, other)`` with a ``component`` (a member's id).

    The graph is contracted until it fits in a single task. Each iteration relabels every node with
    the id of its minimum-hash neighbor, which shrinks even a long path by a constant factor
    (Bögeholz, Brand and Todor, 2020). Self-loops are ignored.
    """
    edges = checkpointed(_deduplicate_links(edges))
    label_history = []
    while edges.count() > edges_per_task:
        labels = checkpointed(_smallest_neighbors(edges, seed=len(label_history)))
        label_history.append(labels)
        edges = checkpointed(
            _deduplicate_links(
                _relabel_nodes(_relabel_nodes(edges, "one", labels), "other", labels)
            )
        )
    components = edges.repartition(1).mapInArrow(
        _label_nodes, "node long, component long"
    )
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "component", components)
    return components


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    normalized = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return normalized.filter("one != other").distinct()


def _smallest_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    src, dst = (
        struct(xxhash64(endpoint, lit(seed)).alias("draw"), col(endpoint).alias("name"))
        for endpoint in ("one", "other")
    )
    candidates = edges.select(
        explode(array("one", "other")).alias("node"), least(src, dst).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(df, labels.toDF(column, "new_name"), [column], row_bytes=16)
    return joined.withColumn(column, coalesce("new_name", column)).select(df.columns)


def _label_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        nodes, roots = contract_to_stars(
            edges["one"].to_numpy(), edges["other"].to_numpy()
        )
        root_ids = np.unique(roots)
        yield pa.record_batch(
            {"node": np.r_[nodes, root_ids], "component": np.r_[roots, root_ids]}
        )
