"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a seeded hash and merges it into the locally reachable node with the smallest
hash. The graph shrinks by a constant fraction per iteration, regardless of its diameter. This implementation
considers all nodes reachable through one task's edges, not just direct neighbours, which eliminates most
iterations. A high-degree node costs no more than a partial aggregate.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import skew_join
from showbill.sources.scratch import materialize

# Maximum number of Arrow batches of edges that a task holds in memory at once.
_BATCHES_PER_CHUNK = 100


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column to `nodes(node, ...)` identifying each node's connected component in `edges(a, b)`."""
    mappings = []
    edges = materialize(_normalize_edges(edges))
    while not edges.isEmpty():
        representatives = materialize(_find_representatives(edges, seed=len(mappings)))
        mappings.append(representatives)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
        )

    labelled = nodes.withColumn("component", F.col("node"))
    if not mappings:
        return labelled
    # Compose the mappings in reverse, starting from the smallest, so each large table is joined only once.
    final_mapping = reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "leader", acc), reversed(mappings)
    )
    return _relabel_nodes(labelled, "component", final_mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    mapping = representatives.select(
        F.col("member").alias(column), F.col("leader").alias("_moved_to")
    )
    joined = skew_join(df, mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_moved_to", column)).drop("_moved_to")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed_edges = edges.withColumns(
        {
            f"lot_{endpoint}": F.xxhash64(F.lit(seed), endpoint)
            for endpoint in ("a", "b")
        }
    )
    local_representatives = hashed_edges.mapInArrow(
        _find_local_representatives, "member long, leader long, lot long"
    )
    return local_representatives.groupBy("member").agg(
        F.min_by("leader", "lot").alias("leader")
    )


def _find_local_representatives(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        a, b, hash_a, hash_b = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_idx, endpoint_idx = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        hashes = np.concatenate([hash_a, hash_b])[first_idx]
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        root_idx = _min_component_labels(
            len(nodes), *np.split(np.argsort(hash_order)[endpoint_idx], 2)
        )
        yield pa.record_batch(
            {"member": nodes, "leader": nodes[root_idx], "lot": hashes[root_idx]}
        )


def _min_component_labels(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest index in its component, using union-find with path compression."""
    root = np.arange(node_count)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
