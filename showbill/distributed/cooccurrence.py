"""Item co-occurrence counts, computed without exploding baskets into pairs."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items per tile in the matrix product. Together with the Arrow batch size, this bounds task memory.
_TILE_SIZE = 256


def cooccurrence(baskets: DataFrame) -> DataFrame:
    """Return `(a, b, baskets)` counts for all pairs a <= b that co-occur in the `items` arrays (sets of bigint).

    Each batch of baskets is encoded as a binary incidence matrix, whose product with its transpose gives all
    counts at once. A basket containing every item costs no more than a small one. When a = b, the count is
    the number of baskets containing the item.
    """
    partial_counts = baskets.select("items").mapInArrow(
        _count_batches, "a long, b long, baskets long"
    )
    return partial_counts.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _count_batch(batch.column(0))


def _count_batch(baskets: pa.ListArray) -> Iterator[pa.RecordBatch]:
    items, item_idx = np.unique(baskets.flatten().to_numpy(), return_inverse=True)
    basket_idx = baskets.value_parent_indices().to_numpy()
    tile_idx, offset = np.divmod(item_idx, _TILE_SIZE)
    tile_entries = [np.flatnonzero(tile_idx == tile) for tile in np.unique(tile_idx)]

    def build_incidence_matrix(tile: int, rows: np.ndarray) -> np.ndarray:
        selected = tile_entries[tile][np.isin(basket_idx[tile_entries[tile]], rows)]
        matrix = np.zeros((len(rows), _TILE_SIZE), dtype=np.float32)
        matrix[np.searchsorted(rows, basket_idx[selected]), offset[selected]] = 1
        return matrix

    for tile_a, tile_b in combinations_with_replacement(range(len(tile_entries)), 2):
        shared_baskets = np.intersect1d(
            basket_idx[tile_entries[tile_a]], basket_idx[tile_entries[tile_b]]
        )
        left = build_incidence_matrix(tile_a, shared_baskets)
        counts = (
            np.triu(left.T @ left)
            if tile_a == tile_b
            else left.T @ build_incidence_matrix(tile_b, shared_baskets)
        )
        a, b = np.nonzero(counts)
        yield pa.record_batch(
            {
                "a": items[tile_a * _TILE_SIZE + a],
                "b": items[tile_b * _TILE_SIZE + b],
                "baskets": counts[a, b].astype(np.int64),
            }
        )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
