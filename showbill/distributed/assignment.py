"""Scalable maximum-weight bipartite matching using column generation.

Both endpoints of a matched edge have a dual price, and the two prices sum to the edge's gain. By linear programming
duality, a matching is optimal once no edge's gain exceeds the sum of its endpoints' prices. In each iteration, Spark
scans all edges for violations and adds a few per node as candidates. The matching is then re-optimized over all
candidates so far, so the input to this repair step scales with the matching rather than the full edge table.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Sequence
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import top_n_per_group
from showbill.distributed.joins import broadcast_if_small
from showbill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Gains are compared as integer multiples of this unit to avoid rounding errors in the optimality check.
GAIN_UNIT = 1e-6
_MAX_CANDIDATES = 12


def solve_assignments(
    offers: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    gain_col: str,
    capacity: str | None = None,
) -> DataFrame:
    """Return the offers that maximize total gain per group, using each left and right value at most once.

    `capacity` optionally names a column giving the number of times the row's `right_col` value may be used.

    Gains must be positive and pairs must be unique. Each iteration adds at most 12 candidate edges per unit
    of capacity on the group's smaller side.
    """
    offers = materialize(offers)
    capacity_expr = F.col(capacity) if capacity else F.lit(1)
    edges = offers.select(
        *keys, left_col, right_col, F.ceil(F.col(gain_col) / GAIN_UNIT), capacity_expr
    )
    edges = edges.toDF(*keys, "left", "right", "gain", "capacity")
    max_capacity = edges.agg(F.max("capacity")).first()[0] or 1
    zero_price = F.lit(0).cast("long")
    active_edges = edges.limit(0).withColumns(
        {"left_price": zero_price, "right_price": zero_price, "chosen": F.lit(False)}
    )
    for iteration in count(1):
        matched = broadcast_if_small(active_edges.where("chosen"))
        candidates = materialize(
            _select_candidate_edges(edges, matched, keys, iteration, max_capacity)
        )
        if candidates.isEmpty():
            log.info("no offer can improve the assignment after %d passes", iteration)
            matched = matched.select(
                *keys, F.col("left").alias(left_col), F.col("right").alias(right_col)
            )
            return offers.join(matched, matched.columns, "left_semi")
        active_edges = materialize(
            active_edges.unionByName(candidates)
            .groupBy(*keys)
            .applyInArrow(_repair_matching, active_edges.schema.toNullable())
        )


def _select_candidate_edges(
    edges: DataFrame,
    matched: DataFrame,
    keys: Sequence[str],
    iteration: int,
    max_capacity: int,
) -> DataFrame:
    """Sample edges with positive surplus, favouring larger values. Randomness avoids contention for the same few nodes."""
    for side in ("left", "right"):
        prices = matched.select(*keys, side, f"{side}_price")
        needs_dedup = side == "right" and max_capacity > 1
        edges = edges.join(
            prices.distinct() if needs_dedup else prices, [*keys, side], "left"
        )
    surplus = F.col("gain") - F.col("left_price") - F.col("right_price")
    uniform = (
        F.pmod(F.xxhash64(F.lit(iteration), "left", "right"), F.lit(2**32)) + 1
    ) / 2**32
    sample_key = -F.log(uniform) / F.pow(surplus, 2)
    candidates = edges.fillna(0, ["left_price", "right_price"]).where(surplus > 0)
    candidates = top_n_per_group(
        candidates,
        [*keys, "right"],
        [sample_key],
        _MAX_CANDIDATES * max_capacity,
        "draw",
    )
    candidates = top_n_per_group(
        candidates.where(F.col("draw") <= _MAX_CANDIDATES * F.col("capacity")),
        [*keys, "left"],
        [sample_key],
        _MAX_CANDIDATES,
        "draw",
    )
    return candidates.drop("draw").withColumn("chosen", F.lit(False))


def _repair_matching(bids: pa.Table) -> pa.Table:
    left_values, left = np.unique(bids["left"].to_numpy(), return_inverse=True)
    right = np.unique(bids["right"].to_numpy(), return_inverse=True)[1] + len(
        left_values
    )
    is_matched = bids["chosen"].to_numpy()
    price = np.zeros(right.max() + 1, np.int64)
    capacity = np.ones(right.max() + 1, np.int64)
    price[left], price[right] = (
        bids["left_price"].to_numpy(),
        bids["right_price"].to_numpy(),
    )
    capacity[right] = bids["capacity"].to_numpy()

    matching = _Matching(
        price.tolist(),
        capacity.tolist(),
        zip(left[is_matched].tolist(), right[is_matched].tolist()),
    )
    matching.improve(zip(left.tolist(), right.tolist(), bids["gain"].to_pylist()))
    price = np.array(matching.price)
    is_matched = [
        neighbour in matching.mates[node]
        for node, neighbour in zip(left.tolist(), right.tolist())
    ]
    updated_cols = {
        "left_price": price[left],
        "right_price": price[right],
        "chosen": is_matched,
    }
    return pa.table(
        {name: updated_cols.get(name, bids[name]) for name in bids.column_names}
    )


class _Matching:
    """A matching of integer-indexed nodes, with dual prices that certify its optimality over a set of edges.

    Only right-side nodes may have a capacity greater than one.
    """

    def __init__(
        self, price: list[int], capacity: list[int], pairs: Iterable[tuple[int, int]]
    ):
        self.price, self._capacity = price, capacity
        self.mates: list[set[int]] = [set() for _ in price]
        self._offers: list[list[tuple[int, int]]] = [[] for _ in price]
        for pair in pairs:
            self._pair(*pair)

    def improve(self, edges: Iterable[tuple[int, int, int]]) -> None:
        """Restore dual feasibility, then augment from each node with a positive price and spare capacity."""
        price = self.price
        for left, right, gain in edges:
            self._offers[left].append((right, gain))
            self._offers[right].append((left, gain))
            if (surplus := gain - price[left] - price[right]) > 0:
                # Raising a node's price unmatches it, so pick an endpoint with at most one match.
                repriced_node = right if self._capacity[right] == 1 else left
                price[repriced_node] += surplus
                for mate in list(self.mates[repriced_node]):
                    self._part(repriced_node, mate)
        for node in sorted(range(len(price)), key=price.__getitem__, reverse=True):
            while price[node] > 0 and not self._is_full(node):
                self._settle(node)

    def _settle(self, root: int) -> None:
        """Augment along the shortest alternating path to a node with spare capacity or whose price drops to zero."""
        price = self.price
        no_match = -1
        visited: dict[int, tuple[int, int]] = {}
        displaced = {root: (0, no_match)}
        min_cost: dict[int, int] = {}
        queue: list[tuple[int, bool, int, int]] = []
        frontier = [root]
        distance = 0
        upper_bound = price[root]
        while True:
            for current in frontier:
                if (unmatch_cost := distance + price[current]) <= upper_bound:
                    upper_bound = unmatch_cost
                    heappush(queue, (unmatch_cost, False, no_match, current))
                for neighbour, gain in self._offers[current]:
                    if neighbour in visited:
                        continue
                    if (
                        cost := unmatch_cost + price[neighbour] - gain
                    ) < upper_bound and cost <= min_cost.get(neighbour, cost):
                        min_cost[neighbour], is_saturated = cost, self._is_full(
                            neighbour
                        )
                        heappush(queue, (cost, is_saturated, neighbour, current))
                        upper_bound = upper_bound if is_saturated else cost
            distance, is_saturated, neighbour, predecessor = heappop(queue)
            while neighbour in visited:
                distance, is_saturated, neighbour, predecessor = heappop(queue)
            if not is_saturated:
                break
            visited[neighbour] = distance, predecessor
            frontier = [mate for mate in self.mates[neighbour] if mate not in displaced]
            displaced |= dict.fromkeys(frontier, (distance, neighbour))

        for node, (cost, _) in visited.items():
            price[node] += distance - cost
        for node, (cost, _) in displaced.items():
            price[node] -= distance - cost
        while True:
            if neighbour != no_match:
                self._pair(predecessor, neighbour)
            if predecessor == root:
                return
            neighbour = displaced[predecessor][1]
            self._part(predecessor, neighbour)
            predecessor = visited[neighbour][1]

    def _is_full(self, node: int) -> bool:
        return len(self.mates[node]) >= self._capacity[node]

    def _pair(self, node: int, neighbour: int) -> None:
        self.mates[node].add(neighbour)
        self.mates[neighbour].add(node)

    def _part(self, node: int, neighbour: int) -> None:
        self.mates[node].remove(neighbour)
        self.mates[neighbour].remove(node)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
