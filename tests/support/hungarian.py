"""Single-process, dense-matrix assignment solver used as a reference for the distributed implementation."""

from __future__ import annotations

import numpy as np


def max_matching_weight(edges: list[tuple[int, int, float]]) -> float:
    """Return the total weight of a maximum-weight bipartite matching over `(left, right, weight)` edges."""
    if not edges:
        return 0.0
    *sides, edge_weights = zip(*edges, strict=True)
    row, column = sorted(
        (np.unique(side, return_inverse=True)[1] for side in sides), key=np.max
    )
    weight_matrix = np.zeros((row.max() + 1, column.max() + 1))
    weight_matrix[row, column] = edge_weights
    row_by_column = min_cost_assignment(-weight_matrix)
    return weight_matrix[row_by_column[row_by_column >= 0], row_by_column >= 0].sum()


def min_cost_assignment(cost: np.ndarray) -> np.ndarray:
    """Return the row assigned to each column (-1 if none). `cost` must have no more rows than columns.

    Uses the Hungarian algorithm: rows are added one at a time along a shortest augmenting path, with potentials
    that keep the reduced costs non-negative.
    """
    row_count, column_count = cost.shape
    row_potential = np.zeros(row_count)
    column_potential = np.zeros(column_count)
    row_by_column = np.full(column_count, -1)
    column_by_row = np.full(row_count, -1)

    for start_row in range(row_count):
        distance = np.full(column_count, np.inf)
        predecessor = np.full(column_count, -1)
        visited = np.zeros(column_count, dtype=bool)
        row, path_cost = start_row, 0.0
        while row >= 0:
            candidate_distance = (
                path_cost + cost[row] - row_potential[row] - column_potential
            )
            is_shorter = ~visited & (candidate_distance < distance)
            distance[is_shorter], predecessor[is_shorter] = (
                candidate_distance[is_shorter],
                row,
            )
            column = np.argmin(np.where(visited, np.inf, distance))
            visited[column] = True
            row = row_by_column[column]
            path_cost = distance[column]

        visited_matched = visited & (row_by_column >= 0)
        row_potential[start_row] += path_cost
        row_potential[row_by_column[visited_matched]] += (
            path_cost - distance[visited_matched]
        )
        column_potential[visited] -= path_cost - distance[visited]
        while column >= 0:
            row = predecessor[column]
            row_by_column[column] = row
            column_by_row[row], column = column, column_by_row[row]
    return row_by_column
