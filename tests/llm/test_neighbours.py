from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from showbill.llm.curves import hilbert_keys
from showbill.llm.neighbours import SearchConfig, nearest_neighbours
from tests.llm.samples import table

pytestmark = pytest.mark.side_by_side

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def run_search(spark, rows, config=SearchConfig(), query_stride=20):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    neighbours_by_query = defaultdict(list)
    for row in sorted(
        nearest_neighbours(
            vectors_df, vectors_df.where(f"vec_id % {query_stride} = 0"), config
        ).collect()
    ):
        neighbours_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def recall(spark, matrix, config):
    matrix = matrix.astype(np.float32).astype(float)
    neighbours_by_query = run_search(spark, list(enumerate(matrix.tolist())), config)
    hits = 0
    assert list(neighbours_by_query) == list(range(0, len(matrix), 20))
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        assert len(neighbours) == 20
        assert neighbours == sorted(
            ((n, scores[n]) for n in dict(neighbours)),
            key=lambda pair: (-pair[1], pair[0]),
        )
        hits += len(
            dict(neighbours).keys()
            & set(np.argsort(-scores, kind="stable")[:20].tolist())
        )
    return hits / (20 * len(neighbours_by_query))


def make_clustered_vectors():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((100, 32))[
        rng.integers(0, 100, 4000)
    ] + 0.2 * rng.standard_normal((4000, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_narrow_window_has_high_recall_on_clusters_but_not_on_noise(spark):
    assert (
        recall(spark, make_clustered_vectors(), SearchConfig(window=40, tile=64))
        >= 0.95
    )
    assert (
        recall(
            spark,
            np.random.default_rng(2).standard_normal((4000, 64)),
            SearchConfig(window=40),
        )
        < 0.7
    )


@pytest.mark.parametrize("kind", ["noise", "uneven lengths", "one hot vector"])
def test_calibrated_window_meets_recall_target(spark, kind):
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((3000, 48))
    if kind == "uneven lengths":
        matrix *= rng.lognormal(0, 1, (3000, 1))
    if kind == "one hot vector":
        matrix[::3] = matrix[0]
    assert recall(spark, matrix, SearchConfig(tile=500, sampled_queries=50)) >= 0.9


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    nan, inf = float("nan"), float("inf")
    invalid_rows = [
        (20, None),
        (40, []),
        (60, [0.0, 0.0]),
        (80, [1.0, None]),
        (100, [nan, 1.0]),
        (5, [inf, 1.0]),
    ]
    rows = [
        (0, [1.0, 2.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (1, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    assert run_search(spark, rows + invalid_rows) == {
        0: [(2, 3.0), (3, 3.0), (1, -1.0)]
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_candidate_pairs(spark, rows):
    assert run_search(spark, rows) == {}
