"""Distributed primitives: correctness against brute-force results, and splitting of hot keys across partitions."""

from collections import Counter
from fractions import Fraction
from itertools import combinations_with_replacement, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showbill.distributed import measures
from showbill.distributed.assignment import solve_assignments
from showbill.distributed.components import connected_components
from showbill.distributed.cooccurrence import cooccurrence
from showbill.distributed.groups import MIN_HOT_ROWS_CONF, KeyDistribution
from showbill.distributed.joins import has_at_most_rows, skew_join
from showbill.distributed.neighbours import neighbours_on_arrival
from showbill.distributed.numbering import number_rows
from showbill.distributed.ranges import join_within_limit, min_over_covering_ranges
from showbill.functions.exact import ceil_div, ratio_sort_key
from tests.support.hungarian import max_matching_weight
from tests.support.tables import count_rows, rows

pytestmark = pytest.mark.side_by_side

ROWS = 6000


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def max_partition_rows(df) -> int:
    return max(
        count_rows(
            df.select(F.spark_partition_id().alias("task"), "*"), "task"
        ).values()
    )


@pytest.fixture(scope="module")
def cluster(spark):
    """A session that plans small inputs like large ones, with auto-broadcast and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_CONF, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="module")
def skewed(cluster):
    """A skewed DataFrame in which half of the rows share one key and a sixth have a null key."""
    return cluster.range(ROWS, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 401 END AS key",
        "xxhash64(id) AS place",
        "hash(id) % 100 AS value",
    )


def test_skew_aware_windows_match_plain_windows_and_split_hot_keys(skewed):
    sparse_col = F.when(F.col("value") == 99, F.col("place"))
    window_measures = {
        "position": measures.row_number(),
        "total": measures.total("value"),
        "highest": measures.highest(sparse_col),
        "lowest": measures.lowest(F.struct("value", "place")),
        "previous": measures.lag("value"),
        "following": measures.lead("value"),
        "group_total": measures.group_total("value"),
    }
    result_df = KeyDistribution.of(skewed, "key").running(
        skewed, ["place"], **window_measures
    )
    assert count_rows(result_df) == count_rows(
        KeyDistribution(("key",), hot={}).running(skewed, ["place"], **window_measures)
    )
    assert max_partition_rows(result_df) < ROWS / 5


def test_global_row_numbering_uses_multiple_partitions(skewed):
    numbered_df = number_rows(skewed, [F.desc("value"), "place"], "number")
    sorted_rows = sorted(
        rows(skewed, "value", "place"), key=lambda row: (-row[0], row[1])
    )
    assert sorted(rows(numbered_df, "number", "value", "place")) == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]
    assert len(numbered_df.inputFiles()) == 8


def test_duplicate_rows_are_split_across_partitions(cluster):
    duplicates_df = cluster.range(ROWS, numPartitions=8).selectExpr(
        "id DIV 1000000 AS key", "id DIV 1000000 AS place"
    )
    numbered_df = KeyDistribution.of(duplicates_df, "key").running(
        duplicates_df, ["place"], position=measures.row_number()
    )
    assert sorted(rows(numbered_df, "position")) == [
        (number,) for number in range(1, ROWS + 1)
    ]
    assert max_partition_rows(numbered_df) <= ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_skew_joins_match_plain_join(cluster, skewed, how):
    right_df = cluster.range(300).selectExpr(
        "nullif(id % 200, 7) AS key", "id AS label"
    )
    expected = count_rows(skewed.join(right_df, "key", how))
    assert (
        count_rows(KeyDistribution.of(skewed, "key").join(skewed, right_df, how))
        == expected
    )
    assert count_rows(skew_join(skewed, right_df, "key", how)) == expected


def test_only_salted_and_skew_joins_split_hot_keys_when_joining_an_aggregate(skewed):
    non_null_df = skewed.fillna(0)
    counts_df = non_null_df.groupBy("key").count()
    assert max_partition_rows(non_null_df.join(counts_df, "key")) > ROWS / 2
    assert max_partition_rows(skew_join(non_null_df, counts_df, "key")) < ROWS / 4
    assert (
        max_partition_rows(
            KeyDistribution.of(non_null_df, "key").join(non_null_df, counts_df)
        )
        < ROWS / 4
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_join_within_limit_returns_each_matching_pair_once(spark, broadcast_rows):
    values = [0, 1, 2, 3, 7, 8, 100, 2**30, 2**31 - 2, 2**31 - 1]
    limits = [-(2**40), -1, *values, 2**31, 2**60]
    left_df = table(spark, value=values)
    right_df = table(spark, limit=limits)
    pairs = count_rows(
        join_within_limit(
            left_df, "value", right_df, "limit", broadcast_rows=broadcast_rows
        )
    )
    assert pairs == Counter(
        (value, limit) for value in values for limit in limits if value <= limit
    )


def test_neighbours_on_arrival(splitting_spark):
    rng = Random(5)
    arrivals = {
        (size, slot): rng.randrange(12)
        for size in (1, 2, 3, 8, 9, 70)
        for slot in range(1, size + 1)
    }
    sizes, slots = zip(*arrivals, strict=True)
    sequences_df = table(
        splitting_spark, slots=sizes, slot=slots, arrival=list(arrivals.values())
    )
    result_df = neighbours_on_arrival(
        KeyDistribution.of(sequences_df, "slots"),
        sequences_df,
        F.col("arrival"),
        F.col("slot"),
    )

    expected = []
    for (size, slot), arrival in arrivals.items():
        earlier = [
            other
            for other in range(1, size + 1)
            if (arrivals[size, other], other) < (arrival, slot)
        ]
        before = [other for other in earlier if other < slot]
        after = [other for other in earlier if other > slot]
        expected.append(
            (size, slot, max(before, default=None), min(after, default=None))
        )
    assert count_rows(result_df, "slots", "slot", "before", "after") == Counter(
        expected
    )


def test_connected_components_of_long_chains_and_star_across_partitions(cluster):
    nodes = Random(7).sample(range(-(10**12), 10**12), 700)
    chain = nodes[:400]
    other_chain = nodes[400:450]
    star = nodes[450:690]
    isolated_nodes = nodes[690:]
    edges = [
        pair
        for path in (chain, other_chain)
        for pair in zip(path, path[1:], strict=False)
    ]
    edges += [(star[0], node) for node in star] + edges[:5]
    a, b = zip(*edges, strict=True)
    labelled_df = connected_components(
        table(cluster, node=nodes), table(cluster, a=a, b=b)
    )
    components = rows(
        labelled_df.groupBy("component").agg(F.collect_list("node").alias("nodes")),
        "nodes",
    )
    expected = [chain, other_chain, star, *([node] for node in isolated_nodes)]
    assert sorted(sorted(members) for (members,) in components) == sorted(
        map(sorted, expected)
    )


def test_cooccurrence_across_several_tiles(spark):
    rng = Random(3)
    baskets = [rng.sample(range(-100, 600), rng.randint(1, 6)) for _ in range(500)] + [
        list(range(0, 600, 3))
    ]
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    assert {
        (a, b): count
        for a, b, count in rows(
            cooccurrence(table(spark, items=baskets).repartition(2))
        )
    } == expected


def test_assignments_are_maximum_weight_matchings(spark):
    rng, edges = Random(5), []
    for group in range(60):
        num_left, num_right = rng.randint(1, 60), rng.randint(1, 60)
        density, max_weight = rng.random(), rng.choice([3, 99])
        pairs = [
            pair
            for pair in product(range(num_left), range(num_right))
            if rng.random() < density
        ]
        edges += [(group, *pair, float(rng.randint(1, max_weight))) for pair in pairs]
    edges_df = spark.createDataFrame(edges, "group long, a long, b long, gain double")
    assignments = rows(solve_assignments(edges_df, ["group"], "a", "b", "gain"))
    assert all(
        len({(edge[0], edge[side]) for edge in assignments}) == len(assignments)
        for side in (1, 2)
    )
    optimal_weight = sum(
        max_matching_weight([edge[1:] for edge in edges if edge[0] == group])
        for group in range(60)
    )
    assert sum(weight for *_, weight in assignments) == optimal_weight


def test_has_at_most_rows_scans_only_required_partitions(spark):
    guarded_df = spark.range(0, 40_000, numPartitions=40).where(
        F.assert_true(F.col("id") < 1000).isNull()
    )
    assert not has_at_most_rows(guarded_df, 100)
    assert has_at_most_rows(spark.range(100), 100) and not has_at_most_rows(
        spark.range(101), 100
    )


def test_min_over_covering_ranges_matches_brute_force(spark):
    rng = Random(6)
    ranges = [
        (key, *sorted(rng.sample(range(1, 70), 2)), rng.randint(0, 99))
        for key in [*range(30)] * 3
    ]
    points = list(product(range(30), range(1, 70)))
    result_df = min_over_covering_ranges(
        spark.createDataFrame(points, "key long, point long"),
        "point",
        spark.createDataFrame(ranges, "key long, start long, end long, value long"),
        "key",
        "value",
    )
    covering_values = {
        (key, pos): [r[3] for r in ranges if r[0] == key and r[1] <= pos < r[2]]
        for key, pos in points
    }
    assert sorted(rows(result_df)) == [
        (*point, min(values)) for point, values in covering_values.items() if values
    ]


def test_assignments_beat_greedy_matching_and_use_only_candidate_edges(spark):
    edges_df = table(
        spark,
        day=[1, 1, 1, 1, 2],
        venue=[1, 1, 2, 3, 1],
        act=[7, 8, 7, 7, 7],
        gain=[10.0, 9, 8, 1, 2],
    )
    assignments_df = solve_assignments(edges_df, ["day"], "venue", "act", "gain")
    assert sorted(rows(assignments_df, "day", "venue", "act")) == [
        (1, 1, 8),
        (1, 2, 7),
        (2, 1, 7),
    ]


def test_ceil_div_is_exact(spark):
    cases = [
        (3, 2, 2),
        (-3, 2, -1),
        (0, 5, 0),
        (2**62 + 1, 2, 2**61 + 1),
        (1, 0, None),
        (1, -1, None),
    ]
    dividends, divisors, _ = zip(*cases, strict=True)
    result_df = table(spark, a=dividends, b=divisors).select(
        "a", "b", ceil_div(F.col("a"), F.col("b"))
    )
    assert rows(result_df) == cases


def test_ratio_sort_key_is_exact_beyond_double_precision(spark):
    int_max = 2**31 - 1
    ratios = [
        (int_max - 1, int_max),
        (int_max - 2, int_max - 1),
        (int_max - 3, int_max - 2),
        (int_max, int_max),
        (0, int_max),
        (1, 3),
    ]
    numerators, denominators = zip(*ratios, strict=True)
    sorted_df = table(spark, part=numerators, whole=denominators).orderBy(
        ratio_sort_key(F.col("part"), F.col("whole"))
    )
    assert rows(sorted_df) == sorted(ratios, key=lambda ratio: Fraction(*ratio))
