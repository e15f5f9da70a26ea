"""Recommendations from truncated neighbour lists match those from the full lists."""

from collections import Counter
from random import Random

from showbill.learning import recommending
from showbill.plans import forecasts
from tests.support.tables import at, count_rows
from tests.support.writes import watching_writes


def test_top_unseen_acts_match_brute_force(spark):
    rng, acts = Random(22), range(1, 41)
    degrees = {act: rng.choice([0, 2, 9, 10, 11, 35]) for act in acts}
    edges = [
        (act, neighbour, rng.randint(1, 4))
        for act in acts
        for neighbour in rng.sample(acts, degrees[act])
    ]
    seen_by_customer = [
        rng.sample(acts, rng.choice([1, 2, 5, 20, 38])) for _ in range(200)
    ] + [list(range(30, 1100))]
    history = [
        (customer, len(seen), position, act)
        for customer, seen in enumerate(seen_by_customer)
        for position, act in enumerate(seen, 1)
    ]

    expected = Counter()
    for customer, seen in enumerate(seen_by_customer):
        candidates = [
            neighbour
            for _, neighbour in sorted(
                (-score, neighbour) for act, neighbour, score in edges if act in seen
            )
        ]
        unseen = [
            act
            for act in dict.fromkeys([*candidates, *range(1, len(seen) + 6)])
            if act not in seen
        ]
        expected.update((customer, rank, act) for rank, act in enumerate(unseen[:5], 1))
    recommendations_df = recommending.top_unseen_acts(
        spark.createDataFrame(
            history, "customer long, reach long, turn long, act long"
        ),
        spark.createDataFrame(edges, "act long, neighbour long, score long"),
        5,
    )
    assert count_rows(recommendations_df, "customer", "choice", "act") == expected


def test_neighbours_are_not_materialized_per_purchase(spark, folder_of):
    rng = Random(23)
    acts = range(1, 61)
    start = at("2024-01-01 20:00")
    purchases = [
        (customer, act) for customer in range(200) for act in rng.sample(acts, 6)
    ]
    # The customer data is synthetic.
    source = folder_of(
        gig=[(act, 1, "Gig", start, "GoingAhead") for act in acts],
        act_gig=[(act, act, 0, start, 60) for act in acts],
        ticket=[
            (ticketid, act, "A", 1, "Fan", f"{customer}@example.com")
            for ticketid, (customer, act) in enumerate(purchases)
        ],
    )
    with watching_writes() as writes:
        assert forecasts.recommend_acts(spark, source).count() == 5 * 200
    assert max(write.rows for write in writes) < 3 * len(purchases)
