"""Pooling equivalent acts in the assignment problem still produces an optimal season plan."""

from collections import Counter
from datetime import date
from itertools import product
from random import Random

import pytest

from showbill.distributed.assignment import solve_assignments
from showbill.learning import season
from showbill.learning.gigs import appeal_features, price_features
from showbill.learning.linear import LinearModel, Term
from tests.support.hungarian import max_matching_weight
from tests.support.sample import TABLES
from tests.support.tables import at, rows
from tests.support.writes import watching_writes


def test_capacitated_assignment_equals_matching_on_replicated_nodes(spark):
    rng, offers = Random(21), []
    for group in range(80):
        capacities = [rng.choice([1, 1, 2, 3, 7]) for _ in range(rng.randint(1, 18))]
        density, max_gain = rng.choice([0.3, 1]), rng.choice([3, 1000])
        pairs = list(product(range(rng.randint(1, 40)), range(len(capacities))))
        sampled_pairs = [pair for pair in pairs if rng.random() < density] or pairs
        offers += [
            (group, a, b, float(rng.randint(1, max_gain)), capacities[b])
            for a, b in sampled_pairs
        ]
    offers_df = spark.createDataFrame(
        offers, "group long, a long, b long, gain double, places long"
    )
    assignments = rows(
        solve_assignments(offers_df, ["group"], "a", "b", "gain", capacity="places")
    )

    assert len({offer[:2] for offer in assignments}) == len(assignments)
    assignment_counts = Counter(
        (group, b, capacity) for group, _, b, _, capacity in assignments
    )
    assert all(count <= capacity for (*_, capacity), count in assignment_counts.items())
    replicated_offers = [
        (group, a, 10 * b + replica, gain)
        for group, a, b, gain, capacity in offers
        for replica in range(capacity)
    ]
    optimal_gain = sum(
        max_matching_weight(
            [offer[1:] for offer in replicated_offers if offer[0] == group]
        )
        for group in range(80)
    )
    assert sum(offer[3] for offer in assignments) == optimal_gain


def test_season_with_many_acts_is_optimal_without_materializing_all_offers(sample_with):
    fees = [*range(20, 320, 10), 150, 150, 160, *[5] * 500]
    nights = [at("2026-01-01 20:00"), at("2026-01-02 20:00")]
    t = sample_with(
        venue=[
            (venueid, "Hall", 10 * venueid, 20 + 5 * venueid)
            for venueid in range(1, 11)
        ],
        act=[(actid, "Act", "rock", 1, fee) for actid, fee in enumerate(fees, 1)],
        gig=[*TABLES["gig"], (7, 1, "Festival", nights[0], "GoingAhead")],
        act_gig=[(actid, 7, 0, nights[actid % 2], 30) for actid in range(1, 500, 3)],
    )
    terms = dict.fromkeys(appeal_features() | price_features(), Term(0.0, 0.0, 1.0))
    model = LinearModel(
        2.8,
        terms
        | {"log_standardfee": Term(0.15, 0.0, 10.0), "weekday_5": Term(0.2, 0.0, 1.0)},
    )
    season_config = season.Season(date(2026, 1, 1), nights=8, gigs_per_act=2)
    with watching_writes() as writes:
        plan = rows(
            season.plan_season(t, model, season_config),
            "venueid",
            "gigdate",
            "actid",
            "expected_profit",
        )

    offers = season.season_offers(t, model, season_config).collect()
    period_by_offer = {
        (o.venueid, o.gigdate, o.actid, o.expected_profit): o.period for o in offers
    }
    assert (
        len({gig[:2] for gig in plan})
        == len({(period_by_offer[gig], gig[2]) for gig in plan})
        == len(plan)
    )
    optimal_profits = [
        max_matching_weight(
            [(o.slot, o.actid, o.expected_profit) for o in offers if o.period == p]
        )
        for p in (0, 1)
    ]
    assert sum(gig[3] for gig in plan) == pytest.approx(sum(optimal_profits), abs=0.001)
    assert max(write.rows for write in writes) < len(offers) / 10
