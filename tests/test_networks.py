"""Test the act graph algorithms against pure-Python reference implementations."""

from collections import Counter, defaultdict

import pytest

from showbill.plans import acts
from tests.support.one_by_one import ReferenceModel, sort_performances
from tests.support.tables import rows

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def business(messy_tables):
    """Build a reference model with only short lineups, so the graph has multiple connected components."""
    lineup_sizes = Counter(gigid for _, gigid, *_ in messy_tables["act_gig"])
    return ReferenceModel(
        {
            **messy_tables,
            "act_gig": [
                row for row in messy_tables["act_gig"] if lineup_sizes[row[1]] <= 3
            ],
        }
    )


@pytest.fixture(scope="module")
def live_bills(business):
    active_gigids = [
        gig.gigid for gig in business.rows["gig"] if gig.gigstatus != "Cancelled"
    ]
    lineups = (
        sort_performances(business.find("act_gig", gigid=gigid))
        for gigid in active_gigids
    )
    return [
        [performance.actid for performance in lineup] for lineup in lineups if lineup
    ]


def test_circuits_match_reference_connected_components(
    splitting_spark, folder_of, business, live_bills
):
    components = {act.actid: {act.actid} for act in business.rows["act"]}
    for lineup in live_bills:
        merged = set().union(*(components[actid] for actid in lineup))
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (actid, min(component), len(component))
        for actid, component in components.items()
    )
    assert len({component_id for _, component_id, _ in expected}) > 1
    assert (
        sorted(rows(acts.act_circuits(splitting_spark, folder_of(**business.rows))))
        == expected
    )


def test_prestige_matches_reference_pagerank(
    splitting_spark, folder_of, business, live_bills
):
    edges = defaultdict(Counter)
    for lineup in live_bills:
        for supporter in set(lineup) - {lineup[-1]}:
            edges[supporter][lineup[-1]] += 1
    all_acts = Counter(act.actid for act in business.rows["act"])
    scores = dict.fromkeys(all_acts, 1 / len(all_acts))
    for _ in range(20):
        contributions = Counter()
        for actid, score in scores.items():
            weights = edges.get(actid, all_acts)
            contributions.update(
                {
                    neighbour: score * weight / weights.total()
                    for neighbour, weight in weights.items()
                }
            )
        scores = {
            actid: 0.15 / len(all_acts) + 0.85 * contributions[actid]
            for actid in all_acts
        }

    actual = rows(acts.act_prestige(splitting_spark, folder_of(**business.rows)))
    assert {actid: score for actid, score, _ in actual} == pytest.approx(
        scores, rel=1e-12
    )
    assert all(
        in_degree == sum(actid in targets for targets in edges.values())
        for actid, _, in_degree in actual
    )
