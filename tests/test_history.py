"""Gig version history must match a reference model that checks each gig's state after every request."""

from collections import Counter

import pytest

from showbill.plans.schedules import gig_history
from tests.support import messy
from tests.support.one_by_one import ReferenceModel
from tests.support.sample import TABLES, ZOE
from tests.support.tables import at, count_rows, rows

pytestmark = pytest.mark.side_by_side


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_history_matches_reference_model(spark, splitting_spark, folder_of, seed):
    tables = messy.tables(seed)
    history_df = gig_history(
        splitting_spark if seed == 1 else spark, folder_of(**tables)
    )
    assert count_rows(history_df) == Counter(ReferenceModel(tables).history())


REQUESTS = {
    "gig_request": [
        (35, "Hall", "New", [(1, 9, at("2021-01-01 19:00"), 60)], 12, None)
    ],
    "booking_request": [
        (seq, 1, *ZOE, price_type, None)
        for seq, price_type in zip([10, 10, 15, 30, 40], "AAZCA")
    ],
    "cancel_request": [(30, 1, "Beta", None), (50, 1, "Alpha", None)],
}


def test_history_tracks_bookings_and_repeated_cancellations_of_one_gig(
    spark, folder_of
):
    assert sorted(
        rows(gig_history(spark, folder_of(**TABLES, **REQUESTS), gigid=1))
    ) == [
        (1, 1, None, 10, "GoingAhead", 3, 4, 100, None),
        (1, 2, 10, 30, "GoingAhead", 3, 5, 130, None),
        (1, 3, 30, 30, "GoingAhead", 3, 6, 140, None),
        (1, 4, 30, 40, "Cancelled", 2, 6, 0, "TIME INTERVAL TOO LARGE"),
        (1, 5, 40, 50, "Cancelled", 2, 7, 30, "TIME INTERVAL TOO LARGE"),
        (1, 6, 50, None, "Cancelled", 1, 7, 0, None),
    ]


def test_history_returns_versions_as_of_seq(spark, folder_of):
    versions = rows(
        gig_history(spark, folder_of(**TABLES, **REQUESTS), seq=30), "gigid", "version"
    )
    assert dict(versions) == {1: 4, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1}
