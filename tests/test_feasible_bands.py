"""Feasible pairs are sorted and written once, even when a hot venue name has too many rows for one task."""

from showbill.plans import publishing
from showbill.sources.snapshots import Snapshot
from tests.support.sample import TABLES
from tests.support.tables import count_rows, get_expected_row_counts
from tests.support.writes import watching_writes


def test_pairs_for_hot_venue_name_are_sorted_and_written_once(
    splitting_spark, folder_of, target
):
    venues = [
        (1, "Hall", 100, 90),
        (2, "Hall", 0, 180),
        (3, "Online", 0, 2 * 10**9),
        (4, "Shed", 0, 0),
    ]
    acts = [
        (actid, f"Act {actid % 70}", "rock", 1, actid % 150 * 20)
        for actid in range(1, 400)
    ]
    source = folder_of(**{**TABLES, "venue": venues, "act": acts})
    with watching_writes() as writes:
        publishing.publish_reports(splitting_spark, source, target, ["feasible_gigs"])

    expected = get_expected_row_counts("feasible_gigs", source)
    assert (
        count_rows(Snapshot.current(splitting_spark, target).read("feasible_gigs"))
        == expected
    )
    [report_write] = [write for write in writes if write.rows == expected.total()]
    assert report_write.plan.count("rangepartitioning") == 1
