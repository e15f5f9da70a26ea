"""When acts share the same fees, feasible pairs are generated, sorted and written in the same stage."""

import re

import pyarrow.parquet as pq
import pytest

from showbill.operators import feasibility
from showbill.plans import money, publishing
from tests.support.sample import TABLES
from tests.support.tables import get_expected_row_counts, rows
from tests.support.writes import watching_writes

VENUES = [
    (1, "Hall", 100, 90),
    (2, "Hall", 0, 180),
    (3, "Online", 0, 2 * 10**9),
    (4, "Shed", 0, 0),
    (5, "Barn", 9, 70),
]
ACTS = [
    (actid, f"Act {actid % 70}", "rock", 1, actid % 50 * 20) for actid in range(1, 400)
]


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_pairs_are_written_in_order_without_being_shuffled(
    request, folder_of, target, session
):
    source = folder_of(**{**TABLES, "venue": VENUES, "act": ACTS})
    with watching_writes() as writes:
        publishing.publish_reports(
            request.getfixturevalue(session), source, target, ["feasible_gigs"]
        )

    [report_write] = [write for write in writes if write.path.startswith(target)]
    written_rows = [
        tuple(row.values()) for row in pq.read_table(report_write.path).to_pylist()
    ]
    assert written_rows == sorted(
        get_expected_row_counts("feasible_gigs", source).elements(),
        key=lambda row: (row[2], row[5]),
    )
    assert re.search("Exchange|Join", report_write.plan)[0] == "Join"


@pytest.mark.parametrize("partitions", [1, 50])
def test_order_of_nulls_and_duplicates_matches_shuffled_plan(
    spark, folder_of, monkeypatch, partitions
):
    venues = [
        *VENUES,
        VENUES[0],
        (6, None, 0, 20),
        (7, "Hall", None, 20),
        (8, "", 0, 3),
        (None, "Hall", 0, 5),
    ]
    acts = [
        *ACTS,
        ACTS[0],
        (500, None, "pop", 1, 20),
        (501, "Act 1", "pop", 1, None),
        (None, "", "pop", 1, 0),
    ]
    source = folder_of(**{**TABLES, "venue": venues, "act": acts})
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    unshuffled_rows = rows(money.feasible_gigs(session, source))
    monkeypatch.setattr(feasibility, "_PAIRS_PER_OFFER", len(acts))
    assert unshuffled_rows and unshuffled_rows == rows(
        money.feasible_gigs(session, source)
    )
