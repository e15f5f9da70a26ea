"""Streaming replay reuses ticket counts across micro-batches, and finds refunds and their files in one scan."""

from collections import Counter
from unittest.mock import patch

import pytest

from showbill.distributed.joins import MAX_DISTINCT_VALUES
from showbill.operators import ledger, replay
from showbill.plans import streams
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import get_input_files, load_tables
from tests.support.one_by_one import ReferenceModel
from tests.support.sample import BOB, TABLES, ZOE
from tests.support.tables import append_rows, at, count_rows, stored
from tests.support.writes import watching_writes

GIGS = range(1, MAX_DISTINCT_VALUES + 51)
START = at("2024-01-01 20:00")


def make_wave_tables(*batches: list) -> dict[str, list[tuple]]:
    """Build gigs with two seats left and a booking request per gigid in each batch. Each batch also cancels one gig."""
    bookings = [
        (1000 * batch_index + offset, gigid, *BOB, "A", None)
        for batch_index, gigids in enumerate(batches)
        for offset, gigid in enumerate([*gigids, None])
    ]
    return {
        "venue": [(1, "Hall", 100, 3)],
        "act": TABLES["act"],
        "gig": [(gigid, 1, "Gig", START, "GoingAhead") for gigid in GIGS],
        "act_gig": [(1, gigid, 0, START, 60) for gigid in GIGS],
        "gig_ticket": [(gigid, "A", 10) for gigid in GIGS],
        "ticket": [(gigid, gigid, "A", 10, *ZOE) for gigid in GIGS],
        "booking_request": [*bookings, bookings[0], (999, 1, None, None, "A", None)],
        "cancel_request": [
            (1000 * batch_index + 100, batch_index + 1, "Alpha", None)
            for batch_index in range(len(batches))
        ],
    }


@pytest.mark.parametrize(
    ("second_wave", "sums"), [(GIGS, 1), ([7, *[8] * (len(GIGS) - 1)], 3)]
)
def test_tickets_are_reaggregated_only_during_and_after_a_batch_with_few_gigs(
    spark, folder_of, target, second_wave, sums
):
    tables = make_wave_tables(GIGS, second_wave, [*GIGS, 7])
    source = folder_of(**{**tables, "ticket": tables["ticket"][100:]})
    [unaffected_file] = get_input_files(load_tables(spark, source).ticket)
    append_rows(source, "ticket", tables["ticket"][:100])
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    with (
        watching_writes() as writes,
        patch.object(replay.LastIds, "of", wraps=replay.LastIds.of) as last_ids_spy,
        patch.object(ledger, "matching", wraps=ledger.matching) as matching_spy,
    ):
        streams.stream_replay_calls(session, source, target)

    scans = [
        line
        for write in writes
        for line in write.plan.splitlines()
        if "/ticket.parquet" in line
    ]
    assert sum("struct<gigid:bigint,cost:int>" in scan for scan in scans) == sums
    assert last_ids_spy.call_count == 1
    assert not [
        call
        for call in matching_spy.call_args_list
        if unaffected_file in get_input_files(call.args[0])
    ]
    assert unaffected_file in get_input_files(load_tables(spark, target).ticket)

    reference = ReferenceModel(tables)
    reference.apply("book", "cancel")
    assert stored(spark, target) == reference.stored()
    assert count_rows(Snapshot.current(spark, target).read("refund_emails")) == Counter(
        reference.emailed.values()
    )
