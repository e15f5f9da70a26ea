"""Tests for targets used as input to other jobs: no request is applied twice, and only changed data is written."""

from collections import Counter
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from showbill.model import STORED_TABLES
from showbill.plans import changes, publishing, streams
from showbill.sources.tables import load_tables
from showbill.streaming.inputs import RewrittenTableError
from tests.support.one_by_one import ReferenceModel
from tests.support.sample import TABLES, ZOE
from tests.support.tables import append_rows, count_rows, rows, stored

pytestmark = pytest.mark.side_by_side

BOOKINGS = [(seq, 1, *ZOE, "A", None) for seq in (1, 2)]


def count_written_rows(target: str, table: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(target, table).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "job",
    [
        changes.replay_calls,
        changes.organise_gigs,
        changes.book_tickets,
        changes.cancel_acts,
        changes.import_rows,
    ],
)
def test_resuming_in_new_target_matches_resuming_in_place(
    spark, messy_dir, target, job
):
    first, second, baseline = (
        f"{target}/{name}" for name in ("first part", "second", "whole")
    )
    job(spark, messy_dir, first, until=300)
    chained = count_rows(job(spark, first, second))
    if job is changes.import_rows:
        # A line may reference a parent row that appears later in the same run, so the batch boundary matters.
        job(spark, messy_dir, baseline, until=300)
    assert chained == count_rows(job(spark, messy_dir, baseline))
    assert stored(spark, second) == stored(spark, baseline)


def test_snapshot_replaces_target_outcomes_with_source_outcomes(
    spark, folder_of, target
):
    source = folder_of(**TABLES, booking_request=BOOKINGS)
    state = f"{target}/state"
    snapshot = f"{target}/copy"
    changes.book_tickets(spark, source, state)
    publishing.snapshot_tables(spark, state, snapshot)
    publishing.snapshot_tables(spark, source, state)
    for data_dir in (state, snapshot):
        assert sorted(
            rows(changes.book_tickets(spark, source, data_dir), "ticketid")
        ) == [(11,), (12,)]
        assert sorted(rows(load_tables(spark, data_dir).ticket, "ticketid")) == [
            (n,) for n in range(1, 13)
        ]


def test_target_is_isolated_from_later_source_updates(spark, folder_of, target):
    source = folder_of(**TABLES, booking_request=BOOKINGS)
    first = f"{target}/first"
    second = f"{target}/second"
    changes.organise_gigs(spark, source, first)
    changes.organise_gigs(spark, first, second)
    changes.book_tickets(spark, source, first)
    changes.book_tickets(spark, first, second)
    assert load_tables(spark, second).ticket.count() == 12


def test_booking_writes_only_new_tickets(spark, folder_of, target):
    source = folder_of(**TABLES, booking_request=BOOKINGS)
    changes.book_tickets(spark, source, target)
    append_rows(source, "ticket", [(11, 2, "A", 40, *ZOE)])
    assert (
        count_written_rows(target, "ticket"),
        load_tables(spark, target).ticket.count(),
    ) == (2, 12)


@pytest.mark.parametrize(
    ("call", "tickets", "gigs"),
    [((1, "Gamma"), 0, 0), ((6, "Gamma"), 0, 6), ((2, "Alpha"), 4, 6)],
)
def test_cancellation_rewrites_only_files_with_cancelled_gigs(
    spark, folder_of, target, call, tickets, gigs
):
    tables = {**TABLES, "cancel_request": [(1, *call, None)]}
    source = folder_of(**{**tables, "ticket": TABLES["ticket"][:4]})
    append_rows(source, "ticket", TABLES["ticket"][4:8])
    append_rows(source, "ticket", TABLES["ticket"][8:])
    changes.cancel_acts(spark, source, target)
    assert (
        count_written_rows(target, "ticket"),
        count_written_rows(target, "gig"),
    ) == (tickets, gigs)

    reference = ReferenceModel(tables)
    reference.apply("cancel")
    assert stored(spark, target) == reference.stored()


@pytest.mark.parametrize("job", [changes.book_tickets, changes.replay_calls])
def test_partition_column_is_preserved(spark, folder_of, target, job):
    source = Path(target, "source")
    source.mkdir(parents=True)
    for table in {
        *STORED_TABLES,
        "gig_request",
        "booking_request",
        "cancel_request",
    } - {"ticket"}:
        append_rows(
            source, table, {**TABLES, "booking_request": BOOKINGS}.get(table, [])
        )
    tickets = ds.dataset(Path(folder_of(**TABLES), "ticket.parquet"))
    ds.write_dataset(
        tickets,
        source / "ticket.parquet",
        partitioning=["pricetype"],
        partitioning_flavor="hive",
    )
    job(spark, str(source), f"{target}/state")
    assert count_rows(
        load_tables(spark, f"{target}/state").ticket, "pricetype"
    ) == Counter({("A",): 11, ("C",): 1})


@pytest.mark.parametrize(
    "board", [streams.stream_break_even, streams.stream_headline_sales]
)
def test_stream_resumes_after_bookings_and_raises_after_refunds(
    spark, folder_of, target, board
):
    source = folder_of(
        **TABLES, booking_request=BOOKINGS, cancel_request=[(3, 1, "Alpha", None)]
    )
    state = f"{target}/the state"
    stream_target = f"{target}/board"
    changes.organise_gigs(spark, source, state)
    board(spark, state, stream_target)
    for until in (1, 2):
        changes.book_tickets(spark, source, state, until)
        assert count_rows(board(spark, state, stream_target)) == count_rows(
            board(spark, state)
        )
    changes.cancel_acts(spark, source, state)
    with pytest.raises(RewrittenTableError, match="new target"):
        board(spark, state, stream_target)
