"""Jobs that modify the stored tables: their output, and the equivalence of batch and sequential processing."""

from collections import Counter

import pytest

from showbill.model import STORED_TABLES
from showbill.operators import booking, cancelling, constraints, organising
from showbill.plans import changes
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import load_tables
from tests.support import messy
from tests.support.one_by_one import REQUEST_TABLES, ReferenceModel
from tests.support.sample import BOB, CY, TABLES, ZOE
from tests.support.tables import (
    append_rows,
    at,
    count_rows,
    get_expected_row_counts,
    rows,
    stored,
)

pytestmark = pytest.mark.side_by_side

HEADLINER_CANCELLATION = "CANCEL GIG DUE TO HEADLINE ACT"
CONFLICT_CANCELLATION = "CANCEL GIG DUE TO INTERVAL / TIME CONFLICT"


def record(spark, target, name):
    return Snapshot.current(spark, target).read(name)


def make_request_rows(*requests):
    return [(seq, *request, None) for seq, request in enumerate(requests, 1)]


def test_booking_sells_last_seat_to_first_valid_request(sample_with):
    requests = [
        (gigid, *ZOE, price_type)
        for gigid, price_type in [
            (4, "Z"),
            (4, "A"),
            (4, "A"),
            (99, "A"),
            (3, "A"),
            (5, "A"),
        ]
    ]
    tables = sample_with(booking_request=make_request_rows(*requests))
    assert sorted(
        rows(
            booking.book_tickets(tables, tables.booking_request).records[
                booking.OUTCOMES_TABLE
            ]
        )
    ) == [
        (1, 4, "PRICETYPE NOT FOUND", None, None),
        (2, 4, "BOOKED", 11, 20),
        (3, 4, "NO AVAILABLE SEAT", None, None),
        (4, 99, "GIG NOT FOUND", None, None),
        (5, 3, "NO AVAILABLE SEAT", None, None),
        (6, 5, "BOOKED", 12, 25),
    ]


@pytest.mark.parametrize(
    ("calls", "outcomes"),
    [
        (
            [(1, "Gamma"), (99, "Nobody"), (99, "Alpha"), (2, "Beta")],
            [
                ("REMOVED", 0),
                ("ACT NOT FOUND", 0),
                ("GIG NOT FOUND", 0),
                ("ACT NOT EXIST IN THIS GIG", 0),
            ],
        ),
        ([(1, "Beta")], [(CONFLICT_CANCELLATION, 4)]),
        (
            [(1, "Alpha"), (1, "Beta"), (1, "Beta"), (1, "Gamma"), (1, "Gamma")],
            [
                (HEADLINER_CANCELLATION, 4),
                (HEADLINER_CANCELLATION, 0),
                ("ACT NOT EXIST IN THIS GIG", 0),
                (HEADLINER_CANCELLATION, 0),
                ("GIG NOT FOUND", 0),
            ],
        ),
    ],
)
def test_act_cancellations_are_applied_sequentially(sample_with, calls, outcomes):
    tables = sample_with(cancel_request=make_request_rows(*calls))
    records = cancelling.cancel_acts(tables, tables.cancel_request).records
    assert (
        rows(records[cancelling.OUTCOMES].orderBy("seq"), "outcome", "emails")
        == outcomes
    )
    expected_emails = (
        [email for _, email in (BOB, CY, ZOE, ZOE)] if outcomes[0][1] else []
    )
    assert (
        sorted(
            email
            for (email,) in rows(records[cancelling.EMAILS_TABLE], "customeremail")
        )
        == expected_emails
    )


def test_gig_creation_is_atomic(sample_with):
    lineup = [(2, 5, at("2021-01-01 19:00"), 30), (1, 9, at("2021-01-01 19:40"), 60)]
    lineups = [lineup[::-1], lineup, [], [(99, *lineup[0][1:])]]
    requests = [("Hall", "New", performances, 12) for performances in lineups] + [
        ("Nowhere", "New", lineup, 12)
    ]
    tables = sample_with(gig_request=make_request_rows(*requests))
    change = organising.organise_gigs(tables, tables.gig_request)
    assert rows(
        change.records[organising.OUTCOMES].orderBy("seq"), "outcome", "gigid"
    ) == [
        ("TIME CONFLICT", None),
        ("CREATED", 7),
        ("INVALID REQUEST", None),
        ("INVALID REQUEST", None),
        ("VENUE NOT FOUND", None),
    ]
    assert rows(change.added["gig"]) == [
        (7, 1, "New", at("2021-01-01 19:00"), "GoingAhead")
    ]
    assert rows(change.added["gig_ticket"]) == [(7, "A", 12)]
    assert change.applied_to(tables).act_gig.count() == len(TABLES["act_gig"]) + 2


def test_jobs_sharing_a_target_apply_changes_incrementally(
    spark, messy_tables, messy_dir, target
):
    reference = ReferenceModel(messy_tables)
    for request_type, job in zip(
        REQUEST_TABLES,
        [changes.organise_gigs, changes.book_tickets, changes.cancel_acts],
        strict=True,
    ):
        expected = Counter(outcome[1:4] for outcome in reference.apply(request_type))
        assert (
            count_rows(job(spark, messy_dir, target), "seq", "outcome", "gigid")
            == expected
        )
        assert (
            count_rows(job(spark, messy_dir, target), "seq", "outcome", "gigid")
            == expected
        )
    assert Snapshot.current(spark, target).version == 3
    assert stored(spark, target) == reference.stored()
    assert count_rows(record(spark, target, cancelling.EMAILS_TABLE)) == Counter(
        reference.emailed.values()
    )


@pytest.mark.parametrize(("seed", "pause_at"), [(2, None), (3, 250), (4, 400)])
def test_full_and_resumed_replays_match_reference_model(
    spark, folder_of, target, seed, pause_at
):
    tables = messy.tables(seed)
    source = folder_of(**tables)
    outcomes_df = changes.replay_calls(spark, source, target, until=pause_at)
    assert count_rows(record(spark, target, "audit_before")) == get_expected_row_counts(
        "audit_gigs", source
    )
    if pause_at:
        assert (
            max(Snapshot.current(spark, target).marks.values())
            == max(rows(outcomes_df, "seq"))[0]
            <= pause_at
        )
        outcomes_df = changes.replay_calls(spark, source, target)

    reference = ReferenceModel(tables)
    assert count_rows(outcomes_df) == Counter(reference.apply(*REQUEST_TABLES))
    assert stored(spark, target) == reference.stored()
    assert set(STORED_TABLES) <= set(Snapshot.current(spark, target).folders)
    assert count_rows(record(spark, target, cancelling.EMAILS_TABLE)) == Counter(
        reference.emailed.values()
    )
    final_state_dir = folder_of(
        **{table: reference.rows[table] for table in STORED_TABLES}
    )
    assert count_rows(record(spark, target, "audit_after")) == get_expected_row_counts(
        "audit_gigs", final_state_dir
    )


def test_cancelling_gig_again_in_later_run_does_not_duplicate_emails(
    spark, folder_of, target
):
    first, second = make_request_rows((1, "Alpha"), (1, "Beta"))
    source = folder_of(**TABLES, cancel_request=[first])
    changes.cancel_acts(spark, source, target)
    append_rows(source, "cancel_request", [second])
    assert sorted(rows(changes.cancel_acts(spark, source, target))) == [
        (1, 1, HEADLINER_CANCELLATION, 4),
        (2, 1, HEADLINER_CANCELLATION, 0),
    ]
    assert record(spark, target, cancelling.EMAILS_TABLE).count() == 4


def test_refunds_are_idempotent(spark, folder_of, target):
    source = folder_of(
        **TABLES, cancel_request=make_request_rows((1, "Alpha"), (2, "Beta"))
    )
    assert (
        sum(
            refund
            for (refund,) in rows(
                changes.refund_tickets(spark, source, target), "refund"
            )
        )
        == 100
    )
    assert (
        sum(
            refund
            for (refund,) in rows(
                changes.refund_tickets(spark, source, target), "refund"
            )
        )
        == 0
    )
    assert sorted(rows(record(spark, target, "refunds"), "ticketid", "refund")) == [
        (1, 30),
        (2, 10),
        (3, 30),
        (4, 30),
    ]


def test_import_loads_or_quarantines_each_line_exactly_once(
    spark, messy_tables, messy_dir, target
):
    outcomes = dict(
        rows(changes.import_rows(spark, messy_dir, target), "lineid", "outcome")
    )
    changes.import_rows(spark, messy_dir, target)

    lines = messy_tables["import_line"]
    parsers = {"string": str, "timestamp_ntz": at, "bigint": int, "int": int}
    expected = {table: Counter(messy_tables[table]) for table in STORED_TABLES}
    for _, table, payload in (line for line in lines if outcomes[line[0]] == "LOADED"):
        fields = zip(STORED_TABLES[table].values(), payload.split("\t"), strict=True)
        expected[table][
            tuple(parsers[field.type.simpleString()](text) for field, text in fields)
        ] += 1
    assert stored(spark, target) == expected
    rejected = Counter(
        (*line, outcomes[line[0]]) for line in lines if outcomes[line[0]] != "LOADED"
    )
    assert count_rows(record(spark, target, "import_quarantine")) == rejected
    assert len(set(outcomes.values())) == 7
    assert set(
        rows(constraints.find_stored_violations(load_tables(spark, target)), "bad_rows")
    ) == {(0,)}


@pytest.mark.parametrize(
    ("job", "table", "quarantine"),
    [
        (changes.upsert_tickets, "ticket", "ticket_quarantine"),
        (changes.upsert_prices, "gig_ticket", "price_quarantine"),
    ],
)
def test_upserts_are_idempotent(spark, messy_dir, target, job, table, quarantine):
    states = []
    for _ in range(2):
        job(spark, messy_dir, target)
        states.append(
            (
                count_rows(load_tables(spark, target)[table]),
                count_rows(record(spark, target, quarantine)),
            )
        )
    assert states[0] == states[1]
    assert {line[1] for line in states[0][1]} == {table}


def test_counts_constraint_violations_in_stored_tables(sample_with):
    tables = sample_with(
        venue=[(1, None, -1, 5), (1, "Twin", 0, 5), (1, "Triplet", 0, 5)],
        act=[*TABLES["act"][:3], (5, "x" * 101, "rock", 0, 0)],
    )
    assert {
        row for row in rows(constraints.find_stored_violations(tables)) if row[-1]
    } == {
        ("venue", "venuename", "NOT NULL", 1),
        ("venue", "hirecost", ">= 0", 1),
        ("venue", "venueid", "PRIMARY KEY", 2),
        ("act", "actname", "LENGTH <= 100", 1),
        ("act", "members", "> 0", 1),
        ("act_gig", "actid", "REFERENCES act", 1),
    }
