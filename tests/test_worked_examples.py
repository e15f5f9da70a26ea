"""Test complex jobs against hand-computed edge cases: ties, adjacent intervals, nulls and boundary values.

All names, addresses and malformed records are synthetic.
"""

import pytest

from showbill.plans.catalog import discover_jobs
from tests.support.sample import BOB, CY, TABLES, ZOE
from tests.support.tables import at, rows

pytestmark = pytest.mark.side_by_side

HEADLINER_CANCELLATION = "CANCEL GIG DUE TO HEADLINE ACT"
CONFLICT_CANCELLATION = "CANCEL GIG DUE TO INTERVAL / TIME CONFLICT"


@pytest.fixture(scope="module")
def run(spark, folder_of):
    """Provide a function that runs a job on the sample data, with optional table overrides, and returns its rows."""

    def run_job(job, **table_overrides):
        result_rows = rows(
            discover_jobs()[job](spark, folder_of(**{**TABLES, **table_overrides}))
        )
        assert len(result_rows) == len(set(result_rows))
        return set(result_rows)

    return run_job


def parse_gig_time(time_str):
    return at(f"2024-06-01 {time_str}")


def test_computes_cancellation_impact_per_gig_and_act(run):
    assert run("cancellation_impact") == {
        (1, 3, "REMOVED", 0, 0),
        (1, 2, CONFLICT_CANCELLATION, 4, 100),
        (1, 1, HEADLINER_CANCELLATION, 4, 100),
        (2, 1, HEADLINER_CANCELLATION, 2, 80),
        (3, 2, HEADLINER_CANCELLATION, 2, 100),
        (4, 2, HEADLINER_CANCELLATION, 1, 20),
        (6, 3, HEADLINER_CANCELLATION, 0, 0),
    }
    assert (1, 3, "REMOVED", 0, 0) in run(
        "cancellation_impact", venue=[(1, "Full", 100, 4)]
    )
    assert (1, 3, CONFLICT_CANCELLATION, 4, 100) in run(
        "cancellation_impact", venue=[(1, "Oversold", 100, 3)]
    )


def test_replacement_is_highest_fee_eligible_act_available_that_day(run):
    candidates = [
        (actid, f"Act {actid}", "rock", 1, fee)
        for actid, fee in [(5, 201), (6, 200), (8, 150), (7, 150)]
    ]
    actual = run(
        "replacement_acts",
        act=TABLES["act"] + candidates,
        gig=[*TABLES["gig"], (7, 1, "Off", at("2019-06-01 10:00"), "Cancelled")],
        act_gig=[
            *TABLES["act_gig"],
            (6, 4, 0, at("2019-06-01 23:59"), 0),
            (7, 7, 0, at("2019-06-01 10:00"), 30),
        ],
        cancel_request=[
            (seq, *req, None)
            for seq, req in enumerate(
                [
                    (1, "Alpha"),
                    (1, "Alpha"),
                    (2, "Alpha"),
                    (3, "Beta"),
                    (3, "Alpha"),
                    (1, None),
                ]
            )
        ],
    )
    assert actual == {(1, 1, 6, 200), (2, 1, 7, 150), (3, 2, None, None)}


OVERLAPPING_GIG_TABLES = {
    "gig": [
        (gigid, 1, "Gig", parse_gig_time(start_time), status)
        for gigid, start_time, status in [
            (1, "18:00", "GoingAhead"),
            (2, "18:30", "cancelled"),
            (3, "19:00", "GoingAhead"),
            (4, "20:00", "GoingAhead"),
            (5, "18:40", "Cancelled"),
            (6, "18:45", "GoingAhead"),
        ]
    ],
    "act_gig": [
        (1, gigid, 0, parse_gig_time(start_time), duration_minutes)
        for gigid, start_time, duration_minutes in [
            *[(1, "18:00", 10), (1, "18:50", 10), (1, "18:50", 10)],
            *[
                (2, "18:30", 60),
                (3, "19:00", 60),
                (4, "20:00", 60),
                (5, "18:40", 60),
                (6, "18:45", 0),
            ],
        ]
    ],
}


def test_act_double_bookings_ignore_adjacent_zero_duration_and_cancelled_bookings(run):
    assert run("act_double_bookings", **OVERLAPPING_GIG_TABLES) == {
        (1, 1, parse_gig_time("18:00"), parse_gig_time("19:00"), 1),
        (1, 2, parse_gig_time("18:30"), parse_gig_time("19:30"), 2),
        (1, 3, parse_gig_time("19:00"), parse_gig_time("20:00"), 1),
    }


def test_venue_double_bookings_merge_transitively_overlapping_gigs(run):
    assert run("venue_double_bookings", **OVERLAPPING_GIG_TABLES) == {
        (1, parse_gig_time("18:00"), parse_gig_time("20:00"), 3, 2, 1)
    }


def test_sell_outs_count_only_rejected_customers_without_tickets(run):
    requests = [
        (4, None, "x", "A"),
        (4, *ZOE, "Z"),
        (4, *ZOE, "A"),
        (4, *ZOE, "A"),
        (4, *BOB, "A"),
        (4, *CY, "A"),
    ]
    log = [
        (seq, *req, None)
        for seq, req in enumerate(
            [*requests, (4, *CY, "A"), (3, *ZOE, "A"), (1, *CY, "A")], 1
        )
    ]
    assert run("sell_outs", booking_request=[*log, log[5]]) == {
        (4, 1, 3, 4, 80, 1),
        (3, 0, None, 1, 50, 1),
    }


def test_breaks_even_when_cumulative_revenue_equals_cost(run):
    extra_tickets = [
        (0, 4, "A", 0, *ZOE),
        (12, 4, "A", 1, *ZOE),
        (11, 4, "A", 39, *ZOE),
        (13, 4, "A", 99, *ZOE),
    ]
    assert run("break_even_ticket", ticket=TABLES["ticket"] + extra_tickets) == {
        (1, 250, None, None),
        (2, 210, None, None),
        (3, 50, 7, 1),
        (4, 60, 12, 4),
        (6, 120, None, None),
    }


def test_act_earnings_include_duplicate_performances_and_tied_headliners(run):
    duplicate_tied_performances = [(2, 2, 50, at("2019-06-01 19:00"), 10)] * 2
    assert run(
        "act_earnings", act_gig=TABLES["act_gig"] + duplicate_tied_performances
    ) == {
        (1, 2, 2, 210, 2, 105.0),
        (2, 4, 3, 150, 3, 25.0),
        (3, 2, 1, 30, 0, 15.0),
        (4, 0, 0, 0, 0, None),
    }


def test_venue_year_over_year_profit_change_requires_consecutive_years(run):
    gig_after_year_gap = (7, 2, "No bill", at("2021-01-01 00:00"), "GoingAhead")
    assert run("venue_year_results", gig=[*TABLES["gig"], gig_after_year_gap]) == {
        (1, "2018", 1, 0, 4, 100, 250, -150, None),
        (1, "2019", 1, 1, 2, 80, 210, -130, 20),
        (1, "2020", 1, 0, 0, 0, 120, -120, 10),
        (1, "Total", 3, 1, 6, 180, 580, -400, None),
        (2, "2018", 1, 0, 2, 100, 50, 50, None),
        (2, "2019", 1, 0, 1, 20, 60, -40, -90),
        (2, "2021", 1, 0, 0, 0, 50, -50, None),
        (2, "Total", 3, 0, 3, 120, 160, -40, None),
    }


def test_best_venues_break_ties_by_venue_id(run):
    venues = [
        *TABLES["venue"],
        (0, "Twice the hall", 200, 20),
        (4, "Shut", 0, 0),
        (5, "Second cellar", 50, 2),
    ]
    # The average ticket price is 100/3, so costs that are multiples of 100 are covered exactly.
    assert run("best_venues_per_act", venue=venues) == {
        *[(1, 1, 0, 12), (1, 2, 1, 9)],
        *[(2, 1, 0, 9), (2, 2, 1, 6)],
        *[(3, 1, 0, 6), (3, 2, 1, 3), (3, 3, 2, 2)],
    }


def test_ticket_price_reconciliation_accepts_any_listed_price(run):
    sales = [
        (1, "A", 30),
        (1, "A", 35),
        (1, "A", 31),
        (1, "a", 30),
        (5, "A", 25),
        (5, "Z", 0),
        (99, "A", 30),
    ]
    actual = run(
        "reconcile_ticket_prices",
        gig_ticket=[*TABLES["gig_ticket"], (1, "A", 35), (1, "A", 35)],
        ticket=[(ticketid, *sale, *ZOE) for ticketid, sale in enumerate(sales, 1)],
    )
    assert actual == {
        (3, 1, "PRICE DIFFERS", 31, 30),
        (4, 1, "PRICETYPE NOT FOUND", 30, None),
        (5, 5, "NOT REFUNDED", 25, 25),
        (7, 99, "GIG NOT FOUND", 30, None),
    }


FEED = [
    ("venue", "001\t\\N\t-1\t\\N"),
    ("venue", "1\t\t-0\t-2147483649"),
    ("Venue", "1\t\\N\t-1\t-1"),
    ("venue", "1\t\\N\t-1"),
    ("venue", None),
    ("act", "9\t" + "😀" * 100 + "\t" + "g" * 21 + "\t0\t -1"),
    *[("gig_ticket", "77\tA  \t")] * 2,
    ("act_gig", "9\t+77\t0\tnever\t-5"),
    ("act_gig", "10\t\\N\t0\t2024-01-01 20:00:00\t5"),
]


@pytest.mark.parametrize(
    ("job", "rules", "faults"),
    [
        (
            "check_not_null",
            28,
            {
                ("venue", "venuename"): 1,
                ("venue", "capacity"): 1,
                ("act_gig", "gigid"): 1,
            },
        ),
        (
            "check_ranges",
            8,
            {
                ("venue", "hirecost"): 1,
                ("act", "members"): 1,
                ("act_gig", "duration"): 1,
            },
        ),
        ("check_lengths", 9, {("act", "genre"): 1, ("gig_ticket", "pricetype"): 2}),
        ("check_primary_keys", 4, {("venue", "venueid"): 2}),
        (
            "check_foreign_keys",
            3,
            {("act_gig", "actid"): 1, ("gig_ticket", "gigid"): 2},
        ),
    ],
)
def test_each_constraint_check_counts_only_its_own_violations(run, job, rules, faults):
    actual = run(job, import_line=[(lineid, *line) for lineid, line in enumerate(FEED)])
    assert len(actual) == rules
    assert {
        (table, column): count for table, column, _, count in actual if count
    } == faults


def test_migration_reconciliation_reports_row_level_differences(run):
    targets = {
        **TABLES,
        "venue": [(1, "hall", 100, None), (None, None, None, None)],
        "act": TABLES["act"][::-1],
    }
    targets["gig_ticket"] = [*TABLES["gig_ticket"], (1, "A", 30), (1, "A", 30)]
    migrated = {
        f"migrated_{table}": [(i, *row) for i, row in enumerate(records)]
        for table, records in targets.items()
    }
    assert run("reconcile_migration", **migrated) == {
        ("venue", 1, 1, 1, 1, 1, "venuename,capacity"),
        ("venue", 2, 1, 0, 1, 0, None),
        ("venue", None, 0, 1, 0, 1, None),
        ("gig_ticket", 1, 2, 4, 0, 2, None),
    }
