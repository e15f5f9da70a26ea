"""Test schedule repair and the boundary conditions of the schedule and capacity rules."""

from datetime import timedelta

import pytest

from showbill.functions.rules import ScheduleRules
from showbill.operators import audit, repair
from showbill.sources.tables import load_tables
from tests.support.sample import ZOE
from tests.support.tables import at, count_rows, get_expected_row_counts, rows

# Each case is (gig start time, sets as start+minutes, tickets sold for a two-seat venue, expected first violation).
CASES = {
    "back to back in a full house": ("19:00", "19:00+60 20:00+60", 2, None),
    "overlap of a minute": ("19:00", "19:00+60 19:59+60", 0, "TIME CONFLICT"),
    "opener before the gig": ("19:00", "18:59+60", 0, "TIME CONFLICT"),
    "empty set at a tied start": ("19:00", "19:00+60 19:00+0", 0, None),
    "longest wait and longest set": ("19:00", "19:20+120", 0, None),
    "a second too late": ("19:00", "19:20:01+60", 0, "TIME INTERVAL TOO LARGE"),
    "long changeover": ("19:00", "19:00+60 20:21+60", 0, "TIME INTERVAL TOO LARGE"),
    "opener's fault before overload": ("19:00", "19:00+121", 3, "ACT OVERTIME"),
    "two long sets by one act": ("19:00", "19:00+90 20:30+90", 0, None),
    "ends just before midnight": ("23:00", "23:00+59", 0, None),
    "ends at midnight": ("23:00", "23:00+60", 0, "DATE CROSSED"),
    "changeover across midnight": ("23:00", "23:00+50 00:05+30", 0, None),
    "overload before a later fault": (
        "19:00",
        "19:00+60 19:30+60",
        3,
        "VENUE OVERLOAD",
    ),
    "oversold with an empty bill": ("19:00", "", 3, None),
}
GIGIDS = {name: gigid for gigid, name in enumerate(CASES, 1)}


def parse_gig_time(time_str: str):
    return at(f"2020-05-01 {time_str}") + timedelta(days=time_str < "06:00")


@pytest.fixture(scope="module")
def cases(sample_with):
    gigs, performances, tickets = [], [], []
    for name, (start, set_specs, tickets_sold, _) in CASES.items():
        gigid = GIGIDS[name]
        gigs.append((gigid, 2, name, parse_gig_time(start), "GoingAhead"))
        for time_str, minutes in (spec.split("+") for spec in set_specs.split()):
            performances.append((1, gigid, 0, parse_gig_time(time_str), int(minutes)))
        tickets += [
            (10 * gigid + seat, gigid, "A", 5, *ZOE) for seat in range(tickets_sold)
        ]
    return sample_with(gig=gigs, act_gig=performances, ticket=tickets)


@pytest.fixture(scope="module")
def reasons(cases):
    return dict(rows(audit.audit_gigs(cases), "gigid", "reason"))


@pytest.mark.parametrize("name", CASES)
def test_audit_reports_first_violation(reasons, name):
    assert reasons[GIGIDS[name]] == CASES[name][-1]


def test_rule_limits_are_configurable(cases):
    violations = dict(
        rows(
            audit.audit_gigs(
                cases, ScheduleRules(max_gap_minutes=21, max_set_minutes=121)
            ),
            "gigid",
            "reason",
        )
    )
    assert violations[GIGIDS["long changeover"]] is None
    assert violations[GIGIDS["opener's fault before overload"]] == "VENUE OVERLOAD"


def test_strict_audit_validates_entire_lineup(cases):
    audit_rows = rows(
        audit.audit_whole_bills(cases), "gigid", "act_overtime", "date_crossed"
    )
    violations = {gigid: flags for gigid, *flags in audit_rows}
    assert violations[GIGIDS["two long sets by one act"]] == [True, False]
    assert violations[GIGIDS["changeover across midnight"]] == [False, True]


def test_check_gigs_handles_cancelled_and_unknown_gigs(spark, t):
    gigids_df = spark.sql(
        "SELECT CAST(col1 AS BIGINT) AS gigid FROM VALUES (5), (5), (99), (NULL)"
    )
    assert sorted(rows(audit.check_gigs(t, gigids_df))) == [
        (5, False, None),
        (99, False, "GIG NOT FOUND"),
    ]


def test_repair_propagates_delay_to_later_sets(sample_with):
    start_times = ["18:50", "19:25", "21:00"]
    t = sample_with(
        act_gig=[(1, 1, 0, at(f"2018-05-01 {start}"), 30) for start in start_times]
    )
    rescheduled = sorted(rows(repair.repair_schedules(t), "slot", "new_ontime"))
    assert [f"{start:%H:%M}" for _, start in rescheduled] == ["19:00", "19:30", "20:20"]


def test_repair_is_independent_of_chunk_size(spark, messy_dir):
    repaired_df = repair.repair_schedules(
        load_tables(spark, messy_dir), sets_per_leg=3, legs_per_relay=16
    )
    assert count_rows(repaired_df) == get_expected_row_counts(
        "repair_schedules", messy_dir
    )
