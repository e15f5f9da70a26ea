"""Test the reports on the sample dataset against manually calculated results."""

from fractions import Fraction

import pytest

from showbill.operators import (
    feasibility,
    finance,
    headliners,
    overlap,
    regulars,
    schedule,
)
from showbill.plans.catalog import get_reference_sql
from showbill.sources.tables import load_tables
from tests.support.sample import BOB, CY, TABLES, ZOE
from tests.support.tables import at, count_rows, connect_duckdb, rows

pytestmark = pytest.mark.side_by_side


def make_headliner_tables(*years):
    """Build tables with one gig per given year, each with Alpha as the only act."""
    start_times = {
        gigid: at(f"{year}-05-01 19:00") for gigid, year in enumerate(years, 1)
    }
    return {
        "gig": [
            (gigid, 1, "Gig", start, "GoingAhead")
            for gigid, start in start_times.items()
        ],
        "act_gig": [(1, gigid, 0, start, 30) for gigid, start in start_times.items()],
    }


def tickets(*sales):
    return [
        (ticketid, gigid, "A", 10, *customer)
        for ticketid, (gigid, customer) in enumerate(sales, 1)
    ]


def test_lineup_for_single_gig(t):
    assert rows(schedule.lineup(t, 1), "actname", "ontime", "offtime") == [
        ("Gamma", "19:00:00", "19:10:00"),
        ("Beta", "19:15:00", "20:00:00"),
        ("Alpha", "20:20:00", "22:20:00"),
    ]


def test_lineup_preserves_times_in_dst_gap(sample_with):
    t = sample_with(act_gig=[(1, 1, 0, at("2019-03-31 01:30:00.9"), 20)])
    assert rows(schedule.lineup(t), "ontime", "offtime") == [("01:30:00", "01:50:00")]


def test_tickets_to_sell_rounds_up_and_is_negative_when_profitable(t):
    actual = rows(finance.tickets_to_sell(t), "gigid", "adult_ticket_to_sell")
    assert actual == [(1, 5), (2, 4), (3, -1), (4, 2), (5, 16)]


def test_zero_adult_price_returns_null_only_for_affected_gig(sample_with):
    t = sample_with(gig_ticket=[(1, "A", 30), (2, "A", 0), (3, "A", 40)])
    assert rows(finance.tickets_to_sell(t), "gigid", "adult_ticket_to_sell") == [
        (1, 5),
        (2, None),
        (3, -1),
    ]


def test_headline_sales_distinguishes_gigs_with_same_start_time(t):
    assert rows(headliners.headline_sales(t)) == [
        ("Beta", "2018", 2, 1),
        ("Beta", "2019", 1, 1),
        ("Beta", "Total", 3, 1),
        ("Alpha", "2018", 4, 2),
        ("Alpha", "2019", 2, 2),
        ("Alpha", "Total", 6, 2),
    ]


def test_regulars_are_sorted_by_ticket_count_with_placeholder_for_acts_without_any(t):
    assert rows(
        regulars.regular_customers(t), "actname", "customername", "tickets"
    ) == [
        ("Alpha", "Zoe", 3),
        ("Alpha", "Bob", 2),
        ("Beta", "[None]", 0),
        ("Gamma", "[None]", 0),
    ]


def test_regulars_with_same_name_are_distinguished_by_email(sample_with):
    other_bob = ("Bob", "robert@example.com")
    t = sample_with(ticket=tickets((1, BOB), (2, BOB), (1, other_bob), (2, other_bob)))
    assert set(rows(regulars.get_qualified_regulars(t))) == {
        ("Alpha", *BOB, 2),
        ("Alpha", *other_bob, 2),
    }


@pytest.mark.parametrize("latest", [2019, 2016 + 63, 2016 + 64])
def test_regulars_require_every_headline_year_and_ignore_inactive_years(
    sample_with, latest
):
    sales = tickets(
        (1, ZOE), (3, ZOE), (4, ZOE), (1, BOB), (2, BOB), (3, BOB), (1, CY), (4, CY)
    )
    t = sample_with(**make_headliner_tables(2016, 2016, 2017, latest), ticket=sales)
    assert rows(regulars.get_qualified_regulars(t)) == [("Alpha", *ZOE, 3)]
    assert rows(regulars.find_lapsed_regulars(t)) == [("Alpha", *BOB, latest, 3, 30)]


def test_average_price_excludes_cancelled_gigs(t):
    assert rows(finance.average_ticket_price(t), "income", "tickets") == [(300, 9)]


def test_feasible_gigs_are_sorted_by_venue_then_required_tickets_descending(t):
    assert rows(
        feasibility.feasible_gigs(t), "venuename", "actname", "ticket_required"
    ) == [
        ("Cellar", "Gamma", 2),
        ("Hall", "Alpha", 9),
        ("Hall", "Beta", 6),
        ("Hall", "Gamma", 3),
    ]


def test_gig_that_breaks_even_at_full_capacity_is_feasible(sample_with):
    t = sample_with(
        venue=[(1, "Hall", 69, 3)],
        act=[(1, "Just", "rock", 1, 1), (2, "Too dear", "rock", 1, 2)],
        ticket=[(1, 1, "A", 20, *ZOE), (2, 1, "A", 20, *ZOE), (3, 1, "A", 30, *ZOE)],
    )
    assert rows(feasibility.feasible_gigs(t), "actname", "ticket_required") == [
        ("Just", 3)
    ]


def test_only_zero_cost_gigs_are_feasible_when_all_tickets_are_free(sample_with):
    t = sample_with(
        venue=[*TABLES["venue"], (3, "Park", 0, 0)], ticket=[(1, 1, "A", 0, *ZOE)]
    )
    assert rows(
        feasibility.feasible_gigs(t), "venuename", "actname", "ticket_required"
    ) == [("Park", "Gamma", 0)]


def test_feasibility_reports_are_empty_without_tickets(sample_with):
    t = sample_with(venue=[(1, "Park", 0, 5)], ticket=[])
    assert (
        rows(feasibility.feasible_gigs(t))
        == rows(feasibility.count_feasible_acts(t))
        == []
    )


@pytest.mark.parametrize("heavy_from", [2, 8, 1000])
def test_similar_audiences_are_independent_of_heavy_hitter_threshold(
    spark, messy_dir, heavy_from
):
    sql = get_reference_sql("similar_audiences").replace(
        "shared >= 10 AND 5 *", "shared >= 3 AND 3 *"
    )
    result_df = overlap.similar_audiences(
        load_tables(spark, messy_dir), 3, Fraction(1, 3), heavy_from=heavy_from
    )
    assert (
        sorted(count_rows(result_df).elements())
        == sorted(connect_duckdb(messy_dir).execute(sql).fetchall())
        != []
    )
