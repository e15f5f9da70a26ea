"""Finance jobs: costs, income, break-even analysis and gig feasibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showbill.operators import booking, feasibility, finance
from showbill.sources.tables import load_tables


def tickets_to_sell(spark: SparkSession, source: str) -> DataFrame:
    """Report how many more adult tickets each gig must sell to break even."""
    return finance.tickets_to_sell(load_tables(spark, source))


def gig_balance(spark: SparkSession, source: str) -> DataFrame:
    """Report each gig's act fees, venue hire cost, ticket income and unrecovered cost."""
    return finance.compute_gig_balances(load_tables(spark, source))


def act_fee_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the agreed act fees per gig."""
    return finance.sum_act_fees(load_tables(spark, source))


def venue_cost(spark: SparkSession, source: str) -> DataFrame:
    """Return the venue hire cost of each gig."""
    return finance.get_venue_costs(load_tables(spark, source))


def ticket_income(spark: SparkSession, source: str) -> DataFrame:
    """Sum ticket income per gig."""
    return finance.compute_ticket_income(load_tables(spark, source))


def average_ticket_price(spark: SparkSession, source: str) -> DataFrame:
    """Compute the overall average ticket price across all live gigs."""
    return finance.average_ticket_price(load_tables(spark, source))


def break_even_ticket(spark: SparkSession, source: str) -> DataFrame:
    """Find the ticket sale at which each live gig broke even."""
    return finance.break_even_ticket(load_tables(spark, source))


def reconcile_ticket_prices(spark: SparkSession, source: str) -> DataFrame:
    """Find tickets that do not match the price list or are missing a refund."""
    return finance.reconcile_ticket_prices(load_tables(spark, source))


def venue_year_results(spark: SparkSession, source: str) -> DataFrame:
    """Report each venue's gigs, income, cost and profit per year and in total."""
    return finance.venue_year_results(load_tables(spark, source))


def act_earnings(spark: SparkSession, source: str) -> DataFrame:
    """Sum each act's earnings from live gigs and compare them with its standard fee."""
    return finance.act_earnings(load_tables(spark, source))


def quote_gig_requests(spark: SparkSession, source: str) -> DataFrame:
    """Report the adult tickets each requested gig needs to break even, and whether they fit the venue's capacity."""
    tables = load_tables(spark, source)
    return finance.quote_gig_requests(tables, tables.gig_request)


def sell_outs(spark: SparkSession, source: str) -> DataFrame:
    """Measure unmet demand for sold-out gigs."""
    tables = load_tables(spark, source)
    return booking.sell_outs(tables, tables.booking_request)


def feasible_gigs(spark: SparkSession, source: str) -> DataFrame:
    """Report the venue-act pairs that could break even at the average price, with the least headroom first."""
    return feasibility.feasible_gigs(load_tables(spark, source))


def feasible_pairs(spark: SparkSession, source: str) -> DataFrame:
    """List the venue-act pairs that would break even at full capacity, with their costs."""
    return feasibility.feasible_pairs(load_tables(spark, source))


def tickets_required(spark: SparkSession, source: str) -> DataFrame:
    """List the feasible pairs with their costs and the number of tickets needed to break even."""
    return feasibility.tickets_required(load_tables(spark, source))


def feasible_act_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the acts that would break even at full capacity, per venue and genre."""
    return feasibility.count_feasible_acts(load_tables(spark, source))


def best_venues_per_act(spark: SparkSession, source: str) -> DataFrame:
    """Return the three venues with the lowest break-even occupancy for each act."""
    return feasibility.best_venues_per_act(load_tables(spark, source))
