"""Ticket booking: first come, first served, while seats remain.

Each booking takes one seat and never releases one, so a running count of valid requests per gig gives the same
result for a batch as processing its requests sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.distributed.groups import KeyDistribution
from showbill.distributed.measures import total
from showbill.functions.exact import indicator, or_zero
from showbill.model import CUSTOMER, SCHEMAS, STORED_TABLES
from showbill.operators.change import ChangeSet
from showbill.operators.ids import get_max_id, assign_ids_after
from showbill.operators.lookups import get_list_prices
from showbill.operators.seating import get_seat_availability, join_tickets_to_labels
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

OUTCOMES_TABLE = "booking_outcomes"


def is_booked() -> Column:
    return F.col("outcome") == outcomes.BOOKED


def allocate_seats(
    requests: DataFrame, seats: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return each distinct request with its `outcome`, `list_price` and the gig's `seats_left` before the batch.

    `seats(gigid, seats_left)` has one row per existing gig; a null `seats_left` means unlimited capacity. Gig
    status is ignored.
    """
    by_gig = KeyDistribution.of(requests, "gigid")
    gigs = seats.select("gigid", "seats_left", F.lit(True).alias("gig_exists"))
    if by_gig.hot:
        # Hot and regular keys are processed separately; materialize to avoid recounting tickets in each branch.
        gigs = materialize(gigs)
        prices = materialize(prices)
    priced_requests = by_gig.join(
        requests.drop("requested_at").distinct(), prices, "left", also=["pricetype"]
    )
    name_valid, email_valid = (
        STORED_TABLES["ticket"][column].accepts(F.col(column)) for column in CUSTOMER
    )
    rejection_reason = (
        F.when(F.col("gig_exists").isNull(), outcomes.GIG_NOT_FOUND)
        .when(F.col("list_price").isNull(), outcomes.PRICETYPE_NOT_FOUND)
        .when(~(name_valid & email_valid), outcomes.INVALID_REQUEST)
    )
    validated = (
        by_gig.join(priced_requests, gigs, "left")
        .withColumn("outcome", rejection_reason)
        .drop("gig_exists")
    )
    ranked = by_gig.running(
        validated, ["seq"], turn=total(indicator(F.col("outcome").isNull()))
    )
    seat_outcome = F.when(
        F.col("turn") > F.col("seats_left"), outcomes.NO_AVAILABLE_SEAT
    ).otherwise(outcomes.BOOKED)
    return ranked.withColumn("outcome", F.coalesce("outcome", seat_outcome)).drop(
        "turn"
    )


def issue_tickets(
    requests: DataFrame, seats: DataFrame, prices: DataFrame, last_ticketid: int
) -> DataFrame:
    """Run `allocate_seats` and assign a `ticketid` and `cost` to each booked request."""
    with_ids = assign_ids_after(
        last_ticketid, allocate_seats(requests, seats, prices), "ticketid", is_booked()
    )
    return with_ids.withColumn("cost", F.when(is_booked(), F.col("list_price")))


def booking_decisions(t: Tables, requests: DataFrame) -> DataFrame:
    """Return each request's outcome and, if booked, its cost, without issuing tickets."""
    decisions = allocate_seats(requests, get_seat_availability(t), get_list_prices(t))
    return decisions.select(
        "seq",
        "gigid",
        "outcome",
        F.when(is_booked(), F.col("list_price")).alias("cost"),
    )


def book_tickets(t: Tables, requests: DataFrame) -> ChangeSet:
    """Add a ticket at list price for every request that is allocated a seat."""
    sales = issue_tickets(
        requests,
        get_seat_availability(t),
        get_list_prices(t),
        get_max_id(t.ticket, "ticketid"),
    )
    return ChangeSet(
        added={"ticket": sales.where(is_booked()).select(SCHEMAS["ticket"].names)},
        records={
            OUTCOMES_TABLE: sales.select("seq", "gigid", "outcome", "ticketid", "cost")
        },
    )


def sell_outs(t: Tables, requests: DataFrame) -> DataFrame:
    """For each gig that rejects valid requests, report when it sold out and the income and customers lost."""
    decisions = allocate_seats(requests, get_seat_availability(t), get_list_prices(t))
    is_refused = F.col("outcome") == outcomes.NO_AVAILABLE_SEAT
    customer_stats = (
        decisions.where(is_booked() | is_refused)
        .groupBy("gigid", "customeremail")
        .agg(
            F.greatest(F.max("seats_left"), F.lit(0)).alias("free_seats"),
            F.max(F.when(is_booked(), F.col("seq"))).alias("last_seat_seq"),
            F.count_if(is_refused).alias("refused"),
            or_zero(F.sum(F.when(is_refused, F.col("list_price")))).alias(
                "lost_income"
            ),
        )
    )
    customer_stats = materialize(customer_stats)
    sold_out = customer_stats.where(F.col("refused") > 0).select("gigid").distinct()
    ticket_holders = (
        join_tickets_to_labels(t, sold_out, "customeremail")
        .groupBy("gigid", "customeremail")
        .count()
    )
    gig_stats = (
        customer_stats.join(ticket_holders, ["gigid", "customeremail"], "left")
        .groupBy("gigid", "free_seats")
        .agg(
            F.max("last_seat_seq").alias("last_seat_seq"),
            F.sum("refused").alias("refused"),
            F.sum("lost_income").alias("lost_income"),
            F.count_if(F.col("last_seat_seq").isNull() & F.col("count").isNull()).alias(
                "shut_out"
            ),
        )
    )
    return gig_stats.where(F.col("refused") > 0)
