"""Ticket sales, seat availability and seat assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.measures import row_number
from showbill.functions.exact import or_zero
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables, view


def with_venues(t: Tables, gigs: DataFrame, how: str = "inner") -> DataFrame:
    """Add venue columns to gigs. `venueid` has no foreign key constraint, so an inner join drops unmatched gigs."""
    return t.groups("gig", "venueid").join(gigs, t.venue, how)


@view
def sales_by_gig(t: Tables) -> DataFrame:
    """Aggregate tickets by gig into `(gigid, sold, income)`. Refunded tickets still count as sold."""
    return t.ticket.groupBy("gigid").agg(
        F.count("*").alias("sold"), F.sum("cost").alias("income")
    )


def with_sales(t: Tables, gigs: DataFrame) -> DataFrame:
    """Add `sold` and `income` to gigs, defaulting to 0. Tickets are aggregated before the shuffle."""
    joined = gigs.join(sales_by_gig(t), "gigid", "left")
    return joined.select(*gigs.columns, or_zero("sold"), or_zero("income"))


def join_tickets_to_labels(t: Tables, labels: DataFrame, *columns: str) -> DataFrame:
    """Join each ticket's ID and selected columns to all matching rows of `labels` on `gigid`.

    The labels are materialized first so that Spark knows their size when planning the join, and avoids
    shuffling the tickets if the labels are small enough to broadcast.
    """
    return t.groups("ticket", "gigid").join(
        t.ticket.select("gigid", "ticketid", *columns), materialize(labels)
    )


def get_seat_availability(t: Tables) -> DataFrame:
    """Return every gig with its venue, sales and `seats_left`, which is null if the venue is unknown."""
    sales = with_sales(t, with_venues(t, t.gig, "left"))
    return sales.withColumn("seats_left", F.col("capacity") - F.col("sold"))


def is_oversold() -> Column:
    """Check whether a `get_seat_availability` row has more tickets than seats. An unknown venue has no limit."""
    return F.coalesce(F.col("seats_left") < 0, F.lit(False))


def compute_occupancy(t: Tables) -> DataFrame:
    """Compare tickets sold with capacity for each gig. Only gigs with a performance can be flagged as overloaded."""
    gigs_with_performances = (
        t.act_gig.select("gigid").distinct().withColumn("staged", F.lit(True))
    )
    is_overloaded = is_oversold() & F.col("staged").isNotNull()
    gigs = get_seat_availability(t).join(gigs_with_performances, "gigid", "left")
    return gigs.select(
        "gigid", "sold", "capacity", "seats_left", is_overloaded.alias("overloaded")
    )


def assign_seat_numbers(t: Tables) -> DataFrame:
    """Return the tickets of known gigs with a `seat` assigned in order of sale, or null once capacity is exceeded."""
    capacities = with_venues(t, t.gig, "left").select("gigid", "capacity")
    numbered = t.groups("ticket", "gigid").running(
        t.ticket, ["ticketid"], beside=capacities, turn=row_number()
    )
    has_seat = F.col("capacity").isNull() | (F.col("turn") <= F.col("capacity"))
    return numbered.select(
        *t.ticket.columns, F.when(has_seat, F.col("turn")).alias("seat")
    )
