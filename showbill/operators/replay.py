"""Replay organise, book and cancel requests as a single sequence in arrival order.

The three request types have few interactions, so each can still be evaluated as one batch:

* Organise requests do not depend on bookings or cancellations.
* A new gig is visible only to requests that arrive after its creation.
* Cancellations neither free seats nor block sales, so they do not affect booking outcomes.
* Bookings never take a gig over capacity, so they do not affect cancellation outcomes.
* Cancelling a gig refunds the tickets sold up to that point, but not later ones.

Ties on `seq` are processed in the order organise, book, cancel.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import skew_join
from showbill.distributed.threads import parallel_map
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.operators import booking, cancelling, organising
from showbill.operators.audit import audit_gigs
from showbill.operators.change import ChangeSet
from showbill.operators.ids import get_max_id
from showbill.operators.lookups import get_list_prices
from showbill.operators.seating import get_seat_availability, sales_by_gig
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

OUTCOMES = "call_outcomes"


class LastIds(NamedTuple):
    """High-water marks for assigning new gig and ticket IDs."""

    gigid: int
    ticketid: int

    @classmethod
    def of(cls, t: Tables) -> LastIds:
        return cls(
            *parallel_map(
                t.gig.sparkSession,
                lambda name: get_max_id(t[name], f"{name}id"),
                ["gig", "ticket"],
            )
        )

    def after(self, change: ChangeSet) -> LastIds:
        gigs = change.added["gig"]
        tickets = change.added["ticket"]
        return LastIds(
            get_max_id(gigs, "gigid", self.gigid),
            get_max_id(tickets, "ticketid", self.ticketid),
        )


class Decisions(NamedTuple):
    """Decisions for a request sequence. `seats` covers existing and new gigs, before any booking or cancellation."""

    organised: ChangeSet
    seats: DataFrame
    sales: DataFrame
    withdrawals: DataFrame


def decide_calls(
    t: Tables, rules: ScheduleRules = DEFAULT_RULES, last_ids: LastIds | None = None
) -> Decisions:
    """Evaluate the three request logs. If `last_ids` is given, the tables only need to contain the referenced gigs."""
    last_ids = last_ids or LastIds.of(t)
    organised = organising.organise_gigs(t, t.gig_request, rules, last_ids.gigid)
    gig_outcomes = organised.records[organising.OUTCOMES]
    staged = organised.applied_to(t).knowing(sales_by_gig, sales_by_gig(t))
    seats = materialize(
        get_seat_availability(staged).select(
            "gigid", "gigstatus", "sold", "income", "seats_left"
        )
    )

    def process_bookings() -> DataFrame:
        bookings = _nullify_future_gig_ids(t.booking_request, gig_outcomes)
        return booking.issue_tickets(
            bookings, seats, get_list_prices(staged), last_ids.ticketid
        )

    def process_cancellations() -> DataFrame:
        cancellations = _nullify_future_gig_ids(t.cancel_request, gig_outcomes)
        return materialize(
            cancelling.decide_cancellations(staged, cancellations, seats, rules)
        )

    return Decisions(
        organised,
        seats,
        *parallel_map(
            seats.sparkSession,
            lambda task: task(),
            [process_bookings, process_cancellations],
        ),
    )


def replay_calls(
    t: Tables,
    rules: ScheduleRules = DEFAULT_RULES,
    notified: DataFrame | None = None,
    last_ids: LastIds | None = None,
    note_files: bool = False,
) -> ChangeSet:
    """Apply the three request logs as one sequence. `notified` holds the emails recorded by earlier batches.

    With `note_files`, the scan for refund emails also records which ticket files need rewriting. This requires
    the tickets to be read directly from files.
    """
    organised, _, sales, withdrawals = decide_calls(t, rules, last_ids)
    gig_cancellations = withdrawals.where(cancelling.cancels_gig())
    cancelled_gigs = gig_cancellations.groupBy("gigid").agg(
        F.max("seq").alias("last_fall")
    )
    is_refunded = booking.is_booked() & (F.col("seq") <= F.col("last_fall"))
    sales = materialize(
        cancelling.refund_where(
            skew_join(sales, cancelled_gigs, "gigid", "left"), is_refunded
        )
    )

    edits = cancelling.build_cancellation_edits(
        withdrawals.where(cancelling.removes_act()), gig_cancellations
    )
    created = t.narrow(**organised.added)
    added = {
        name: edits[name].rows_after(created) if name in edits else created[name]
        for name in organised.added
    }
    if note_files:
        notices_with_paths = materialize(
            cancelling.refund_notices(t, gig_cancellations, "_metadata.file_path")
        )
        edits["ticket"] = replace(edits["ticket"], holders=notices_with_paths)
        emails = notices_with_paths.drop("file_path")
    else:
        emails = cancelling.refund_notices(t, gig_cancellations)
    emails = emails.unionByName(sales.where(is_refunded).select(emails.columns))
    cancel_outcomes = withdrawals.drop("gigid").join(t.cancel_request, "seq")
    return ChangeSet(
        added={
            **added,
            "ticket": sales.where(booking.is_booked()).select(t.ticket.columns),
        },
        edited=edits,
        records={
            OUTCOMES: _union_outcomes(
                organised.records[organising.OUTCOMES], sales, cancel_outcomes
            ),
            cancelling.EMAILS_TABLE: cancelling.exclude_notified(emails, notified),
        },
    )


def replay_with_audit(
    t: Tables, rules: ScheduleRules = DEFAULT_RULES, notified: DataFrame | None = None
) -> ChangeSet:
    """Run `replay_calls` with an audit before and after, aggregating the stored tickets once for all three steps."""
    t = t.storing(sales_by_gig)
    change = replay_calls(t, rules, notified)
    updated = change.applied_to(t).knowing(
        sales_by_gig, compute_sales_after_replay(sales_by_gig(t), change)
    )
    return replace(
        change,
        replaced={
            "audit_before": audit_gigs(t, rules),
            "audit_after": audit_gigs(updated, rules),
        },
    )


def compute_sales_after_replay(sales: DataFrame, change: ChangeSet) -> DataFrame:
    """Return `sales_by_gig` after a replay, with `income` set to null.

    Seat availability and audits only need ticket counts, which refunds do not change.
    """
    combined_sales = sales.unionByName(
        sales_by_gig(Tables.of(ticket=change.added["ticket"]))
    )
    return combined_sales.groupBy("gigid").agg(
        F.sum("sold").alias("sold"), F.lit(None).cast("long").alias("income")
    )


def apply_later_refunds(outcomes: DataFrame, emails: DataFrame) -> DataFrame:
    """Update `final_cost` for tickets sold in one batch and refunded in a later one."""
    with_refunds = skew_join(
        outcomes,
        emails.select("ticketid", F.lit(0).alias("cost_now")),
        "ticketid",
        "left",
    )
    return with_refunds.withColumn(
        "final_cost", F.coalesce("cost_now", "final_cost")
    ).drop("cost_now")


def _nullify_future_gig_ids(requests: DataFrame, gig_outcomes: DataFrame) -> DataFrame:
    """Set `gigid` to null for requests that precede their gig's creation, keeping the original in `asked_gigid`."""
    created_gigs = gig_outcomes.select("gigid", F.col("seq").alias("created_at"))
    precedes_creation = F.col("seq") < F.col("created_at")
    gigid_columns = {
        "asked_gigid": F.col("gigid"),
        "gigid": F.when(precedes_creation, None).otherwise(F.col("gigid")),
    }
    return (
        skew_join(requests, created_gigs, "gigid", "left")
        .withColumns(gigid_columns)
        .drop("created_at")
    )


def _union_outcomes(
    gig_outcomes: DataFrame, sales: DataFrame, cancel_outcomes: DataFrame
) -> DataFrame:
    def select_outcomes(
        kind: str, df: DataFrame, *extra_columns: Column | str
    ) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "seq", "outcome", *extra_columns)

    booking_outcomes = select_outcomes(
        "book",
        sales,
        F.col("asked_gigid").alias("gigid"),
        "ticketid",
        F.col("cost").alias("final_cost"),
    )
    other_outcomes = select_outcomes("organise", gig_outcomes, "gigid").union(
        select_outcomes("cancel", cancel_outcomes, "gigid")
    )
    return booking_outcomes.unionByName(other_outcomes, allowMissingColumns=True)
