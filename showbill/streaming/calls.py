"""Streaming jobs that apply organise, booking and cancellation requests.

Each micro-batch goes through the same operators as a batch job. The ticket aggregates they need are computed
once, when a stream first starts, and then carried between batches alongside the results. The stored tables
are never rewritten; `with_streamed_changes` returns them with the streamed changes applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showbill.distributed.joins import matching
from showbill.functions.exact import or_zero
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.model import CANCELLED
from showbill.operators import booking, cancelling, organising
from showbill.operators.change import ChangeSet
from showbill.operators.ids import get_max_id
from showbill.operators.lookups import get_list_prices
from showbill.operators.seating import get_seat_availability
from showbill.sources.scratch import materialize
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables
from showbill.streaming.sink import Output, Update, seed, start_applying

NEW_TICKETS = Output(
    "new_tickets",
    "ticketid long, seq long, gigid long, pricetype string, cost int, customername string, customeremail string",
)
REFUSED_BOOKINGS = Output("refused_bookings", "seq long, gigid long, outcome string")
SEATS = Output(
    "seats", "gigid long, seats_left long", keys=("gigid",), indexed_by="gigid"
)

NEW_GIGS = Output(
    "new_gigs",
    "gigid long, venueid long, gigtitle string, gigdate timestamp_ntz, gigstatus string, seq long",
)
NEW_PRICES = Output("new_prices", "gigid long, pricetype string, cost int")
NEW_PERFORMANCES = Output(
    "new_performances",
    "actid long, gigid long, actfee int, ontime timestamp_ntz, duration int, entry_no long",
)
REJECTED_GIGS = Output("rejected_gigs", "seq long, outcome string")

SEAT_AVAILABILITY = Output(
    "houses",
    "gigid long, gigstatus string, sold long, income long, seats_left long",
    indexed_by="gigid",
)
WITHDRAWALS = Output(
    "withdrawals",
    "seq long, gigid long, actid long, outcome string",
    indexed_by="gigid",
)
CHANGED_GIGS = Output(
    "changed_gigs",
    "gigid long, performances long, cancelled_seq long, gigstatus string, refund long",
    keys=("gigid",),
    indexed_by="gigid",
)
REFUND_EMAILS = Output(
    cancelling.EMAILS_TABLE,
    "gigid long, ticketid long, customeremail string, refund int",
)
# The stored columns needed to process withdrawals, sorted by gig once to avoid a full scan in each batch.
_INITIAL_STATE_OUTPUTS = {
    "gig": Output(
        "opening_gigs", "gigid long, gigdate timestamp_ntz", indexed_by="gigid"
    ),
    "act_gig": Output(
        "opening_bills",
        "actid long, gigid long, ontime timestamp_ntz, duration int",
        indexed_by="gigid",
    ),
    "ticket": Output(
        "ticket_holders",
        "ticketid long, gigid long, cost int, customeremail string",
        indexed_by="gigid",
    ),
}


def start_booking(
    t: Tables, requests: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes sold tickets to `NEW_TICKETS` and rejected requests to `REFUSED_BOOKINGS`."""

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        last_id = snapshot.marks["ticketid"]
        gig_ids = batch.select("gigid").distinct()
        prices = get_list_prices(t.narrow(gig_ticket=matching(t.gig_ticket, gig_ids)))
        decisions = booking.issue_tickets(
            _filter_unprocessed_bookings(batch, snapshot),
            SEATS.read(snapshot, only=gig_ids),
            prices,
            last_id,
        )
        sold = decisions.where(booking.is_booked())
        seats = sold.groupBy("gigid").agg(
            (F.max("seats_left") - F.count("*")).alias("seats_left")
        )
        outputs = {
            NEW_TICKETS: sold,
            REFUSED_BOOKINGS: decisions.where(~booking.is_booked()),
            SEATS: seats,
        }
        return Update(outputs, {"ticketid": get_max_id(sold, "ticketid", last_id)})

    def build_initial_state() -> Update:
        return Update(
            {SEATS: get_seat_availability(t)},
            {"ticketid": get_max_id(t.ticket, "ticketid")},
        )

    seed(requests.sparkSession, target, build_initial_state)
    return start_applying(requests, target, process_batch, every)


def _filter_unprocessed_bookings(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the booking requests that no earlier batch has processed."""
    if NEW_TICKETS.name not in snapshot:
        return batch
    processed_seqs = (
        NEW_TICKETS.read(snapshot)
        .select("seq")
        .union(REFUSED_BOOKINGS.read(snapshot).select("seq"))
    )
    # `seq` increases over time, so this lower bound lets the scan skip all but the latest files.
    min_seq = batch.agg(F.min("seq")).first()[0]
    recent_seqs = processed_seqs.where(F.col("seq") >= F.lit(min_seq))
    return (
        batch
        if recent_seqs.isEmpty()
        else batch.distinct().join(recent_seqs, "seq", "left_anti")
    )


def start_organising(
    t: Tables,
    requests: DataFrame,
    target: str,
    every: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that creates gigs in `NEW_GIGS`, `NEW_PRICES` and `NEW_PERFORMANCES`, or rejects them."""

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        last_id = snapshot.marks["gigid"]
        decisions = organising.decide_organise_requests(t, batch, rules, last_id)
        outputs = {
            NEW_GIGS: organising.build_new_gigs(decisions),
            NEW_PRICES: organising.build_new_prices(decisions),
            NEW_PERFORMANCES: organising.build_new_performances(decisions),
            REJECTED_GIGS: decisions.where(~organising.is_created()),
        }
        return Update(outputs, {"gigid": get_max_id(decisions, "gigid", last_id)})

    seed(
        requests.sparkSession,
        target,
        lambda: Update({}, {"gigid": get_max_id(t.gig, "gigid")}),
    )
    return start_applying(requests, target, process_batch, every)


def read_created_lineups(snapshot: Snapshot) -> DataFrame:
    """Return each line-up entry created by the organising stream, joined with its gig and adult price."""
    gigs = NEW_GIGS.read(snapshot).join(
        NEW_PRICES.read(snapshot).withColumnRenamed("cost", "adult_price"), "gigid"
    )
    return (
        NEW_PERFORMANCES.read(snapshot)
        .join(gigs, "gigid")
        .select(
            "gigid",
            "entry_no",
            "seq",
            "venueid",
            "gigdate",
            "adult_price",
            "actid",
            "actfee",
            "ontime",
            "duration",
        )
    )


def start_cancelling(
    t: Tables,
    requests: DataFrame,
    target: str,
    every: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that applies withdrawals, upserts `CHANGED_GIGS` and writes each `REFUND_EMAILS` row once."""

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        gig_ids = materialize(batch.select("gigid").distinct())
        initial_tables = t.replace(
            **{
                table: output.read(snapshot, gig_ids)
                for table, output in _INITIAL_STATE_OUTPUTS.items()
            }
        )
        current_tables = initial_tables.narrow(
            act_gig=cancelling.remove_performances(
                initial_tables, WITHDRAWALS.read(snapshot, gig_ids)
            )
        )
        seats = SEAT_AVAILABILITY.read(snapshot, gig_ids)
        decisions = materialize(
            cancelling.decide_cancellations(current_tables, batch, seats, rules)
        )
        changed_gigs = materialize(
            _compute_changed_gigs(
                current_tables, decisions, seats, CHANGED_GIGS.read(snapshot, gig_ids)
            )
        )
        outputs = {WITHDRAWALS: decisions, CHANGED_GIGS: changed_gigs}
        newly_cancelled = changed_gigs.where("falls_now")
        if not newly_cancelled.isEmpty():
            outputs[REFUND_EMAILS] = cancelling.refund_notices(
                initial_tables, newly_cancelled
            )
        return Update(outputs)

    def build_initial_state() -> Update:
        return Update(
            {
                SEAT_AVAILABILITY: get_seat_availability(t),
                **{
                    output: t[table] for table, output in _INITIAL_STATE_OUTPUTS.items()
                },
            }
        )

    seed(requests.sparkSession, target, build_initial_state)
    return start_applying(requests, target, process_batch, every)


def _compute_changed_gigs(
    t: Tables, decisions: DataFrame, seats: DataFrame, prior_changes: DataFrame
) -> DataFrame:
    """Return the new state of each gig that lost an act in this batch. `falls_now` flags newly cancelled gigs."""
    removals = decisions.where(cancelling.removes_act())
    gigs = removals.groupBy("gigid").agg(
        F.min(F.when(cancelling.cancels_gig(), F.col("seq"))).alias("fell_at")
    )
    remaining_counts = (
        cancelling.remove_performances(t, removals)
        .groupBy("gigid")
        .agg(F.count("*").alias("performances"))
    )
    gigs = (
        gigs.join(seats, "gigid")
        .join(remaining_counts, "gigid", "left")
        .join(prior_changes.select("gigid", "cancelled_seq"), "gigid", "left")
    )
    first_cancel_seq = F.coalesce("cancelled_seq", "fell_at")
    return gigs.select(
        "gigid",
        or_zero("performances"),
        first_cancel_seq.alias("cancelled_seq"),
        F.when(first_cancel_seq.isNull(), F.col("gigstatus"))
        .otherwise(CANCELLED)
        .alias("gigstatus"),
        F.when(first_cancel_seq.isNull(), 0).otherwise(F.col("income")).alias("refund"),
        (F.col("cancelled_seq").isNull() & F.col("fell_at").isNotNull()).alias(
            "falls_now"
        ),
    )


def with_streamed_changes(t: Tables, target: str) -> Tables:
    """Return the stored tables merged with all changes that a stream has written to `target`."""
    snapshot = Snapshot.current(t.gig.sparkSession, target)
    append_outputs = {
        "gig": NEW_GIGS,
        "gig_ticket": NEW_PRICES,
        "act_gig": NEW_PERFORMANCES,
        "ticket": NEW_TICKETS,
    }
    t = t.append(
        **{
            name: output.read(snapshot).select(t[name].columns)
            for name, output in append_outputs.items()
        }
    )
    if WITHDRAWALS.name not in snapshot:
        return t
    cancelled_gigs = CHANGED_GIGS.read(snapshot).dropna(subset="cancelled_seq")
    return ChangeSet(
        edited=cancelling.build_cancellation_edits(
            WITHDRAWALS.read(snapshot), cancelled_gigs
        )
    ).applied_to(t)
