"""Removal of acts from gigs, and the resulting gig cancellations and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.distributed.joins import has_at_most_rows, skew_join
from showbill.functions.exact import or_zero
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules, is_live
from showbill.model import CANCELLED
from showbill.operators.change import ChangeSet, TableEdit
from showbill.operators.headliners import get_closing_acts
from showbill.operators.lookups import resolve_acts
from showbill.operators.seating import get_seat_availability
from showbill.operators.withdrawals import (
    get_performance_removals,
    evaluate_withdrawals,
)
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

OUTCOMES = "cancel_outcomes"
EMAILS_TABLE = "refund_emails"

# Broadcast up to this many gig ids to avoid shuffling the ticket table.
_MAX_BROADCAST_GIGS = 1_000_000


def cancels_gig() -> Column:
    """Return whether the row's outcome cancels its gig."""
    return F.col("outcome").isin(*outcomes.GIG_CANCELLED_OUTCOMES)


def removes_act() -> Column:
    """Return whether the row's outcome removes an act from a lineup."""
    return cancels_gig() | (F.col("outcome") == outcomes.REMOVED)


def decide_cancellations(
    t: Tables, requests: DataFrame, seats: DataFrame, rules: ScheduleRules
) -> DataFrame:
    """Return `(seq, gigid, actid, outcome, sold)` per request, given `seats(gigid, sold, seats_left)` for every gig.

    `sold` is set only for requests that remove an act.
    """
    resolved = resolve_acts(t, requests.select("seq", "gigid", "actname"))
    removals = materialize(get_performance_removals(t, resolved))
    lineup_state = removals.groupBy("gigid").agg(
        F.bool_or(F.col("seq").isNull()).alias("anyone_stays"),
        F.max("seq").alias("last_departure"),
    )
    resolved = skew_join(resolved, lineup_state, "gigid", "left").join(
        evaluate_withdrawals(t, removals, seats, rules), "seq", "left"
    )
    has_lineup = F.coalesce(
        F.col("anyone_stays") | (F.col("seq") <= F.col("last_departure")), F.lit(False)
    )
    outcome = (
        F.when(F.col("actid").isNull(), outcomes.ACT_NOT_FOUND)
        .when(~has_lineup, outcomes.GIG_NOT_FOUND)
        .when(F.col("closing_name").isNull(), outcomes.ACT_NOT_IN_GIG)
        .when(
            F.col("closing_name") == F.col("actname"), outcomes.CANCELLED_FOR_HEADLINER
        )
        .when(F.col("breaks_rules"), outcomes.CANCELLED_FOR_RULES)
        .otherwise(outcomes.REMOVED)
    )
    return resolved.select("seq", "gigid", "actid", outcome.alias("outcome"), "sold")


def cancellation_decisions(
    t: Tables, requests: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return each request's outcome, accounting for earlier removals. Gig status is ignored."""
    return decide_cancellations(t, requests, get_seat_availability(t), rules).select(
        "seq", "gigid", "outcome"
    )


def gigs_losing_closer(t: Tables, requests: DataFrame) -> DataFrame:
    """Return the `gigid` of each gig whose stored closing act is named in a request."""
    requested_acts = requests.select("gigid", "actname").distinct()
    return (
        get_closing_acts(t)
        .join(requested_acts, ["gigid", "actname"], "left_semi")
        .select("gigid")
    )


def remove_performances(t: Tables, removed_acts: DataFrame) -> DataFrame:
    """Return the performances excluding the given `(gigid, actid)` pairs. Nothing is rescheduled."""
    return skew_join(
        t.act_gig,
        removed_acts.select("gigid", "actid").distinct(),
        ["gigid", "actid"],
        "left_anti",
    )


def _flag_gigs(gigids: DataFrame) -> DataFrame:
    return gigids.select("gigid").distinct().withColumn("marked", F.lit(True))


def _join_flagged_gigs(
    t: Tables, tickets: DataFrame, gigids: DataFrame, how: str
) -> DataFrame:
    """Join tickets to gigs, counting the gigs first so Spark doesn't shuffle all tickets before opting to broadcast."""
    flagged_gigs = materialize(_flag_gigs(gigids))
    if has_at_most_rows(flagged_gigs, _MAX_BROADCAST_GIGS):
        return tickets.join(F.broadcast(flagged_gigs), "gigid", how)
    return t.groups("ticket", "gigid").join(tickets, flagged_gigs, how)


def cancel_gigs(t: Tables, gigids: DataFrame) -> DataFrame:
    """Return the gig table with the given gigs cancelled; `changed` flags those that were previously live."""
    changed = F.col("marked").isNotNull() & is_live()
    status = F.when(changed, CANCELLED).otherwise(F.col("gigstatus"))
    gigs = t.gig.join(_flag_gigs(gigids), "gigid", "left").withColumns(
        {"gigstatus": status, "changed": changed}
    )
    return gigs.select(*t.gig.columns, "changed")


def refund_where(tickets: DataFrame, condition: Column) -> DataFrame:
    """Move the cost of matching tickets into a `refund` column. Refunded tickets are kept and still occupy a seat."""
    refund = F.when(condition, F.col("cost")).otherwise(0)
    return tickets.withColumns({"cost": F.col("cost") - refund, "refund": refund})


def refund_tickets(t: Tables, gigids: DataFrame) -> DataFrame:
    """Return the ticket table with the given gigs refunded and each ticket's `refund` amount."""
    tickets = _join_flagged_gigs(t, t.ticket, gigids, "left")
    return refund_where(tickets, F.col("marked")).select(*t.ticket.columns, "refund")


def refund_notices(t: Tables, gigids: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `(gigid, ticketid, customeremail, refund)` and `extra_cols` for every ticket of the given gigs."""
    tickets = t.ticket.select(
        "gigid", "ticketid", "customeremail", F.col("cost").alias("refund"), *extra_cols
    )
    return _join_flagged_gigs(t, tickets, gigids, "left_semi")


def exclude_notified(notices: DataFrame, notified: DataFrame | None) -> DataFrame:
    """Filter out refund notices for tickets already notified in an earlier batch."""
    return (
        notices
        if notified is None
        else notices.join(notified, "ticketid", "left_anti").select(notices.columns)
    )


def affected_customers(t: Tables, gigids: DataFrame) -> DataFrame:
    """Return one email address per ticket of the given gigs, without deduplicating customers."""
    return refund_notices(t, gigids).select("gigid", "customeremail")


def build_cancellation_edits(
    removed_acts: DataFrame, cancelled_gigs: DataFrame
) -> dict[str, TableEdit]:
    """Build the table edits that delete `removed_acts(gigid, actid)` and cancel and refund `cancelled_gigs`."""
    return {
        "act_gig": TableEdit(
            removed_acts, lambda t: remove_performances(t, removed_acts)
        ),
        "gig": TableEdit(
            cancelled_gigs, lambda t: cancel_gigs(t, cancelled_gigs).drop("changed")
        ),
        "ticket": TableEdit(
            cancelled_gigs, lambda t: refund_tickets(t, cancelled_gigs).drop("refund")
        ),
    }


def cancel_acts(
    t: Tables,
    requests: DataFrame,
    rules: ScheduleRules = DEFAULT_RULES,
    notified: DataFrame | None = None,
) -> ChangeSet:
    """Remove the requested acts, apply any resulting gig cancellations and refunds, and record each refund email once.

    `notified` holds the emails recorded by earlier batches. Their tickets are not notified again.
    """
    decisions = materialize(
        decide_cancellations(t, requests, get_seat_availability(t), rules)
    )
    cancelled_gigs = (
        decisions.where(cancels_gig())
        .groupBy("gigid")
        .agg(F.min("seq").alias("seq"), F.max("sold").alias("emails"))
    )
    emails = refund_notices(t, cancelled_gigs)
    email_counts = cancelled_gigs
    if notified is not None:
        emails = materialize(exclude_notified(emails, notified))
        email_counts = cancelled_gigs.drop("emails").join(
            emails.groupBy("gigid").agg(F.count("*").alias("emails")), "gigid"
        )
    results = decisions.join(email_counts.select("seq", "emails"), "seq", "left")
    return ChangeSet(
        edited=build_cancellation_edits(
            decisions.where(removes_act()), decisions.where(cancels_gig())
        ),
        records={
            OUTCOMES: results.select("seq", "gigid", "outcome", or_zero("emails")),
            EMAILS_TABLE: emails,
        },
    )
