"""Jobs that modify the stored tables.

The source is never modified. Each job publishes all its tables to the target atomically, and a target can serve
as the source of any other job. See `showbill.operators.ledger` for how jobs are resumed and chained.
Jobs that apply a log take `until`, the last `seq` or `lineid` to apply, so a backlog can be processed in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from showbill.distributed.threads import parallel_map
from showbill.functions.rules import is_live
from showbill.model import REQUEST_TABLES, STORED_TABLES
from showbill.operators import booking, cancelling, ids, loading, organising, replay
from showbill.operators.change import ChangeSet
from showbill.operators.ledger import TableStore
from showbill.operators.lookups import resolve_acts
from showbill.plans.targets import publish_table, target_folder
from showbill.sources.scratch import materialize, scratch_scope
from showbill.sources.tables import Tables, load_tables


def _ledger(
    spark: SparkSession, source: str, target: str | None, reads: Iterable[str] = ()
) -> TableStore:
    return TableStore(spark, source, target_folder(spark, target), reads)


def _apply_logs(
    store: TableStore,
    log_names: Iterable[str],
    operator: Callable[..., ChangeSet],
    outcomes_table: str,
    until: int | None,
    pin: Iterable[str] = (),
) -> DataFrame:
    """Apply pending log entries and return the outcomes of all runs so far."""
    pending = parallel_map(
        store.snapshot.spark, lambda log_name: store.pending(log_name, until), log_names
    )
    if not store.is_up_to_date(outcomes_table):
        with scratch_scope():
            store.publish(operator(store.tables, *pending), pin)
    return store.snapshot.read(outcomes_table)


def _rewrite(
    store: TableStore, table: str, df: DataFrame, **records: DataFrame
) -> DataFrame:
    """Overwrite a stored table and read it back, including any change-tracking columns."""
    store.publish(ChangeSet(replaced={table: df}, records=records))
    return store.snapshot.read(table)


def organise_gigs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """Create each requested gig with its adult price and line-up, if its values and schedule are valid."""
    store = _ledger(
        spark,
        source,
        target,
        reads=["gig_request", "venue", "act", "gig", "act_gig", "gig_ticket"],
    )
    return _apply_logs(
        store, ["gig_request"], organising.organise_gigs, organising.OUTCOMES, until
    )


def book_tickets(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """Book tickets at list price in arrival order, while seats remain."""
    store = _ledger(
        spark,
        source,
        target,
        reads=["booking_request", "venue", "gig", "gig_ticket", "ticket"],
    )
    return _apply_logs(
        store, ["booking_request"], booking.book_tickets, booking.OUTCOMES_TABLE, until
    )


def cancel_acts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """Remove acts from gigs. If a removal cancels the gig, refund its tickets and list the emails to notify."""
    store = _ledger(
        spark,
        source,
        target,
        reads=["cancel_request", "venue", "act", "gig", "act_gig", "ticket"],
    )

    def apply_cancellations(t: Tables, requests: DataFrame) -> ChangeSet:
        return cancelling.cancel_acts(
            t, requests, notified=store.record(cancelling.EMAILS_TABLE)
        )

    return _apply_logs(
        store, ["cancel_request"], apply_cancellations, cancelling.OUTCOMES, until
    )


def replay_calls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """Apply organise, book and cancel requests as one sequence in arrival order, with an audit before and after."""
    store = _ledger(spark, source, target, reads=[*REQUEST_TABLES, *STORED_TABLES])

    def replay_logs(t: Tables, *logs: DataFrame) -> ChangeSet:
        return replay.replay_with_audit(
            t.replace(**dict(zip(REQUEST_TABLES, logs))),
            notified=store.record(cancelling.EMAILS_TABLE),
        )

    outcomes = _apply_logs(
        store, REQUEST_TABLES, replay_logs, replay.OUTCOMES, until, pin=STORED_TABLES
    )
    if len(store.snapshot.folders[cancelling.EMAILS_TABLE]) == 1:
        return outcomes
    return replay.apply_later_refunds(
        outcomes, store.snapshot.read(cancelling.EMAILS_TABLE)
    )


def import_rows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    until: int | None = None,
) -> DataFrame:
    """Load the bulk feed into the six stored tables, enforcing all constraints and quarantining invalid rows."""
    store = _ledger(spark, source, target, reads=["import_line", *STORED_TABLES])
    return _apply_logs(
        store, ["import_line"], loading.import_rows, loading.OUTCOMES, until
    )


def upsert_tickets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert tickets from the bulk feed, keeping the latest valid line for each ticket ID."""
    store = _ledger(spark, source, target)
    with scratch_scope():
        merged, quarantined = loading.upsert_tickets(
            store.tables, store.tables.import_line
        )
        store.publish(
            ChangeSet(replaced={"ticket": merged, "ticket_quarantine": quarantined})
        )
    return store.snapshot.read("ticket")


def upsert_prices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert prices from the bulk feed, keeping the latest valid line for each gig and price type."""
    store = _ledger(spark, source, target)
    with scratch_scope():
        merged, quarantined = loading.upsert_prices(
            store.tables, store.tables.import_line
        )
        store.publish(
            ChangeSet(replaced={"gig_ticket": merged, "price_quarantine": quarantined})
        )
    return store.snapshot.read("gig_ticket")


def remove_performances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested acts from the requested gigs, without checking any rules."""
    store = _ledger(spark, source, target)
    t = store.tables
    return _rewrite(
        store,
        "act_gig",
        cancelling.remove_performances(t, resolve_acts(t, t.cancel_request)),
    )


def cancel_gigs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cancel every gig whose closing act withdraws."""
    store = _ledger(spark, source, target)
    t = store.tables
    return _rewrite(
        store,
        "gig",
        cancelling.cancel_gigs(t, cancelling.gigs_losing_closer(t, t.cancel_request)),
    )


def refund_tickets(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refund the tickets of gigs that are cancelled or lose their closing act, and record the amounts owed."""
    store = _ledger(spark, source, target)
    t = store.tables
    with scratch_scope():
        cancelled_gigs = t.gig.where(~is_live()).select("gigid")
        gig_ids = materialize(
            cancelling.gigs_losing_closer(t, t.cancel_request).union(cancelled_gigs)
        )
        refunds_due = cancelling.refund_notices(t, gig_ids).where("refund > 0")
        return _rewrite(
            store, "ticket", cancelling.refund_tickets(t, gig_ids), refunds=refunds_due
        )


def affected_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the emails to notify when gigs lose their closing act, one per ticket."""
    t = load_tables(spark, source)
    emails = cancelling.affected_customers(
        t, cancelling.gigs_losing_closer(t, t.cancel_request)
    )
    return publish_table(spark, target, "affected_customers", emails)


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Assign a ticket ID to every booking request, starting after the highest stored ID."""
    t = load_tables(spark, source)
    return ids.assign_ids(t.booking_request.select("seq"), t.ticket, "ticketid")


def booking_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Preview the decisions for the booking requests (dry run)."""
    t = load_tables(spark, source)
    return booking.booking_decisions(t, t.booking_request)


def cancellation_decisions(spark: SparkSession, source: str) -> DataFrame:
    """Preview the decisions for the cancellation requests (dry run)."""
    t = load_tables(spark, source)
    return cancelling.cancellation_decisions(t, t.cancel_request)


def insert_gigs(spark: SparkSession, source: str) -> DataFrame:
    """Preview the gig table after applying the organise requests (dry run)."""
    t = load_tables(spark, source)
    return organising.insert_gigs(t, t.gig_request)


def insert_prices(spark: SparkSession, source: str) -> DataFrame:
    """Preview the price list after applying the organise requests (dry run)."""
    t = load_tables(spark, source)
    return organising.insert_prices(t, t.gig_request)


def insert_performances(spark: SparkSession, source: str) -> DataFrame:
    """Preview the performances after applying the organise requests (dry run)."""
    t = load_tables(spark, source)
    return organising.insert_performances(t, t.gig_request)
