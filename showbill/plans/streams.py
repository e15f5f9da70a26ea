"""Streaming jobs that process all available data in a stored log and return the output table.

When rerun with the same target, a job resumes from its checkpoint and processes only new data. To consume a
live source instead, call the `start_*` functions of `showbill.streaming` directly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from showbill.model import REQUEST_TABLES
from showbill.operators import audit
from showbill.plans.targets import target_folder
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables, load_tables
from showbill.streaming import calls, demand, live, matching, sales, sessions
from showbill.streaming.inputs import Inbox, read_table_stream

QueryStarter = Callable[[Tables, DataFrame, str], StreamingQuery]


def _feed_in_order(
    tables: Tables,
    target: str,
    log_names: Sequence[str],
    start: Callable[..., StreamingQuery],
    batches: int,
) -> None:
    """Deliver the logs in batches by ascending `seq`, running the streaming query to completion after each batch."""
    inbox = Inbox(tables[log_names[0]].sparkSession, f"{target}/inbox", log_names)
    if not inbox.is_empty():
        start(*inbox.streams()).awaitTermination()
    for _ in inbox.deliver(tables, batches):
        start(*inbox.streams()).awaitTermination()


def _run_in_order(
    spark: SparkSession,
    source: str,
    target: str | None,
    log: str,
    start: QueryStarter,
    batches: int,
) -> Snapshot:
    folder = target_folder(spark, target)
    tables = load_tables(spark, source)
    _feed_in_order(
        tables, folder, [log], lambda requests: start(tables, requests, folder), batches
    )
    return Snapshot.current(spark, folder)


def stream_replay_calls(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply gig, booking and cancellation requests as they arrive to a shared table store that any report can read."""
    folder = target_folder(spark, target)
    store = live.open_table_store(spark, source, folder)
    start = partial(live.start_replaying, store, totals=live.RunningTotals(store))
    _feed_in_order(store.tables, folder, REQUEST_TABLES, start, batches)
    return audit.gig_states(store.tables)


def stream_book_tickets(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Sell tickets as booking requests arrive, without overselling across batches or restarts."""
    snapshot = _run_in_order(
        spark, source, target, "booking_request", calls.start_booking, batches
    )
    return calls.NEW_TICKETS.read(snapshot)


def stream_organise_gigs(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Create gigs as gig requests arrive, keeping gigs, prices and lineups consistent."""
    snapshot = _run_in_order(
        spark, source, target, "gig_request", calls.start_organising, batches
    )
    return calls.read_created_lineups(snapshot)


def stream_cancel_acts(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Apply act withdrawals as they arrive, updating each gig's lineup, status and refunds."""
    snapshot = _run_in_order(
        spark, source, target, "cancel_request", calls.start_cancelling, batches
    )
    return calls.CHANGED_GIGS.read(snapshot)


def stream_ingest_bookings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest raw booking requests into a date-partitioned table, dropping duplicates and quarantining invalid rows."""
    folder = target_folder(spark, target)
    demand.start_ingesting(
        read_table_stream(spark, source, "booking_request", folder), folder
    ).awaitTermination()
    ingested = demand.read_valid_calls(spark, folder).unionByName(
        demand.read_quarantined_calls(spark, folder)
    )
    return ingested.select("seq", "verdict", "request_date")


def stream_hourly_demand(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the running count and list-price value of booking requests per gig and hour."""
    folder = target_folder(spark, target)
    tables = load_tables(spark, source)
    requests = read_table_stream(spark, source, "booking_request", folder)
    demand.start_hourly_demand(tables, requests, folder).awaitTermination()
    return demand.HOURLY_DEMAND.current(spark, folder)


def stream_booking_rushes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Emit an alert whenever a gig receives ten or more booking requests within ten minutes."""
    folder = target_folder(spark, target)
    demand.start_rush_alerts(
        read_table_stream(spark, source, "booking_request", folder), folder
    ).awaitTermination()
    return demand.RUSHES.current(spark, folder)


def stream_booking_sessions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sessionize each customer's booking requests using a 30-minute inactivity gap."""
    folder = target_folder(spark, target)
    sessions.start_sessions(
        read_table_stream(spark, source, "booking_request", folder), folder
    ).awaitTermination()
    return sessions.SESSIONS.current(spark, folder)


def stream_bookings_before_cancellation(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Find the bookings made up to one day before an act's cancellation request for the same gig."""
    folder = target_folder(spark, target)
    streams = [
        read_table_stream(spark, source, log, folder)
        for log in ("booking_request", "cancel_request")
    ]
    matching.start_matching(*streams, folder).awaitTermination()
    return matching.MATCHED_BOOKINGS.current(spark, folder)


def stream_break_even(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of how many more adult tickets each gig must sell to break even."""
    folder = target_folder(spark, target)
    tables = load_tables(spark, source)
    sales.start_break_even_board(
        tables, read_table_stream(spark, source, "ticket", folder), folder
    ).awaitTermination()
    return sales.BREAK_EVEN_BOARD.current(spark, folder)


def stream_headline_sales(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain ticket count, income and exact audience size per headliner and year."""
    folder = target_folder(spark, target)
    tables = load_tables(spark, source)
    sales.start_headline_board(
        tables, read_table_stream(spark, source, "ticket", folder), folder
    ).awaitTermination()
    return sales.HEADLINE_BOARD.current(spark, folder)
