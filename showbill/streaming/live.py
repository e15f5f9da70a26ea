"""A streaming job that applies organise, booking and cancellation requests to one shared set of tables.

Each micro-batch publishes the six stored tables as one snapshot, just as a batch job would. A gig can therefore be
booked by the first request after its creation, and any report or job can use the target as its source at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showbill.distributed.joins import collect_distinct_if_small
from showbill.distributed.threads import parallel_map
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.model import TABLES_WITH_GIGID, REQUEST_TABLES, STORED_TABLES
from showbill.operators import cancelling, replay
from showbill.operators.change import ChangeSet
from showbill.operators.ledger import TableStore
from showbill.operators.seating import sales_by_gig
from showbill.sources.scratch import (
    detach_from_scope,
    materialize,
    release,
    scratch_scope,
)
from showbill.streaming import sink


def open_table_store(spark: SparkSession, source: str, target: str) -> TableStore:
    """Open a stream's table store, initializing a new target so it is readable before any request arrives."""
    store = TableStore(spark, source, target, reads=STORED_TABLES)
    if store.snapshot.version == 0:
        store.publish(ChangeSet(), pin=STORED_TABLES)
    return store


class RunningTotals:
    """The last assigned IDs and tickets sold per gig, cached between batches to avoid rescanning the tables.

    The cache lasts for one run only. After a stop or a failure, it is rebuilt from the published tables.
    """

    def __init__(self, ledger: TableStore):
        self._ledger = ledger
        self._counts: DataFrame | None = None
        self.last_ids = replay.LastIds.of(ledger.tables)

    def counts(self) -> DataFrame:
        """Return the cached `sales_by_gig` result. Only the `sold` column is kept up to date."""
        if self._counts is None:
            self._counts = detach_from_scope(
                materialize(sales_by_gig(self._ledger.tables))
            )
        return self._counts

    def forget_counts(self) -> None:
        if self._counts is not None:
            release(self._counts)
            self._counts = None

    def add(self, change: ChangeSet) -> None:
        """Update the totals with a published change set."""
        self.last_ids = self.last_ids.after(change)
        if self._counts is not None:
            prior_counts, self._counts = self._counts, detach_from_scope(
                materialize(replay.compute_sales_after_replay(self._counts, change))
            )
            release(prior_counts)


def start_replaying(
    ledger: TableStore,
    gig_requests: DataFrame,
    booking_requests: DataFrame,
    cancel_requests: DataFrame,
    every: str | None = None,
    rules: ScheduleRules = DEFAULT_RULES,
    totals: RunningTotals | None = None,
) -> StreamingQuery:
    """Start a query that applies three request streams, which must arrive in ascending `seq` order across batches.

    Each log's last applied `seq` is published with the tables, and requests at or below it are treated as
    redeliveries. This makes batches idempotent. A batch that references few gigs reads only their rows.
    Consecutive queries on the same `ledger` may share `totals`, as long as none has failed.
    """
    spark = gig_requests.sparkSession
    totals = totals or RunningTotals(ledger)

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            materialized_batch = materialize(batch, spark)

            def get_pending_requests(log: str) -> tuple[str, DataFrame]:
                return log, ledger.pending(
                    log,
                    among=materialized_batch.where(F.col(log).isNotNull()).select(
                        f"{log}.*"
                    ),
                )

            requests_by_log = dict(
                parallel_map(spark, get_pending_requests, REQUEST_TABLES)
            )
            if not ledger.is_up_to_date(replay.OUTCOMES):
                change = _replay_on_named_gigs(ledger, requests_by_log, rules, totals)
                ledger.publish(change, pin=STORED_TABLES)
                totals.add(change)

    streams = zip(REQUEST_TABLES, [gig_requests, booking_requests, cancel_requests])
    struct_streams = [
        requests.select(F.struct("*").alias(log)) for log, requests in streams
    ]
    merged = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_streams
    )
    return sink.start(
        merged.writeStream.foreachBatch(process_batch),
        spark,
        f"{ledger.snapshot.root}/_checkpoint",
        every,
    )


def _replay_on_named_gigs(
    ledger: TableStore,
    requests_by_log: dict[str, DataFrame],
    rules: ScheduleRules,
    totals: RunningTotals,
) -> ChangeSet:
    """Replay requests, pruning gigs only by predicate pushdown. A join would reshuffle the tables on every read."""
    t, prior_emails = ledger.tables.replace(**requests_by_log), ledger.record(
        cancelling.EMAILS_TABLE
    )
    booking_gig_ids, cancel_gig_ids = (
        requests_by_log[log].select("gigid")
        for log in ("booking_request", "cancel_request")
    )
    gig_ids = collect_distinct_if_small(booking_gig_ids.union(cancel_gig_ids), "gigid")
    if gig_ids is None:
        t = t.knowing(sales_by_gig, totals.counts())
    else:
        # Invalidate the cache so a small batch avoids the cost of updating the counts for all gigs.
        totals.forget_counts()
        gig_filter = F.col("gigid").isin(gig_ids)
        t = t.replace(
            **{
                table: t[table].where(gig_filter)
                for table in TABLES_WITH_GIGID
                if table in STORED_TABLES
            }
        )
        prior_emails = prior_emails and prior_emails.where(gig_filter)
    return replay.replay_calls(t, rules, prior_emails, totals.last_ids, note_files=True)
