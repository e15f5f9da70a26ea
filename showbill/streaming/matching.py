"""Matching of booking requests to cancellation requests for the same gig within the next 24 hours.

A stream-stream join would emit every matching pair, with all pairs for a hot gig in one task. Instead, both
streams append to one history table, and each batch reruns a sweep-line pass over the affected gigs and days.
A redelivered request falls on the same day as the original and is deduplicated there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.measures import lowest, total
from showbill.functions.clock import day_number, latest_first, plus_minutes
from showbill.functions.exact import indicator
from showbill.sources.scratch import materialize
from showbill.sources.snapshots import Snapshot
from showbill.streaming.sink import Output, Update, start_applying

MATCHED_BOOKINGS = Output(
    "matched_bookings",
    "booking_seq long, gigid long, cancel_seq long, matches long",
    keys=("booking_seq",),
)
_CALLS = Output(
    "matched_calls",
    "seq long, gigid long, requested_at timestamp_ntz, cancels boolean, day int",
    indexed_by="day",
)

_DAY_MINUTES = 24 * 60

# Tie-break order for sweep events with the same timestamp. Both ends of a booking's 24-hour window are inclusive.
_DAY_ENDS, _CANCEL_CALL, _DAY_BEGINS = range(3)


def match_bookings(requests: DataFrame) -> DataFrame:
    """Return bookings followed by cancellation requests within 24 hours, with the match count and earliest match.

    The sweep keeps a running count of cancellation requests in reverse time order. A booking's match count is the
    increase in that count across its window, and its earliest match is the last cancellation request seen.
    """
    event_time = F.col("requested_at")
    event_type = F.col("kind")
    event_types = F.when(F.col("cancels"), F.lit([_CANCEL_CALL])).otherwise(
        F.lit([_DAY_ENDS, _DAY_BEGINS])
    )
    sweep_time = F.when(
        event_type == _DAY_ENDS, plus_minutes(event_time, _DAY_MINUTES)
    ).otherwise(event_time)
    events = KeyDistribution.of(requests, "gigid").running(
        requests.distinct().withColumn("kind", F.explode(event_types)),
        [latest_first(sweep_time), event_type],
        met=total(indicator(F.col("cancels"))),
        nearest=lowest(F.when(F.col("cancels"), F.struct(event_time, "seq"))),
    )
    bookings = (
        events.where(~F.col("cancels"))
        .groupBy("gigid", F.col("seq").alias("booking_seq"))
        .agg(
            F.max(F.when(event_type == _DAY_BEGINS, F.col("nearest.seq"))).alias(
                "cancel_seq"
            ),
            (F.max("met") - F.min("met")).alias("matches"),
        )
    )
    return bookings.where(F.col("matches") > 0)


def start_matching(
    bookings: DataFrame, cancellations: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains `MATCHED_BOOKINGS`, regardless of the order in which matching requests arrive."""

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        requests = batch
        if _CALLS.name in snapshot:
            requests = materialize(
                _read_nearby_prior_calls(batch, snapshot).unionByName(batch)
            )
        return Update({_CALLS: batch, MATCHED_BOOKINGS: match_bookings(requests)})

    def tag_requests(df: DataFrame, is_cancellation: bool) -> DataFrame:
        day = day_number(F.col("requested_at")).alias("day")
        return df.select(
            "seq", "gigid", "requested_at", F.lit(is_cancellation).alias("cancels"), day
        ).dropna()

    return start_applying(
        tag_requests(bookings, False).union(tag_requests(cancellations, True)),
        target,
        process_batch,
        every,
    )


def _read_nearby_prior_calls(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read the prior bookings that the batch can affect, and the cancellation requests that could match them.

    Only days around the batch's days are read, so a very late request adds three days, not every day since.
    """

    def build_lookup_keys(
        requests: DataFrame, day_offsets: list[int], is_cancellation: bool
    ) -> DataFrame:
        days = F.array(*[F.col("day") + offset for offset in day_offsets])
        return requests.select(
            F.explode(days).alias("day"),
            "gigid",
            F.lit(is_cancellation).alias("cancels"),
        )

    lookup_keys = build_lookup_keys(batch.where("cancels"), [-1, 0], False).unionByName(
        build_lookup_keys(batch, [-1, 0, 1], True)
    )
    return _CALLS.read(snapshot, only=lookup_keys.distinct())
