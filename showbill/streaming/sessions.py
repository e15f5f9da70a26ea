"""Sessionization of each customer's booking requests.

Spark's session windows are unsuitable here: they drop requests behind the watermark, do not support distinct
counts and process all of a customer's rows in one task. Instead, each batch finds only the sessions that its
requests affect and re-sessionizes that part of the customer's history. A redelivered request always reopens
the session of the original and is deduplicated there, so no other state is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import highest, lag
from showbill.functions.clock import day_number, plus_minutes
from showbill.functions.text import fold
from showbill.sources.scratch import materialize
from showbill.sources.snapshots import Snapshot
from showbill.streaming.sink import Output, Update, start_applying

SESSIONS = Output(
    "sessions",
    "email string, session_start timestamp_ntz, session_end timestamp_ntz, requests long, gigs long",
    keys=("email", "session_start"),
    indexed_by="email",
)
_CALLS = Output(
    "session_calls",
    "email string, requested_at timestamp_ntz, seq long, gigid long, day int",
    indexed_by="day",
)


def sessionize(requests: DataFrame, gap_minutes: int) -> DataFrame:
    """Group `requests(email, requested_at, seq, gigid)` into sessions, split on gaps longer than `gap_minutes`."""
    distribution = KeyDistribution.of(requests, "email")
    order_by = ["requested_at", "seq"]
    event_time = F.col("requested_at")
    lagged = distribution.running(
        requests.distinct(), order_by, last_heard=lag(event_time)
    )
    new_session_start = F.when(
        event_time <= plus_minutes(F.col("last_heard"), gap_minutes), None
    ).otherwise(event_time)
    return (
        distribution.running(lagged, order_by, session_start=highest(new_session_start))
        .groupBy("email", "session_start")
        .agg(
            F.max(event_time).alias("session_end"),
            F.count("*").alias("requests"),
            F.count_distinct("gigid").alias("gigs"),
        )
    )


def start_sessions(
    requests: DataFrame, target: str, every: str | None = None, gap_minutes: int = 30
) -> StreamingQuery:
    """Start a query that maintains `SESSIONS`. A late request may extend a session or merge two sessions."""

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        if SESSIONS.name not in snapshot:
            return Update({_CALLS: batch, SESSIONS: sessionize(batch, gap_minutes)})
        prior_sessions = SESSIONS.read(snapshot, only=batch.select("email").distinct())
        affected_sessions = materialize(
            _find_affected_sessions(prior_sessions, batch, gap_minutes)
        )
        session_requests = materialize(
            _read_session_calls(affected_sessions, snapshot).unionByName(batch)
        )
        # An affected session whose start is missing from the recomputed sessions was merged into another.
        sessions = sessionize(session_requests, gap_minutes).join(
            affected_sessions.drop("session_end"), [*SESSIONS.keys], "full"
        )
        return Update(
            {
                _CALLS: batch,
                SESSIONS: sessions.withColumn("deleted", F.col("requests").isNull()),
            }
        )

    normalized = requests.select(
        fold("customeremail").alias("email"), "requested_at", "seq", "gigid"
    )
    valid_requests = normalized.where(
        (F.col("email") != "") & F.col("requested_at").isNotNull()
    )
    return start_applying(
        valid_requests.withColumn("day", day_number(F.col("requested_at"))),
        target,
        process_batch,
        every,
    )


def _find_affected_sessions(
    sessions: DataFrame, batch: DataFrame, gap_minutes: int
) -> DataFrame:
    time_ranges = batch.groupBy("email").agg(
        plus_minutes(F.min("requested_at"), -gap_minutes).alias("since"),
        plus_minutes(F.max("requested_at"), gap_minutes).alias("until"),
    )
    overlaps_range = (F.col("session_end") >= F.col("since")) & (
        F.col("session_start") <= F.col("until")
    )
    return (
        skew_join(sessions, time_ranges, "email")
        .where(overlaps_range)
        .select("email", "session_start", "session_end")
    )


def _read_session_calls(sessions: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read the requests in `sessions`, scanning only their days. Each customer's sessions must be consecutive."""
    start = F.col("session_start")
    end = F.col("session_end")
    lookup_keys = sessions.select(
        F.explode(F.sequence(day_number(start), day_number(end))).alias("day"), "email"
    ).distinct()
    history = _CALLS.read(snapshot, only=lookup_keys)
    time_ranges = sessions.groupBy("email").agg(
        F.min(start).alias("since"), F.max(end).alias("until")
    )
    is_in_range = F.col("requested_at").between(F.col("since"), F.col("until"))
    return (
        skew_join(history, time_ranges, "email")
        .where(is_in_range)
        .select(history.columns)
    )
