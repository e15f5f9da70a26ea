"""Streams produce the same result regardless of batching, arrival order, redelivery or restarts."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from showbill.model import STORED_TABLES
from showbill.plans import schedules, streams
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import load_tables
from showbill.streaming import calls, demand, sink
from showbill.streaming.inputs import read_table_stream
from tests.support.one_by_one import REQUEST_TABLES, ReferenceModel
from tests.support.sample import TABLES, ZOE
from tests.support.tables import (
    append_rows,
    at,
    count_rows,
    get_expected_row_counts,
    rows,
    stored,
)

pytestmark = pytest.mark.side_by_side

ORDER_INDEPENDENT_STREAMS = {
    "stream_ingest_bookings": ["booking_request"],
    "stream_hourly_demand": ["booking_request"],
    "stream_booking_rushes": ["booking_request"],
    "stream_booking_sessions": ["booking_request"],
    "stream_bookings_before_cancellation": ["booking_request", "cancel_request"],
    "stream_break_even": ["ticket"],
    "stream_headline_sales": ["ticket"],
}
ORDERED_STREAMS = {
    "stream_organise_gigs": "organise",
    "stream_book_tickets": "book",
    "stream_cancel_acts": "cancel",
}


@pytest.fixture(scope="module")
def power_cuts():
    """Inject a one-time batch failure: set `[target, batch]` to True to fail after publishing, or False to fail before."""
    pending_failures = {}
    original_publish = sink.publish

    def publish_or_fail(snapshot, update):
        fail_after_publish = pending_failures.pop(
            (snapshot.root, update.marks.get("batch")), None
        )
        if fail_after_publish is None:
            return original_publish(snapshot, update)
        if fail_after_publish:
            original_publish(snapshot, update)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sink, "publish", publish_or_fail)
        yield pending_failures


def simulate_crash_before_commit(target: str, batch: int) -> None:
    """Simulate a crash after a batch is written by deleting its checkpoint commit files, so Spark replays the batch."""
    commit_files = [
        *Path(target).rglob(f"commits/{batch}"),
        *Path(target).rglob(f"commits/.{batch}.crc"),
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_STREAMS)
def test_handles_out_of_order_rows_across_crashes(
    spark, folder_of, messy_tables, messy_dir, target, name
):
    source = folder_of(
        **{
            table: table_rows
            for table, table_rows in messy_tables.items()
            if table not in ORDER_INDEPENDENT_STREAMS[name]
        }
    )
    for batch_id in range(3):
        for table in ORDER_INDEPENDENT_STREAMS[name]:
            append_rows(source, table, messy_tables[table][batch_id::3])
        result_df = getattr(streams, name)(spark, source, target)
        if batch_id == 1:
            simulate_crash_before_commit(target, batch=1)
    assert count_rows(result_df) == get_expected_row_counts(name, messy_dir)


@pytest.mark.parametrize(
    ("name", "published"), list(zip(ORDERED_STREAMS, [False, True, True], strict=True))
)
def test_requests_are_applied_exactly_once_after_failure(
    spark, messy_tables, messy_dir, target, power_cuts, name, published
):
    job = getattr(streams, name)
    power_cuts[target, 1] = published
    with pytest.raises(StreamingQueryException, match="power cut"):
        job(spark, messy_dir, target)
    assert count_rows(
        job(spark, messy_dir, target, batches=1)
    ) == get_expected_row_counts(name, messy_dir)

    reference = ReferenceModel(messy_tables)
    expected_outcomes = reference.apply(ORDERED_STREAMS[name])
    updated_tables = calls.with_streamed_changes(load_tables(spark, messy_dir), target)
    assert {
        table: count_rows(updated_tables[table]) for table in STORED_TABLES
    } == reference.stored()
    assert count_rows(calls.REFUND_EMAILS.current(spark, target)) == Counter(
        reference.emailed.values()
    )
    logs = (calls.REJECTED_GIGS, calls.REFUSED_BOOKINGS, calls.WITHDRAWALS)
    logged_outcomes = (
        count_rows(log.current(spark, target), "seq", "outcome") for log in logs
    )
    assert sum(logged_outcomes, Counter()) == Counter(
        row[1:3] for row in expected_outcomes if row[2] not in ("CREATED", "BOOKED")
    )


def test_streamed_requests_update_shared_state_readable_by_reports(
    spark, folder_of, messy_tables, target
):
    initial_requests = {
        table: [request for request in messy_tables[table] if request[0] <= 300]
        for table in REQUEST_TABLES.values()
    }
    source, reference = folder_of(
        **{**messy_tables, **initial_requests}
    ), ReferenceModel({**messy_tables, **initial_requests})
    streams.stream_replay_calls(spark, source, target, batches=2)
    reference.apply(*REQUEST_TABLES)
    assert count_rows(schedules.audit_gigs(spark, target)) == get_expected_row_counts(
        "audit_gigs", folder_of(**reference.rows)
    )

    simulate_crash_before_commit(target, batch=1)
    for table in REQUEST_TABLES.values():
        append_rows(
            source,
            table,
            [request for request in messy_tables[table] if request[0] > 300],
        )
    append_rows(source, "booking_request", initial_requests["booking_request"])
    result_df = streams.stream_replay_calls(spark, source, target, batches=2)

    reference = ReferenceModel(messy_tables)
    expected_outcomes = reference.apply(*REQUEST_TABLES)
    assert stored(spark, target) == reference.stored()
    snapshot = Snapshot.current(spark, target)
    assert count_rows(snapshot.read("call_outcomes").drop("final_cost")) == Counter(
        row[:-1] for row in expected_outcomes
    )
    assert count_rows(snapshot.read("refund_emails")) == Counter(
        reference.emailed.values()
    )
    expected_states = Counter(
        (gig.gigid, *reference.state(gig))
        for gig in reference.rows["gig"]
        if gig.gigstatus != "Cancelled"
    )
    assert (
        count_rows(
            result_df.dropna(subset="violated").drop("last_ticketid", "violated")
        )
        == expected_states
    )


def test_key_lookup_skips_unrelated_rows(spark, target):
    def count_scanned_rows(num_rows: int) -> int:
        seats_df = spark.range(num_rows).selectExpr(
            f"id * 7919 % {num_rows} AS gigid", "1 AS seats_left"
        )
        snapshot = sink.publish(
            Snapshot.current(spark, f"{target}/{num_rows}"),
            sink.Update({calls.SEATS: seats_df}),
        )
        result_df = calls.SEATS.read(snapshot, only=spark.range(5, 8).toDF("gigid"))
        assert len(result_df.collect()) == 3
        return (
            result_df._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )

    assert count_scanned_rows(3_000_000) <= count_scanned_rows(300_000) <= 30_000


@pytest.mark.parametrize("published", [False, True])
def test_streaming_aggregation_recovers_from_failure(
    spark, folder_of, messy_tables, messy_dir, target, power_cuts, published
):
    source = folder_of(**{**messy_tables, "ticket": messy_tables["ticket"][::2]})
    power_cuts[target, 0] = published
    with pytest.raises(StreamingQueryException, match="power cut"):
        streams.stream_break_even(spark, source, target)
    append_rows(source, "ticket", messy_tables["ticket"][1::2])
    assert count_rows(
        streams.stream_break_even(spark, source, target)
    ) == get_expected_row_counts("stream_break_even", messy_dir)


def test_running_stream_deduplicates_bookings_and_accepts_late_arrivals(
    spark, folder_of, target
):
    source = folder_of(**TABLES)
    requests_df = read_table_stream(spark, source, "booking_request")
    query = calls.start_booking(
        load_tables(spark, source), requests_df, target, every="200 milliseconds"
    )
    try:
        for seqs in ([5, 7], [7, 5, 6, 8, 8]):
            append_rows(
                source,
                "booking_request",
                [(seq, 1, *ZOE, "Z" if seq == 5 else "A", None) for seq in seqs],
            )
            # Wait twice: the first call may return after a poll that started before the file was written.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        rows(calls.NEW_TICKETS.current(spark, target), "ticketid", "seq")
    ) == [(11, 7), (12, 6), (13, 8)]
    assert rows(calls.REFUSED_BOOKINGS.current(spark, target), "seq") == [(5,)]


def test_late_request_merges_only_adjacent_sessions(spark, folder_of, target):
    def append_and_get_sessions(*request_times):
        new_requests = [
            (int(time_str.replace(":", "")), 1, *ZOE, "A", at(f"2025-03-05 {time_str}"))
            for time_str in request_times
        ]
        append_rows(source, "booking_request", new_requests)
        sessions = rows(
            streams.stream_booking_sessions(spark, source, target),
            "session_start",
            "requests",
        )
        return sorted(
            (f"{start:%H:%M}", request_count) for start, request_count in sessions
        )

    source = folder_of()
    session_starts = ["08:00", "10:00", "11:00", "11:31"]
    assert append_and_get_sessions(*session_starts) == [
        (time_str, 1) for time_str in session_starts
    ]
    assert append_and_get_sessions("10:30") == [
        ("08:00", 1),
        ("10:00", 3),
        ("11:31", 1),
    ]


def test_valid_requests_are_partitioned_by_date(spark, messy_dir, target):
    ingested_rows = rows(streams.stream_ingest_bookings(spark, messy_dir, target))
    expected_partitions = {
        f"request_date={request_date}"
        for _, verdict, request_date in ingested_rows
        if verdict == "CLEAN"
    }
    assert {
        path.name
        for path in Path(target, "landed", "table=clean").glob("request_date=*")
    } == expected_partitions


def test_ingestion_reads_each_request_once_and_limits_files_per_partition(
    spark, messy_tables, messy_dir, target
):
    query = demand.start_ingesting(
        read_table_stream(spark, messy_dir, "booking_request"), target, files_per_day=2
    )
    query.awaitTermination()
    assert sum(batch.numInputRows for batch in query.recentProgress) == len(
        messy_tables["booking_request"]
    )
    assert (
        max(
            Counter(
                file.parent for file in Path(target, "landed").rglob("*.parquet")
            ).values()
        )
        <= 2
    )

    valid_df = demand.read_valid_calls(spark, target)
    quarantined_df = demand.read_quarantined_calls(spark, target)
    assert set(rows(valid_df, "verdict")) == {("CLEAN",)}
    assert ("CLEAN",) not in rows(quarantined_df, "verdict")
    source_df = load_tables(spark, messy_dir).booking_request
    assert count_rows(
        valid_df.unionByName(quarantined_df), *source_df.columns
    ) == count_rows(source_df.distinct())


def test_ignores_orphan_files_from_failed_ingestion(spark, messy_dir, target):
    streams.stream_ingest_bookings(spark, messy_dir, target)
    for file in list(Path(target, "landed").rglob("*.parquet")):
        file.with_stem(f"{file.stem}-abandoned").write_bytes(file.read_bytes())
    result_df = streams.stream_ingest_bookings(spark, messy_dir, target)
    assert count_rows(result_df) == get_expected_row_counts(
        "stream_ingest_bookings", messy_dir
    )


def test_stream_rejects_target_written_with_different_checkpoint(
    spark, folder_of, target
):
    Snapshot.current(spark, target).publish(marks={"batch": 4})
    with pytest.raises(StreamingQueryException, match="has applied batch 4"):
        streams.stream_booking_sessions(spark, folder_of(), target)
