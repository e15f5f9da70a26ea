"""Snapshots are published atomically, and input with an invalid schema is rejected."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from showbill import Tables, cli, load_tables, write_tables
from showbill.model import STORED_TABLES
from showbill.plans import changes, publishing, schedules, streams
from showbill.sources.scratch import materialize, scratch_scope, get_shared_folder
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import SchemaError
from showbill.streaming import sink
from tests.support.sample import TABLES, ZOE
from tests.support.tables import count_rows, get_expected_row_counts, rows


def test_snapshot_round_trip_preserves_rows_and_types(spark, messy_dir, target):
    original = load_tables(spark, messy_dir)
    write_tables(original, target)
    reloaded = load_tables(spark, target)
    for table in STORED_TABLES:
        assert reloaded[table].dtypes == original[table].dtypes
        assert count_rows(reloaded[table]) == count_rows(original[table])


def test_failed_write_preserves_previous_snapshot_and_retry_succeeds(spark, t, target):
    write_tables(t, target)
    filtered_tables = t.replace(venue=t.venue.where("venueid = 1"))
    failing_tables = filtered_tables.replace(
        ticket=t.ticket.where(
            F.assert_true(F.col("ticketid") < 5, "disk full").isNull()
        )
    )
    with pytest.raises(Exception, match="disk full"):
        write_tables(failing_tables, target)
    previous_tables = load_tables(spark, target)
    assert previous_tables.venue.count() == 2

    write_tables(filtered_tables, target)
    assert load_tables(spark, target).venue.count() == 1
    assert previous_tables.venue.count() == 2


def test_rejects_publish_from_stale_snapshot(spark, t, target):
    stale_snapshot = Snapshot.current(spark, target)
    stale_snapshot.publish(replace={"venue": t.venue})
    with pytest.raises(FileExistsError):
        stale_snapshot.publish(replace={"venue": t.venue.limit(1)})
    assert Snapshot.current(spark, target).read("venue").count() == 2


def test_source_and_target_can_be_the_same_folder(spark, folder_of):
    folder = folder_of(**TABLES, booking_request=[(1, 1, *ZOE, "A", None)])
    for _ in range(2):
        changes.book_tickets(spark, folder, folder)
    assert load_tables(spark, folder).ticket.count() == len(TABLES["ticket"]) + 1


def test_stream_reads_published_snapshot_and_raises_on_missing_table(
    spark, folder_of, target, tmp_path
):
    changes.book_tickets(
        spark, folder_of(**TABLES, booking_request=[(1, 1, *ZOE, "A", None)]), target
    )
    assert dict(rows(streams.stream_break_even(spark, target), "gigid", "sold"))[1] == 5
    with pytest.raises(FileNotFoundError, match="booking_request"):
        streams.stream_booking_rushes(spark, str(tmp_path))


@pytest.mark.parametrize("rows_per_group", [5000, 10])
def test_reads_schema_from_parquet_footer_of_any_size(spark, tmp_path, rows_per_group):
    venues = pa.table({"venueid": range(5000), "venuename": ["Hall"] * 5000})
    pq.write_table(venues, tmp_path / "venue.parquet", row_group_size=rows_per_group)
    with pytest.raises(SchemaError, match="venue.hirecost is missing"):
        load_tables(spark, str(tmp_path), upfront=["venue"])


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"venueid": [1], "venuename": ["Hall"]}, "venue.hirecost is missing"),
        ({"venueid": ["1"]}, "venue.venueid is string, not bigint"),
    ],
)
def test_rejects_input_with_invalid_schema(spark, tmp_path, target, columns, complaint):
    pq.write_table(pa.table(columns), tmp_path / "venue.parquet")
    with pytest.raises(SchemaError, match=complaint):
        publishing.snapshot_tables(spark, str(tmp_path), target)
    assert Snapshot.current(spark, target).version == 0


def test_report_rejects_table_with_missing_column(spark, folder_of):
    source = folder_of(**TABLES)
    [file] = Path(source, "gig.parquet").glob("*.parquet")
    pq.write_table(pq.read_table(file).drop_columns("gigstatus"), file)
    with pytest.raises(SchemaError, match="gig.gigstatus is missing"):
        schedules.audit_gigs(spark, source)


def test_dataframes_are_conformed_to_declared_schema(t):
    reordered_df = t.venue.select(
        "capacity", F.lit("spare").alias("note"), "VenueID", "venuename", "hirecost"
    )
    assert sorted(rows(Tables.of(venue=reordered_df).venue)) == TABLES["venue"]


def test_publishes_all_reports_and_preserves_sort_order(spark, messy_dir, target):
    counts = dict(rows(publishing.publish_reports(spark, messy_dir, target)))
    snapshot = Snapshot.current(spark, target)
    assert set(counts) == set(publishing.REPORTS)
    for report, count in counts.items():
        expected = get_expected_row_counts(report, messy_dir)
        assert (count_rows(snapshot.read(report)), count) == (
            expected,
            expected.total(),
        )

    files = sorted(Path(target, *snapshot.folders["feasible_gigs"]).glob("*.parquet"))
    sort_keys = [
        (row["venuename"], row["place"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)


def test_published_snapshot_excludes_stale_reports(spark, messy_dir, target):
    for report in ("tickets_to_sell", "lineup"):
        assert rows(
            publishing.publish_reports(spark, messy_dir, target, [report]), "report"
        ) == [(report,)]
        assert set(Snapshot.current(spark, target).folders) == {report}
    with pytest.raises(ValueError, match="reports must be"):
        publishing.publish_reports(spark, messy_dir, target, ["gossip"])


def test_sink_compaction_preserves_table_contents(spark, target, monkeypatch):
    monkeypatch.setattr(sink, "FOLDERS_PER_MERGE", 3)
    append_output = sink.Output("log", "id long")
    upsert_output = sink.Output("latest", "key long, id long", keys=("key",))
    snapshot = Snapshot.current(spark, target)
    for batch_id in range(10):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1).withColumn(
            "key", F.col("id") % 4
        )
        update = sink.Update(
            {
                append_output: batch_df,
                upsert_output: batch_df.withColumn("deleted", F.lit(batch_id == 7)),
            }
        )
        snapshot = sink.publish(snapshot, update)
    assert sorted(rows(append_output.read(snapshot))) == [
        (batch_id,) for batch_id in range(10)
    ]
    assert sorted(rows(upsert_output.read(snapshot))) == [(0, 8), (1, 9), (2, 6)]
    assert len(snapshot.folders["log"]) == len(snapshot.folders["latest"]) == 2


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark, t):
    with scratch_scope():
        [file] = materialize(t.venue).inputFiles()
        path = Path(file.removeprefix("file://"))
        assert (
            path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
            and path.exists()
        )
    assert not path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints/"
    assert get_shared_folder(mock_spark) == "hdfs:///checkpoints"


def test_cli_passes_options_and_publishes_result(spark, folder_of, target, capsys):
    cli.main(["lineup", folder_of(**TABLES), "--gigid", "2", "--target", target])
    assert "Alpha" in capsys.readouterr().out
    assert rows(Snapshot.current(spark, target).read("lineup")) == [
        (2, 1, "Alpha", "19:00:00", "20:00:00")
    ]


def test_cli_parses_dates_and_lists():
    parse_args = cli.build_parser().parse_args
    assert (
        parse_args(["recommend_acts", "in", "--cutoff", "2024-01-01"]).cutoff.year
        == 2024
    )
    assert parse_args(
        ["publish_reports", "in", "--reports", "lineup", "audit_gigs"]
    ).reports == ["lineup", "audit_gigs"]
