"""An exactly-once sink that updates multiple tables atomically.

Each micro-batch is published as one snapshot that also records the batch ID. When Spark replays a
batch after a restart, that ID shows whether it has already been applied. A batch writes only its own
rows; keyed tables are merge-on-read, so readers take the latest row for each key.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from showbill.distributed.groups import top_n_per_group
from showbill.distributed.joins import matching
from showbill.sources.scratch import materialize, scratch_scope
from showbill.sources.snapshots import BATCH_MARK, Snapshot

# Tiered compaction: once a tier has this many folders, they are merged into one folder in the next tier.
FOLDERS_PER_MERGE = 16

# Arbitrarily late data is accepted, so state never expires and has to be stored outside the JVM heap.
# These defaults apply only to settings that the session has not configured.
_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


@dataclass(frozen=True)
class Output:
    """An output table maintained by a stream: upserted if it has `keys`, otherwise append-only.

    An upserted row with `deleted` set is a tombstone for its key. Tables used for lookups are stored sorted
    by the lookup column, `indexed_by`, so that a small batch can skip most of the data.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    indexed_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self, snapshot: Snapshot, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows matching `only`, whose first column should be `indexed_by`."""
        schema = self.schema
        if self.name not in snapshot:
            return snapshot.spark.createDataFrame([], schema).limit(0)
        df = snapshot.read(self.name)
        if only is not None:
            df = matching(df, only)
        if self.keys:
            df = (
                self._newest(df) if len(snapshot.folders[self.name]) > 1 else df
            ).where(~F.col("deleted"))
        return df.select(schema.names)

    def current(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the table from the latest snapshot published to `target`."""
        return self.read(Snapshot.current(spark, target))

    def _newest(self, df: DataFrame) -> DataFrame:
        return top_n_per_group(df, self.keys, [F.desc("version")], 1, "recency").drop(
            "recency"
        )

    def _to_store(
        self, df: DataFrame, version: int, existing_df: DataFrame | None
    ) -> DataFrame:
        """Prepare rows for writing, merging in the existing rows of any folders being compacted."""
        columns = [F.col(column.name).cast(column.dataType) for column in self.schema]
        if self.keys:
            deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
            columns += [
                deleted.alias("deleted"),
                F.lit(version).cast("long").alias("version"),
            ]
        output_df = df.select(columns)
        if existing_df is not None:
            output_df = (
                self._newest(existing_df.unionByName(output_df))
                if self.keys
                else existing_df.unionByName(output_df)
            )
        if not self.indexed_by:
            return output_df
        if existing_df is not None or version == 1:
            # Also range-partition large writes. The hash allows a hot key to be split across partitions.
            output_df = output_df.repartitionByRange(
                self.indexed_by, F.hash(*self.schema.names)
            )
        return output_df.sortWithinPartitions(self.indexed_by)


@dataclass(frozen=True)
class Update:
    """The rows a batch writes to each table, and the counters carried over to the next batch."""

    rows: Mapping[Output, DataFrame]
    marks: Mapping[str, int] = field(default_factory=dict)


def publish(snapshot: Snapshot, update: Update) -> Snapshot:
    """Commit an update atomically. Compaction keeps each table's folder count logarithmic in the batch count."""
    version = snapshot.version + 1
    num_to_compact = _count_folders_to_compact(version)
    output_dfs = {}
    for output, df in update.rows.items():
        existing_df = None
        if num_to_compact and output.name in snapshot:
            snapshot, existing_df = snapshot.detach_newest(output.name, num_to_compact)
        output_dfs[output.name] = output._to_store(df, version, existing_df)
    return snapshot.publish(append=output_dfs, marks=update.marks)


def _count_folders_to_compact(version: int) -> int:
    """Count the folders to compact: one full tier per trailing zero of `version` in base `FOLDERS_PER_MERGE`."""
    quotient, remainder = divmod(version, FOLDERS_PER_MERGE)
    return (
        0 if remainder else FOLDERS_PER_MERGE - 1 + _count_folders_to_compact(quotient)
    )


def seed(spark: SparkSession, target: str, opening_state: Callable[[], Update]) -> None:
    """Publish a stream's initial state, unless `target` already has a snapshot."""
    snapshot = Snapshot.current(spark, target)
    if snapshot.version == 0:
        publish(snapshot, opening_state())


def start(
    writer: DataStreamWriter, spark: SparkSession, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. `"30 seconds"`), or an `availableNow` trigger if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
    # A query copies the session config when it starts, so the defaults only need to be set until then.
    with _start_lock:
        unset_keys = [
            key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_SETTINGS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_publishing(
    stream_df: DataFrame,
    target: str,
    build_update: Callable[[DataFrame, Snapshot], Update],
    every: str | None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    snapshot = Snapshot.current(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        last_batch_id = snapshot.marks.get(BATCH_MARK, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{target} has applied batch {last_batch_id}, but its checkpoint is back at {batch_id}"
            )
        if batch_id == last_batch_id:
            # Spark only updates its state store if the replayed batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            update = build_update(batch_df, snapshot)
            snapshot = publish(
                snapshot, Update(update.rows, {**update.marks, BATCH_MARK: batch_id})
            )

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        spark,
        f"{target}/_checkpoint",
        every,
    )


def start_upserting(
    changes_df: DataFrame,
    target: str,
    output: Output,
    every: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into a keyed table, applying `transform` first."""
    return _start_publishing(
        changes_df,
        target,
        lambda batch_df, _: Update({output: transform(batch_df)}),
        every,
    )


def start_applying(
    stream_df: DataFrame,
    target: str,
    build_update: Callable[[DataFrame, Snapshot], Update],
    every: str | None,
) -> StreamingQuery:
    """Call `build_update` with each micro-batch and the preceding snapshot, and publish the result.

    The batch is first materialized and read back in the caller's session. `build_update` can then read it
    repeatedly and use adaptive query execution (AQE), which Spark disables for stateful streams.
    """
    spark = stream_df.sparkSession
    return _start_publishing(
        stream_df,
        target,
        lambda df, snapshot: build_update(materialize(df, spark), snapshot),
        every,
    )
