"""Streaming sources for stored tables and request logs."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.distributed.threads import parallel_map
from showbill.model import SCHEMAS
from showbill.sources.files import Location
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables, get_input_files, resolve_table_paths

# By default a file source ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

# Input size limit per shuffle partition for each micro-batch when processing a backlog.
_BYTES_PER_PARTITION = 128 * 2**20


class RewrittenTableError(RuntimeError):
    """Raised when a stream cannot resume because rows it already processed were rewritten to other files."""


def read_table_stream(
    spark: SparkSession, source: str, name: str, target: str | None = None
) -> DataFrame:
    """Read an append-only table in place as a stream. Row order is not guaranteed.

    A stream tracks progress by file, so it would reprocess the rows of a rewritten file. If `target` is given, the
    source files are recorded there, and resuming raises `RewrittenTableError` if a job has replaced any of them.
    """
    snapshot = Snapshot.current(spark, source)
    paths = [
        Location(spark, path).absolute() for path in resolve_table_paths(snapshot, name)
    ]
    if target:
        files = get_input_files(spark.read.schema(SCHEMAS[name]).parquet(*paths))
        _record_source_files(
            Location(spark, f"{target}/_inputs/{name}"),
            files,
            must_remain=name in snapshot,
        )

    paths_by_fs = defaultdict(list)
    for path in paths:
        fs_uri, relative_path = re.fullmatch(
            r"([^:]+:(?://[^/]*)?)/(.*)", path
        ).groups()
        paths_by_fs[fs_uri].append(re.sub(r"[][{}*?,\\]", r"\\\g<0>", relative_path))
    bytes_per_batch = _BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    # The braces form a glob, which unlike a plain path can refer to individual files.
    streams = [
        reader.parquet(fs_uri + "/{" + ",".join(escaped_paths) + "}")
        for fs_uri, escaped_paths in paths_by_fs.items()
    ]
    return reduce(DataFrame.union, streams)


def _record_source_files(
    manifest_dir: Location, files: list[str], must_remain: bool
) -> None:
    manifests = manifest_dir.names()
    tracked_files = (
        (manifest_dir / manifests[-1]).read_text().splitlines() if manifests else []
    )
    missing_files = sorted(set(tracked_files) - set(files))
    if missing_files and must_remain:
        raise RewrittenTableError(
            f"{missing_files[0]} has left the table since this stream read it; start in a new target"
        )
    if files != tracked_files:
        (manifest_dir / f"{len(manifests):012d}").create_text("\n".join(files))


class Inbox:
    """A directory that feeds stored request logs, whose files are unordered, to a stream in `seq` order."""

    def __init__(self, spark: SparkSession, directory: str, logs: Sequence[str]):
        self.spark = spark
        self.logs = logs
        self._waiting = Location(spark, f"{directory}/waiting")
        self._delivered = Location(spark, f"{directory}/delivered")
        self._delivered.make_folder()

    def streams(self) -> list[DataFrame]:
        """Stream each log's delivered requests. A batch reads all new files, so `seq` ranges stay in order."""
        reader = self.spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        return [
            reader.schema(SCHEMAS[log]).parquet(f"{self._delivered.path}/*/{log}")
            for log in self.logs
        ]

    def is_empty(self) -> bool:
        return not self._delivered.names()

    def deliver(self, t: Tables, batches: int) -> Iterator[int]:
        """Deliver the requests after the last delivered `seq`, yielding the batch index after each `seq` range.

        Requests from all logs in a range are delivered together, in one directory named after the range's last `seq`.
        """
        if batches < 1:
            raise ValueError("batches must be at least 1")
        seq = F.col("seq")
        is_new = (
            F.lit(True)
            if self.is_empty()
            else seq > max(map(int, self._delivered.names()))
        )
        requests_by_log = {log: t[log].where(is_new) for log in self.logs}
        seqs = reduce(
            DataFrame.union, [df.select(seq) for df in requests_by_log.values()]
        )
        percentiles = [index / batches for index in range(1, batches + 1)]
        upper_bounds = sorted(
            set(
                seqs.agg(
                    F.percentile_approx(seq, percentiles, accuracy=30 * batches)
                ).first()[0]
                or []
            )
        )
        if not upper_bounds:
            return

        staging_dir = self._waiting / uuid.uuid4().hex
        batch_index = sum(
            ((seq > upper_bound).cast("int") for upper_bound in upper_bounds[:-1]),
            F.lit(0),
        )

        def stage_batches(log: str) -> None:
            requests_by_log[log].withColumn("batch", batch_index).write.partitionBy(
                "batch"
            ).parquet((staging_dir / log).path)

        parallel_map(self.spark, stage_batches, requests_by_log)
        for index, upper_bound in enumerate(upper_bounds):
            batch_dir = staging_dir / str(upper_bound)
            batch_dir.make_folder()
            for log in requests_by_log:
                if (partition_dir := staging_dir / f"{log}/batch={index}").exists():
                    partition_dir.move_to(batch_dir / log)
            batch_dir.move_to(self._delivered / str(upper_bound))
            yield index
