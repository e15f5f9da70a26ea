"""Loads the current state of a target and publishes incremental changes, at a cost proportional to their size."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.distributed.joins import has_at_most_rows, matching
from showbill.distributed.threads import parallel_map
from showbill.model import SCHEMAS
from showbill.operators.change import ChangeSet, TableEdit
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import (
    get_partition_columns,
    file_path,
    get_input_files,
    open_tables,
)


class TableStore:
    """Gives a job access to the current stored tables and publishes its changes to them.

    A new target is initialized with the tables, records and log offsets of the source, which may itself be a
    target. After that, only logs and unchanged tables are read from the source. Jobs that share or chain
    targets therefore see each other's changes and never apply a request twice.

    The target references the source's files rather than copying them, so they must not be moved or deleted.
    """

    def __init__(
        self, spark: SparkSession, source: str, target: str, reads: Iterable[str] = ()
    ):
        source_snapshot = Snapshot.current(spark, source)
        target_snapshot = Snapshot.current(spark, target)
        if target_snapshot.origins or any(
            table in target_snapshot for table in SCHEMAS
        ):
            self.snapshot = target_snapshot.fed_by(source_snapshot)
        else:
            self.snapshot = target_snapshot.restarted_from(
                source_snapshot
            ).also_holding(target_snapshot)
        self.tables = open_tables(self.snapshot, reads)
        self._marks: dict[str, int] = {}

    def pending(
        self, log: str, until: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return a log's rows after the last applied offset, up to `until`. The next `publish` marks them as applied.

        If `among` is given, its rows are used instead of the stored log.
        """
        log_df = self.tables[log] if among is None else among
        offset = F.col(SCHEMAS[log].names[0])
        if log in self.snapshot.marks:
            log_df = log_df.where(offset > self.snapshot.marks[log])
        if until is not None:
            log_df = log_df.where(offset <= until)
        max_offset = log_df.agg(F.max(offset)).first()[0]
        if max_offset is not None:
            self._marks[log] = max_offset
        return log_df

    def is_up_to_date(self, record: str) -> bool:
        """Return whether `record` has already been published to the target and no log has pending rows."""
        return not self._marks and record in Snapshot.current(
            self.snapshot.spark, self.snapshot.root
        )

    def record(self, name: str) -> DataFrame | None:
        """Return the rows that earlier runs recorded under `name`, or None if there is no such record."""
        return self.snapshot.read(name) if name in self.snapshot else None

    def publish(self, change: ChangeSet, pin: Iterable[str] = ()) -> None:
        """Write the added rows, rewrite the edited files, and reference all other files in place.

        Tables in `pin` are pinned to their current files even if unchanged, so they no longer track the source.
        """
        snapshot = self.snapshot
        appends = dict(change.added)
        for table in {*change.added, *pin} - set(snapshot.folders):
            retained_files, rows_to_rewrite = self._split(table)
            snapshot = snapshot.holding(table, retained_files, SCHEMAS[table])
            if rows_to_rewrite is not None and table not in change.edited:
                appends[table] = _union_optional(rows_to_rewrite, appends.get(table))

        rewrites = parallel_map(
            snapshot.spark, lambda item: self._rewrite(*item), change.edited.items()
        )
        for table, (retained_files, rewritten) in zip(change.edited, rewrites):
            if rewritten is not None:
                snapshot = snapshot.holding(table, retained_files, SCHEMAS[table])
                appends[table] = _union_optional(rewritten, appends.get(table))

        appends.update(change.records)
        self.snapshot = snapshot.publish(
            replace=change.replaced, append=appends, marks=self._marks
        )
        self.tables, self._marks = open_tables(self.snapshot), {}

    def _split(
        self, table: str, edit: TableEdit | None = None
    ) -> tuple[list[str], DataFrame | None]:
        """Return the files that contain no edited gigs and can stay in place, and the rows of the remaining files."""
        df = self.tables[table]
        files = get_input_files(df)
        if files and get_partition_columns(table, files[0]):
            # A file read outside its partitioned directory would lose its partition columns.
            return [], df
        if edit is None or edit.gigs.isEmpty():
            return files, None
        if len(files) == 1:
            return [], df
        gig_files = edit.holders
        if gig_files is None:
            gigs = edit.gigs.select("gigid").distinct()
            gig_files = matching(
                df.select("gigid", "_metadata.file_path").distinct(), gigs
            )
        touched_files = {
            file_path(uri)
            for (uri,) in gig_files.select("file_path").distinct().collect()
        }
        rows_to_rewrite = (
            df.sparkSession.read.schema(SCHEMAS[table]).parquet(*touched_files)
            if touched_files
            else None
        )
        return [file for file in files if file not in touched_files], rows_to_rewrite

    def _rewrite(
        self, table: str, edit: TableEdit
    ) -> tuple[list[str], DataFrame | None]:
        """Apply an edit and return the retained files and the rewritten rows.

        Rows are range-partitioned by gigid so that later edits of a gig touch few files. Edits of more gigs than
        there are files cannot benefit from file pruning under any layout, so they skip the repartitioning.
        """
        retained_files, rows_to_rewrite = self._split(table, edit)
        if rows_to_rewrite is None:
            return retained_files, None
        edited = edit.rows_after(self.tables.narrow(**{table: rows_to_rewrite}))
        num_touched = len(rows_to_rewrite.inputFiles())
        if num_touched > 1 and has_at_most_rows(
            edit.gigs.select("gigid").distinct(), num_touched + len(retained_files)
        ):
            # Including the first column lets a hot gig be split across partitions.
            edited = edited.repartitionByRange(
                "gigid", rows_to_rewrite.columns[0]
            ).sortWithinPartitions("gigid")
        return retained_files, edited


def _union_optional(df: DataFrame, other: DataFrame | None) -> DataFrame:
    return df if other is None else df.unionByName(other)
