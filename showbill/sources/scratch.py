"""Scratch storage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from showbill.session import is_local
from showbill.sources.files import Location

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="showbill-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/showbill/{prefix}-{uuid.uuid4().hex}"


class _ScratchFolder(Location):
    """A temporary folder owned by this run. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_folder(spark, "scratch"))

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


_scope_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized: WeakKeyDictionary[DataFrame, _ScratchFolder] = WeakKeyDictionary()


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that lasts until the `scratch_scope` or the application ends.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also gives downstream steps column
    pruning and accurate size statistics for join planning. Pass `read_session` to read it back in another session.
    """
    if df in _materialized:
        return df
    spark = read_session or df.sparkSession
    folder = _ScratchFolder(spark)
    # Without dictionary encoding, writes are a third faster and repetitive data won't look small enough to broadcast.
    df.write.option("parquet.enable.dictionary", "false").parquet(folder.path)
    scope_folders = _scope_folders.get()
    if scope_folders is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized[materialized_df] = folder
    return materialized_df


def detach_from_scope(df: DataFrame) -> DataFrame:
    """Keep a table materialized in the current `scratch_scope` until it is released or the application ends."""
    folder = _materialized[df]
    _scope_folders.get().remove(folder)
    folder.remove_on_exit()
    return df


def release(*dfs: DataFrame) -> None:
    """Delete tables created by `materialize` without waiting for their scope to end. They must not be read again."""
    for df in dfs:
        _materialized.pop(df).remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete a query's shuffle files when it ends rather than when its plan is garbage-collected."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP, "false")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Publish any results that depend on them first."""
    scope_folders: list[_ScratchFolder] = []
    token = _scope_folders.set(scope_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in scope_folders:
            folder.remove()
