"""Helpers for resolving output folders and publishing job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showbill.sources.scratch import new_folder
from showbill.sources.snapshots import Snapshot


def target_folder(spark: SparkSession, target: str | None) -> str:
    """Return `target` if given, otherwise a new path under the shared checkpoint folder."""
    return str(target) if target else new_folder(spark, "output")


def publish_table(
    spark: SparkSession, target: str | None, name: str, df: DataFrame, **also: DataFrame
) -> DataFrame:
    """Publish a derived table together with any related tables in `also`, and read it back."""
    return (
        Snapshot.current(spark, target_folder(spark, target))
        .publish(replace={name: df, **also})
        .read(name)
    )
