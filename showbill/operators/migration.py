"""Comparing the stored tables with the copies that a migration made of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.groups import Groups
from showbill.distributed.joins import null_safe_join, shuffle_partitions
from showbill.distributed.threads import map_together
from showbill.model import MIGRATED, PRIMARY_KEYS
from showbill.sources.tables import Tables

# Ids that differ only in this many low bits form a block. Neighbours tend to be alike, so they compress well together.
_BLOCK_BITS = 8


def reconcile_migration(t: Tables) -> DataFrame:
    """The `differences` of all six tables from their copies. Tables without a key are reported by gig."""

    def report(table: str) -> DataFrame:
        found = differences(
            t[table],
            t[MIGRATED[table]],
            PRIMARY_KEYS.get(table, "gigid"),
            table in PRIMARY_KEYS,
        )
        return found.select(F.lit(table).alias("table_name"), "*")

    return reduce(DataFrame.union, map_together(t.venue.sparkSession, report, MIGRATED))


def differences(
    stored: DataFrame, migrated: DataFrame, key: str, is_primary: bool = False
) -> DataFrame:
    """For each `id` with rows that do not pair off exactly: how many there are, are `missing` and are `surplus`.

    Where one row is left on each side, `changed_columns` tells them apart. The key is an integer. If it
    `is_primary`, only the copy is searched for hot ids, which has no bearing on the result.
    """
    columns, excess = stored.columns, F.col("excess")
    both = stored.withColumn("side", F.lit(-1)).union(
        migrated.select(*columns, F.lit(1))
    )
    block = F.shiftright(key, _BLOCK_BITS)
    both = both.withColumn("block", block)
    blocks = Groups.of(both.where(F.col("side") > 0) if is_primary else both, "block")
    ordinary, hot = blocks.split(both)
    # A task sorts rows of two tables, so it gets half the usual share of each. The block need not travel with the id.
    laid_out = (
        ordinary.drop("block")
        .repartition(2 * shuffle_partitions(both), block)
        .withColumn("block", block)
    )

    unpaired = _unpaired_by_sorting(laid_out, columns, key).unionByName(
        _unpaired_by_grouping(hot, columns, key)
    )
    report = unpaired.groupBy(key, "block").agg(
        *[F.max(size).alias(size) for size in _sizes()],
        F.sum(F.greatest(-excess, F.lit(0))).alias("missing"),
        F.sum(F.greatest(excess, F.lit(0))).alias("surplus"),
        F.min_by(F.struct(columns), excess).alias("was"),
        F.max_by(F.struct(columns), excess).alias("became"),
    )
    changed = [
        F.when(~F.col("was")[name].eqNullSafe(F.col("became")[name]), name)
        for name in columns
    ]
    named = F.when(
        (F.col("missing") == 1) & (F.col("surplus") == 1), F.concat_ws(",", *changed)
    )
    # Were the key itself returned, a union of reports would have one task work through a partition of every table.
    report = report.withColumns({"id": F.col("was")[key], "changed_columns": named})
    return report.select(
        "id", "stored_rows", "migrated_rows", "missing", "surplus", "changed_columns"
    )


def _sizes() -> dict[str, Column]:
    return {
        "stored_rows": F.count_if(F.col("side") < 0),
        "migrated_rows": F.count_if(F.col("side") > 0),
    }


def _unpaired_by_sorting(both: DataFrame, columns: list[str], key: str) -> DataFrame:
    """Each distinct row that one side has more often, with the copy's `excess` of it and the `_sizes` of its id.

    One sort of a block serves both pairing and counting, so rows that are laid out by block need no further shuffle.
    """
    of_id = Window.partitionBy(key, "block")
    alike = Window.partitionBy(
        key, "block", *[name for name in columns if name != key]
    ).orderBy("side")
    all_alike = alike.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    copies = {name: size.over(all_alike) for name, size in _sizes().items()}
    counted = both.withColumns({**copies, "repeat": F.row_number().over(alike)})
    distinct = counted.where(F.col("repeat") == 1).withColumn(
        "excess", F.col("migrated_rows") - F.col("stored_rows")
    )
    sized = distinct.withColumns({name: F.sum(name).over(of_id) for name in copies})
    return sized.where(F.col("excess") != 0).drop("side", "repeat")


def _unpaired_by_grouping(both: DataFrame, columns: list[str], key: str) -> DataFrame:
    """The same for hot ids. Grouping by all columns spreads them over the cluster, and folds exact copies first."""
    unpaired = (
        both.groupBy("block", *columns)
        .agg(F.sum("side").alias("excess"))
        .where(F.col("excess") != 0)
    )
    sizes = both.groupBy(key).agg(
        *[size.alias(name) for name, size in _sizes().items()]
    )
    return null_safe_join(unpaired, sizes, [key])
