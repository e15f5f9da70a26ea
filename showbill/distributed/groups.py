"""Skew-aware joins and window functions.

A single gig, act or buyer may account for a third of a table, and a plain join or window would send all those
rows to one task. `KeyDistribution.of` detects hot keys, whose groups exceed the target partition size. These
are salted in joins and split into slices in windows, while other keys use the standard Spark plan. The estimate
only affects partitioning: every row is processed, and results never depend on it.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.joins import (
    has_at_most_rows,
    null_safe_join,
    shuffle_partitions,
)
from showbill.distributed.measures import Measure, ColumnOrName
from showbill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Session config for the row count at or below which a group is never split.
MIN_HOT_ROWS_CONF = "spark.showbill.minHotRows"
DEFAULT_MIN_HOT_ROWS = 100_000

# The target partition count is the shuffle partition count clamped to this range. There cannot be more hot keys
# than target partitions, so the upper limit also bounds the rows collected to the driver.
MIN_SHARES, MAX_SHARES = 16, 8192

# Expected number of sampled rows for a key at the minimum hot-key threshold.
_SAMPLES_PER_HOT_KEY = 50


@dataclass(frozen=True)
class KeyDistribution:
    """The estimated distribution of a table's rows by key.

    It can be reused for DataFrames derived from that table, as long as their groups have not grown much.
    """

    keys: tuple[str, ...]
    hot: Mapping[int, int]
    """Maps each hot key's hash to its group size, as a multiple of the target partition size."""
    is_small: bool = False
    """Whether the table is too small to have a hot key, regardless of the key columns."""

    @classmethod
    def of(cls, df: DataFrame, *keys: str, growth: int = 1) -> KeyDistribution:
        """Estimate the distribution by sampling the key columns in one pass.

        `growth` is the expected fan-out per input row by the time the distribution is used.
        """
        min_rows = math.ceil(_min_hot_rows(df) / growth)
        if has_at_most_rows(df, min_rows):
            return cls(keys, {}, is_small=True)
        num_partitions = _target_partition_count(df)
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
        counts = (
            df.sample(fraction, seed=0)
            .select(F.xxhash64(*keys).alias("group"))
            .rollup("group")
            .count()
        )
        sizes = {
            key_hash: sample_count / fraction
            for key_hash, sample_count in counts.orderBy(F.desc("count"))
            .limit(num_partitions + 1)
            .collect()
        }
        total_rows = sizes.pop(None, 0)
        threshold = max(min_rows, total_rows / num_partitions)
        hot_keys = {
            key_hash: math.ceil(size / threshold)
            for key_hash, size in sizes.items()
            if size > threshold
        }
        log.info(
            "about %d rows have %d hot groups by %s",
            total_rows,
            len(hot_keys),
            ", ".join(keys),
        )
        return cls(keys, hot_keys)

    def join(
        self,
        df: DataFrame,
        other: DataFrame,
        how: str = "inner",
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Join on the keys plus the columns in `also`, salting hot keys. `how` must be inner or a left join type.

        Hot-key rows in `df` are salted, and matching rows in `other` are replicated for each salt. The salt is
        a hash of the row, so a recomputed row goes to the same task. Exact duplicates get the same salt, but
        the join is structured so that adaptive query execution (AQE) can split them.
        """
        join_keys = [*self.keys, *also]
        if not self.hot:
            return df.join(other, join_keys, how)
        num_salts = self._salts()
        salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), num_salts))
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")

    def running(
        self,
        df: DataFrame,
        order: Sequence[ColumnOrName],
        beside: DataFrame | None = None,
        **measures: Measure,
    ) -> DataFrame:
        """Add a column for each measure, over a window partitioned by the keys and sorted ascending by `order`.

        If given, `beside` is then joined on the keys, which needs no additional shuffle for non-hot keys.
        """
        non_hot_df = _apply_window(
            df.where(~self._is_hot()) if self.hot else df, self.keys, order, measures
        )
        if beside is not None:
            non_hot_df = non_hot_df.join(beside, list(self.keys))
        if not self.hot:
            return non_hot_df
        hot_df = _apply_sliced_window(
            df.where(self._is_hot()), self.keys, order, measures
        )
        if beside is not None:
            hot_df = self.join(hot_df, materialize(beside.where(self._is_hot())))
        return non_hot_df.unionByName(hot_df)

    def laid_out_in_order(self, df: DataFrame) -> DataFrame:
        """Range-partition by the keys if none are hot, so a window and a sort can share one shuffle."""
        return df if self.hot else df.repartitionByRange(*self.keys)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into non-hot-key and hot-key rows, so each can use its own query plan."""
        return df.where(~self._is_hot()), df.where(self._is_hot())

    def _is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.hot))

    def _salts(self) -> Column:
        """Return the salt count: at least eight per target partition for hot keys. Powers of four limit set lookups."""
        tiers = defaultdict(list)
        for key_hash, num_partitions in self.hot.items():
            tiers[4 ** math.ceil(math.log(8 * num_partitions, 4))].append(key_hash)
        lookups = [
            F.when(F.xxhash64(*self.keys).isin(key_hashes), num_salts)
            for num_salts, key_hashes in tiers.items()
        ]
        return F.coalesce(*lookups, F.lit(1))


def hot_key_threshold(df: DataFrame, row_count: int) -> float:
    """Return the group size above which a key is hot in a table of `row_count` rows."""
    return max(_min_hot_rows(df), row_count / _target_partition_count(df))


def _min_hot_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_HOT_ROWS_CONF, str(DEFAULT_MIN_HOT_ROWS)))


def _target_partition_count(df: DataFrame) -> int:
    return min(max(shuffle_partitions(df), MIN_SHARES), MAX_SHARES)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit in each task before the shuffle, so hot keys need no slicing.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_col) <= limit).withColumn(
        rank_col, F.col(rank_col).cast("long")
    )


def _apply_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: dict[str, Measure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: dict[str, Measure],
) -> DataFrame:
    """Range-partition into even slices, compute the measures per slice, then merge in the other slices' summaries.

    The slices are materialized so both reads see the same boundaries even if tasks are retried.
    """
    num_partitions = shuffle_partitions(df)
    slice_keys = [*keys, "_slice"]
    # Break ties by input partition so exact duplicates can be split across slices.
    range_partitioned = df.withColumn(
        "_input", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *keys, *order, "_input")
    sliced = range_partitioned.drop("_input").withColumn(
        "_slice", F.spark_partition_id()
    )
    windowed = materialize(
        _apply_window(
            sliced.repartitionById(num_partitions, "_slice"),
            slice_keys,
            order,
            measures,
        )
    )

    summaries = windowed.groupBy(slice_keys).agg(
        *[m.summary(F.struct(*order)).alias(name) for name, m in measures.items()]
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_cols = [
        m.carry(F.col(name), summary_window).alias(f"_carry_{name}")
        for name, m in measures.items()
    ]
    # Safe to broadcast: there is at most one summary per hot key, plus one per slice boundary.
    carry_df = F.broadcast(summaries.select(*slice_keys, *carry_cols))

    merged_cols = [
        m.merge(F.col(name), F.col(f"_carry_{name}")).alias(name)
        for name, m in measures.items()
    ]
    return null_safe_join(windowed, carry_df, slice_keys).select(
        *df.columns, *merged_cols
    )
