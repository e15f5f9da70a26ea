"""Range joins that rewrite conditions such as `value <= limit` as equi-joins.

The integers from 0 to a limit decompose into at most 32 aligned power-of-two blocks (dyadic intervals), one
for each bit set in limit + 1. A value within the limit falls in exactly one block, and a larger value in
none. Joining on the block therefore yields each matching pair once and never generates non-matching pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import has_at_most_rows, shuffle_partitions, skew_join

BROADCAST_ROWS = 200_000

_MAX_SALTS = 256
_BITS = 32
_INT_MAX = 2**31 - 1


def explode_value_blocks(df: DataFrame, value_col: str) -> DataFrame:
    """Explode to one row per `block` on which the non-negative int in `value_col` can match a limit."""
    return _explode_prefix_blocks(df, F.col(value_col).cast("long"), at_bits=0)


def explode_limit_blocks(df: DataFrame, limit_col: str) -> DataFrame:
    """Explode to one row per `block` covering the range from 0 to `limit_col`. Negative limits produce no rows."""
    upper_bound = (
        F.greatest(F.least(limit_col, F.lit(_INT_MAX)), F.lit(-1)).cast("long") + 1
    )
    return _explode_prefix_blocks(df, upper_bound, at_bits=1)


def _explode_prefix_blocks(df: DataFrame, number: Column, at_bits: int) -> DataFrame:
    """Emit a block id per bit equal to `at_bits`: the higher bits, with a leading 1 to distinguish prefix lengths."""
    bit = F.col("_bit")
    exploded = df.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(_BITS - 1))))
    block = F.call_function("shiftright", number + 2**_BITS, bit + 1)
    return (
        exploded.where(F.getbit(number, bit) == at_bits)
        .withColumn("block", block)
        .drop("_bit")
    )


def join_within_limit(
    values: DataFrame,
    value_col: str,
    limits: DataFrame,
    limit_col: str,
    *extra_keys: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join `values` to `limits` on `value_col <= limit_col` and equality of `extra_keys`.

    The output is much larger than the input, so Spark's partitioning, which is based on input size, would use
    too few tasks. The values are repartitioned evenly instead. The limits are broadcast if they explode to at
    most `broadcast_rows` rows, and are otherwise replicated for a salted join.
    """
    num_partitions = shuffle_partitions(values)
    value_blocks = explode_value_blocks(
        values.repartition(num_partitions, *values.columns), value_col
    )
    limit_blocks = explode_limit_blocks(limits, limit_col)
    if has_at_most_rows(limit_blocks, broadcast_rows):
        return value_blocks.join(
            F.broadcast(limit_blocks), ["block", *extra_keys]
        ).drop("block")

    num_salts = min(num_partitions, _MAX_SALTS)
    join_keys = ["block", *extra_keys, "_salt"]
    salted = value_blocks.withColumn(
        "_salt", F.pmod(F.hash(*values.columns), num_salts)
    ).repartition(num_partitions, *join_keys)
    replicated = limit_blocks.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), join_keys).drop("block", "_salt")


def min_over_covering_ranges(
    points: DataFrame, point_col: str, ranges: DataFrame, key: str, value_col: str
) -> DataFrame:
    """For each of `points(key, point_col)`, return the minimum value of the covering `ranges(key, start, end, value_col)`.

    All numbers must be positive, and ranges are end-exclusive. Each range decomposes into at most two aligned blocks
    of each size, and each point falls in one block of each size, so points are never joined directly to ranges.
    """
    level = F.col("level")
    start = F.col("start")
    end = F.col("end")

    def explode_levels(df: DataFrame, bound_col: str) -> DataFrame:
        return df.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.length(F.bin(bound_col)) - 1))
        )

    def get_block_index(number: Column) -> Column:
        return F.call_function("shiftright", number, level)

    start_block = get_block_index(start - 1) + 1
    end_block = get_block_index(end)
    # A boundary block is needed at this level if its sibling is not fully inside the range.
    boundary_blocks = F.array_compact(
        F.array(
            F.when(start_block % 2 == 1, start_block),
            F.when(end_block % 2 == 1, end_block - 1),
        )
    )
    range_blocks = (
        explode_levels(ranges, "end")
        .where(start_block < end_block)
        .withColumn("block", F.explode(boundary_blocks))
    )
    block_minimums = range_blocks.groupBy(key, "level", "block").agg(
        F.min(value_col).alias(value_col)
    )
    point_blocks = explode_levels(points, point_col).withColumn(
        "block", get_block_index(F.col(point_col))
    )
    return (
        skew_join(point_blocks, block_minimums, [key, "level", "block"])
        .groupBy(key, point_col)
        .agg(F.min(value_col).alias(value_col))
    )
