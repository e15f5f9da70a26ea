"""Find each row's predecessor and successor at insertion time when a sequence is built out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.measures import highest

# Each row is replicated once per bisection level. This is the typical depth for sequences long enough to matter.
TYPICAL_LEVELS = 16


def neighbours_on_arrival(
    distribution: KeyDistribution, df: DataFrame, arrival: Column, value: Column
) -> DataFrame:
    """Add `before` and `after` columns with the `value` of the nearest earlier-arriving row on each side.

    Each row must have a `slot` from 1 to `slots`, the size of its group. Arrival order is ascending `arrival`,
    with ties broken by slot.

    To avoid a quadratic pairwise comparison, the sequence is recursively bisected so that any two rows fall
    in opposite halves of exactly one split. For each split, a running maximum in arrival order finds each
    row's nearest earlier arrival in the opposite half. This takes O(n log n) work in a single window.
    """
    index = F.col("slot") - 1
    level, split = F.col("_level"), F.col("_split")
    exploded = df.withColumn(
        "_level",
        F.explode(F.sequence(F.lit(0), F.length(F.bin(F.col("slots") - 1)) - 1)),
    )
    exploded = exploded.withColumn(
        "_split",
        F.call_function(
            "shiftleft", F.call_function("shiftright", index, level).bitwiseOR(1), level
        ),
    )

    def build_candidate(closeness: Column) -> Column:
        return F.struct(
            split.alias("split"), closeness.alias("closeness"), value.alias("value")
        )

    is_left = index < split
    candidates = distribution.running(
        exploded,
        [split, arrival, "slot"],
        _left=highest(F.when(is_left, build_candidate(index))),
        _right=highest(F.when(~is_left, build_candidate(-index))),
    )

    def get_nearest_value(side: str, in_opposite_half: Column) -> Column:
        candidate = F.col(side)
        return F.min_by(
            candidate["value"],
            F.when(in_opposite_half & (candidate["split"] == split), level),
        )

    return candidates.groupBy(df.columns).agg(
        get_nearest_value("_left", ~is_left).alias("before"),
        get_nearest_value("_right", is_left).alias("after"),
    )
