"""Global row numbering without the single-task bottleneck of an unpartitioned `row_number` window."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.sources.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's position within its partition.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add `output_col` with consecutive 1-based row numbers in the given order.

    Rows are numbered within each partition of a distributed sort, then offset by the sizes of the preceding
    partitions. The sorted rows are materialized, so the numbers are stable across task retries and the result
    is cheap to read again.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id() % 2**_POSITION_BITS,
    }
    sorted_df = materialize(df.orderBy(*order).withColumns(position_cols))
    # Only one count per shuffle partition is collected to the driver.
    partition_sizes = dict(sorted_df.groupBy("_partition").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    # A single JSON literal is much faster to add to the query plan than one literal per partition.
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), "_partition"
    )
    return sorted_df.withColumn(output_col, offset + F.col("_position")).drop(
        *position_cols
    )
