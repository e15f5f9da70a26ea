"""Assign sequential, gap-free ids in arrival order, starting after the highest stored id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.numbering import number_rows


def get_max_id(df: DataFrame, id_column: str, default: int = 0) -> int:
    max_id = df.agg(F.max(id_column)).first()[0]
    return default if max_id is None else max_id


def assign_ids_after(
    last_id: int, df: DataFrame, id_column: str, is_accepted: Column
) -> DataFrame:
    """Assign consecutive ids after `last_id` to accepted rows in `seq` order. Other rows get a null id.

    The result is materialized, so it is safe to read multiple times.
    """
    numbered = number_rows(df, [is_accepted.desc(), "seq"], id_column)
    return numbered.withColumn(
        id_column, F.when(is_accepted, F.col(id_column) + last_id)
    )


def assign_ids(
    new_rows: DataFrame, existing_rows: DataFrame, id_column: str
) -> DataFrame:
    """Assign new rows gap-free ids after the highest existing id, in `seq` order regardless of partitioning."""
    return assign_ids_after(
        get_max_id(existing_rows, id_column),
        new_rows.distinct(),
        id_column,
        F.lit(True),
    )
