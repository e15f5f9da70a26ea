"""Join utilities that handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of values worth pushing down to a scan as an IN filter.
MAX_DISTINCT_VALUES = 200


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_at_most_rows(rows: DataFrame, limit: int) -> bool:
    """Check whether the exact row count is at most `limit`. Reads no columns and opens no more partitions once exceeded."""
    return not rows.select(F.lit(1)).offset(limit).take(1)


def broadcast_if_small(rows: DataFrame, limit: int = 500_000) -> DataFrame:
    """Mark a narrow, materialized DataFrame for broadcast if it has at most `limit` rows. Larger ones use a shuffle join."""
    return F.broadcast(rows) if has_at_most_rows(rows, limit) else rows


def collect_distinct_if_small(
    rows: DataFrame, column: str, few: int = MAX_DISTINCT_VALUES
) -> list | None:
    """Collect the distinct values of a column, or return None if there are more than `few`."""
    values = [value for (value,) in rows.select(column).distinct().take(few + 1)]
    return values if len(values) <= few else None


def matching(
    rows: DataFrame, keys: DataFrame, few: int = MAX_DISTINCT_VALUES
) -> DataFrame:
    """Semi-join `rows` on all columns of the distinct `keys`, whose first column must be a string or an integer.

    If that column has at most `few` distinct values, they are pushed down to the scan to skip files and pages.
    For a table sorted by that column, the cost of a small lookup is therefore independent of table size.
    """
    first_key = keys.columns[0]
    values = collect_distinct_if_small(keys, first_key, few)
    if values is not None:
        rows = rows.where(F.col(first_key).isin(values))
        if len(keys.columns) == 1:
            return rows
    return skew_join(rows, keys, keys.columns, "left_semi")


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. `how` must be inner or a left join type."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions can always be split by adaptive query execution (AQE).

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. A join with a per-key aggregate meets neither condition, and silently
    sends a hot key to one task. Null-safe equality partitions on derived expressions, which restores both.

    Use this for derived data whose hot keys are unknown until it is computed. If they can be estimated from
    a stored table beforehand, use `KeyDistribution.join` to salt them instead.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return null_safe_join(rows, other.dropna(subset=keys), keys, how)
