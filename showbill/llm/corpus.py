"""Input contract and shared helpers for operators on document tables.

A document is a row with an integer `doc_id` and a `text`. A null text is treated as empty. Rows with a null id are
dropped. Rows with the same id are deduplicated, keeping the one with the lexicographically greatest text.
Operators read only the columns they name, so other columns may have any names. Texts are never truncated,
and an empty table produces an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import broadcast_if_small
from showbill.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"


def deduplicate_by_key(
    df: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key, and keep the row with the greatest `content_col` value for each key.

    Only the key column is shuffled unless there are duplicates.
    """
    valid_df = df.where(F.col(key_col).isNotNull())
    if valid_df.groupBy(key_col).count().where(F.col("count") > 1).isEmpty():
        return valid_df
    row = F.struct("*")
    max_row = F.max_by(row, F.struct(content_col, F.to_json(row)))
    return valid_df.groupBy(key_col).agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with a non-null `doc_id` and `text`."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), string_or_empty("text").alias("text"))
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against `excluded(doc_id)`, preserving all columns."""
    excluded_ids = broadcast_if_small(materialize(excluded.select("doc_id")))
    return (
        deduplicate_by_key(docs)
        .join(excluded_ids, "doc_id", "left_anti")
        .select(*quoted_columns(docs))
    )


def quoted_columns(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, which can be selected even if they contain dots."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def string_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
