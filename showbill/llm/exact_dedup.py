"""Exact deduplication that avoids skew even when one text has billions of copies.

Duplicates are merged by a three-level tree aggregation: within each input partition, within each salted group of
partitions, and finally across salts. Every level groups by the full text as well as its digest, so a hash
collision can never merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.llm.corpus import lower_ascii, select_texts, without

TextFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
    partitions_per_salt: int = 8,
) -> DataFrame:
    """Group documents by normalised text, and mark the one with the largest id in each group as kept.

    Returns doc_id, keep_id, group_size, kept and the normalised text's digest for every document. Null and empty
    texts form one group. See `corpus` for the handling of null and duplicate ids. No task aggregates more copies
    of a text than `partitions_per_salt` input partitions contain.
    """
    normalised = select_texts(docs).select(
        "doc_id", normalise(F.col("text")).alias("content")
    )
    salt = F.floor(F.spark_partition_id() / partitions_per_salt)
    keyed = normalised.withColumns({"digest": digest(F.col("content")), "salt": salt})

    # Map-side partial aggregation is the first level: each partition shuffles each distinct text once.
    salted = keyed.groupBy("digest", "salt", "content").agg(
        F.collect_list("doc_id").alias("members")
    )
    salted = salted.withColumn("salt_winner", F.array_max("members"))

    content_window = Window.partitionBy("digest", "content")
    group_stats = salted.select(
        "digest", "content", "salt_winner", F.size("members").alias("copies")
    ).select(
        "salt_winner",
        "digest",
        F.max("salt_winner").over(content_window).alias("keep_id"),
        F.sum("copies").over(content_window).alias("group_size"),
    )
    members = salted.select("salt_winner", F.explode("members").alias("doc_id"))
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return members.join(group_stats, "salt_winner").select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = lower_ascii
) -> DataFrame:
    """Deduplicate documents by normalised text, preserving all columns."""
    return without(docs, exact_duplicates(docs, normalise).where(~F.col("kept")))
