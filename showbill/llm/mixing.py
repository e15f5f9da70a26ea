"""Weighted source mixing by systematic sampling.

Each source's documents are assigned consecutive intervals whose length is their expected number of copies. The
intervals are shifted by one random offset, and a document is emitted once per integer in its interval. Sorting by
size makes the rounding errors cancel: a source's word count misses its target by less than its longest document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import broadcast_if_small, null_safe_join
from showbill.distributed.numbering import number_rows
from showbill.llm.corpus import WORD, deduplicate_by_key, string_or_empty
from showbill.sources.scratch import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each of `docs(doc_id, text, source)`, given `weights(source, weight)`.

    A budget of `fraction` times the total word count is allocated to sources by weight. Each source is capped at
    `max_repeats` times its size, and the excess is redistributed among the others. Returns doc_id, source, size,
    source_size, target (per source), copies and taken (words, including repeats). The result depends only on the
    input rows and the seed.

    A null source is treated as a separate source, and a null text has no words. A source with no words or no
    positive weight contributes nothing, and multiple weights for a source are summed. See `corpus` for id handling.
    """
    documents = deduplicate_by_key(
        docs.select("doc_id", "source", string_or_empty("text").alias("text"))
    )
    word_count = F.regexp_count("text", F.lit(WORD)).cast("long").alias("size")
    doc_sizes = materialize(documents.select("doc_id", "source", word_count))
    ranked = number_rows(
        doc_sizes,
        ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), "doc_id"],
        "place",
    )

    totals = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("place").alias("first_place")
    )
    positive = (
        weights.where(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        null_safe_join(totals, positive, ["source"], "left").fillna({"weight": 0.0})
    )
    max_words = F.col("source_size") * float(max_repeats)
    target = F.least(
        max_words, F.col("weight") * _words_per_weight(sources, max_words, fraction)
    )

    joined = null_safe_join(
        ranked, broadcast_if_small(sources).withColumn("target", target), ["source"]
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**32)) / 2**32
    sampled = joined.withColumn(
        "copies",
        _boundaries_crossed(F.col("place") - F.col("first_place"), rate, offset),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return sampled.select(
        "doc_id", "source", "size", "source_size", "target", "copies", sampled_words
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each document by its count in `mix(doc_id, copies)`, preserving all columns."""
    copy_counts = broadcast_if_small(
        materialize(mix.where(F.col("copies") > 0).select("doc_id", "copies"))
    )
    joined = (
        deduplicate_by_key(docs)
        .select("doc_id", F.struct("*").alias("row"))
        .join(copy_counts, "doc_id")
    )
    return joined.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.where(F.col("doc_id").isNotNull()).select("source").distinct()
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "number")
    weight_idx = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_idx).alias("weight"),
    )


def _words_per_weight(sources: DataFrame, max_words: Column, fraction: float) -> float:
    """Compute the words per unit of weight by water-filling, iterating until no more sources reach their cap.

    Each iteration collects one row to the driver.
    """
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (F.col("weight") > 0) & (
            max_words <= F.col("weight") * words_per_weight
        )
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (fraction * total_words - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _boundaries_crossed(doc_idx: Column, rate: Column, offset: Column) -> Column:
    """Count the integers between a document's shifted prefix sum of expected copies and the next document's.

    All documents in a source have the same sampling rate, so the prefix sum is a product. The integer part of the
    rate is added separately, so rounding error can never add a copy beyond the cap.
    """
    int_part = F.floor(rate)
    frac_part = rate - int_part
    return (
        int_part
        + F.floor((doc_idx + 1) * frac_part + offset)
        - F.floor(doc_idx * frac_part + offset)
    )
