"""Passage-level deduplication using content-defined chunking.

A gear rolling hash is computed over each text, and chunk boundaries are placed at its local maxima. A boundary
therefore depends only on nearby bytes: an insertion does not affect distant boundaries, and a passage is chunked
the same way wherever it appears. Chunks are then matched by digest.

The chunks at either end of a passage also contain unrelated text. Each run of duplicate chunks is therefore
compared with its first occurrence and extended for as long as the surrounding words match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.joins import skew_join
from showbill.functions.exact import int_div
from showbill.llm.blocks import (
    TextBlock,
    iter_text_blocks,
    concat_ranges,
    sliding_extreme,
)
from showbill.llm.corpus import select_texts
from showbill.llm.spans import remove_spans, read_spans
from showbill.sources.scratch import materialize, releasing_shuffles

# The gear hash is h = (h << 2) + GEAR[byte] in 32 bits, so it depends only on the last 16 bytes.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)
GEAR_SHIFT = 2
GEAR_BYTES = 32 // GEAR_SHIFT

_MAX_CHUNK_RADII = 8
# Packs a document id and a byte offset into one number, since min() is cheaper on a number than on a struct.
_MAX_POSITIONS = 2**31


def remove_repeated_chunks(
    docs: DataFrame, radius: int = 24, min_bytes: int = 50
) -> DataFrame:
    """Remove passages containing a chunk that also occurs in a document with a smaller id.

    Returns doc_id, the remaining `text`, n_bytes, n_removed, n_spans and the removed byte ranges `spans`. Passages
    shorter than `min_bytes` are kept, since short phrases repeat by chance. Duplicates within a single document are
    also kept. Multi-byte characters are never split.

    Null and empty texts are returned as empty strings. See `corpus` for the handling of null and duplicate ids.
    """
    documents = select_texts(docs)
    with releasing_shuffles(docs.sparkSession):
        endpoints = materialize(
            _run_endpoints(_find_duplicate_chunks(chunk_documents(documents, radius)))
        )
        passages = materialize(
            _extend_matches(
                endpoints, documents, reach_bits=(GEAR_BYTES + 4 * radius).bit_length()
            )
        )
    return remove_spans(
        documents, passages.where(F.col("end") - F.col("start") >= min_bytes)
    ).select(
        "doc_id",
        F.col("kept").cast("string").alias("text"),
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        "spans",
    )


def chunk_documents(documents: DataFrame, radius: int = 24) -> DataFrame:
    """Split `documents(doc_id, text)` into byte ranges (doc_id, start, end) with a 128-bit digest in two longs.

    Chunks are at least `radius` bytes long unless the text is shorter, and about twice that on average. Text
    that repeats with a short period has no local hash maxima and is split at fixed intervals.
    """
    schema = "doc_id long, start int, end int, digest_high long, digest_low long"
    return documents.mapInArrow(partial(_chunk_batches, radius), schema)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash after each byte, doubling the window on each pass to avoid a per-byte loop."""
    hashes, window_size = GEAR[data], 1
    while window_size < GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << (GEAR_SHIFT * window_size)
        window_size *= 2
    return hashes


def _chunk_boundaries(block: TextBlock, radius: int) -> np.ndarray:
    """Return the start offset of every chunk in a block, followed by the end offset of the last chunk."""
    is_char_start = (block.data & 0xC0) != 0x80
    hashes = gear_hashes(block.data) * is_char_start
    window_max = sliding_extreme(np.maximum, np.pad(hashes, radius), radius)
    is_boundary = (hashes > window_max[: len(hashes)]) & (
        hashes >= window_max[radius + 1 :]
    )
    is_boundary &= block.inside(GEAR_BYTES + radius, radius + 1)
    is_boundary[block.bounds[block.bounds < len(is_boundary)]] = True
    boundaries = np.append(np.flatnonzero(is_boundary), len(is_boundary))

    split_interval = _MAX_CHUNK_RADII * radius
    counts = np.maximum((np.diff(boundaries) - 2 * radius - 3) // split_interval, 0)
    forced_splits = np.repeat(boundaries[:-1], counts) + split_interval * concat_ranges(
        np.ones_like(counts), counts
    )
    # Advance to a character boundary: a UTF-8 character has up to three continuation bytes.
    for _ in range(3):
        forced_splits += ~is_char_start[forced_splits]
    return np.sort(np.concatenate([boundaries, forced_splits]))


def _chunk_batches(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        boundaries = _chunk_boundaries(block, radius)
        starts, ends, data = boundaries[:-1], boundaries[1:], block.data.tobytes()
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(data[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
        )
        digest_halves = np.frombuffer(digests, np.int64)
        doc_indices = block.owners(starts)
        yield pa.record_batch(
            {
                "doc_id": block.ids[doc_indices],
                "start": (starts - block.bounds[doc_indices]).astype(np.int32),
                "end": (ends - block.bounds[doc_indices]).astype(np.int32),
                "digest_high": digest_halves[::2],
                "digest_low": digest_halves[1::2],
            }
        )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Find chunks that occur in an earlier document, with the `source` and `source_start` of the first occurrence."""
    digest_cols = ["digest_high", "digest_low"]
    first = F.col("first")
    packed_position = F.col("doc_id").cast("decimal(19,0)") * _MAX_POSITIONS + F.col(
        "start"
    )
    occurrences = chunks.groupBy(digest_cols).agg(
        F.min(packed_position).alias("first"), F.max("doc_id").alias("last")
    )
    start = F.pmod(first, _MAX_POSITIONS).cast("int")
    sources = occurrences.withColumns(
        {"source": int_div(first - start, _MAX_POSITIONS), "source_start": start}
    )
    shared_digests = sources.where(F.col("source") < F.col("last")).drop(
        "first", "last"
    )
    return (
        skew_join(chunks, shared_digests, digest_cols)
        .where(F.col("doc_id") > F.col("source"))
        .drop(*digest_cols)
    )


def _run_endpoints(duplicates: DataFrame) -> DataFrame:
    """Merge adjacent chunks into runs. Returns a row for each left and right endpoint, with its byte offset in `at`."""
    length = F.col("end") - F.col("start")
    doc_window = Window.partitionBy("doc_id").orderBy("start")

    def make_endpoint(is_left: bool, pos: Column, source_pos: Column) -> Column:
        return F.struct(
            pos.alias("at"),
            F.lit(is_left).alias("is_left"),
            "source",
            source_pos.alias("source_at"),
        )

    left = make_endpoint(True, F.col("start"), F.col("source_start"))
    right = make_endpoint(False, F.col("end"), F.col("source_start") + length)
    # Gaps and islands: the cumulative number of uncovered bytes is constant within a run.
    with_run_ids = duplicates.withColumn(
        "run", F.col("end") - F.sum(length).over(doc_window)
    )
    runs = with_run_ids.groupBy("doc_id", "run").agg(
        F.array(F.min(left), F.max(right)).alias("ends")
    )
    return runs.select("doc_id", "run", F.inline("ends"))


def _extend_matches(
    endpoints: DataFrame, documents: DataFrame, reach_bits: int
) -> DataFrame:
    """Extend both ends of each run over the words that match its source, returning (doc_id, start, end)."""
    is_left = F.col("is_left")
    pos = F.col("at")
    context_bytes = 2**reach_bits
    doc_keys = ["doc_id", "at", "is_left"]
    source_keys = ["source", "source_at", "is_left"]
    length = F.when(is_left, F.least(pos, F.lit(context_bytes))).otherwise(
        context_bytes
    )
    positions = (
        endpoints.select(doc_keys).union(endpoints.select(source_keys)).distinct()
    )
    context_spans = positions.withColumns(
        {"start": F.when(is_left, pos - length).otherwise(pos), "length": length}
    )
    contexts = materialize(
        read_spans(documents, context_spans).select(*doc_keys, "bytes")
    )

    joined = skew_join(
        endpoints, contexts.toDF(*source_keys, "source_bytes"), source_keys
    ).join(contexts, doc_keys)
    match_length = _common_affix_length(
        F.col("bytes"), F.col("source_bytes"), is_left, reach_bits
    )
    extended = joined.select(
        "doc_id",
        "run",
        (pos + F.when(is_left, -1).otherwise(1) * match_length).alias("at"),
    )
    return (
        extended.groupBy("doc_id", "run")
        .agg(F.min(pos).alias("start"), F.max(pos).alias("end"))
        .drop("run")
    )


def _common_affix_length(
    context: Column, other: Column, is_suffix: Column, bits: int
) -> Column:
    """Binary search for the byte length of the common prefix or suffix, truncated to a word boundary."""

    def get_affix(data: Column, length: Column) -> Column:
        return F.substring(data, F.when(is_suffix, -length).otherwise(1), length)

    def try_extend(length: Column, step: Column) -> Column:
        probe = length + step
        in_bounds = probe <= F.least(F.length(context), F.length(other))
        return F.when(
            in_bounds & (get_affix(context, probe) == get_affix(other, probe)), probe
        ).otherwise(length)

    def is_word_boundary(length: Column) -> Column:
        adjacent_byte = F.substring(
            context,
            F.when(is_suffix, F.length(context) - length).otherwise(length + 1),
            1,
        )
        return (length == F.length(context)) | (adjacent_byte <= b" ")

    match_length = F.aggregate(
        F.lit([2**bit for bit in reversed(range(bits))]), F.lit(0), try_extend
    )
    return F.coalesce(
        F.array_max(F.filter(F.sequence(F.lit(0), match_length), is_word_boundary)),
        F.lit(0),
    )
