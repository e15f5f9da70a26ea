"""Exact substring deduplication using a depth-limited radix sort of suffixes.

Suffixes are sorted with most-significant-digit passes, to a depth of one window. The groups that are still tied
at that depth are exactly the duplicate windows.

A corpus has one suffix per byte, which is too many to shuffle individually. Each suffix is bucketed by its window's
anchor (minimizer), the minimum hash of the short substrings in the window. Equal windows have equal anchors, and
adjacent suffixes usually share an anchor, so they are shuffled together as one text segment. Segments with a unique
anchor skip the shuffle entirely. Hashes are only used for partitioning; equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import broadcast_if_small, shuffle_partitions, skew_join
from showbill.llm.blocks import (
    TextBlock,
    iter_text_blocks,
    run_starts,
    slice_batches,
    sliding_extreme,
)
from showbill.llm.corpus import select_texts
from showbill.llm.spans import remove_spans, read_spans
from showbill.sources.scratch import materialize, release, releasing_shuffles

# A radix digit and the suffix's group id are packed into one 64-bit sort key.
_DIGIT_BYTES = 5
_MAX_SUFFIXES = 2 ** (64 - 8 * _DIGIT_BYTES)
# Buckets larger than this multiple of the target size are sorted across the cluster instead of in a single task.
_OVERSIZED_BUCKET_FACTOR = 2
# Buckets are sorted in this many sweeps, so only one sweep's shuffle data is on disk at a time.
_SWEEPS = 3

# A run of `suffixes` consecutive suffixes with the same anchor. `shared` is set once the anchor is known to recur.
_RUN_DTYPE = np.dtype(
    [
        ("anchor", "<u4"),
        ("start", "<i4"),
        ("suffixes", "<i2"),
        ("shared", "?"),
        ("doc_id", "<i8"),
    ]
)
_MAX_RUN_LENGTH = 4096
_BYTES_PER_RUN = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPAN_SCHEMA = "doc_id long, start int, end int"


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, bucket_suffixes: int = 500_000
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also occurs in a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, the merged `spans` that were removed, and the `kept` bytes, which may begin or
    end mid-character. Windows are matched against the original input and never cross document boundaries. Duplicates
    within a single document are kept. Null and empty texts have zero bytes. Null and duplicate ids are handled as
    described in `corpus`.
    """
    documents = select_texts(docs)
    return remove_spans(documents, repeated_windows(documents, window, bucket_suffixes))


def repeated_windows(
    documents: DataFrame, window: int, bucket_suffixes: int
) -> DataFrame:
    """Return byte ranges (doc_id, start, end) covering all windows that also occur in a document with a smaller id.

    Each task sorts about `bucket_suffixes` suffixes at a time.
    """
    if (
        window < 1
        or not 0 < _OVERSIZED_BUCKET_FACTOR * bucket_suffixes <= _MAX_SUFFIXES
    ):
        raise ValueError(
            f"window must be positive, and bucket_suffixes from 1 to {_MAX_SUFFIXES // _OVERSIZED_BUCKET_FACTOR}"
        )
    with releasing_shuffles(documents.sparkSession):
        runs = materialize(
            _shared_runs(documents, window, _BYTES_PER_RUN * bucket_suffixes)
        )
        bucket = F.pmod(
            "anchor", F.lit(_bucket_count(runs, "suffixes", bucket_suffixes))
        ).alias("bucket")
        bucket_sizes = runs.groupBy(bucket).agg(F.sum("suffixes").alias("size"))
        oversized_buckets = materialize(
            bucket_sizes.where(
                F.col("size") > _OVERSIZED_BUCKET_FACTOR * bucket_suffixes
            ).select("bucket")
        )
        run_spans = runs.select(
            bucket,
            "doc_id",
            "start",
            (F.col("suffixes") + (window - 1)).alias("length"),
        )
        segments = materialize(read_spans(documents, run_spans).drop("length"))
        release(runs)

        def join_oversized(how: str) -> DataFrame:
            return segments.join(broadcast_if_small(oversized_buckets), "bucket", how)

        # Adjacent segments overlap, so they compress well in storage but are large when shuffled.
        sweeps = [
            join_oversized("left_anti").where(F.col("bucket") % _SWEEPS == sweep)
            for sweep in range(_SWEEPS)
        ]
        spans = [materialize(_sort_in_tasks(sweep, window)) for sweep in sweeps]
        if not oversized_buckets.isEmpty():
            spans.append(
                materialize(_sort_across_tasks(join_oversized("left_semi"), window))
            )
        release(segments)
    return reduce(DataFrame.unionByName, spans)


def group_equal_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes of `data` at the given offsets by their first `depth` bytes.

    Every suffix must be at least `depth` bytes long. Returns the sorted suffixes in non-singleton groups and a mask
    marking the start of each group. Singletons are dropped as soon as they appear, and each pass reorders only the
    groups that its digit splits.
    """
    words = _words(data, ">u8")
    is_group_start = run_starts(np.zeros(len(suffixes), bool))
    for offset in range(0, depth, _DIGIT_BYTES):
        digit_bits = 8 * min(_DIGIT_BYTES, depth - offset)
        digits = words[suffixes + offset] >> np.uint64(64 - digit_bits)
        is_split_point = run_starts(digits) & ~is_group_start
        if is_split_point.any():
            group_ids = np.cumsum(is_group_start) - 1
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split_point]] = True
            active_idx = np.flatnonzero(needs_sort[group_ids])
            order = active_idx[
                np.argsort(
                    group_ids[active_idx].astype(np.uint64) << np.uint64(digit_bits)
                    | digits[active_idx]
                )
            ]
            suffixes = suffixes.copy()
            suffixes[active_idx], digits[active_idx] = suffixes[order], digits[order]
            is_group_start |= run_starts(digits)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return suffixes, is_group_start


def _sort_in_tasks(segments: DataFrame, window: int) -> DataFrame:
    def sort_bucket(bucket: pa.Table) -> pa.Table:
        block = TextBlock.of(
            bucket["doc_id"].combine_chunks(), bucket["bytes"].combine_chunks()
        )
        byte_to_segment = np.repeat(
            np.arange(len(bucket), dtype=np.int32), np.diff(block.bounds)
        )
        suffixes, is_group_start = group_equal_suffixes(
            block.data, np.flatnonzero(block.inside(0, window)), window
        )
        doc_ids = block.ids[byte_to_segment[suffixes]]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_group_start))[
            np.cumsum(is_group_start) - 1
        ]
        duplicates = np.sort(suffixes[doc_ids > min_doc_ids])

        is_span_start = run_starts(byte_to_segment[duplicates]) | (
            np.diff(duplicates, prepend=0) > window
        )
        first_offsets = duplicates[is_span_start]
        last_offsets = duplicates[np.roll(is_span_start, -1)]
        segment_idx = byte_to_segment[first_offsets]
        shift = bucket["start"].to_numpy()[segment_idx] - block.bounds[segment_idx]
        start = (first_offsets + shift).astype(np.int32)
        end = (last_offsets + shift + window).astype(np.int32)
        return pa.table({"doc_id": block.ids[segment_idx], "start": start, "end": end})

    return segments.groupBy("bucket").applyInArrow(sort_bucket, _SPAN_SCHEMA)


def _sort_across_tasks(segments: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans in buckets that are too large for one task, using the whole window as the grouping key.

    Identical segments are deduplicated first, so a passage is exploded into windows once rather than once per copy.
    """

    def split_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        with_min_id = skew_join(
            df, df.groupBy("bytes").agg(F.min("doc_id").alias("least")), "bytes"
        )
        end = (F.col("start") + F.length("bytes")).alias("end")
        is_duplicate = F.col("doc_id") > F.col("least")
        return with_min_id.where(is_duplicate).select(
            "doc_id", "start", end
        ), with_min_id.where(~is_duplicate)

    duplicate_segments, first_occurrences = split_duplicates(segments.drop("bucket"))
    exploded = first_occurrences.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    )
    window_bytes = F.substring("bytes", F.col("shift") + 1, window).alias("bytes")
    duplicate_windows, _ = split_duplicates(
        exploded.select(
            "doc_id", (F.col("start") + F.col("shift")).alias("start"), window_bytes
        )
    )
    return duplicate_segments.unionByName(duplicate_windows)


def _bucket_count(df: DataFrame, size_col: str, bucket_size: int) -> int:
    return max(
        shuffle_partitions(df),
        (df.agg(F.sum(size_col)).first()[0] or 0) // bucket_size + 1,
    )


def _shared_runs(documents: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return the runs (doc_id, start, suffixes, anchor) with a non-unique anchor. They cover every duplicate window."""
    buckets = _bucket_count(
        documents.select(F.octet_length("text").alias("bytes")), "bytes", bucket_bytes
    )
    # A run's bucket depends on the neighbouring rows, so sort to keep task retries deterministic.
    sorted_docs = documents.sortWithinPartitions("doc_id")
    packed_runs = sorted_docs.mapInArrow(
        partial(_pack_runs_by_bucket, window, buckets), "bucket int, runs binary"
    )
    runs_by_bucket = packed_runs.repartitionById(
        shuffle_partitions(documents), "bucket"
    ).groupBy("bucket")
    return runs_by_bucket.applyInArrow(
        _filter_shared_runs, "doc_id long, start int, suffixes short, anchor int"
    )


def _pack_runs_by_bucket(
    window: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign runs to buckets by anchor and serialize each batch's runs into one row per bucket."""
    for batch in slice_batches(batches, 2**23):
        anchors, runs = map(
            np.concatenate,
            zip(*(_extract_runs(block, window) for block in iter_text_blocks([batch]))),
        )
        _, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        runs["shared"] = counts[inverse] > 1
        # Hash-partition one run per anchor to co-locate matches. The rest are already marked shared and go round-robin.
        bucket_ids = np.arange(len(runs), dtype=np.int32) % buckets
        bucket_ids[first_idx] = (anchors[first_idx] >> np.uint64(32)) % np.uint64(
            buckets
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(run_starts(bucket_ids[order]))
        packed_runs = [
            bucket_runs.tobytes()
            for bucket_runs in np.split(runs[order], bucket_starts)[1:]
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_starts]],
                "runs": pa.array(packed_runs, pa.binary()),
            }
        )


def _filter_shared_runs(parcels: pa.Table) -> pa.Table:
    runs = np.frombuffer(b"".join(parcels["runs"].to_pylist()), _RUN_DTYPE)
    _, inverse, counts = np.unique(
        runs["anchor"], return_inverse=True, return_counts=True
    )
    runs = runs[runs["shared"] | (counts[inverse] > 1)]
    columns = {name: runs[name].copy() for name in ("doc_id", "start", "suffixes")}
    return pa.table({**columns, "anchor": runs["anchor"].astype(np.int32)})


def _extract_runs(block: TextBlock, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full 64-bit anchor and the record for each run in a block."""
    ngram_size = min(24, (window + 1) // 2)
    anchors = sliding_extreme(
        np.minimum, _rolling_hashes(block.data, ngram_size), window - ngram_size + 1
    )
    is_full_window = block.inside(0, window)[: len(anchors)]
    is_run_start = run_starts(anchors) | run_starts(is_full_window)
    is_run_start[::_MAX_RUN_LENGTH] = is_run_start[
        block.bounds[block.bounds < len(is_run_start)]
    ] = True
    starts = np.flatnonzero(is_run_start)
    lengths = np.diff(starts, append=len(anchors))[is_full_window[starts]]
    starts = starts[is_full_window[starts]]

    # Minimum hashes have many leading zeros, so mix the bits again.
    anchors = _mix_bits(anchors[starts])
    row_idx = block.owners(starts)
    runs = np.zeros(len(starts), _RUN_DTYPE)
    runs["anchor"], runs["suffixes"] = anchors.astype(np.uint32), lengths
    runs["doc_id"], runs["start"] = block.ids[row_idx], starts - block.bounds[row_idx]
    return anchors, runs


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every `length`-byte substring of `data`."""
    count = max(len(data) - length + 1, 0)
    words = _mix_bits(_words(data, "<u8") << np.uint64(8 * max(8 - length, 0)))
    hashes = np.zeros(count, np.uint64)
    for offset in [*range(0, length - 8, 8), max(length - 8, 0)]:
        hashes += words[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _words(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 64-bit word at each byte offset, zero-padded past the end of `data`."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
