"""Extract and remove byte ranges from documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.llm.blocks import TextBlock, slice_batches
from showbill.llm.corpus import let

_REMOVAL_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def read_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a `bytes` column to `spans(doc_id, start, length, ...)`. Each text is copied once for all its spans."""
    span_list = F.collect_list(F.struct(spans.drop("doc_id").columns)).alias("wanted")
    spans_by_doc = spans.repartition("doc_id").groupBy("doc_id").agg(span_list)

    def extract_spans(text_bytes: Column) -> Column:
        def with_bytes(span: Column) -> Column:
            return span.withField(
                "bytes", F.substring(text_bytes, span["start"] + 1, span["length"])
            )

        return F.transform("wanted", with_bytes)

    return documents.join(spans_by_doc, "doc_id").select(
        "doc_id", F.inline(let(F.col("text").cast("binary"), extract_spans))
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the byte ranges `spans(doc_id, start, end)`, which may overlap, from `documents(doc_id, text)`.

    Returns doc_id, n_bytes, n_removed, the merged `spans` that were removed, and the `kept` bytes of every document.
    """
    # Pack each range into one long so the lists are cheap to collect. Each list is bounded by its document's size.
    packed_span = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(packed_span).alias("unwanted"))
    )
    return documents.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans_in_batches, _REMOVAL_SCHEMA
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def _remove_spans_in_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2**22):
        block = TextBlock.of(batch["doc_id"], batch["text"])
        packed_spans = batch["unwanted"].flatten().to_numpy()
        span_counts = pc.list_value_length(batch["unwanted"]).fill_null(0).to_numpy()
        # Put the row index in the high bits so that ranges from different documents are never merged.
        row_prefix = np.repeat(np.arange(len(batch)) << 32, span_counts)
        starts, ends = merge_spans(
            row_prefix + (packed_spans >> 32), row_prefix + (packed_spans & 0xFFFFFFFF)
        )
        row_idx = starts >> 32
        starts = starts.astype(np.int32)
        ends = ends.astype(np.int32)

        boundaries = (
            np.column_stack([starts, ends]) + block.bounds[row_idx, None]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(block.data))
        kept_bytes = block.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        cumulative_removed = np.concatenate([[0], np.cumsum(ends - starts)])[
            span_offsets
        ]
        kept_offsets = (block.bounds - cumulative_removed).astype(np.int32)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": block.ids,
                "n_bytes": np.diff(block.bounds),
                "n_removed": np.diff(cumulative_removed),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(
                    pa.binary(),
                    len(batch),
                    [None, *map(pa.py_buffer, (kept_offsets, kept_bytes))],
                ),
            }
        )
