"""Contiguous UTF-8 buffers of many documents, for kernels that are vectorized over all byte positions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LARGE_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class TextBlock:
    """Concatenated texts: text i has the id `ids[i]` and the bytes `data[bounds[i] : bounds[i + 1]]`."""

    ids: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> TextBlock:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            ids.to_numpy(),
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def inside(self, before: int, after: int) -> np.ndarray:
        """Return a mask of the positions p for which [p - before, p + after) lies within the same text as p."""
        lengths = np.diff(self.bounds)
        head = np.minimum(lengths, before)
        middle = np.maximum(lengths - before - after + 1, 0)
        run_lengths = np.column_stack([head, middle, lengths - head - middle])
        return np.repeat(
            np.tile([False, True, False], len(lengths)), run_lengths.ravel()
        )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that all texts in a slice start within `target_bytes` of each other.

    Unused memory is released after each large slice. Otherwise the allocators would retain it for the lifetime of
    the worker, leaving less for the JVM on the same host.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            run_starts((np.cumsum(lengths) - lengths) // target_bytes)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
            if target_bytes >= _LARGE_SLICE_BYTES:
                for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                    pool.release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**17
) -> Iterator[TextBlock]:
    """Convert batches of (doc_id, text) to text blocks. The default block size fits in the CPU cache."""
    return (
        TextBlock.of(batch["doc_id"], batch["text"])
        for batch in slice_batches(batches, target_bytes)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def sliding_extreme(
    reducer: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Compute the sliding-window minimum or maximum in O(log window_size) passes."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values
