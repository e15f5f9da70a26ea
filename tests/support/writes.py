"""Helpers for capturing a job's intermediate and final table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from threading import Lock
from typing import NamedTuple
from unittest.mock import patch

import pyarrow.dataset as ds
from pyspark.sql import DataFrameWriter


class CapturedWrite(NamedTuple):
    path: str
    rows: int
    plan: str


@contextmanager
def watching_writes() -> Iterator[list[CapturedWrite]]:
    """Capture the path, row count and query plan of each Parquet write in the block, including scratch tables."""
    writes = []
    original_parquet = DataFrameWriter.parquet
    stdout_lock = Lock()

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        with stdout_lock, redirect_stdout(StringIO()) as plan:
            writer._df.explain()
        original_parquet(writer, path)
        writes.append(
            CapturedWrite(path, ds.dataset(path).count_rows(), plan.getvalue())
        )

    with patch.object(DataFrameWriter, "parquet", capture_write):
        yield writes
