"""Helpers for moving test data between Python, Parquet, Spark and DuckDB."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from showbill.model import SCHEMAS, STORED_TABLES
from showbill.plans.catalog import get_reference_sql
from showbill.sources.tables import load_tables

at = datetime.fromisoformat


def append_rows(data_dir: str | Path, table: str, new_rows: Sequence[tuple]) -> None:
    """Atomically append one Parquet file to a table, simulating an upstream writer."""
    schema = to_arrow_schema(SCHEMAS[table])
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in new_rows]
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, []))
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [
        tuple(row[column] for column in columns) if columns else tuple(row)
        for row in df.collect()
    ]


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each row, for comparisons that ignore order but preserve duplicates."""
    return Counter(rows(df, *columns))


def stored(spark: SparkSession, data_dir: str) -> dict[str, Counter]:
    """Return a multiset of rows for each of the six stored tables in a source or target directory."""
    tables = load_tables(spark, data_dir)
    return {table: count_rows(tables[table]) for table in STORED_TABLES}


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view over each table in a source directory."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        path = Path(source_dir, f"{table}.parquet")
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def get_expected_row_counts(job: str, source_dir: str | Path) -> Counter:
    """Run a job's reference SQL against a source directory and count the occurrences of each result row."""
    return Counter(
        connect_duckdb(source_dir).execute(get_reference_sql(job)).fetchall()
    )
