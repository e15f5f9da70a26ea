"""The table container used by all operators, and functions to read and write it."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, wraps
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.threads import parallel_map
from showbill.model import TABLES_WITH_GIGID, SCHEMAS, STORED_TABLES
from showbill.sources.files import Location
from showbill.sources.scratch import materialize
from showbill.sources.snapshots import Snapshot


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


class Tables:
    """An immutable set of the model's tables. Each table is exposed as an attribute and loaded lazily."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = cache(open_table)
        self._groups: dict[str, dict[tuple[str, ...], KeyDistribution]] = {
            name: {} for name in SCHEMAS
        }
        self._stored_views: dict[View, DataFrame] = {}

    @classmethod
    def of(cls, **tables: DataFrame) -> Tables:
        """Create an instance from DataFrames of any source, such as a catalog or JDBC."""
        return cls(lambda name: conform_to_schema(name, tables[name]))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **tables: DataFrame) -> Tables:
        """Return a copy with the given tables replaced."""
        result = Tables(lambda name: tables[name] if name in tables else self[name])
        result._groups = {
            name: {} if name in tables else cached
            for name, cached in self._groups.items()
        }
        return result

    def narrow(self, **subsets: DataFrame) -> Tables:
        """Return a copy with the given tables replaced by subsets of their rows, reusing cached key distributions."""
        result = self.replace(**subsets)
        result._groups |= {name: dict(self._groups[name]) for name in subsets}
        return result

    def of_gig(self, gigid: int) -> Tables:
        """Return a copy with every table that has a gigid filtered to one gig, using predicate pushdown."""
        return Tables(
            lambda name: (
                self[name].where(F.col("gigid") == gigid)
                if name in TABLES_WITH_GIGID
                else self[name]
            )
        )

    def knowing(self, view_fn: View, df: DataFrame) -> Tables:
        """Return a copy that uses `df` as a view's precomputed result, for jobs that already have those rows."""
        result = self.replace()
        result._stored_views[view_fn] = df
        return result

    def storing(self, *views: View) -> Tables:
        """Return a copy with the given views materialized, so a job's operators do not each recompute them."""
        result = self.replace()
        for view_fn in views:
            result._stored_views[view_fn] = materialize(view_fn(result))
        return result

    def append(self, **new_rows: DataFrame) -> Tables:
        """Return a copy with rows appended to the given tables."""
        return self.replace(
            **{name: self[name].unionByName(df) for name, df in new_rows.items()}
        )

    def groups(self, table: str, *keys: str) -> KeyDistribution:
        """Return a table's key distribution, computed once and cached for all joins and windows."""
        cached = self._groups[table]
        if keys not in cached:
            is_small = any(
                distribution.is_small for distribution in list(cached.values())
            )
            cached[keys] = (
                KeyDistribution(keys, {}, is_small)
                if is_small
                else KeyDistribution.of(self[table], *keys)
            )
        return cached[keys]


View = Callable[[Tables], DataFrame]


def view(define: View) -> View:
    """Decorate a function of the tables as a view that `Tables.storing` can materialize."""

    @wraps(define)
    def wrapper(t: Tables) -> DataFrame:
        return t._stored_views[wrapper] if wrapper in t._stored_views else define(t)

    return wrapper


def conform_to_schema(name: str, df: DataFrame) -> DataFrame:
    """Select a table's declared columns in order. Raises `SchemaError` if one is missing or has the wrong type."""
    _validate_schema(name, df.schema)
    return df.select(SCHEMAS[name].names)


def _validate_schema(name: str, schema: StructType) -> None:
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SchemaError(f"{name}.{field.name} is missing")
        if actual_types[field.name] != expected_type:
            raise SchemaError(
                f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )


def _read_file_schema(name: str, file: Location) -> StructType:
    """Return a Parquet file's schema for a table's columns. Reading the footer directly avoids a Spark job."""
    expected_schema = SCHEMAS[name]
    footer = file.read_tail(int.from_bytes(file.read_tail(8)[:4], "little") + 8)
    file_fields = [
        field
        for field in pq.read_schema(pa.BufferReader(footer))
        if field.name.lower() in expected_schema.names
    ]
    partition_fields = [
        expected_schema[column] for column in get_partition_columns(name, file.path)
    ]
    return StructType(
        [
            *partition_fields,
            *from_arrow_schema(pa.schema(file_fields), prefer_timestamp_ntz=True),
        ]
    )


def get_partition_columns(name: str, path: str) -> list[str]:
    """Return the table's columns that appear as partition directories in a file path."""
    return [column for column in SCHEMAS[name].names if f"/{column}=" in path.lower()]


def resolve_table_paths(snapshot: Snapshot, name: str) -> list[str]:
    """Return a table's published paths, falling back to plain Parquet files in the root or an origin."""
    if name in snapshot:
        return snapshot.paths(name)
    for root in (snapshot.root, *snapshot.origins):
        candidate = Location(snapshot.spark, f"{root}/{name}.parquet")
        if candidate.exists():
            return [candidate.path]
    raise FileNotFoundError(f"{snapshot.root} holds no table {name}")


def get_input_files(df: DataFrame) -> list[str]:
    """Return the full paths of a DataFrame's input files, normalized and sorted."""
    return sorted(map(file_path, df.inputFiles()))


def file_path(uri: str) -> str:
    """Normalize a file URI, since Spark reports the same file in several formats."""
    return unquote(uri).replace(":///", ":/", 1)


def open_tables(snapshot: Snapshot, upfront: Iterable[str] = ()) -> Tables:
    """Open the tables of a snapshot.

    Spark would read a missing Parquet column as nulls, so each table is first validated against its declared schema.
    Tables in `upfront` are opened eagerly rather than on first use, which pins their file listings and rejects
    invalid input before any work is done.
    """
    spark = snapshot.spark

    def open_table(name: str) -> DataFrame:
        paths = resolve_table_paths(snapshot, name)
        for file in islice(Location(spark, paths[0]).files(), 1) if paths else ():
            _validate_schema(name, _read_file_schema(name, file))
        return spark.read.schema(SCHEMAS[name]).parquet(*paths)

    tables = Tables(open_table)
    parallel_map(spark, lambda name: tables[name], upfront)
    return tables


def load_tables(
    spark: SparkSession, path: str, *, upfront: Iterable[str] = ()
) -> Tables:
    """Open the `<table>.parquet` files or directories under a path, or the current snapshot of a job's target."""
    return open_tables(Snapshot.current(spark, path), upfront)


def write_tables(t: Tables, path: str, copy_of: Snapshot | None = None) -> Snapshot:
    """Publish the six stored tables as one snapshot, replacing the previous snapshot and its marks and records.

    If `copy_of` is given, that snapshot's marks and records are carried over.
    """
    target = Snapshot.current(t.venue.sparkSession, path)
    base = target.restarted_from(copy_of) if copy_of else target.emptied()
    return base.publish(
        replace={name: conform_to_schema(name, t[name]) for name in STORED_TABLES}
    )
