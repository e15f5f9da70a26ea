"""Read and write the stored tables over JDBC in a relational database such as PostgreSQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.model import ID, NUMBER, SCHEMAS, STORED_TABLES
from showbill.sources.tables import Tables, conform_to_schema


def read_database(
    spark: SparkSession,
    url: str,
    options: Mapping[str, str] | None = None,
    connections: int = 16,
) -> Tables:
    """Open the database tables for parallel JDBC reads, each range-partitioned on its first column.

    The connections do not share a transaction, so the database must not change during the read. To query the
    tables more than once, first copy them with `write_tables`. 32-bit ID columns are widened on read.
    """
    properties = {"preferTimestampNTZ": "true", **(options or {})}

    def read_table(name: str) -> DataFrame:
        column = SCHEMAS[name].names[0]
        bounds_query = (
            f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {name}) extremes"
        )
        lower_bound, upper_bound = spark.read.jdbc(
            url, bounds_query, properties=properties
        ).first()
        df = spark.read.jdbc(
            url,
            name,
            column,
            lower_bound or 0,
            upper_bound or 0,
            connections,
            properties=properties,
        )
        int_columns = {
            field.name.lower() for field in df.schema if field.dataType == NUMBER
        }
        ids_to_widen = [
            field.name
            for field in SCHEMAS[name]
            if field.dataType == ID and field.name in int_columns
        ]
        return conform_to_schema(
            name,
            df.withColumns({column: F.col(column).cast(ID) for column in ids_to_widen}),
        )

    return Tables(read_table)


def append_to_database(
    tables: Tables,
    url: str,
    options: Mapping[str, str] | None = None,
    connections: int = 16,
) -> None:
    """Append the stored tables to existing database tables, loading parent tables before their children.

    Each task commits independently, so unlike a snapshot this is not atomic: load an empty staging
    schema, and switch to it once the row counts match.
    """
    properties = {"numPartitions": str(connections), **(options or {})}
    for name in STORED_TABLES:
        tables[name].write.jdbc(url, name, mode="append", properties=properties)
