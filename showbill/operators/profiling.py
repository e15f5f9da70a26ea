"""Profiling of the stored tables, and checks for data quality issues that the constraints do not cover."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import skew_join
from showbill.functions.clock import format_datetime
from showbill.functions.exact import or_zero
from showbill.functions.text import fold
from showbill.model import PRIMARY_KEYS, STORED_TABLES, TIME
from showbill.operators.seating import with_sales, with_venues
from showbill.sources.tables import Tables


def describe_tables(t: Tables) -> DataFrame:
    """Return the row count, exact distinct count, minimum and maximum for each stored column."""
    return reduce(
        DataFrame.union,
        [
            _describe_column(t, table, column)
            for table in STORED_TABLES
            for column in STORED_TABLES[table]
        ],
    )


def _describe_column(t: Tables, table: str, column: str) -> DataFrame:
    """Profile one column. Parquet is columnar, so one scan per column costs no more than a single full scan."""

    def format_value(value: Column) -> Column:
        return (
            format_datetime(value)
            if STORED_TABLES[table][column].type == TIME
            else value.cast("string")
        )

    return (
        t[table]
        .groupBy(column)
        .count()
        .agg(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            or_zero(F.sum("count")).alias("row_count"),
            F.count(column).alias("distinct_values"),
            format_value(F.min(column)).alias("low"),
            format_value(F.max(column)).alias("high"),
        )
    )


def find_orphan_references(t: Tables) -> DataFrame:
    """Return the missing venues referenced by gigs and the missing gigs referenced by tickets."""
    orphan_gigs = with_sales(t, with_venues(t, t.gig, "left_anti"))
    missing_venues = orphan_gigs.groupBy("venueid").agg(
        F.count("*"), F.min("gigid"), F.sum("income")
    )
    sales = t.ticket.groupBy("gigid").agg(
        F.count("*"), F.min("ticketid"), F.sum("cost")
    )
    missing_gigs = sales.join(t.gig, "gigid", "left_anti")
    report = missing_venues.select(F.lit("gig"), "*").union(
        missing_gigs.select(F.lit("ticket"), "*")
    )
    return report.toDF("table_name", "missing_id", "orphan_rows", "first_id", "income")


def find_ambiguous_names(
    t: Tables, gig_requests: DataFrame, cancel_requests: DataFrame
) -> DataFrame:
    """Return acts and venues whose names collide ignoring case and surrounding spaces, with request counts per name."""
    act_collisions = _find_name_collisions(t, "act", "actname", cancel_requests)
    return act_collisions.unionByName(
        _find_name_collisions(t, "venue", "venuename", gig_requests)
    )


def _find_name_collisions(
    t: Tables, table: str, name_column: str, requests: DataFrame
) -> DataFrame:
    name = F.col(name_column).alias("name")
    normalized = t[table].select(
        F.col(PRIMARY_KEYS[table]).alias("id"), name, fold(name_column).alias("folded")
    )
    duplicate_names = (
        normalized.groupBy("folded")
        .agg(F.count("*").alias("lookalikes"))
        .where(F.col("lookalikes") > 1)
    )
    collisions = skew_join(normalized, duplicate_names, "folded")
    name_variants = collisions.groupBy("name").agg(F.min("id").alias("resolves_to"))
    name_variants = name_variants.join(
        requests.groupBy(name).agg(F.count("*").alias("calls")), "name", "left"
    )
    return skew_join(collisions, name_variants, "name").select(
        F.lit(table).alias("table_name"),
        "id",
        "name",
        "lookalikes",
        "resolves_to",
        or_zero("calls"),
    )
