"""Data-quality jobs for the bulk feed and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showbill.operators import constraints, migration, profiling
from showbill.sources.tables import load_tables


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count the null values in each column of the incoming rows."""
    return constraints.check_not_null(load_tables(spark, source).import_line)


def check_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Count the incoming rows that violate each range constraint."""
    return constraints.check_ranges(load_tables(spark, source).import_line)


def check_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Count the incoming rows that exceed each string length limit."""
    return constraints.check_lengths(load_tables(spark, source).import_line)


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that would duplicate a primary key if all incoming rows were loaded."""
    tables = load_tables(spark, source)
    return constraints.check_primary_keys(tables, tables.import_line)


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Count the incoming rows that reference a nonexistent act or gig."""
    tables = load_tables(spark, source)
    return constraints.check_foreign_keys(tables, tables.import_line)


def check_stored_tables(spark: SparkSession, source: str) -> DataFrame:
    """Count the violations of each declared constraint in the stored tables."""
    return constraints.find_stored_violations(load_tables(spark, source))


def reconcile_migration(spark: SparkSession, source: str) -> DataFrame:
    """List missing, extra, duplicate and modified rows in the migrated copies of the six stored tables."""
    return migration.reconcile_migration(load_tables(spark, source))


def describe_tables(spark: SparkSession, source: str) -> DataFrame:
    """Profile every stored column: row count, distinct values and range."""
    return profiling.describe_tables(load_tables(spark, source))


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Find the gigs and tickets that reference a missing venue or gig."""
    return profiling.find_orphan_references(load_tables(spark, source))


def ambiguous_names(spark: SparkSession, source: str) -> DataFrame:
    """Find the acts and venues for which a lookup by name is ambiguous."""
    tables = load_tables(spark, source)
    return profiling.find_ambiguous_names(
        tables, tables.gig_request, tables.cancel_request
    )
