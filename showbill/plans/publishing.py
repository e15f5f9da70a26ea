"""Jobs that publish a set of tables or reports atomically."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.distributed.threads import parallel_map
from showbill.model import STORED_TABLES
from showbill.operators import (
    audit,
    feasibility,
    finance,
    headliners,
    profiling,
    regulars,
    schedule,
    seating,
)
from showbill.plans.targets import target_folder
from showbill.sources.scratch import scratch_scope
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables, load_tables, open_tables, write_tables

REPORTS = {
    "audit_gigs": audit.audit_gigs,
    "lineup": schedule.lineup,
    "tickets_to_sell": finance.tickets_to_sell,
    "headline_sales": headliners.headline_sales,
    "regular_customers": regulars.regular_customers,
    "feasible_gigs": feasibility.feasible_gigs,
}


def snapshot_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the six stored tables into a new snapshot, then read them back and profile them."""
    original = Snapshot.current(spark, source)
    snapshot = write_tables(
        open_tables(original, upfront=STORED_TABLES),
        target_folder(spark, target),
        copy_of=original,
    )
    return profiling.describe_tables(Tables(snapshot.read))


def publish_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    reports: Sequence[str] = tuple(REPORTS),
) -> DataFrame:
    """Publish the selected reports (all by default) from a single source snapshot and return their row counts."""
    if not reports or not set(reports) <= set(REPORTS):
        raise ValueError(f"reports must be some of: {', '.join(REPORTS)}")
    source_tables = load_tables(spark, source, upfront=STORED_TABLES)
    with scratch_scope():
        tables = source_tables.storing(seating.sales_by_gig, headliners.live_headliners)
        outputs = dict(
            parallel_map(spark, lambda name: (name, REPORTS[name](tables)), reports)
        )
        # Drop unselected reports so that stale results do not appear alongside the new ones.
        snapshot = (
            Snapshot.current(spark, target_folder(spark, target))
            .without(*REPORTS)
            .publish(replace=outputs)
        )
    counts = [
        snapshot.read(name).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name in outputs
    ]
    return reduce(DataFrame.union, counts)
