"""Scheduling and seating jobs: timetables, audits, and conflict detection and resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.operators import (
    audit,
    clashes,
    history,
    repair,
    schedule,
    seating,
    stand_ins,
    withdrawals,
)
from showbill.plans.targets import publish_table
from showbill.sources.scratch import scratch_scope
from showbill.sources.tables import load_tables


def lineup(spark: SparkSession, source: str, gigid: int | None = None) -> DataFrame:
    """Return each gig's lineup with start and end times, optionally filtered by `gigid`."""
    return schedule.lineup(load_tables(spark, source), gigid)


def timetable(spark: SparkSession, source: str) -> DataFrame:
    """List every performance with its act name and end time."""
    return schedule.build_timetable(load_tables(spark, source))


def running_order(spark: SparkSession, source: str) -> DataFrame:
    """Number each gig's performances and add the previous end time and next start time."""
    return schedule.running_order(load_tables(spark, source))


def live_gigs(spark: SparkSession, source: str) -> DataFrame:
    """List the gigs that are not cancelled."""
    return schedule.get_live_gigs(load_tables(spark, source))


def audit_gigs(spark: SparkSession, source: str) -> DataFrame:
    """Report the first schedule or capacity rule that each live gig violates."""
    return audit.audit_gigs(load_tables(spark, source))


def check_gigs(spark: SparkSession, source: str, gigid: int | None = None) -> DataFrame:
    """Audit one gig or, by default, all gigs in booking and cancellation requests, even if cancelled or unknown."""
    tables = load_tables(spark, source)
    if gigid is not None:
        return audit.check_gigs(
            tables.of_gig(gigid),
            spark.range(1).select(F.lit(gigid).cast("long").alias("gigid")),
        )
    return audit.check_gigs(
        tables,
        tables.booking_request.select("gigid").union(
            tables.cancel_request.select("gigid")
        ),
    )


def gig_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    gigid: int | None = None,
    seq: int | None = None,
) -> DataFrame:
    """Publish the audited version history of all gigs, or of one. If `seq` is set, return the versions as of it."""
    tables = load_tables(spark, source)
    with scratch_scope():
        versions = publish_table(
            spark, target, "gig_history", history.build_gig_history(tables, gigid)
        )
    return versions if seq is None else history.get_versions_as_of(versions, seq)


def audit_whole_bills(spark: SparkSession, source: str) -> DataFrame:
    """Audit live gigs with stricter rules: at most two hours per act in total, and all performances on one date."""
    return audit.audit_whole_bills(load_tables(spark, source))


def schedule_violations(spark: SparkSession, source: str) -> DataFrame:
    """List all schedule rule violations, not just the first per gig."""
    return audit.schedule_violations(load_tables(spark, source))


def rule_time_conflict(spark: SparkSession, source: str) -> DataFrame:
    """List the performances that start too early."""
    return audit.rule_time_conflict(load_tables(spark, source))


def rule_long_interval(spark: SparkSession, source: str) -> DataFrame:
    """List the performances that follow a gap of more than 20 minutes."""
    return audit.rule_long_interval(load_tables(spark, source))


def rule_overtime(spark: SparkSession, source: str) -> DataFrame:
    """List the performances longer than two hours."""
    return audit.rule_overtime(load_tables(spark, source))


def rule_date_crossed(spark: SparkSession, source: str) -> DataFrame:
    """List the performances that run to or past midnight."""
    return audit.rule_date_crossed(load_tables(spark, source))


def rule_venue_overload(spark: SparkSession, source: str) -> DataFrame:
    """List the gigs whose ticket sales exceed venue capacity."""
    return audit.rule_venue_overload(load_tables(spark, source))


def occupancy(spark: SparkSession, source: str) -> DataFrame:
    """Compare each gig's ticket count with its venue's capacity."""
    return seating.compute_occupancy(load_tables(spark, source))


def number_seats(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish tickets with seats numbered in order of sale. Return the assignments, including unseated tickets."""
    tickets = publish_table(
        spark,
        target,
        "seated_tickets",
        seating.assign_seat_numbers(load_tables(spark, source)),
    )
    return tickets.select("ticketid", "gigid", "seat")


def key_performances(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the performances with a sequential surrogate key and an end time, dropping exact duplicates."""
    return publish_table(
        spark,
        target,
        "keyed_performances",
        schedule.key_performances(load_tables(spark, source)),
    )


def act_double_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Find acts booked into different live gigs at the same time."""
    return clashes.act_double_bookings(load_tables(spark, source))


def venue_double_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Find the time intervals in which a venue hosts overlapping live gigs."""
    return clashes.venue_double_bookings(load_tables(spark, source))


def repair_schedules(spark: SparkSession, source: str) -> DataFrame:
    """Propose new start times that remove all overlaps and long gaps in live gigs."""
    return repair.repair_schedules(load_tables(spark, source))


def cancellation_impact(spark: SparkSession, source: str) -> DataFrame:
    """For each act in a live gig, report whether its withdrawal would cancel the gig, and at what cost."""
    return withdrawals.cancellation_impact(load_tables(spark, source))


def replacement_acts(spark: SparkSession, source: str) -> DataFrame:
    """Suggest an available replacement of the same genre, at the same or a lower fee, for each withdrawing act."""
    tables = load_tables(spark, source)
    return stand_ins.replacement_acts(tables, tables.cancel_request)
