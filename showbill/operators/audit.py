"""Validation of gigs against the schedule and capacity rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.functions.clock import offtime, on_different_dates
from showbill.functions.exact import or_zero
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.operators.schedule import (
    get_live_gigs,
    get_live_performances,
    compute_slots,
    with_act_names,
)
from showbill.operators.seating import (
    get_seat_availability,
    is_oversold,
    compute_occupancy,
    sales_by_gig,
)
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def schedule_violations(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per performance and violated schedule rule, including cancelled gigs."""
    checks = rules.breaches(F.col("previous_end"), F.col("ontime"), F.col("duration"))
    failed_rules = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in checks.items()]
    )
    violations = (
        compute_slots(t, t.gig)
        .select("gigid", "slot", "actid", F.explode(failed_rules).alias("rule"))
        .dropna()
    )
    return with_act_names(t, violations).select("gigid", "slot", "rule", "actname")


def _violations_for_rule(rule: str, t: Tables, rules: ScheduleRules) -> DataFrame:
    return schedule_violations(t, rules).where(F.col("rule") == rule).drop("rule")


def rule_time_conflict(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return performances that start before the previous one ends, or before the gig starts."""
    return _violations_for_rule(outcomes.TIME_CONFLICT, t, rules)


def rule_long_interval(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return performances preceded by a gap longer than the allowed interval."""
    return _violations_for_rule(outcomes.TIME_INTERVAL_TOO_LARGE, t, rules)


def rule_overtime(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return performances that exceed the maximum duration."""
    return _violations_for_rule(outcomes.ACT_OVERTIME, t, rules)


def rule_date_crossed(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return performances that end at or after midnight."""
    return _violations_for_rule(outcomes.DATE_CROSSED, t, rules)


def rule_venue_overload(t: Tables) -> DataFrame:
    """Return gigs with at least one performance and more tickets than seats."""
    return compute_occupancy(t).where("overloaded").select("gigid", "sold", "capacity")


def first_violation_reason(rule: Column, is_first_slot: Column) -> Column:
    """Return the first violation for a `get_seat_availability` row whose gig has a lineup.

    `rule` is the first schedule rule violated. Capacity is checked after each performance's schedule rules, so
    overselling ranks after violations in the first slot and before those in later slots.
    """
    return F.coalesce(
        F.when(is_first_slot, rule),
        F.when(is_oversold(), outcomes.VENUE_OVERLOAD),
        rule,
    )


def _first_violation_per_gig(
    t: Tables, gigs: DataFrame, rules: ScheduleRules
) -> DataFrame:
    """Return `(gigid, reason)` with each gig's first violation, or null if it is valid or has an empty lineup."""
    violation = rules.first_breach(
        F.col("previous_end"), F.col("ontime"), F.col("duration")
    )
    checked_slots = compute_slots(t, gigs).select(
        "gigid", "slot", violation.alias("rule")
    )
    first_violations = checked_slots.groupBy("gigid").agg(
        F.min(F.when(F.col("rule").isNotNull(), F.struct("slot", "rule"))).alias(
            "first"
        )
    )
    reason = first_violation_reason(F.col("first.rule"), F.col("first.slot") == 1)
    reasons = first_violations.join(get_seat_availability(t), "gigid").select(
        "gigid", reason.alias("reason")
    )
    return gigs.select("gigid").join(reasons, "gigid", "left")


def audit_gigs(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return every live gig with its first rule violation, if any."""
    reasons = _first_violation_per_gig(t, get_live_gigs(t), rules)
    return reasons.select(
        "gigid", F.col("reason").isNotNull().alias("violated"), "reason"
    )


def gig_states(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Return each gig's status, performance count and sales, plus the audit result for live gigs."""
    aggs = [
        F.count("*").alias("sold"),
        F.sum("cost").alias("income"),
        F.max("ticketid").alias("last_ticketid"),
    ]
    sales = materialize(t.ticket.groupBy("gigid").agg(*aggs))
    lineup_sizes = t.act_gig.groupBy("gigid").agg(F.count("*").alias("performances"))
    audit_results = audit_gigs(t.knowing(sales_by_gig, sales), rules)
    gigs = (
        t.gig.join(lineup_sizes, "gigid", "left")
        .join(sales, "gigid", "left")
        .join(audit_results, "gigid", "left")
    )
    totals = map(or_zero, ["performances", "sold", "income"])
    return gigs.select(
        "gigid", "gigstatus", *totals, "last_ticketid", "violated", "reason"
    )


def check_gigs(
    t: Tables, gigids: DataFrame, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Audit the given gigs regardless of status. Unknown ids are reported but not flagged as violations."""
    requested = gigids.select("gigid").dropna().distinct()
    reasons = _first_violation_per_gig(
        t, t.gig.join(requested, "gigid", "left_semi"), rules
    ).withColumn("known", F.lit(True))
    return requested.join(reasons, "gigid", "left").select(
        "gigid",
        F.col("reason").isNotNull().alias("violated"),
        F.when(F.col("known"), F.col("reason"))
        .otherwise(outcomes.GIG_NOT_FOUND)
        .alias("reason"),
    )


def audit_whole_bills(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """Audit live gigs more strictly: limit each act's total duration and require the lineup to stay within one date."""
    performances = get_live_performances(t).drop("actfee").distinct()
    act_totals = performances.groupBy("gigid", "actid").agg(
        F.sum("duration").alias("minutes"),
        F.min("ontime").alias("on"),
        F.max(offtime()).alias("off"),
    )
    return act_totals.groupBy("gigid").agg(
        F.max("minutes").alias("longest_act_minutes"),
        (F.max("minutes") > rules.max_set_minutes).alias("act_overtime"),
        F.min("on").alias("first_on"),
        F.max("off").alias("last_off"),
        on_different_dates(F.min("on"), F.max("off")).alias("date_crossed"),
    )
