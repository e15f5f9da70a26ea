"""Evaluate how an act's withdrawal affects the remaining line-up.

Revalidating the whole line-up for every withdrawal would be quadratic. Removing a performance affects only
the adjacent changeovers, so both jobs here update a count of rule violations incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import (
    lead,
    group_total,
    highest,
    row_number,
    lag,
    total,
)
from showbill.distributed.neighbours import TYPICAL_LEVELS, neighbours_on_arrival
from showbill.functions.clock import offtime
from showbill.functions.exact import indicator
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.model import RUNNING_ORDER
from showbill.operators.schedule import (
    group_performances_by_gig,
    get_live_gigs,
    compute_slots,
    with_act_names,
)
from showbill.operators.seating import get_seat_availability, is_oversold
from showbill.sources.tables import Tables


def _performance_violations(rules: ScheduleRules, previous_end: Column) -> Column:
    """Count the rule violations of a performance and its preceding changeover."""
    ontime = F.col("ontime")
    return indicator(rules.bad_set(ontime, F.col("duration"))) + indicator(
        rules.bad_changeover(previous_end, ontime)
    )


def _next_changeover_violation_delta(
    rules: ScheduleRules, previous_end: Column, next_start: Column
) -> Column:
    """Return the change in next-changeover violations when it follows this performance instead of `previous_end`."""
    return indicator(rules.bad_changeover(offtime(), next_start)) - indicator(
        rules.bad_changeover(previous_end, next_start)
    )


def get_performance_removals(t: Tables, requests: DataFrame) -> DataFrame:
    """Return the performances of the requested gigs, each with the `seq` of the request that removes it, or null.

    The first request for an act in a line-up always removes it, whether or not the gig is cancelled, so all
    removals can be determined before any outcome is computed.
    """
    first_requests = requests.groupBy("gigid", "actid").agg(F.min("seq").alias("seq"))
    gigs = t.gig.select("gigid", "gigdate").join(
        requests.select("gigid").distinct(), "gigid", "left_semi"
    )
    return skew_join(
        group_performances_by_gig(t).join(t.act_gig.drop("actfee"), gigs),
        first_requests,
        ["gigid", "actid"],
        "left",
    )


def evaluate_withdrawals(
    t: Tables, performances: DataFrame, seats: DataFrame, rules: ScheduleRules
) -> DataFrame:
    """Return `(seq, closing_name, breaks_rules, sold)` for each request in the output of `get_performance_removals`.

    `closing_name` is the closing act just before the request, and `breaks_rules` indicates whether the gig
    violates any rule just after it.

    Removals are processed in reverse, as insertions into an empty line-up: first the performances that are
    never removed, then the rest from last removed to first. Each insertion changes the violation count based on
    its neighbours at that point, and a running sum gives the count for every intermediate state of the line-up.
    """
    # Bitwise NOT reverses the order of any bigint. Performances that are never removed are null and sort first.
    reverse_seq = F.bitwise_not("seq")
    numbered = group_performances_by_gig(t).running(
        performances, RUNNING_ORDER, slot=row_number(), slots=group_total(F.lit(1))
    )
    gig_distribution = KeyDistribution.of(performances, "gigid", growth=TYPICAL_LEVELS)
    with_neighbours = neighbours_on_arrival(
        gig_distribution,
        numbered,
        reverse_seq,
        F.struct("ontime", offtime().alias("offtime")),
    )

    previous_end = F.coalesce("before.offtime", "gigdate")
    violation_delta = _performance_violations(
        rules, previous_end
    ) + _next_changeover_violation_delta(rules, previous_end, F.col("after.ontime"))
    deltas = with_neighbours.groupBy("gigid", "seq").agg(
        F.sum(violation_delta).alias("added"),
        F.max(F.struct("slot", "actid")).alias("last"),
    )
    states = group_performances_by_gig(t).running(
        deltas, [reverse_seq], faults=total("added"), closer=highest("last")
    )

    requests = states.dropna(subset="seq").select(
        "gigid",
        "seq",
        "closer.actid",
        (F.col("faults") > F.col("added")).alias("faults_remain"),
    )
    requests = with_act_names(
        t,
        group_performances_by_gig(t).join(
            requests, seats.select("gigid", "sold", "seats_left")
        ),
    )
    return requests.select(
        "seq",
        F.col("actname").alias("closing_name"),
        (F.col("faults_remain") | is_oversold()).alias("breaks_rules"),
        "sold",
    )


def cancellation_impact(t: Tables, rules: ScheduleRules = DEFAULT_RULES) -> DataFrame:
    """For each act in a live gig, compute the outcome and refunds if only that act withdrew."""
    performances = compute_slots(
        t,
        get_live_gigs(t),
        previous_act=lag("actid"),
        next_act=lead("actid"),
        next_start=lead("ontime"),
    )
    # Consecutive performances by the same act are removed together, leaving one changeover across the whole run.
    is_run_start = ~F.col("previous_act").eqNullSafe(F.col("actid"))
    is_run_end = F.col("next_act") != F.col("actid")
    violations = _performance_violations(rules, F.col("previous_end"))
    performances = group_performances_by_gig(t).running(
        performances,
        ["slot"],
        run=highest(F.when(is_run_start, F.struct("slot", "previous_end"))),
        faults=group_total(violations),
    )
    changeover_delta = _next_changeover_violation_delta(
        rules, F.col("run.previous_end"), F.col("next_start")
    )
    acts = performances.groupBy("gigid", "actid").agg(
        F.bool_or(F.col("next_act").isNull()).alias("closes"),
        (
            F.max("faults")
            > F.sum(violations + F.when(is_run_end, changeover_delta).otherwise(0))
        ).alias("faults_remain"),
    )

    outcome = (
        F.when(F.col("closes"), outcomes.CANCELLED_FOR_HEADLINER)
        .when(F.col("faults_remain") | is_oversold(), outcomes.CANCELLED_FOR_RULES)
        .otherwise(outcomes.REMOVED)
    )
    cancels_gig = outcome != outcomes.REMOVED
    return (
        group_performances_by_gig(t)
        .join(acts, get_seat_availability(t))
        .select(
            "gigid",
            "actid",
            outcome.alias("outcome"),
            F.when(cancels_gig, F.col("sold")).otherwise(0).alias("tickets"),
            F.when(cancels_gig, F.col("income")).otherwise(0).alias("refund"),
        )
    )
