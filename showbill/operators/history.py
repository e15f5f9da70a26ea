"""Build each gig's version history (SCD Type 2) from the calls, validating every version against the rules.

Counts and sums are running totals over a gig's accepted calls. Finding the first violation by revalidating the
lineup after every withdrawal would be quadratic. A lineup only shrinks, though, so its size identifies its state and
each violation applies to one range of sizes. A single range lookup then finds the first violation of every state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import lead, group_total, highest, row_number, total
from showbill.distributed.neighbours import TYPICAL_LEVELS, neighbours_on_arrival
from showbill.distributed.ranges import min_over_covering_ranges
from showbill.functions.clock import offtime
from showbill.functions.exact import or_zero
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.model import CANCELLED, RUNNING_ORDER
from showbill.operators import booking, cancelling, organising
from showbill.operators.audit import first_violation_reason
from showbill.operators.ids import get_max_id
from showbill.operators.replay import Decisions, LastIds, decide_calls
from showbill.operators.schedule import group_performances_by_gig
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

# Tie-break order for events with the same `seq`.
_OPENING, _SALE, _WITHDRAWAL = range(3)


def build_gig_history(
    t: Tables, gigid: int | None = None, rules: ScheduleRules = DEFAULT_RULES
) -> DataFrame:
    """Return the numbered versions of one or all gigs, each valid from call `from_seq` until call `to_seq`.

    `from_seq` is null for a stored gig's first version, and `to_seq` is null for the latest version. `reason` is the
    first rule violation, regardless of gig status. A call that changes nothing does not create a version.
    """
    # Ticket ids do not affect a gig's state.
    last_ids = LastIds(get_max_id(t.gig, "gigid"), ticketid=0)
    t = t if gigid is None else t.of_gig(gigid)
    events = _build_gig_events(t, decide_calls(t, rules, last_ids), rules)
    # Filter only now, since all organise calls are needed to determine which one creates the gig.
    events = materialize(
        events if gigid is None else events.where(F.col("gigid") == gigid)
    )

    by_gig = KeyDistribution.of(events, "gigid")
    gross_income = F.col("takings")
    running_totals = by_gig.running(
        events,
        ["seq", "kind"],
        version=row_number(),
        sold=total("tickets"),
        takings=total("paid"),
        status=highest(
            F.when(F.col("gigstatus").isNotNull(), F.struct("kind", "gigstatus"))
        ),
        bill=highest(
            F.when(
                F.col("kind") != _SALE,
                F.struct(-F.col("performances"), "performances", "reason"),
            )
        ),
        next_call=lead(F.struct("seq")),
    )
    with_refunds = by_gig.running(
        running_totals,
        ["seq", "kind"],
        refunded=highest(F.when(F.col("falls"), gross_income)),
    )
    income = (gross_income - or_zero(F.col("refunded"))).alias("income")
    return with_refunds.select(
        *(
            "gigid",
            "version",
            F.col("seq").alias("from_seq"),
            F.col("next_call.seq").alias("to_seq"),
        ),
        *("status.gigstatus", "bill.performances", "sold", income, "bill.reason"),
    )


def get_versions_as_of(history: DataFrame, seq: int) -> DataFrame:
    """Return the version of each gig as of call `seq`, inclusive. Gigs created later are omitted."""
    return history.where(
        ~F.coalesce((F.col("from_seq") > seq) | (F.col("to_seq") <= seq), F.lit(False))
    )


def _build_gig_events(
    t: Tables, decisions: Decisions, rules: ScheduleRules
) -> DataFrame:
    """Return an event for each gig's initial state, sale and withdrawal, with the values it sets or increments."""
    staged = decisions.organised.applied_to(t)
    removals = decisions.withdrawals.where(cancelling.removes_act())
    performances = _add_reverse_lineup_sizes(
        staged,
        removals.select(
            "gigid", "actid", "seq", cancelling.cancels_gig().alias("falls")
        ),
    )

    created_gigs = (
        decisions.organised.records[organising.OUTCOMES]
        .where(organising.is_created())
        .select("gigid", "seq")
    )
    lineup_sizes = performances.groupBy("gigid").agg(F.count("*").alias("performances"))
    initial_states = (
        decisions.seats.join(created_gigs, "gigid", "left")
        .join(lineup_sizes, "gigid", "left")
        .select(
            *(
                "gigid",
                "seq",
                F.lit(_OPENING).alias("kind"),
                "gigstatus",
                or_zero("performances"),
                "seats_left",
            ),
            *(F.col("sold").alias("tickets"), F.col("income").alias("paid")),
        )
    )
    remaining_count = (F.min("size") - 1).alias("performances")
    withdrawals = (
        performances.dropna(subset="seq")
        .groupBy("gigid", "seq", "falls")
        .agg(remaining_count)
    )
    withdrawals = group_performances_by_gig(staged).join(
        withdrawals, decisions.seats.select("gigid", "seats_left")
    )
    withdrawals = withdrawals.withColumns(
        {"kind": F.lit(_WITHDRAWAL), "gigstatus": F.when(F.col("falls"), CANCELLED)}
    )

    states = materialize(
        initial_states.unionByName(withdrawals, allowMissingColumns=True)
    )
    violations = _compute_violation_ranges(
        group_performances_by_gig(staged), performances, rules
    )
    first_violations = min_over_covering_ranges(
        states.select("gigid", "performances"),
        "performances",
        violations,
        "gigid",
        "fault",
    )
    reason = F.when(
        F.col("performances") > 0,
        first_violation_reason(F.col("fault.rule"), F.col("fault.opens")),
    )
    validated_states = states.join(
        first_violations, ["gigid", "performances"], "left"
    ).withColumn("reason", reason)

    sales = decisions.sales.where(booking.is_booked()).select(
        "gigid",
        "seq",
        F.lit(_SALE).alias("kind"),
        F.lit(1).alias("tickets"),
        F.col("cost").alias("paid"),
    )
    return validated_states.drop("fault", "seats_left").unionByName(
        sales, allowMissingColumns=True
    )


def _add_reverse_lineup_sizes(t: Tables, removals: DataFrame) -> DataFrame:
    """Add each performance's `slot` and the lineup `size` after inserting it when removals are replayed in reverse."""
    with_dates = group_performances_by_gig(t).join(
        t.act_gig.drop("actfee"), t.gig.select("gigid", "gigdate")
    )
    performances = skew_join(with_dates, removals, ["gigid", "actid"], "left")
    numbered = group_performances_by_gig(t).running(
        performances, RUNNING_ORDER, slot=row_number(), slots=group_total(F.lit(1))
    )
    return materialize(
        group_performances_by_gig(t).running(
            numbered, [F.bitwise_not("seq"), "slot"], size=row_number()
        )
    )


def _compute_violation_ranges(
    by_gig: KeyDistribution, performances: DataFrame, rules: ScheduleRules
) -> DataFrame:
    """Return each performance's violations (`fault`) with the range of lineup sizes `[start, end)` where they apply.

    Reinserting a performance determines its own result and its successor's, until another is inserted in between.
    """
    current = F.struct("slot", "ontime", "duration", offtime().alias("offtime"))
    with_neighbours = neighbours_on_arrival(
        KeyDistribution.of(performances, "gigid", growth=TYPICAL_LEVELS),
        performances,
        F.col("size"),
        current,
    )

    def check_rules(performance: Column, previous_end: Column) -> Column:
        rule = rules.first_breach(
            F.coalesce(previous_end, "gigdate"),
            performance["ontime"],
            performance["duration"],
        )
        return F.struct(
            performance["slot"].alias("slot"),
            previous_end.isNull().alias("opens"),
            rule.alias("rule"),
        )

    checks = F.explode(
        F.array(
            check_rules(current, F.col("before.offtime")),
            check_rules(F.col("after"), offtime()),
        )
    )
    check_results = with_neighbours.select(
        "gigid", "slots", "size", checks.alias("fault")
    ).where(F.col("fault.slot").isNotNull())
    with_next = by_gig.running(
        check_results,
        ["fault.slot", "size"],
        later=lead(F.struct("fault.slot", "size")),
    )
    end = F.when(
        F.col("later.slot") == F.col("fault.slot"), F.col("later.size")
    ).otherwise(F.col("slots") + 1)
    size_ranges = with_next.select(
        "gigid", "fault", F.col("size").alias("start"), end.alias("end")
    )
    return size_ranges.where(F.col("fault.rule").isNotNull())
