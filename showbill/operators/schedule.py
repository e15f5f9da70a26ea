"""Performance schedules: timetables, line-ups and running orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.measures import Measure, lead, row_number, lag
from showbill.distributed.numbering import number_rows
from showbill.functions.clock import format_time, offtime
from showbill.functions.rules import is_live
from showbill.model import RUNNING_ORDER
from showbill.sources.tables import Tables


def group_performances_by_gig(t: Tables) -> KeyDistribution:
    """Return the key distribution of performances by `gigid`. Each group is one gig's line-up."""
    return t.groups("act_gig", "gigid")


def get_live_gigs(t: Tables) -> DataFrame:
    """Return the gigs that are not cancelled."""
    return t.gig.where(is_live())


def get_live_performances(t: Tables) -> DataFrame:
    """Return the performances of gigs that are not cancelled."""
    return group_performances_by_gig(t).join(
        t.act_gig, get_live_gigs(t).select("gigid"), "left_semi"
    )


def with_act_names(t: Tables, performances: DataFrame) -> DataFrame:
    """Add `actname` to rows derived from `act_gig`."""
    return t.groups("act_gig", "actid").join(
        performances, t.act.select("actid", "actname")
    )


def build_timetable(t: Tables) -> DataFrame:
    """Return every performance with its act name and end time."""
    performances = with_act_names(t, t.act_gig)
    return performances.select(
        "gigid", "actid", "actname", "ontime", offtime().alias("offtime"), "duration"
    )


def lineup(t: Tables, gigid: int | None = None) -> DataFrame:
    """Return act names and formatted times for one gig or all gigs, sorted within each gig by the formatted strings."""
    if gigid is not None:
        t = t.replace(act_gig=t.act_gig.where(F.col("gigid") == gigid))
    formatted = build_timetable(t).select(
        "gigid",
        "actname",
        *[format_time(F.col(column)).alias(column) for column in ("ontime", "offtime")],
    )
    numbered = group_performances_by_gig(t).running(
        group_performances_by_gig(t).laid_out_in_order(formatted),
        ["ontime", "offtime", "actname"],
        slot=row_number(),
    )
    return numbered.select("gigid", "slot", "actname", "ontime", "offtime").orderBy(
        "gigid", "slot"
    )


def compute_slots(t: Tables, gigs: DataFrame, **measures: Measure) -> DataFrame:
    """Return the performances of the given gigs with `slot`, `previous_end` and any additional measures.

    For the first performance, `previous_end` is the gig's start time, so the same rules apply to every changeover.
    """
    performances = group_performances_by_gig(t).join(
        t.act_gig.drop("actfee"), gigs.select("gigid", "gigdate")
    )
    ordered = group_performances_by_gig(t).running(
        performances,
        RUNNING_ORDER,
        slot=row_number(),
        previous_end=lag(offtime()),
        **measures,
    )
    return ordered.withColumn("previous_end", F.coalesce("previous_end", "gigdate"))


def running_order(t: Tables) -> DataFrame:
    """Return every performance with its line-up position, the previous end time and the next start time."""
    performances = with_act_names(t, compute_slots(t, t.gig, next_start=lead("ontime")))
    return performances.withColumn("offtime", offtime()).select(
        "gigid",
        "slot",
        "actid",
        "actname",
        "ontime",
        "offtime",
        "duration",
        "previous_end",
        "next_start",
    )


def key_performances(t: Tables) -> DataFrame:
    """Deduplicate identical performances and add a gap-free surrogate key, the end time and a `copies` count."""
    columns = t.act_gig.columns
    deduplicated = t.act_gig.groupBy(columns).agg(F.count("*").alias("copies"))
    keyed = number_rows(
        deduplicated, ["gigid", *RUNNING_ORDER, "actfee"], "performanceid"
    )
    return keyed.select("performanceid", *columns, offtime().alias("offtime"), "copies")
