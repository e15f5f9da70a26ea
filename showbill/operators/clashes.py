"""Detection of act and venue double bookings, which per-gig rules cannot catch.

Both jobs use a sweep line with running counts of start and end events to avoid pairwise comparison of gigs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.measures import highest, total
from showbill.functions.clock import offtime
from showbill.functions.exact import indicator
from showbill.operators.schedule import get_live_gigs, get_live_performances
from showbill.operators.seating import with_venues
from showbill.sources.tables import Tables

# End events sort before start events at the same timestamp, so adjacent intervals do not count as overlapping.
_SWEEP_ORDER = ("moment", "opens", "gigid")


def _sweep_events(intervals: DataFrame) -> DataFrame:
    """Explode each positive-length interval into a start event (`opens` is true) and an end event."""
    events = F.array(
        F.struct(F.col("starts").alias("moment"), F.lit(True).alias("opens")),
        F.struct(F.col("ends").alias("moment"), F.lit(False).alias("opens")),
    )
    return (
        intervals.where(F.col("ends") > F.col("starts"))
        .select("*", F.inline(events))
        .drop("starts", "ends")
    )


def act_double_bookings(t: Tables) -> DataFrame:
    """Return each act's engagements in live gigs that overlap its other engagements, with the overlap count."""
    engagements = (
        get_live_performances(t)
        .groupBy("actid", "gigid")
        .agg(F.min("ontime").alias("starts"), F.max(offtime()).alias("ends"))
    )
    is_start = F.col("opens")
    running_counts = t.groups("act_gig", "actid").running(
        _sweep_events(engagements),
        _SWEEP_ORDER,
        begun=total(indicator(is_start)),
        over=total(indicator(~is_start)),
    )
    # Overlaps = engagements started before this one ends, minus those ended by its start, minus itself.
    overlap_count = (
        F.sum(F.when(is_start, -F.col("over")).otherwise(F.col("begun"))) - 1
    )
    overlaps = running_counts.groupBy("actid", "gigid").agg(
        F.min("moment").alias("starts"),
        F.max("moment").alias("ends"),
        overlap_count.alias("clashes"),
    )
    return overlaps.where(F.col("clashes") > 0)


def venue_occupancy_intervals(t: Tables) -> DataFrame:
    """Return the occupancy interval `(venueid, gigid, starts, ends)` of each live gig with a lineup and known venue."""
    end_times = t.act_gig.groupBy("gigid").agg(F.max(offtime()).alias("ends"))
    gigs = with_venues(t, get_live_gigs(t), "left_semi").join(end_times, "gigid")
    return gigs.select("venueid", "gigid", F.col("gigdate").alias("starts"), "ends")


def venue_double_bookings(t: Tables) -> DataFrame:
    """Return the merged intervals of live gigs that overlap at the same venue, directly or transitively."""
    by_venue = t.groups("gig", "venueid")
    is_start = F.col("opens")
    running_counts = by_venue.running(
        _sweep_events(venue_occupancy_intervals(t)),
        _SWEEP_ORDER,
        holders=total(F.when(is_start, 1).otherwise(-1)),
    )
    is_block_start = is_start & (F.col("holders") == 1)
    labelled = by_venue.running(
        running_counts,
        _SWEEP_ORDER,
        block_start=highest(F.when(is_block_start, F.col("moment"))),
    )
    blocks = labelled.groupBy("venueid", "block_start").agg(
        F.max("moment").alias("block_end"),
        F.count_if(is_start).alias("gigs"),
        F.max("holders").alias("peak"),
        F.min("gigid").alias("first_gigid"),
    )
    return blocks.where(F.col("gigs") > 1)
