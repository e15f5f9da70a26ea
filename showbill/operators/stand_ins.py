"""Find an available replacement for each act that withdraws.

All acts are ranked globally by genre, then by descending fee. Each search starts at the first act with the
withdrawing act's genre and fee, and picks the first act from there that is neither playing that day nor already
in the line-up. That act is either at the start position or immediately after an unavailable act. Only those
positions are evaluated, which avoids joining each withdrawal to all of its candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import lowest
from showbill.distributed.numbering import number_rows
from showbill.operators.lookups import resolve_acts
from showbill.operators.schedule import group_performances_by_gig, get_live_performances
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def replacement_acts(t: Tables, requests: DataFrame) -> DataFrame:
    """For each act withdrawn from a line-up, find the most expensive available act of its genre at no higher fee."""
    acts = t.act.select("actid", "genre", "standardfee")
    ranked_acts = number_rows(acts, ["genre", F.desc("standardfee"), "actid"], "place")
    vacancies = materialize(_find_vacancies(t, requests, ranked_acts))

    gigs = vacancies.select("gigid", "day").distinct()
    lineup_positions = (
        _with_queue_positions(
            t, group_performances_by_gig(t).join(t.act_gig, gigs), ranked_acts
        )
        .select("gigid", "day", "place")
        .distinct()
    )
    next_positions = lineup_positions.withColumn("place", F.col("place") + 1)
    start_positions = materialize(
        vacancies.select("gigid", "day", "place").unionByName(next_positions).distinct()
    )

    # Skip acts that are playing that day, then acts that are already in the line-up.
    start_positions = skew_join(
        start_positions,
        _find_first_available(t, start_positions, ranked_acts),
        ["day", "place"],
    )
    already_booked = lineup_positions.select(
        "gigid", F.col("place").alias("idle"), F.lit(True).alias("taken")
    )
    start_positions = skew_join(
        start_positions, already_booked, ["gigid", "idle"], "left"
    )
    start_positions = group_performances_by_gig(t).running(
        start_positions,
        [-F.col("place")],
        free=lowest(F.when(F.col("taken").isNull(), F.col("idle"))),
    )

    matches = skew_join(
        vacancies, start_positions.select("gigid", "place", "free"), ["gigid", "place"]
    )
    column_mapping = {
        "place": "free",
        "actid": "replacement_actid",
        "standardfee": "replacement_fee",
    }
    replacements = ranked_acts.withColumnsRenamed(column_mapping)
    # Include genre in the join key so that a search that crosses into another genre returns no replacement.
    suggestions = skew_join(matches, replacements, ["free", "genre"], "left")
    return suggestions.select("gigid", "actid", "replacement_actid", "replacement_fee")


def _with_queue_positions(
    t: Tables, performances: DataFrame, ranked_acts: DataFrame
) -> DataFrame:
    return t.groups("act_gig", "actid").join(performances, ranked_acts)


def _find_vacancies(
    t: Tables, requests: DataFrame, ranked_acts: DataFrame
) -> DataFrame:
    """Return `(gigid, actid, genre, day, place)` per withdrawal, where `place` is the search's start position."""
    resolved_requests = resolve_acts(t, requests.select("gigid", "actname").distinct())
    withdrawals = resolved_requests.join(
        t.act_gig.select("gigid", "actid").distinct(), ["gigid", "actid"]
    )
    dated_withdrawals = group_performances_by_gig(t).join(
        withdrawals, t.gig.select("gigid", F.col("gigdate").cast("date").alias("day"))
    )
    start_positions = ranked_acts.groupBy("genre", "standardfee").agg(
        F.min("place").alias("place")
    )
    vacancies = skew_join(
        _with_queue_positions(t, dated_withdrawals, ranked_acts).drop("place"),
        start_positions,
        ["genre", "standardfee"],
    )
    return vacancies.select("gigid", "actid", "genre", "day", "place")


def _find_first_available(
    t: Tables, start_positions: DataFrame, ranked_acts: DataFrame
) -> DataFrame:
    """Return `(day, place, idle)`: `idle` is the first position from `place` on whose act has no live gig that day."""
    day = F.col("ontime").cast("date").alias("day")
    busy_positions = _with_queue_positions(
        t, get_live_performances(t), ranked_acts
    ).select(day, "place")
    busy_positions = skew_join(
        busy_positions, start_positions.select("day").distinct(), "day", "left_semi"
    )
    candidates = start_positions.select("day", "place").unionByName(
        busy_positions.withColumn("place", F.col("place") + 1)
    )
    positions = busy_positions.withColumn("busy", F.lit(True)).unionByName(
        candidates.withColumn("busy", F.lit(False))
    )
    positions = positions.groupBy("day", "place").agg(F.bool_or("busy").alias("busy"))
    day_distribution = KeyDistribution.of(t.act_gig.select(day), "day")
    return day_distribution.running(
        positions,
        [-F.col("place")],
        idle=lowest(F.when(~F.col("busy"), F.col("place"))),
    ).drop("busy")
