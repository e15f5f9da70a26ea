"""Proposes start times that remove overlaps and long gaps from a line-up.

Each new start depends on the previous one, which a window function cannot express, so line-ups are folded
as arrays. To bound array size, they are split into chunks ("legs"). Nearly all fit in one chunk. For longer
ones, a sequential pass ("relay") computes each chunk's start time, then all chunks are repaired independently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.functions.clock import on_different_dates, plus_minutes
from showbill.functions.exact import int_div
from showbill.functions.rules import DEFAULT_RULES, ScheduleRules
from showbill.operators.schedule import get_live_gigs, compute_slots
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

Step = Callable[[Column, Column], Column]


def repair_schedules(
    t: Tables,
    rules: ScheduleRules = DEFAULT_RULES,
    *,
    sets_per_leg: int = 128,
    legs_per_relay: int = 2048,
) -> DataFrame:
    """Return the performances of live gigs that need rescheduling, each with its nearest valid start time."""

    def adjust_start(previous_end: Column, performance: Column) -> Column:
        return F.greatest(
            previous_end,
            F.least(performance["ontime"], rules.latest_start(previous_end)),
        )

    def get_performance_end(previous_end: Column, performance: Column) -> Column:
        return plus_minutes(
            adjust_start(previous_end, performance), performance["duration"]
        )

    chunk_index = int_div(F.col("slot") - 1, sets_per_leg).alias("leg")
    performances = F.sort_array(
        F.collect_list(F.struct("slot", "actid", "ontime", "duration"))
    )
    chunks = (
        compute_slots(t, get_live_gigs(t))
        .groupBy("gigid", F.col("gigdate").alias("begins"), chunk_index)
        .agg(performances.alias("sets"))
    )

    max_lineup_size = (
        t.act_gig.groupBy("gigid").count().agg(F.max("count")).first()[0] or 0
    )
    if max_lineup_size > sets_per_leg:
        chunks = _propagate_start_times(
            materialize(chunks),
            get_performance_end,
            (max_lineup_size - 1) // sets_per_leg + 1,
            legs_per_relay,
        )

    performance = F.col("item")
    new_ontime = F.col("new_ontime")
    repaired = _explode_with_running_times(
        chunks, "sets", get_performance_end
    ).withColumn("new_ontime", adjust_start(F.col("begins"), performance))
    return repaired.where(new_ontime != performance["ontime"]).select(
        "gigid",
        "item.slot",
        "item.actid",
        "item.ontime",
        "new_ontime",
        on_different_dates(new_ontime, F.col("ends")).alias("date_crossed"),
    )


def _explode_with_running_times(df: DataFrame, array_col: str, step: Step) -> DataFrame:
    """Return `(gigid, item, begins, ends)` per array element, applying `step` cumulatively from the row's `begins`."""
    times = F.aggregate(
        array_col,
        F.array("begins"),
        lambda acc, item: F.concat(acc, F.array(step(F.element_at(acc, -1), item))),
    )
    timed_items = F.transform(
        array_col,
        lambda item, index: F.struct(
            item.alias("item"),
            F.get("times", index).alias("begins"),
            F.get("times", index + 1).alias("ends"),
        ),
    )
    return df.withColumn("times", times).select("gigid", F.inline(timed_items))


def _propagate_start_times(
    chunks: DataFrame, get_performance_end: Step, num_chunks: int, batch_size: int
) -> DataFrame:
    """Set each chunk's `begins` to the previous chunk's end, processing up to `batch_size` chunks of a gig per job."""

    def get_chunk_end(start_time: Column, chunk: Column) -> Column:
        return F.aggregate(chunk["sets"], start_time, get_performance_end)

    start_times = chunks.where(F.col("leg") == 0).select("gigid", "begins")
    batch_results = []
    for first_chunk in range(0, num_chunks, batch_size):
        last_chunk = first_chunk + batch_size - 1
        batch = chunks.where(F.col("leg").between(first_chunk, last_chunk)).groupBy(
            "gigid"
        )
        batch = batch.agg(
            F.sort_array(F.collect_list(F.struct("leg", "sets"))).alias("legs")
        )
        chunk_times = _explode_with_running_times(
            batch.join(start_times, "gigid"), "legs", get_chunk_end
        )
        batch_results.append(
            materialize(chunk_times.select("gigid", "item.leg", "begins", "ends"))
        )
        start_times = (
            batch_results[-1]
            .where(F.col("leg") == last_chunk)
            .select("gigid", F.col("ends").alias("begins"))
        )
    return chunks.drop("begins").join(
        reduce(DataFrame.unionByName, batch_results).drop("ends"), ["gigid", "leg"]
    )
