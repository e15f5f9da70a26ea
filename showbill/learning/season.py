"""Plan a season of new gigs to maximise expected profit.

Each planned gig assigns one act to one slot, which is a (venue, night) pair. The act is paid its standard fee
and tickets sell at the average price. Venues and acts are excluded on dates when they already have a live gig,
so the plan is valid and conflict-free by construction.

Every act is evaluated for every slot that can afford it, so the plan is globally optimal. Acts with the same fee
and availability yield the same profit in every slot. When acts outnumber slots, such acts are grouped into a pool
that is evaluated once, with a capacity equal to its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.assignment import solve_assignments
from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import has_at_most_rows, skew_join
from showbill.distributed.measures import group_total, lowest, row_number
from showbill.distributed.numbering import number_rows
from showbill.functions.clock import offtime, plus_minutes, timestamp_ntz_literal
from showbill.functions.exact import int_div
from showbill.learning.gigs import (
    closing_act_features,
    date_features,
    price_features,
    venue_features,
    capped_ticket_sales,
)
from showbill.learning.linear import LinearModel
from showbill.operators.feasibility import Market
from showbill.operators.schedule import get_live_gigs, get_live_performances
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

DEFAULT_START_TIME = time(20)
SET_MINUTES = 90


@dataclass(frozen=True)
class Season:
    """A range of nights split into `gigs_per_act` equal periods. Each act plays at most once per period."""

    first_night: date
    nights: int = 28
    gigs_per_act: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.gigs_per_act <= self.nights:
            raise ValueError("gigs_per_act must lie between 1 and the number of nights")


def day_after_last_gig(tables: Tables, if_none: date) -> date:
    """Return the default season start: the day after the last gig, ignoring placeholder dates in the year 9999."""
    last_date = (
        tables.gig.where(F.year("gigdate") < date.max.year)
        .agg(F.max("gigdate").cast("date"))
        .first()[0]
    )
    return last_date + timedelta(days=1) if last_date else if_none


def plan_season(tables: Tables, sales_model: LinearModel, season: Season) -> DataFrame:
    """Return one row per planned gig, with its expected sales and profit."""
    if has_at_most_rows(tables.act, tables.venue.count() * season.nights):
        assignments = solve_assignments(
            season_offers(tables, sales_model, season),
            ["period"],
            "slot",
            "actid",
            "expected_profit",
        )
    else:
        assignments = _assign_offers_by_pool(tables, sales_model, season)
    return assignments.withColumn("duration", F.lit(SET_MINUTES)).select(
        "venueid",
        "actid",
        "gigdate",
        "duration",
        "actfee",
        "adult_price",
        "expected_sold",
        "expected_profit",
    )


def _assign_offers_by_pool(
    tables: Tables, sales_model: LinearModel, season: Season
) -> DataFrame:
    """Assign slots to one representative act per pool, then distribute them across the pool in actid order."""
    pooled_acts = materialize(_pooled_acts(tables, season))
    offers = season_offers(
        tables, sales_model, season, pooled_acts.where(F.col("turn") == 1), "pool_size"
    )
    assignments = solve_assignments(
        offers, ["period"], "slot", "actid", "expected_profit", capacity="pool_size"
    )
    slot_rank = F.row_number().over(
        Window.partitionBy("period", "pool").orderBy("slot")
    )
    ranked_slots = assignments.withColumnRenamed("actid", "pool").withColumn(
        "turn", slot_rank
    )
    return ranked_slots.join(
        pooled_acts.select("pool", "turn", "actid"), ["pool", "turn"]
    )


def _pooled_acts(tables: Tables, season: Season) -> DataFrame:
    """Pool acts by fee and booked nights, adding `pool` (lowest actid), `turn` (row number) and `pool_size`."""
    bookings = (
        _booked_act_nights(tables, season)
        .groupBy("actid")
        .agg(F.sort_array(F.collect_list("night")).alias("nights"))
    )
    acts = materialize(
        tables.act.select("actid", "standardfee")
        .distinct()
        .join(bookings, "actid", "left")
    )
    pools = KeyDistribution.of(acts, "standardfee", "nights")
    return pools.running(
        acts,
        ["actid"],
        pool=lowest("actid"),
        turn=row_number(),
        pool_size=group_total(F.lit(1)),
    )


def season_offers(
    tables: Tables,
    sales_model: LinearModel,
    season: Season,
    acts: DataFrame | None = None,
    *extra_cols: str,
) -> DataFrame:
    """Return every feasible gig with positive expected profit for `acts` (default: all), keeping `extra_cols`."""
    market = Market.of(tables)
    # The sales model is additive, so slot and act contributions are computed separately before the join.
    slots = _free_slots(tables, market.venues, season).withColumn(
        "adult_price", F.lit(round(market.price))
    )
    slots = slots.withColumn(
        "draw", sales_model.score(venue_features() | date_features() | price_features())
    )
    acts = tables.act if acts is None else acts
    acts = acts.select(
        "actid",
        "standardfee",
        *extra_cols,
        sales_model.effect(closing_act_features()).alias("pull"),
    )
    gigs = Market(
        market.price, number_rows(slots, ["venueid", "night"], "slot")
    ).affordable(acts)

    expected_sold = capped_ticket_sales(F.col("draw") + F.col("pull"))
    offers = gigs.select(
        *(
            "period",
            "slot",
            "night",
            "venueid",
            "actid",
            "gigdate",
            "adult_price",
            *extra_cols,
        ),
        F.col("standardfee").alias("actfee"),
        expected_sold.alias("expected_sold"),
        (expected_sold * F.col("adult_price") - F.col("total_cost")).alias(
            "expected_profit"
        ),
    )
    booked_nights = materialize(_booked_act_nights(tables, season))
    return skew_join(
        offers.where(F.col("expected_profit") > 0),
        booked_nights,
        ["actid", "night"],
        "left_anti",
    )


def _booked_act_nights(tables: Tables, season: Season) -> DataFrame:
    """Return `(actid, night)` for each night of the season on which an act plays a live gig."""
    return _occupied_nights(
        get_live_performances(tables), "actid", F.col("ontime"), offtime(), season
    )


def _free_slots(tables: Tables, venues: DataFrame, season: Season) -> DataFrame:
    """Return each (venue, `night`) pair that has no live gig, with its `period` and `gigdate`."""
    lineup_times = tables.act_gig.groupBy("gigid").agg(
        F.min("ontime").alias("on"), F.max(offtime()).alias("off")
    )
    gigs = get_live_gigs(tables).join(lineup_times, "gigid", "left")
    booked_nights = _occupied_nights(
        gigs, "venueid", F.least("gigdate", "on"), F.greatest("gigdate", "off"), season
    )

    night = F.col("night")
    season_start = timestamp_ntz_literal(
        datetime.combine(season.first_night, DEFAULT_START_TIME)
    )
    return (
        venues.withColumn(
            "night", F.explode(F.sequence(F.lit(0), F.lit(season.nights - 1)))
        )
        .join(booked_nights, ["venueid", "night"], "left_anti")
        .withColumn(
            "period", int_div(night * season.gigs_per_act, season.nights).cast("int")
        )
        .withColumn("gigdate", plus_minutes(season_start, night * 24 * 60))
    )


def _occupied_nights(
    intervals: DataFrame, key_col: str, start: Column, end: Column, season: Season
) -> DataFrame:
    """Explode intervals into distinct `(key_col, night)` rows for the season dates they overlap, indexed from 0."""
    first, last = (
        F.datediff(bound.cast("date"), F.lit(season.first_night))
        for bound in (start, end)
    )
    first = F.greatest(first, F.lit(0))
    last = F.least(last, F.lit(season.nights - 1))
    return (
        intervals.where(first <= last)
        .select(key_col, F.explode(F.sequence(first, last)).alias("night"))
        .distinct()
    )
