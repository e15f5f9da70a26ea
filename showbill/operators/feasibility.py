"""Find the acts each venue can afford by selling tickets at the average price.

A venue's sell-out revenue limits the fee it can pay. Acts are matched to those limits by an
equi-join (see `showbill.distributed.ranges`), so pairs that cannot break even are never generated. The
average is kept as a fraction of two integers throughout, so boundary cases are exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed import measures
from showbill.distributed.groups import (
    KeyDistribution,
    hot_key_threshold,
    top_n_per_group,
)
from showbill.distributed.joins import (
    broadcast_if_small,
    null_safe_join,
    shuffle_partitions,
    skew_join,
)
from showbill.distributed.numbering import number_rows
from showbill.distributed.ranges import (
    explode_value_blocks,
    explode_limit_blocks,
    join_within_limit,
)
from showbill.distributed.threads import parallel_map
from showbill.functions.exact import (
    ceil_div,
    or_zero,
    int_div,
    ratio_sort_key,
    wide_product,
)
from showbill.operators.finance import average_ticket_price
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

# Pairs that one task sorts in memory. Pairs far outnumber the input rows the session's partition count is tuned for.
_PAIRS_PER_TASK = 1_000_000

# Each venue name's pairs are bucketed by seat share (tickets required / capacity), with this many bands per doubling.
_BANDS_PER_DOUBLING = 16

# An offer is a (venue, affordable fee) row. Shuffling offers instead of pairs is cheaper above this many pairs per offer.
_PAIRS_PER_OFFER = 4


@dataclass(frozen=True)
class Market:
    """A ticket price and the venues, each with a `fee_limit`: sell-out revenue at that price minus hire cost."""

    price: Fraction
    venues: DataFrame

    @classmethod
    def of(cls, t: Tables) -> Market:
        """Build the market from the average ticket price across live gigs."""
        totals = average_ticket_price(t).first()
        price = Fraction(totals.income, totals.tickets or 1)
        sellout_revenue = int_div(
            wide_product(F.col("capacity"), price.numerator), price.denominator
        )
        # With no tickets the average price is undefined, so no venue can be evaluated.
        eligible_venues = t.venue.where(F.lit(totals.tickets > 0))
        return cls(
            price,
            eligible_venues.withColumn(
                "fee_limit", sellout_revenue - F.col("hirecost")
            ),
        )

    def affordable(self, acts: DataFrame, *also: str) -> DataFrame:
        """Join each row to every venue that can afford its `standardfee`, using `also` as additional join keys.

        Adds `total_cost` and `ticket_required`, the minimum number of tickets that covers it. Hire cost and
        fee are each divided by the price before the join, leaving only cheap additions per pair.
        """
        venues = self.venues.withColumn("hire", self._in_tickets("hirecost"))
        act_fees = acts.withColumn("fee", self._in_tickets("standardfee"))
        pairs = join_within_limit(act_fees, "standardfee", venues, "fee_limit", *also)
        remainder_tickets = ceil_div(
            F.col("hire.rest") + F.col("fee.rest"), self._divisor
        )
        cost_columns = {
            "total_cost": F.col("hirecost").cast("long") + F.col("standardfee"),
            "ticket_required": F.col("hire.tickets")
            + F.col("fee.tickets")
            + remainder_tickets,
        }
        return pairs.withColumns(cost_columns).drop("hire", "fee")

    @property
    def _divisor(self) -> int:
        """The price numerator, or 1 at a price of 0, where only a cost of 0 is affordable and any divisor works."""
        return self.price.numerator or 1

    def _in_tickets(self, cost: str) -> Column:
        scaled_cost = wide_product(F.col(cost), self.price.denominator)
        remainder = (scaled_cost % self._divisor).cast("long")
        return F.struct(
            int_div(scaled_cost, self._divisor).alias("tickets"),
            remainder.alias("rest"),
        )


def _seat_share() -> Column:
    return ratio_sort_key(F.col("ticket_required"), F.col("capacity"))


def _share_band() -> Column:
    """Bucket the seat share on a log scale. The result is non-decreasing and has under 1,000 distinct values."""
    return F.floor(F.log2(F.greatest(_seat_share(), F.lit(1))) * _BANDS_PER_DOUBLING)


def tickets_required(t: Tables, market: Market | None = None) -> DataFrame:
    """Return every venue-act pair that can break even, with its cost and the tickets required."""
    pairs = (market or Market.of(t)).affordable(
        t.act.select("actid", "actname", "standardfee")
    )
    identifier_columns = ["venueid", "actid", "venuename", "actname"]
    return pairs.select(
        *identifier_columns,
        "hirecost",
        "standardfee",
        "total_cost",
        "capacity",
        "ticket_required",
    )


def feasible_pairs(t: Tables) -> DataFrame:
    """Return every venue-act pair whose sell-out revenue covers the hire cost and standard fee."""
    return tickets_required(t).drop("ticket_required")


def feasible_gigs(t: Tables) -> DataFrame:
    """Return the feasible pairs ordered by venue name and ranked by descending seat share.

    Each name's pairs are bucketed into bands of similar share, sized from the act count per fee. This gives each
    band's rank offset up front, so one range shuffle handles both ranking and ordering. If a band is too large for
    one task, a distributed sort numbers all pairs instead, and each name's first row number is subtracted.
    Both paths compute the pairs twice: to sample range boundaries and to shuffle. When enough acts share fees and
    the bands fit, pairs are not shuffled at all: see `_build_partitioned_pairs`.
    """
    steps = [
        lambda: Market.of(t),
        lambda: materialize(t.act.select("actid", "actname", "standardfee")),
    ]
    market, acts = parallel_map(t.act.sparkSession, lambda step: step(), steps)
    bands = materialize(_compute_band_stats(market, acts))
    max_band_size, total, num_offers = bands.agg(
        *map(or_zero, [F.max("pairs"), F.sum("pairs"), F.sum("offers")])
    ).first()
    bands_fit = max_band_size <= hot_key_threshold(acts, total)
    num_partitions = max(shuffle_partitions(acts), total // _PAIRS_PER_TASK)
    if bands_fit and total > _PAIRS_PER_OFFER * num_offers:
        return _build_partitioned_pairs(
            t.narrow(act=acts),
            market,
            _assign_band_partitions(bands, total, num_partitions),
            num_partitions,
        )

    pairs = tickets_required(t.narrow(act=acts), market)
    pairs = pairs.select(
        "venueid", "actid", "venuename", "actname", "ticket_required", "capacity"
    )
    sort_keys = [-_seat_share(), "actname", "venueid", "actid"]
    if bands_fit:
        band_keys = ["venuename", "before"]
        band_offsets = broadcast_if_small(bands.drop("pairs", "offers"))
        banded = null_safe_join(
            pairs.withColumn("band", _share_band()), band_offsets, ["venuename", "band"]
        ).drop("band")
        partitioned = banded.repartitionByRange(num_partitions, *band_keys)
        rank = F.col("before") + F.row_number().over(
            Window.partitionBy(*band_keys).orderBy(*sort_keys)
        )
        return (
            partitioned.withColumn("place", rank)
            .orderBy(*band_keys, "place")
            .drop("capacity", "before")
        )

    numbered = number_rows(pairs, ["venuename", *sort_keys], "number")
    first_row_numbers = broadcast_if_small(
        materialize(numbered.groupBy("venuename").agg(F.min("number").alias("first")))
    )
    ranked = skew_join(numbered, first_row_numbers, "venuename").withColumn(
        "place", F.col("number") - F.col("first") + 1
    )
    return ranked.orderBy("number").drop("capacity", "number", "first")


def _compute_band_stats(market: Market, acts: DataFrame) -> DataFrame:
    """Return `(venuename, band, pairs, offers, before)`, where `before` counts the name's pairs in higher bands."""
    offers = market.affordable(acts.groupBy("standardfee").count())
    bands = offers.groupBy("venuename", _share_band().alias("band")).agg(
        F.sum("count").alias("pairs"), F.count("*").alias("offers")
    )
    running_total = F.sum("pairs").over(
        Window.partitionBy("venuename").orderBy(F.desc("band"))
    )
    return bands.withColumn("before", running_total - F.col("pairs"))


def _assign_band_partitions(
    bands: DataFrame, total: int, num_partitions: int
) -> DataFrame:
    """Add each band's global offset (`start`) and partition id (`lane`). Partitions are contiguous and similar in size."""
    bands = bands.withColumn("report", F.lit(0))
    cumulative = KeyDistribution.of(bands, "report").running(
        bands, ["venuename", "before"], end=measures.total("pairs")
    )
    start = F.col("end") - F.col("pairs")
    partition_id = int_div(start, total // num_partitions + 1).cast("int")
    return cumulative.select(
        "venuename", "band", "before", start.alias("start"), partition_id.alias("lane")
    )


def _build_partitioned_pairs(
    t: Tables, market: Market, bands: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute `feasible_gigs`, generating each pair in the task that sorts it.

    An offer applies to all acts with its fee. Offers are routed to their band's partition, and each act is replicated
    once per partition that offers its fee, regardless of how many venues there do. `lane` is the physical partition
    id, so sorting within partitions gives a global order.
    """
    offers = tickets_required(
        t.narrow(act=t.act.dropDuplicates(["standardfee"])), market
    )
    offers = offers.withColumns({"share": _seat_share(), "band": _share_band()})
    offers = offers.select(
        "venueid", "venuename", "standardfee", "ticket_required", "share", "band"
    )
    offers = materialize(
        null_safe_join(offers, broadcast_if_small(bands), ["venuename", "band"]).drop(
            "band"
        )
    )
    fee_partitions = broadcast_if_small(offers.select("standardfee", "lane").distinct())
    # This join fans out the acts, so repartition them evenly first.
    acts = skew_join(
        t.act.repartition(num_partitions, "actid"), fee_partitions, "standardfee"
    )

    # A sort-merge join preserves the partitioning of both sides.
    acts, offers = (df.repartitionById(num_partitions, "lane") for df in (acts, offers))
    pairs = acts.join(offers.hint("merge"), ["standardfee", "lane"])
    band_keys = ["start", "lane"]
    sort_keys = [F.desc_nulls_first("share"), "actname", "venueid", "actid"]
    rank = F.col("before") + F.row_number().over(
        Window.partitionBy(*band_keys).orderBy(*sort_keys)
    )
    ranked = pairs.withColumn("place", rank).sortWithinPartitions(
        *band_keys, *sort_keys
    )
    return ranked.select(
        "venueid", "actid", "venuename", "actname", "ticket_required", "place"
    )


def count_feasible_acts(t: Tables) -> DataFrame:
    """Return the number of feasible acts and their highest fee per venue and genre.

    Acts are pre-aggregated by fee block, so each venue sums at most 32 counts per genre.
    """
    fee_counts = t.act.groupBy("genre", "standardfee").count()
    block_counts = (
        explode_value_blocks(fee_counts, "standardfee")
        .groupBy("genre", "block")
        .agg(F.sum("count").alias("acts"), F.max("standardfee").alias("fee"))
    )
    venues = Market.of(t).venues
    venue_blocks = explode_limit_blocks(venues, "fee_limit")

    # Add an empty sentinel block to every genre and venue so that zero counts appear in the result.
    empty_blocks = (
        fee_counts.select("genre")
        .distinct()
        .withColumns({"block": F.lit(0), "acts": F.lit(0)})
    )
    block_counts = block_counts.unionByName(empty_blocks, allowMissingColumns=True)
    venue_blocks = venue_blocks.unionByName(venues.withColumn("block", F.lit(0)))
    return (
        skew_join(block_counts, venue_blocks, "block")
        .groupBy("venueid", "genre")
        .agg(F.sum("acts").alias("feasible_acts"), F.max("fee").alias("highest_fee"))
    )


def best_venues_per_act(t: Tables, top_n: int = 3) -> DataFrame:
    """Return the venues where each act breaks even with the smallest share of seats sold.

    The ranking depends only on the act's fee, so it is computed once per distinct fee.
    """
    pairs = (
        Market.of(t)
        .affordable(t.act.select("standardfee").distinct())
        .where(F.col("capacity") > 0)
    )
    pairs = pairs.select("standardfee", "venueid", "capacity", "ticket_required")
    top_venues = top_n_per_group(
        pairs, ["standardfee"], [_seat_share(), "venueid"], top_n, "choice"
    )
    return skew_join(t.act, top_venues, "standardfee").select(
        "actid", "choice", "venueid", "ticket_required"
    )
