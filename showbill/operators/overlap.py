"""Exact audience overlap between venues and between headliners.

A box office appears as a customer in nearly every audience, so enumerating all pairs per customer would be
quadratic. Each job avoids this in a different way.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.cooccurrence import cooccurrence
from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import group_total, lowest, row_number
from showbill.functions.exact import indicator, or_zero
from showbill.model import CUSTOMER
from showbill.operators.headliners import live_headliners
from showbill.operators.lookups import resolve_acts
from showbill.operators.schedule import get_live_gigs
from showbill.operators.seating import join_tickets_to_labels, with_venues
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def _jaccard() -> Column:
    return (
        F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    ).alias("jaccard")


def _add_side_suffix(df: DataFrame, side: str, *exclude: str) -> DataFrame:
    """Suffix all columns except those in `exclude` with the side of the pair, `_a` or `_b`."""
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name not in exclude}
    )


def compute_venue_audience_overlap(t: Tables) -> DataFrame:
    """Return the shared customer count and Jaccard similarity for each pair of venues with customers in common."""
    gigs = with_venues(t, get_live_gigs(t), "left_semi").select("gigid", "venueid")
    customer_venues = (
        join_tickets_to_labels(t, gigs, *CUSTOMER)
        .groupBy(*CUSTOMER)
        .agg(F.collect_set("venueid").alias("items"))
    )
    counts = materialize(
        cooccurrence(customer_venues).toDF("venueid_a", "venueid_b", "shared")
    )

    same_venue = F.col("venueid_a") == F.col("venueid_b")
    sizes = counts.where(same_venue).select(
        F.col("venueid_a").alias("venueid"), F.col("shared").alias("size")
    )
    pairs = (
        counts.where(~same_venue)
        .join(_add_side_suffix(sizes, "a"), "venueid_a")
        .join(_add_side_suffix(sizes, "b"), "venueid_b")
    )
    return pairs.select("venueid_a", "venueid_b", "shared", _jaccard())


def similar_audiences(
    t: Tables,
    min_shared: int = 10,
    min_jaccard: Fraction = Fraction(1, 5),
    *,
    heavy_from: int = 64,
) -> DataFrame:
    """Return all pairs of headliners whose audiences meet both `min_shared` and `min_jaccard`.

    Customers of fewer than `heavy_from` headliners are "light", and their overlap is counted directly.
    The remaining "heavy" customers are looked up afterwards, only for pairs that could still reach the
    threshold. Pairs with no light customer in common are found by prefix filtering (Chaudhuri, Ganti
    and Kaushik, ICDE 2006): both audiences must have enough customers ranked heavier than the least
    heavy customer they share. `heavy_from` affects only performance.
    """
    threshold = _SimilarityThreshold(min_shared, min_jaccard)
    members = _get_audience_members(t, heavy_from).where(
        (F.col("size") >= min_shared) & (F.col("reach") > 1)
    )
    members = materialize(members.drop("reach"))
    candidates = materialize(_find_candidate_pairs(members, threshold))
    similar_pairs = _with_shared_counts(candidates, members).where(
        threshold.cleared_with("shared")
    )

    act_names = t.act.select("actid", "actname")
    named_pairs = skew_join(
        skew_join(similar_pairs, _add_side_suffix(act_names, "a"), "actid_a"),
        _add_side_suffix(act_names, "b"),
        "actid_b",
    )
    return named_pairs.select(
        F.least("actname_a", "actname_b").alias("actname_a"),
        F.greatest("actname_a", "actname_b").alias("actname_b"),
        "shared",
        _jaccard(),
    )


@dataclass(frozen=True)
class _SimilarityThreshold:
    min_shared: int
    min_jaccard: Fraction

    def cleared_with(
        self, overlap_col: str, size_a_col: str = "size_a", size_b_col: str = "size_b"
    ) -> Column:
        """Check whether two audiences meet the threshold, given their overlap and size columns."""
        overlap = F.col(overlap_col)
        union_size = F.col(size_a_col) + F.col(size_b_col) - overlap
        min_jaccard = self.min_jaccard
        return (overlap >= self.min_shared) & (
            overlap * min_jaccard.denominator >= union_size * min_jaccard.numerator
        )


def _find_candidate_pairs(
    members: DataFrame, threshold: _SimilarityThreshold
) -> DataFrame:
    """Return the pairs that could meet the threshold, with their count of shared `light` customers."""
    # Prefix filter: at best, the other audience consists of exactly this member and those ranked heavier.
    probes = members.where(
        ~F.col("heavy") | threshold.cleared_with("standing", "size", "standing")
    )
    left = _add_side_suffix(probes, "a", "customer", "heavy")
    right = _add_side_suffix(probes.drop("heavy"), "b", "customer")
    max_overlap = F.when(F.col("heavy"), F.least("standing_a", "standing_b")).otherwise(
        F.least("size_a", "size_b")
    )
    matches = skew_join(left, right, "customer").withColumn("at_most", max_overlap)
    matches = matches.where(
        (F.col("actid_a") < F.col("actid_b")) & threshold.cleared_with("at_most")
    )

    max_heavy_overlap = F.least("heavies_a", "heavies_b").alias("heavies")
    pairs = matches.groupBy("actid_a", "actid_b", "size_a", "size_b", max_heavy_overlap)
    light_counts = pairs.agg(F.count_if(~F.col("heavy")).alias("light"))
    return light_counts.withColumn("at_most", F.col("light") + F.col("heavies")).where(
        threshold.cleared_with("at_most")
    )


def _with_shared_counts(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Add the total `shared` count by looking up the first audience's heavy members in the second."""
    pair_keys = ["actid_a", "actid_b"]
    heavy_members = members.where("heavy").select("actid", "customer")
    heavy_in_a = skew_join(
        candidates.select(pair_keys),
        _add_side_suffix(heavy_members, "a", "customer"),
        "actid_a",
    )
    heavy_in_both = skew_join(
        heavy_in_a,
        _add_side_suffix(heavy_members, "b", "customer"),
        ["actid_b", "customer"],
        "left_semi",
    )
    with_counts = candidates.join(
        heavy_in_both.groupBy(pair_keys).count(), pair_keys, "left"
    )
    return with_counts.withColumn("shared", F.col("light") + or_zero("count"))


def _get_audience_members(t: Tables, heavy_from: int) -> DataFrame:
    """Return distinct headliner-customer pairs, using the lowest actid and lowest ticketid as surrogate keys.

    `reach` is the customer's number of headliners, and `standing` ranks an audience's members by descending reach.
    `size` and `heavies` count the audience's members and its heavy members.
    """
    labels = resolve_acts(t, live_headliners(t)).select("gigid", "actid")
    tickets = join_tickets_to_labels(t, labels, *CUSTOMER)
    members = tickets.groupBy("actid", *CUSTOMER).agg(
        F.min("ticketid").alias("ticketid")
    )
    members = t.groups("ticket", *CUSTOMER).running(
        members, ["ticketid"], customer=lowest("ticketid"), reach=group_total(F.lit(1))
    )
    members = materialize(members.select("actid", "customer", "reach"))
    return KeyDistribution.of(members, "actid").running(
        members.withColumn("heavy", F.col("reach") >= heavy_from),
        [-F.col("reach"), "customer"],
        standing=row_number(),
        size=group_total(F.lit(1)),
        heavies=group_total(indicator(F.col("heavy"))),
    )
