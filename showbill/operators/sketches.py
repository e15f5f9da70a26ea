"""Audience metrics computed from sketches, to avoid shuffling every customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.functions.text import fold, year_or_total
from showbill.model import CUSTOMER
from showbill.operators.customers import compute_yearly_spend
from showbill.operators.headliners import live_headliners
from showbill.operators.seating import join_tickets_to_labels
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

# 2**13 registers give a standard error of about 1.1%.
_REGISTER_BITS = 13

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Hash buckets per possible heavy buyer, sized so that few other customers collide with one.
_BUCKETS_PER_BUYER = 16


def audience_sketches(t: Tables) -> DataFrame:
    """Compute the ticket count and a HyperLogLog sketch of customers per headliner and year."""
    return (
        join_tickets_to_labels(t, live_headliners(t), *CUSTOMER)
        .groupBy("actname", "year")
        .agg(
            F.count("*").alias("tickets"),
            F.hll_sketch_agg(F.xxhash64(*CUSTOMER), _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_audience_between(
    sketches: DataFrame, first_year: int | None = None, last_year: int | None = None
) -> DataFrame:
    """Merge sketches over a range of years to get each headliner's ticket count and estimated distinct customers."""
    if first_year is not None:
        sketches = sketches.where(F.col("year") >= first_year)
    if last_year is not None:
        sketches = sketches.where(F.col("year") <= last_year)
    return sketches.groupBy("actname").agg(
        F.sum("tickets").alias("tickets"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def estimate_audience_sizes(sketches: DataFrame) -> DataFrame:
    """Return each headliner's ticket count and estimated distinct customers, per year and in total."""
    yearly = sketches.select(
        "actname", "year", "tickets", F.hll_sketch_estimate("sketch").alias("customers")
    )
    return yearly.unionByName(
        estimate_audience_between(sketches), allowMissingColumns=True
    ).withColumn("year", year_or_total())


def estimate_spend_quantiles(
    t: Tables, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of customer spend for each year."""
    quantiles = F.percentile_approx(
        "spend", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    yearly = (
        compute_yearly_spend(t)
        .groupBy("year")
        .agg(F.count("*").alias("customers"), quantiles.alias("spends"))
    )
    exploded = yearly.select(
        "*",
        F.explode(F.map_from_arrays(F.lit(list(percentiles)), "spends")).alias(
            "pct", "spend"
        ),
    )
    return exploded.select("year", "pct", "customers", "spend")


def find_heavy_buyers(t: Tables, share_denominator: int = 1000) -> DataFrame:
    """Return the normalised emails with at least `1 / share_denominator` of all tickets, with exact counts.

    The first pass counts tickets per hash bucket. If an email meets the threshold then so does its bucket, and
    at most `share_denominator` buckets can. The second pass counts only the emails in those buckets, so most
    customers are never shuffled (Fang et al., VLDB 1998).
    """
    emails = t.ticket.select(fold("customeremail").alias("email"))
    emails = emails.withColumn(
        "bucket", F.pmod(F.hash("email"), _BUCKETS_PER_BUYER * share_denominator)
    )
    bucket_counts = materialize(
        emails.groupBy("bucket").agg(F.count("*").alias("tickets"))
    )
    meets_threshold = (
        F.col("tickets") * share_denominator
        >= bucket_counts.agg(F.sum("tickets")).scalar()
    )
    candidates = emails.join(
        F.broadcast(bucket_counts.where(meets_threshold)), "bucket", "left_semi"
    )
    return (
        candidates.groupBy("email")
        .agg(F.count("*").alias("tickets"))
        .where(meets_threshold)
    )
