"""Lookups for the names and price types in requests. These keys are not unique, so each lookup has a tie-breaker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.joins import skew_join
from showbill.model import ADULT
from showbill.sources.tables import Tables


def resolve_acts(t: Tables, requests: DataFrame) -> DataFrame:
    """Add the lowest `actid` whose `actname` matches exactly, or null if there is no match."""
    return skew_join(
        requests,
        t.act.groupBy("actname").agg(F.min("actid").alias("actid")),
        "actname",
        "left",
    )


def resolve_venues(t: Tables, requests: DataFrame) -> DataFrame:
    """Add `venueid`, `hirecost` and `capacity` by exact match on `venuename`, breaking ties by lowest id."""
    venues = t.venue.groupBy("venuename").agg(
        *[
            F.min_by(column, "venueid").alias(column)
            for column in ("venueid", "hirecost", "capacity")
        ]
    )
    return skew_join(requests, venues, "venuename", "left")


def get_list_prices(t: Tables) -> DataFrame:
    """Return `(gigid, pricetype, list_price)`, using the lowest price if a type is listed more than once."""
    return t.gig_ticket.groupBy("gigid", "pricetype").agg(
        F.min("cost").alias("list_price")
    )


def get_adult_prices(t: Tables) -> DataFrame:
    """Return `(gigid, adult_price)` with the lowest adult price of each gig that lists one."""
    adult_prices = t.gig_ticket.where(F.col("pricetype") == ADULT)
    return adult_prices.groupBy("gigid").agg(F.min("cost").alias("adult_price"))
