"""Customer data derived from tickets, since the source schema has no customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.components import connected_components
from showbill.distributed.joins import skew_join
from showbill.functions.text import fold
from showbill.model import CUSTOMER
from showbill.operators.schedule import get_live_gigs
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def aggregate_visits(t: Tables, gigs: DataFrame, how: str = "inner") -> DataFrame:
    """Aggregate `tickets` and `spend` per customer and gig, and join the result to `gigs`."""
    purchases = t.ticket.groupBy(*CUSTOMER, "gigid").agg(
        F.count("*").alias("tickets"), F.sum("cost").alias("spend")
    )
    return t.groups("ticket", "gigid").join(purchases, gigs, how)


def get_dated_visits(t: Tables) -> DataFrame:
    """Return visits to live gigs, with the gig date as `day`."""
    return aggregate_visits(
        t, get_live_gigs(t).select("gigid", F.col("gigdate").cast("date").alias("day"))
    )


def build_customer_directory(t: Tables) -> DataFrame:
    """Return totals per customer. The dates and favourite venue are based on live gigs only."""
    visits = aggregate_visits(
        t, get_live_gigs(t).select("gigid", "venueid", "gigdate"), "left"
    )
    venue_totals = visits.groupBy(*CUSTOMER, "venueid").agg(
        F.sum("tickets").alias("tickets"),
        F.count("*").alias("gigs"),
        F.sum("spend").alias("spend"),
        F.min("gigdate").alias("first_gigdate"),
        F.max("gigdate").alias("last_gigdate"),
    )
    venue_sort_key = F.when(
        F.col("venueid").isNotNull(), F.struct(-F.col("gigs"), "venueid")
    )
    return venue_totals.groupBy(*CUSTOMER).agg(
        *[F.sum(column).alias(column) for column in ("tickets", "gigs", "spend")],
        F.min("first_gigdate").alias("first_gigdate"),
        F.max("last_gigdate").alias("last_gigdate"),
        F.min(venue_sort_key)["venueid"].alias("favourite_venueid"),
    )


def compute_yearly_spend(t: Tables) -> DataFrame:
    """Return each customer's spend on live gigs, for each year in which they hold a ticket."""
    gig_years = get_live_gigs(t).select("gigid", F.year("gigdate").alias("year"))
    tickets = t.groups("ticket", "gigid").join(t.ticket.drop("pricetype"), gig_years)
    return tickets.groupBy(*CUSTOMER, "year").agg(F.sum("cost").alias("spend"))


def compute_cohort_retention(t: Tables) -> DataFrame:
    """Compute yearly retention for customer cohorts, defined by first active year."""
    # There is one row per customer and year here, so window partitions stay small even for the box office.
    customer_years = compute_yearly_spend(t).withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy(*CUSTOMER))
    )
    cohorts = customer_years.groupBy("cohort_year", "year").agg(
        F.count("*").alias("customers"), F.sum("spend").alias("spend")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumn("retention", F.col("customers") / cohort_size)


def customer_identities(t: Tables) -> DataFrame:
    """Map customers to accounts, matching across name variants, shared emails and email domain changes.

    Two customers are linked if their normalized emails match, or if both their normalized names and email
    local parts (before the `@`) match. An email without a local part is never linked. The account id is the
    account's lowest ticket id.
    """
    email = fold("customeremail")
    local_part = F.substring_index(email, "@", 1)
    customers = t.ticket.groupBy(*CUSTOMER).agg(
        F.min("ticketid").alias("node"), F.count("*").alias("tickets")
    )
    # An email with a local part never starts with `@`, so the two kinds of match key cannot collide.
    match_keys = F.array(
        email, F.concat(F.lit("@"), local_part, F.lit("@"), fold("customername"))
    )
    customers = materialize(
        customers.withColumn("clues", F.when(F.instr(email, "@") > 1, match_keys))
    )

    # Link customers that share a match key to its lowest node, which connects them without generating all pairs.
    node_keys = customers.select(
        F.col("node").alias("a"), F.explode("clues").alias("clue")
    )
    shared_keys = (
        node_keys.groupBy("clue")
        .agg(F.min("a").alias("b"), F.count("*").alias("holders"))
        .where("holders > 1")
    )
    labelled = connected_components(
        customers, skew_join(node_keys, shared_keys, "clue").select("a", "b")
    )

    accounts = labelled.groupBy("component").agg(
        F.min("node").alias("account"), F.sum("tickets").alias("account_tickets")
    )
    return skew_join(labelled, accounts, "component").select(
        *CUSTOMER, "account", "account_tickets"
    )
