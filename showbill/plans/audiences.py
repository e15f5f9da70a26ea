"""Customer analytics jobs: regulars, identity resolution, cohorts and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showbill.operators import customers, overlap, regulars, sketches
from showbill.plans.targets import publish_table
from showbill.sources.tables import load_tables


def regular_customers(spark: SparkSession, source: str) -> DataFrame:
    """List each headliner's regulars: customers who bought tickets in every year that it headlined."""
    return regulars.regular_customers(load_tables(spark, source))


def qualified_regulars(spark: SparkSession, source: str) -> DataFrame:
    """List regular customers, excluding headliners that have none."""
    return regulars.get_qualified_regulars(load_tables(spark, source))


def regular_ticket_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets per regular customer, with a placeholder row for headliners that have no regulars."""
    return regulars.count_regular_tickets(load_tables(spark, source))


def lapsed_regulars(spark: SparkSession, source: str) -> DataFrame:
    """List the regulars who lapsed in each headliner's latest year, for a win-back campaign."""
    return regulars.find_lapsed_regulars(load_tables(spark, source))


def customer_years(spark: SparkSession, source: str) -> DataFrame:
    """List the years in which each customer bought tickets for each headliner."""
    return regulars.get_customer_years(load_tables(spark, source))


def customer_year_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the years in which each customer bought tickets for each headliner."""
    return regulars.count_customer_years(load_tables(spark, source))


def customer_namesakes(spark: SparkSession, source: str) -> DataFrame:
    """Find names shared by multiple customers in the same headliner's audience."""
    return regulars.find_ambiguous_customer_names(load_tables(spark, source))


def customer_directory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a customer table with each customer's spend, dates and favourite venue."""
    return publish_table(
        spark,
        target,
        "customers",
        customers.build_customer_directory(load_tables(spark, source)),
    )


def customer_identities(spark: SparkSession, source: str) -> DataFrame:
    """Resolve spelling variants, shared addresses and changed email domains into one account per customer."""
    return customers.customer_identities(load_tables(spark, source))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention in later years for each yearly cohort of new customers."""
    return customers.compute_cohort_retention(load_tables(spark, source))


def venue_audience_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Measure how many customers each pair of venues shares."""
    return overlap.compute_venue_audience_overlap(load_tables(spark, source))


def similar_audiences(spark: SparkSession, source: str) -> DataFrame:
    """Find headliners with high audience overlap, as candidates for a joint line-up."""
    return overlap.similar_audiences(load_tables(spark, source))


def approx_audience_sizes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct customers per headliner, and publish yearly sketches that can be merged over any year range."""
    yearly_sketches = sketches.audience_sketches(load_tables(spark, source))
    return sketches.estimate_audience_sizes(
        publish_table(spark, target, "audience_sketches", yearly_sketches)
    )


def approx_spend_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of yearly customer spend."""
    return sketches.estimate_spend_quantiles(load_tables(spark, source))


def heavy_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Find emails that account for at least 0.1% of all tickets, such as those of resellers."""
    return sketches.find_heavy_buyers(load_tables(spark, source))
