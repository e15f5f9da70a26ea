"""Act analytics jobs: headliners, ticket sales and network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from showbill.operators import headliners as headlining
from showbill.operators import networks
from showbill.sources.tables import load_tables


def headline_sales(spark: SparkSession, source: str) -> DataFrame:
    """Report tickets sold per headliner and year, with a total per act, in ascending order of total sales."""
    return headlining.headline_sales(load_tables(spark, source))


def headliners(spark: SparkSession, source: str) -> DataFrame:
    """List each gig's headliners and flag the closing act."""
    return headlining.get_headliners(load_tables(spark, source))


def headline_time(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest performance start time in each gig, with its year."""
    return headlining.get_headline_times(load_tables(spark, source))


def closing_act(spark: SparkSession, source: str) -> DataFrame:
    """Return the single closing act of each gig."""
    return headlining.get_closing_acts(load_tables(spark, source))


def headliner_index(spark: SparkSession, source: str) -> DataFrame:
    """Number all headliners alphabetically."""
    return headlining.build_headliner_index(load_tables(spark, source))


def headline_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Label every ticket of a live gig with its headliner and year."""
    return headlining.headline_tickets(load_tables(spark, source))


def headline_years(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per act and year in which it headlined."""
    return headlining.get_headline_years(load_tables(spark, source))


def previous_headline_year(spark: SparkSession, source: str) -> DataFrame:
    """Pair each headline year with the act's previous headline year."""
    return headlining.get_previous_headline_years(load_tables(spark, source))


def headline_year_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the years in which each act headlined."""
    return headlining.count_headline_years(load_tables(spark, source))


def headline_year_span(spark: SparkSession, source: str) -> DataFrame:
    """Return the first and last year in which each act headlined."""
    return headlining.get_headline_year_spans(load_tables(spark, source))


def tickets_sold(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets sold for each live gig that has sales."""
    return headlining.count_tickets_sold(load_tables(spark, source))


def act_year_sales(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets per headliner and year."""
    return headlining.compute_act_yearly_sales(load_tables(spark, source))


def act_total_sales(spark: SparkSession, source: str) -> DataFrame:
    """Rank headliners by all-time tickets sold, in ascending order."""
    return headlining.compute_act_total_sales(load_tables(spark, source))


def ranked_act_year_sales(spark: SparkSession, source: str) -> DataFrame:
    """Count tickets per headliner and year, and include the headliner's all-time rank."""
    return headlining.get_ranked_act_yearly_sales(load_tables(spark, source))


def top_headliners_by_genre(spark: SparkSession, source: str) -> DataFrame:
    """Return the five highest-grossing headliners per genre and year."""
    return headlining.get_top_headliners_by_genre(load_tables(spark, source))


def act_circuits(spark: SparkSession, source: str) -> DataFrame:
    """Group acts into circuits: connected components of acts linked by shared line-ups."""
    return networks.find_act_circuits(load_tables(spark, source))


def act_prestige(spark: SparkSession, source: str) -> DataFrame:
    """Score acts with PageRank, based on which acts open for them."""
    return networks.compute_act_pagerank(load_tables(spark, source))
