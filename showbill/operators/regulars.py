"""Customer reports per headliner: regulars, lapsed regulars and ambiguous customer names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import row_number
from showbill.functions.text import fold
from showbill.model import CUSTOMER
from showbill.operators.headliners import summarize_headline_careers, live_headliners
from showbill.operators.seating import join_tickets_to_labels
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

# Placeholder customer name for a headliner with no regulars.
NO_REGULARS = "[None]"


def get_customer_years(t: Tables) -> DataFrame:
    """Return the distinct combinations of headliner, customer and gig year with a ticket purchase."""
    return (
        join_tickets_to_labels(t, live_headliners(t), *CUSTOMER)
        .select("actname", *CUSTOMER, "year")
        .distinct()
    )


def _count_distinct_years(labels: DataFrame) -> Column:
    """Build a distinct count of years, using a bitmask to avoid a second shuffle if the range fits in 64 bits."""
    min_year, max_year = labels.agg(F.min("year"), F.max("year")).first()
    if min_year is None or max_year - min_year >= 64:
        return F.count_distinct("year")
    year_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.col("year") - min_year
    )
    return F.bit_count(F.bit_or(year_bit)).cast("long")


def _aggregate_customer_purchases(t: Tables, labels: DataFrame) -> DataFrame:
    """Aggregate purchases by headliner and customer. Extra columns in `labels` must depend only on the act name."""
    labels = materialize(labels)
    act_columns = [
        column for column in labels.columns if column not in ("gigid", "year")
    ]
    return (
        join_tickets_to_labels(t, labels, "cost", *CUSTOMER)
        .groupBy(*act_columns, *CUSTOMER)
        .agg(
            _count_distinct_years(labels).alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("tickets"),
            F.sum("cost").alias("spend"),
        )
    )


def _get_headliners_with_careers(t: Tables) -> DataFrame:
    """Join career statistics at gig level, which avoids joining the far larger customer data by act."""
    careers = summarize_headline_careers(t).select(
        "actname",
        F.col("years").alias("career_years"),
        F.col("last_year").alias("career_end"),
    )
    return skew_join(live_headliners(t), careers, "actname")


def count_customer_years(t: Tables) -> DataFrame:
    """Return the distinct year count and the first and last year for each headliner and customer."""
    return _aggregate_customer_purchases(t, live_headliners(t)).drop("tickets", "spend")


def _find_regulars(t: Tables, labels: DataFrame) -> DataFrame:
    is_regular = F.col("years") == F.col("career_years")
    return (
        _aggregate_customer_purchases(t, labels)
        .where(is_regular)
        .select("actname", *CUSTOMER, "tickets")
    )


def get_qualified_regulars(t: Tables) -> DataFrame:
    """Return customers who bought tickets for an act in every year it headlined, with their ticket counts."""
    return _find_regulars(t, _get_headliners_with_careers(t))


def _rank_regulars(t: Tables) -> DataFrame:
    """Rank each headliner's regulars by ticket count. A placeholder row sorts last and is kept only if there are none."""
    labels = materialize(_get_headliners_with_careers(t))
    placeholders = (
        labels.select("actname")
        .distinct()
        .select(
            "actname",
            F.lit(NO_REGULARS).alias("customername"),
            F.lit(0).alias("tickets"),
        )
    )
    regulars = materialize(
        _find_regulars(t, labels).unionByName(placeholders, allowMissingColumns=True)
    )
    distribution = KeyDistribution.of(regulars, "actname")
    ranked = distribution.running(
        distribution.laid_out_in_order(regulars),
        [-F.col("tickets"), *CUSTOMER],
        place=row_number(),
    )
    return ranked.where((F.col("tickets") > 0) | (F.col("place") == 1)).select(
        "actname", "place", *CUSTOMER, "tickets"
    )


def count_regular_tickets(t: Tables) -> DataFrame:
    """Return the regulars' ticket counts, with a placeholder row for each headliner that has no regulars."""
    return _rank_regulars(t).drop("place")


def regular_customers(t: Tables) -> DataFrame:
    """Return each headliner's regulars, ordered by descending ticket count."""
    return _rank_regulars(t).orderBy("actname", "place")


def find_lapsed_regulars(t: Tables, min_career_years: int = 3) -> DataFrame:
    """Return customers who missed only the latest headline year of an act with at least `min_career_years`."""
    established_headliners = _get_headliners_with_careers(t).where(
        F.col("career_years") >= min_career_years
    )
    is_lapsed = (F.col("years") == F.col("career_years") - 1) & (
        F.col("last_year") < F.col("career_end")
    )
    return (
        _aggregate_customer_purchases(t, established_headliners)
        .where(is_lapsed)
        .select(
            "actname",
            *CUSTOMER,
            F.col("career_end").alias("missed_year"),
            "tickets",
            "spend",
        )
    )


def find_ambiguous_customer_names(t: Tables) -> DataFrame:
    """Return customer names that map to multiple emails within a headliner's audience."""
    tickets = join_tickets_to_labels(t, live_headliners(t), *CUSTOMER)
    tickets_per_email = tickets.groupBy(
        "actname", "customername", fold("customeremail")
    ).count()
    name_stats = tickets_per_email.groupBy("actname", "customername").agg(
        F.count("*").alias("emails"),
        F.sum("count").alias("tickets"),
        F.max("count").alias("top_tickets"),
    )
    return name_stats.where(F.col("emails") > 1)
