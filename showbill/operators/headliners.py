"""Headliners and their sales.

A gig's headliners are the acts with the latest start time, including ties, and its year is the year of that
start. Reports group by act name, so acts with the same name are merged unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showbill.distributed.groups import top_n_per_group
from showbill.distributed.numbering import number_rows
from showbill.functions.text import fold, year_or_total
from showbill.model import CUSTOMER, RUNNING_ORDER
from showbill.operators.schedule import (
    group_performances_by_gig,
    get_live_gigs,
    with_act_names,
)
from showbill.operators.seating import join_tickets_to_labels, sales_by_gig
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables, view


def get_headline_times(t: Tables) -> DataFrame:
    """Return each gig's latest performance start time and its year."""
    return (
        t.act_gig.groupBy("gigid")
        .agg(F.max("ontime").alias("ontime"))
        .withColumn("year", F.year("ontime"))
    )


def get_headline_acts(t: Tables, gigs: DataFrame | None = None) -> DataFrame:
    """Return `(gigid, actid, ontime, year)` for each headliner of the given gigs, or of all gigs by default."""
    headline_times = (
        get_headline_times(t)
        if gigs is None
        else get_headline_times(t).join(gigs, "gigid", "left_semi")
    )
    return (
        group_performances_by_gig(t)
        .join(
            t.act_gig.select("gigid", "actid", "ontime"),
            headline_times,
            also=["ontime"],
        )
        .distinct()
    )


@view
def live_headliners(t: Tables) -> DataFrame:
    """Return distinct `(gigid, actname, year)` rows for the headliners of live gigs."""
    return (
        with_act_names(t, get_headline_acts(t, get_live_gigs(t)))
        .select("gigid", "actname", "year")
        .distinct()
    )


def select_closing_act_ids(performances: DataFrame) -> DataFrame:
    """Return `(gigid, actid)` for the last performance in each lineup."""
    return performances.groupBy("gigid").agg(
        F.max(F.struct(*RUNNING_ORDER))["actid"].alias("actid")
    )


def get_closing_acts(t: Tables) -> DataFrame:
    """Return the closing act of each gig, breaking ties by longest duration, then highest act id."""
    return with_act_names(t, select_closing_act_ids(t.act_gig)).select(
        "gigid", "actid", "actname"
    )


def get_headliners(t: Tables) -> DataFrame:
    """Return the headliners of every gig, including cancelled gigs, and flag the closing act."""
    last_performance = F.max(F.struct(*RUNNING_ORDER))
    closing_acts = t.act_gig.groupBy("gigid").agg(
        last_performance["ontime"].alias("ontime"),
        last_performance["actid"].alias("closer"),
    )
    acts = with_act_names(
        t, group_performances_by_gig(t).join(t.act_gig, closing_acts, also=["ontime"])
    )
    by_name = acts.groupBy("gigid", "actname", "ontime", F.year("ontime").alias("year"))
    return by_name.agg(F.bool_or(F.col("actid") == F.col("closer")).alias("closing"))


def build_headliner_index(t: Tables) -> DataFrame:
    """Return all distinct headliner names, numbered alphabetically."""
    names = (
        t.act.join(get_headline_acts(t).select("actid").distinct(), "actid")
        .select("actname")
        .distinct()
    )
    return number_rows(names, ["actname"], "act_rank")


def headline_tickets(t: Tables) -> DataFrame:
    """Return one row per ticket and headliner for live gigs. A gig without sales has null ticket columns."""
    headliners = materialize(live_headliners(t))
    tickets = join_tickets_to_labels(t, headliners, *CUSTOMER)
    # Use an anti join and a union, since an outer join would prevent salting or splitting a skewed gig's tickets.
    without_sales = headliners.join(
        t.ticket.select("gigid").distinct(), "gigid", "left_anti"
    )
    return tickets.unionByName(without_sales, allowMissingColumns=True).select(
        *headliners.columns, "ticketid", *CUSTOMER
    )


def get_headline_years(t: Tables) -> DataFrame:
    """Return each year an act headlined a live gig, with its previous, first and last such years and their count."""
    act_window = Window.partitionBy("actname")
    return (
        live_headliners(t)
        .select("actname", "year")
        .distinct()
        .select(
            "actname",
            "year",
            F.lag("year").over(act_window.orderBy("year")).alias("previous_year"),
            F.min("year").over(act_window).alias("first_year"),
            F.max("year").over(act_window).alias("last_year"),
            F.count("*").over(act_window).alias("years"),
        )
    )


def get_previous_headline_years(t: Tables) -> DataFrame:
    """Return each headline year with the act's previous one, skipping inactive years."""
    return get_headline_years(t).select("actname", "year", "previous_year")


def summarize_headline_careers(t: Tables) -> DataFrame:
    """Return `(actname, first_year, last_year, years)` for each act that headlined a live gig."""
    return (
        live_headliners(t)
        .groupBy("actname")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count_distinct("year").alias("years"),
        )
    )


def count_headline_years(t: Tables) -> DataFrame:
    """Count the years in which each act headlined a live gig."""
    return summarize_headline_careers(t).select("actname", "years")


def get_headline_year_spans(t: Tables) -> DataFrame:
    """Return the first and last year in which each act headlined a live gig."""
    return summarize_headline_careers(t).select("actname", "first_year", "last_year")


def count_tickets_sold(t: Tables) -> DataFrame:
    """Count the tickets sold for each live gig with at least one sale."""
    sales = sales_by_gig(t).join(get_live_gigs(t), "gigid", "left_semi")
    return sales.select("gigid", F.col("sold").alias("ticket_sold"))


def compute_act_yearly_sales(t: Tables) -> DataFrame:
    """Return tickets sold per headliner and year, omitting years without sales."""
    headliner_sales = group_performances_by_gig(t).join(
        live_headliners(t), sales_by_gig(t)
    )
    return headliner_sales.groupBy("actname", "year").agg(
        F.sum("sold").alias("year_ticket_sold")
    )


def _rank_headliners_by_sales(t: Tables) -> DataFrame:
    """Return one row per headliner with `total`, `act_rank` and `years`, a small array of yearly sales."""
    act_totals = (
        compute_act_yearly_sales(t)
        .groupBy("actname")
        .agg(
            F.sum("year_ticket_sold").alias("total"),
            F.collect_list(F.struct("year", "year_ticket_sold")).alias("years"),
        )
    )
    return number_rows(act_totals, ["total", "actname"], "act_rank")


def compute_act_total_sales(t: Tables) -> DataFrame:
    """Return all-time tickets sold per headliner, ranked in ascending order of sales."""
    return _rank_headliners_by_sales(t).select("actname", "total", "act_rank")


def get_ranked_act_yearly_sales(t: Tables) -> DataFrame:
    """Return tickets sold per headliner and year, with the headliner's all-time rank."""
    return _rank_headliners_by_sales(t).select("actname", F.inline("years"), "act_rank")


def headline_sales(t: Tables) -> DataFrame:
    """Return each headliner's yearly ticket sales followed by a subtotal row, in ascending order of total sales."""
    subtotal = F.struct(
        F.lit(None).cast("int").alias("year"), F.col("total").alias("year_ticket_sold")
    )
    report = _rank_headliners_by_sales(t).select(
        "actname", F.inline(F.concat("years", F.array(subtotal))), "act_rank"
    )
    return report.orderBy("act_rank", F.asc_nulls_last("year")).withColumn(
        "year", year_or_total()
    )


def get_top_headliners_by_genre(t: Tables, top_n: int = 5) -> DataFrame:
    """Return the highest-grossing headliners per normalized genre and year, grouping acts by id rather than name."""
    headliner_sales = group_performances_by_gig(t).join(
        get_headline_acts(t, get_live_gigs(t)), sales_by_gig(t)
    )
    yearly_sales = headliner_sales.groupBy("actid", "year").agg(
        F.sum("income").alias("income"), F.sum("sold").alias("tickets")
    )
    yearly_sales = yearly_sales.join(
        t.act.select("actid", fold("genre").alias("genre")), "actid"
    )
    top_acts = top_n_per_group(
        yearly_sales,
        ["genre", "year"],
        [F.desc("income"), F.desc("tickets"), "actid"],
        top_n,
        "place",
    )
    return top_acts.select("genre", "year", "place", "actid", "income", "tickets")
