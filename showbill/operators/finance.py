"""Gig costs, income and break-even analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import group_total, row_number, total
from showbill.functions.exact import ceil_div, or_zero
from showbill.functions.rules import is_live
from showbill.functions.text import year_or_total
from showbill.model import ADULT, STORED_TABLES
from showbill.operators.headliners import get_headline_times
from showbill.operators.lookups import get_list_prices, resolve_venues
from showbill.operators.schedule import group_performances_by_gig, get_live_gigs
from showbill.operators.seating import sales_by_gig, with_sales, with_venues
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def sum_act_fees(t: Tables) -> DataFrame:
    """Sum the agreed fees for each gig with a lineup. An act that plays twice is paid twice."""
    return t.act_gig.groupBy("gigid").agg(F.sum("actfee").alias("total_act_fee"))


def get_venue_costs(t: Tables) -> DataFrame:
    """Return the hire cost of each gig with a known venue."""
    return with_venues(t, t.gig).select("gigid", "hirecost")


def compute_ticket_income(t: Tables) -> DataFrame:
    """Return the ticket income of every gig, or 0 if it has no sales."""
    return with_sales(t, t.gig).select(
        "gigid", F.col("income").alias("total_ticket_income")
    )


def compute_gig_costs(t: Tables, gigs: DataFrame) -> DataFrame:
    """Return act fees, hire cost and total cost for the given gigs that have a known venue and a lineup."""
    gig_costs = with_venues(t, gigs).join(sum_act_fees(t), "gigid")
    total_cost = F.col("total_act_fee") + F.col("hirecost")
    return gig_costs.select(
        "gigid", "total_act_fee", "hirecost", total_cost.alias("total_cost")
    )


def compute_gig_balances(t: Tables) -> DataFrame:
    """Return each gig's costs, income and unrecovered cost, which is negative for a profitable gig."""
    costs = compute_gig_costs(t, t.gig)
    return with_sales(t, costs).select(
        *costs.columns,
        F.col("income").alias("total_ticket_income"),
        (F.col("total_cost") - F.col("income")).alias("cost_to_reimburse"),
    )


def tickets_to_sell(t: Tables) -> DataFrame:
    """Return the additional tickets each gig needs to break even at each listed adult price; null for a price of 0."""
    adult_prices = t.gig_ticket.where(F.col("pricetype") == ADULT)
    priced_balances = t.groups("gig_ticket", "gigid").join(
        adult_prices, compute_gig_balances(t)
    )
    report = priced_balances.select(
        "gigid",
        "cost_to_reimburse",
        F.col("cost").alias("adult_ticket_price"),
        ceil_div(F.col("cost_to_reimburse"), F.col("cost")).alias(
            "adult_ticket_to_sell"
        ),
    )
    # The extra sort keys let Spark split a gig with very many price rows across partitions.
    return report.orderBy("gigid", "adult_ticket_price", F.spark_partition_id())


def average_ticket_price(t: Tables) -> DataFrame:
    """Return one row with the income, ticket count and mean price across live gigs, including free tickets."""
    sales = sales_by_gig(t).join(get_live_gigs(t), "gigid", "left_semi")
    totals = sales.agg(
        or_zero(F.sum("income")).alias("income"),
        or_zero(F.sum("sold")).alias("tickets"),
    )
    return totals.withColumn("average_price", F.try_divide("income", "tickets"))


def break_even_ticket(t: Tables) -> DataFrame:
    """Return the ticket at which each live gig broke even and its position in sales order, or nulls if it never did."""
    costs = compute_gig_costs(t, get_live_gigs(t)).select("gigid", "total_cost")
    running_sales = t.groups("ticket", "gigid").running(
        t.ticket.select("gigid", "ticketid", "cost"),
        ["ticketid"],
        beside=costs,
        takings=total("cost"),
        turn=row_number(),
    )
    sales_covering_cost = running_sales.where(F.col("takings") >= F.col("total_cost"))
    break_even = sales_covering_cost.groupBy("gigid").agg(
        F.min("ticketid").alias("ticketid"), F.min("turn").alias("tickets_needed")
    )
    return costs.join(break_even, "gigid", "left")


def reconcile_ticket_prices(t: Tables) -> DataFrame:
    """Return tickets that do not match the price list or were not refunded for a cancelled gig.

    Each distinct gig, price type and cost is validated once, so the ticket table is joined only once.
    """
    price_keys = ["gigid", "pricetype", "cost"]
    sale_prices = skew_join(
        t.ticket.select(price_keys).distinct(),
        t.gig.select("gigid", "gigstatus"),
        "gigid",
        "left",
    )
    sale_prices = skew_join(
        sale_prices, get_list_prices(t), ["gigid", "pricetype"], "left"
    )
    sale_prices = sale_prices.join(
        t.gig_ticket.distinct().withColumn("listed", F.lit(True)), price_keys, "left"
    )
    finding = (
        F.when(F.col("gigstatus").isNull(), outcomes.GIG_NOT_FOUND)
        .when(~is_live(), F.when(F.col("cost") != 0, outcomes.NOT_REFUNDED))
        .when(F.col("list_price").isNull(), outcomes.PRICETYPE_NOT_FOUND)
        .when(F.col("listed").isNull(), outcomes.PRICE_DIFFERS)
    )
    findings = sale_prices.select(
        *price_keys, finding.alias("finding"), "list_price"
    ).dropna(subset="finding")
    flagged_tickets = t.groups("ticket", *price_keys).join(
        t.ticket.select("ticketid", *price_keys), materialize(findings)
    )
    return flagged_tickets.select("ticketid", "gigid", "finding", "cost", "list_price")


def venue_year_results(t: Tables) -> DataFrame:
    """Return each venue's yearly and total results from live gigs, with the year-over-year change in profit."""
    gigs = with_sales(t, with_venues(t, t.gig)).join(sum_act_fees(t), "gigid", "left")
    metrics = {
        "tickets": F.col("sold"),
        "income": F.col("income"),
        "total_cost": F.col("hirecost") + or_zero("total_act_fee"),
    }
    results = (
        gigs.withColumn("year", F.year("gigdate"))
        .groupingSets([["venueid", "year"], ["venueid"]], "venueid", "year")
        .agg(
            F.count_if(is_live()).alias("gigs"),
            F.count_if(~is_live()).alias("cancelled"),
            *[
                F.sum(F.when(is_live(), metric).otherwise(0)).alias(name)
                for name, metric in metrics.items()
            ],
        )
        .withColumn("profit", F.col("income") - F.col("total_cost"))
    )
    venue_window = Window.partitionBy("venueid").orderBy("year")
    profit_change = F.when(
        F.lag("year").over(venue_window) == F.col("year") - 1,
        F.col("profit") - F.lag("profit").over(venue_window),
    )
    return results.withColumn("profit_change", profit_change).withColumn(
        "year", year_or_total()
    )


def act_earnings(t: Tables) -> DataFrame:
    """Return each act's earnings from live gigs, compared with its standard fee, and its exact median pay per gig."""
    headline_times = (
        get_headline_times(t)
        .join(get_live_gigs(t), "gigid", "left_semi")
        .select("gigid", F.col("ontime").alias("finale"))
    )
    engagements = t.act_gig.groupBy("gigid", "actid").agg(
        F.sum("actfee").alias("pay"), F.max("ontime").alias("last_on")
    )
    engagements = group_performances_by_gig(t).join(engagements, headline_times)

    # Spark's `median` would collect all of an act's pay values in one task, so rank them and use the middle rows.
    by_act = t.groups("act_gig", "actid")
    engagements = by_act.join(engagements, t.act.select("actid", "standardfee"))
    ranked = by_act.running(
        engagements, ["pay"], turn=row_number(), turns=group_total(F.lit(1))
    )
    is_median_row = F.abs(2 * F.col("turn") - F.col("turns") - 1) <= 1
    earnings = ranked.groupBy("actid").agg(
        F.count("*").alias("gigs"),
        F.count_if(F.col("last_on") == F.col("finale")).alias("headline_gigs"),
        F.sum("pay").alias("fees"),
        F.count_if(F.col("pay") < F.col("standardfee")).alias("below_standard"),
        F.avg(F.when(is_median_row, F.col("pay"))).alias("median_pay"),
    )
    all_acts = t.act.select("actid").join(earnings, "actid", "left")
    return all_acts.fillna(0, ["gigs", "headline_gigs", "fees", "below_standard"])


def quote_gig_requests(t: Tables, requests: DataFrame) -> DataFrame:
    """For each request with computable costs, return the adult tickets needed to break even and whether they fit the venue."""
    fee_field = STORED_TABLES["act_gig"]["actfee"]
    has_valid_fees = (F.size("lineup") > 0) & F.forall(
        "lineup", lambda entry: fee_field.accepts(entry["actfee"])
    )
    total_fees = F.aggregate(
        "lineup", F.lit(0).cast("long"), lambda acc, entry: acc + entry["actfee"]
    )
    request_fees = requests.where(has_valid_fees).select(
        "seq", "venuename", "adult_price", total_fees.alias("fees")
    )
    total_cost = F.col("fees") + F.col("hirecost")
    tickets_required = ceil_div(total_cost, F.col("adult_price"))
    return (
        resolve_venues(t, request_fees)
        .dropna(subset="venueid")
        .select(
            "seq",
            "venueid",
            total_cost.alias("total_cost"),
            tickets_required.alias("tickets_required"),
            (tickets_required <= F.col("capacity")).alias("fits"),
        )
    )
