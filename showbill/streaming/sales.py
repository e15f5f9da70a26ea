"""Live dashboards over the ticket sales stream. The other tables are treated as static while a stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showbill.functions.exact import ceil_div
from showbill.model import CUSTOMER
from showbill.operators.finance import compute_gig_costs
from showbill.operators.headliners import live_headliners
from showbill.operators.lookups import get_adult_prices
from showbill.operators.schedule import get_live_gigs
from showbill.operators.seating import join_tickets_to_labels
from showbill.sources.scratch import materialize
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables
from showbill.streaming.sink import (
    Output,
    Update,
    seed,
    start_applying,
    start_upserting,
)

BREAK_EVEN_BOARD = Output(
    "break_even_board",
    "gigid long, sold long, income long, outstanding long, still_to_sell long",
    keys=("gigid",),
)
HEADLINE_BOARD = Output(
    "headline_board",
    "actname string, year int, tickets long, income long, customers long",
    keys=("actname", "year"),
    indexed_by="actname",
)
_AUDIENCES = Output(
    "headline_audiences",
    "actname string, year int, customername string, customeremail string",
    indexed_by="customeremail",
)


def start_break_even_board(
    t: Tables, tickets: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks in `BREAK_EVEN_BOARD` the adult tickets each live gig still needs to break even."""
    gig_costs = materialize(
        compute_gig_costs(t, get_live_gigs(t)).join(
            get_adult_prices(t), "gigid", "left"
        )
    )

    def add_break_even_columns(gigs: DataFrame) -> DataFrame:
        outstanding = F.greatest(F.col("total_cost") - F.col("income"), F.lit(0))
        tickets_needed = ceil_div(outstanding, F.col("adult_price"))
        return gigs.withColumns(
            {"outstanding": outstanding, "still_to_sell": tickets_needed}
        )

    initial_sales = gig_costs.withColumns({"sold": F.lit(0), "income": F.lit(0)})
    seed(
        tickets.sparkSession,
        target,
        lambda: Update({BREAK_EVEN_BOARD: add_break_even_columns(initial_sales)}),
    )
    sales = tickets.groupBy("gigid").agg(
        F.count("*").alias("sold"), F.sum("cost").alias("income")
    )
    return start_upserting(
        sales,
        target,
        BREAK_EVEN_BOARD,
        every,
        lambda updates: add_break_even_columns(updates.join(gig_costs, "gigid")),
    )


def start_headline_board(
    t: Tables, tickets: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks tickets, income and distinct customers per headliner and year in `HEADLINE_BOARD`.

    The customer count is exact and is incremented for each new customer. Spark's streaming `dropDuplicates` could
    detect those, but would shuffle all of a box office's tickets for a gig to one task. Instead, each batch is
    pre-aggregated by customer and then joined with a table of previously seen customers.
    """
    headliners = materialize(live_headliners(t))
    board_keys = list(HEADLINE_BOARD.keys)
    customer_keys = [*HEADLINE_BOARD.keys, *CUSTOMER]

    def process_batch(batch: DataFrame, snapshot: Snapshot) -> Update:
        customer_sales = join_tickets_to_labels(
            t.replace(ticket=batch), headliners, "cost", *CUSTOMER
        ).groupBy(customer_keys)
        customer_sales = customer_sales.agg(
            F.count("*").alias("tickets"), F.sum("cost").alias("income")
        )
        affected_keys = (
            headliners.join(batch.select("gigid").distinct(), "gigid")
            .select(board_keys)
            .distinct()
        )
        seen_customers = _AUDIENCES.read(
            snapshot, only=batch.select("customeremail").distinct()
        ).withColumn("customers", F.lit(0))
        customer_sales = materialize(
            customer_sales.join(seen_customers, customer_keys, "left").fillna(
                {"customers": 1}
            )
        )

        prior_totals = HEADLINE_BOARD.read(snapshot, only=affected_keys)
        sums = [
            F.sum(column).alias(column) for column in ("tickets", "income", "customers")
        ]
        totals = (
            customer_sales.drop(*CUSTOMER)
            .unionByName(prior_totals)
            .groupBy(board_keys)
            .agg(*sums)
        )
        return Update(
            {
                HEADLINE_BOARD: totals,
                _AUDIENCES: customer_sales.where(F.col("customers") == 1),
            }
        )

    return start_applying(tickets, target, process_batch, every)
