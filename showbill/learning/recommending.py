"""Recommend headliners using item-based collaborative filtering.

Two acts are linked if a customer's first purchases for them are consecutive. Counting only these transitions
keeps the cost linear even for bulk buyers such as a box office. Each customer's transitions are weighted by the
inverse of their act count, so resellers have little influence. Acts are identified throughout by popularity rank,
which also breaks ties and provides the fallback for short recommendation lists.

A candidate's score is its strongest link to any act in the customer's history. Results are exact, but each act's
links are only scanned, by descending score, until they yield enough unseen acts. Most customers are resolved from
each act's top links, joined as a single array. The rest fall back to a row-level scan of the links.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution, top_n_per_group
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import group_total, lowest, row_number, lag
from showbill.distributed.numbering import number_rows
from showbill.functions.exact import ceil_div
from showbill.learning.gigs import is_past
from showbill.model import CUSTOMER
from showbill.operators.headliners import get_headline_acts
from showbill.operators.schedule import group_performances_by_gig, get_live_gigs
from showbill.operators.seating import join_tickets_to_labels, sales_by_gig
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables

# Weights are fixed-point integers (millionths), so sums and ties do not depend on the order of addition.
_SCORE_SCALE = 1_000_000

# A customer's candidate scores are aggregated in one shard per this many acts in their history.
_ACTS_PER_SHARD = 1000

# Each link is packed into a bigint that sorts by descending score: the negated score above this many act bits.
_ACT_BITS = 40


def recommend_acts(tables: Tables, cutoff: date, top_k: int = 5) -> DataFrame:
    """Recommend `top_k` unseen headliners to each past customer, based on live gigs before the cutoff."""
    headliners = materialize(
        group_performances_by_gig(tables).join(
            get_headline_acts(tables, get_live_gigs(tables).where(is_past(cutoff))),
            sales_by_gig(tables),
        )
    )
    sales = headliners.groupBy("actid").agg(F.sum("sold").alias("sold"))
    popularity_ranks = number_rows(sales, [F.desc("sold"), "actid"], "act").drop("sold")

    history = materialize(
        _build_purchase_history(
            tables,
            tables.groups("act_gig", "actid")
            .join(headliners, popularity_ranks)
            .select("gigid", "act"),
        )
    )
    top_acts = top_unseen_acts(history, _build_act_links(history), top_k)
    customers = history.where(F.col("turn") == 1).select("customer", *CUSTOMER)
    recommendations = skew_join(top_acts, popularity_ranks, "act").join(
        customers, "customer"
    )
    return recommendations.select(*CUSTOMER, F.col("choice").cast("int"), "actid")


def top_unseen_acts(history: DataFrame, links: DataFrame, top_k: int) -> DataFrame:
    """Return the top unseen acts as `(customer, choice, act)`. Fallback `act` ranks may exceed the number of acts."""
    links = materialize(links)
    shortlists = materialize(
        _build_shortlists(
            history.where(F.col("reach") <= _ACTS_PER_SHARD), links, top_k
        )
    )
    is_full = F.size("acts") == top_k
    resolved = shortlists.where(is_full).select(
        "customer", F.posexplode("acts").alias("index", "act")
    )

    heavy_customers = history.where(
        (F.col("reach") > _ACTS_PER_SHARD) & (F.col("turn") == 1)
    )
    unresolved = (
        shortlists.where(~is_full)
        .select("customer")
        .union(heavy_customers.select("customer"))
    )
    unresolved_history = history.select("customer", "reach", "turn", "act")
    unresolved_history = materialize(
        skew_join(unresolved_history, materialize(unresolved), "customer", "left_semi")
    )
    ranked = _rank_candidates(
        _score_candidates(
            unresolved_history,
            top_unseen_links(unresolved_history, links, top_k),
            top_k,
        ),
        top_k,
    )
    resolved = resolved.select("customer", (F.col("index") + 1).alias("choice"), "act")
    return resolved.union(ranked.select(resolved.columns))


def _build_shortlists(history: DataFrame, links: DataFrame, top_k: int) -> DataFrame:
    """Return `(customer, acts)` with up to `top_k` unseen acts that can be ranked from each act's top links alone.

    No omitted link outranks the last entry of its truncated list, so the ranking is exact down to the strongest
    of those last entries (`horizon`).
    """
    depth = 2 * top_k
    packed = links.select(
        "act",
        (F.shiftleft(-F.col("score"), _ACT_BITS) + F.col("neighbour")).alias("link"),
    )
    top_links = (
        top_n_per_group(packed, ["act"], ["link"], depth, "rank")
        .groupBy("act")
        .agg(F.sort_array(F.collect_list("link")).alias("head"))
    )
    candidates = skew_join(
        history.select("customer", "act"), top_links, "act", "left"
    ).repartition("customer")
    customer_links = candidates.groupBy("customer").agg(
        F.collect_list("act").alias("known"),
        F.sort_array(F.flatten(F.collect_list("head"))).alias("links"),
        F.min(F.get("head", depth - 1)).alias("horizon"),
    )

    def unpack_neighbours(packed_links: Column) -> Column:
        return F.transform(packed_links, lambda link: link.bitwiseAND(2**_ACT_BITS - 1))

    exact_prefix = unpack_neighbours(
        F.filter("links", lambda link: link <= F.col("horizon"))
    )
    popular_acts = F.sequence(F.lit(1).cast("long"), F.size("known") + top_k)
    ranking = F.when(
        F.col("horizon").isNull(),
        F.concat(unpack_neighbours(F.col("links")), popular_acts),
    ).otherwise(exact_prefix)
    return customer_links.select(
        "customer", F.slice(F.array_except(ranking, "known"), 1, top_k).alias("acts")
    )


def _build_purchase_history(tables: Tables, gig_acts: DataFrame) -> DataFrame:
    """Return each customer's acts with first-purchase order (`turn`), prior act (`came_from`) and count (`reach`).

    `customer` is their first ticketid, used as a surrogate key for name and email in downstream shuffles.
    """
    tickets = join_tickets_to_labels(tables, gig_acts, *CUSTOMER)
    first_purchases = tickets.groupBy(*CUSTOMER, "act").agg(
        F.min("ticketid").alias("ticketid")
    )
    return tables.groups("ticket", *CUSTOMER).running(
        first_purchases,
        ["ticketid", "act"],
        customer=lowest("ticketid"),
        turn=row_number(),
        came_from=lag("act"),
        reach=group_total(F.lit(1)),
    )


def _build_act_links(history: DataFrame) -> DataFrame:
    """Return `(act, neighbour, score)` similarity links, with each act's total score normalised to `_SCORE_SCALE`."""
    symmetric_pairs = F.array(
        F.struct("act", F.col("came_from").alias("neighbour")),
        F.struct(F.col("came_from").alias("act"), F.col("act").alias("neighbour")),
    )
    transitions = history.dropna(subset="came_from").select(
        F.inline(symmetric_pairs), "reach"
    )
    weights = transitions.groupBy("act", "neighbour").agg(
        F.sum(ceil_div(F.lit(_SCORE_SCALE), F.col("reach"))).alias("votes")
    )
    totals = weights.groupBy("act").agg(F.sum("votes").alias("total"))
    score = F.ceil(F.col("votes") / F.col("total") * _SCORE_SCALE).alias("score")
    return skew_join(weights, totals, "act").select("act", "neighbour", score)


def top_unseen_links(history: DataFrame, links: DataFrame, top_k: int) -> DataFrame:
    """Return at least the `top_k` strongest links to unseen acts for each act in a customer's history.

    Each iteration scans eight times deeper into the ranked links, but only for acts that still need candidates.
    """
    links = materialize(links)
    order = [-F.col("score"), "neighbour"]
    ranked = materialize(
        KeyDistribution.of(links, "act").running(
            links, order, rank=row_number(), degree=group_total(F.lit(1))
        )
    )
    seen_acts = history.select("customer", F.col("act").alias("neighbour"))
    pending = history.select("customer", "reach", "act", F.lit(top_k).alias("wanted"))
    results = []
    depth = 0
    while not results or not pending.isEmpty():
        start = depth + 1
        depth = max(2 * top_k, 8 * depth)
        candidates = skew_join(
            pending, ranked.where(F.col("rank").between(start, depth)), "act"
        )
        flagged = materialize(
            candidates.join(
                seen_acts.withColumn("known", F.lit(True)), seen_acts.columns, "left"
            )
        )
        results.append(flagged.where(F.col("known").isNull()))
        partially_scanned = flagged.where(F.col("degree") > depth).groupBy(
            "customer", "reach", "act"
        )
        num_needed = F.max("wanted") - F.count_if(F.col("known").isNull())
        pending = materialize(
            partially_scanned.agg(num_needed.alias("wanted")).where(F.col("wanted") > 0)
        )
    return reduce(DataFrame.unionByName, results).select(
        "customer", "reach", F.col("neighbour").alias("act"), "score"
    )


def _score_candidates(
    history: DataFrame, similar_acts: DataFrame, top_k: int
) -> DataFrame:
    """Union the scored similar acts with popular fallback acts (score 0) and already seen acts (null score)."""
    customer_cols = ["customer", "reach"]
    # The reach + top_k most popular acts always include enough unseen ones. Each row generates part of that range.
    position = F.col("turn")
    fallback_ranks = F.sequence(
        position,
        F.when(position == F.col("reach"), position + top_k).otherwise(position),
    )
    popular_acts = history.select(
        *customer_cols, F.explode(fallback_ranks).alias("act"), F.lit(0).alias("score")
    )
    return similar_acts.unionByName(popular_acts).unionByName(
        history.select(*customer_cols, "act"), allowMissingColumns=True
    )


def _rank_candidates(candidates: DataFrame, top_k: int) -> DataFrame:
    """Rank unseen acts. Aggregation and a per-shard top-k share one shuffle, so only top rows are shuffled again."""
    shard_keys = ["customer", "shard"]
    sharded = candidates.withColumn(
        "shard", F.col("act") % ceil_div(F.col("reach"), _ACTS_PER_SHARD)
    ).repartition(*shard_keys)
    scores = sharded.groupBy(*shard_keys, "act").agg(
        F.max("score").alias("score"),
        F.bool_and(F.col("score").isNotNull()).alias("is_new"),
    )
    order = [F.desc("score"), "act"]
    return top_n_per_group(
        top_n_per_group(scores.where("is_new"), shard_keys, order, top_k, "choice"),
        ["customer"],
        order,
        top_k,
        "choice",
    )
