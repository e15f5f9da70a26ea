"""Graph analysis of acts, connected by appearing at the same live gigs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.components import connected_components
from showbill.distributed.joins import skew_join
from showbill.distributed.measures import group_total
from showbill.distributed.pagerank import pagerank
from showbill.functions.exact import or_zero
from showbill.operators.headliners import select_closing_act_ids
from showbill.operators.schedule import group_performances_by_gig, get_live_gigs
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def _build_support_edges(t: Tables) -> DataFrame:
    """Return `(gigid, actid, closer)` edges from each support act of a live gig to its closing act."""
    closing_acts = (
        select_closing_act_ids(t.act_gig)
        .withColumnRenamed("actid", "closer")
        .join(get_live_gigs(t), "gigid", "left_semi")
    )
    acts = group_performances_by_gig(t).join(
        t.act_gig.select("gigid", "actid"), closing_acts
    )
    return acts.where(F.col("actid") != F.col("closer"))


def find_act_circuits(t: Tables) -> DataFrame:
    """Return each act's circuit: its connected component over shared line-ups, identified by the lowest actid."""
    # Linking each act to its gig's closing act connects the whole line-up with one edge per act.
    edges = _build_support_edges(t).select(
        F.col("actid").alias("a"), F.col("closer").alias("b")
    )
    components = connected_components(t.act.select(F.col("actid").alias("node")), edges)
    circuits = components.groupBy("component").agg(
        F.min("node").alias("circuit"), F.count("*").alias("circuit_acts")
    )
    return skew_join(components, circuits, "component").select(
        F.col("node").alias("actid"), "circuit", "circuit_acts"
    )


def compute_act_pagerank(
    t: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over edges from support acts to closing acts, weighted by the number of gigs."""
    weights = (
        _build_support_edges(t)
        .groupBy("actid", "closer")
        .agg(F.count_distinct("gigid").alias("gigs"))
    )
    weights = t.groups("act_gig", "actid").running(
        weights, ["closer"], all_gigs=group_total("gigs")
    )
    normalized_weight = F.col("gigs") / F.col("all_gigs")
    edges = materialize(
        weights.select("actid", "closer", normalized_weight).toDF(
            "source", "node", "share"
        )
    )

    scores = pagerank(
        t.act.select(F.col("actid").alias("node")), edges, iterations, damping
    )
    in_degrees = edges.groupBy("node").agg(F.count("*").alias("supporters"))
    return scores.join(in_degrees, "node", "left").select(
        F.col("node").alias("actid"),
        F.col("score").alias("prestige"),
        or_zero("supporters"),
    )
