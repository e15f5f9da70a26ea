"""PageRank implemented with joins and aggregations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showbill.distributed.groups import KeyDistribution
from showbill.sources.scratch import materialize

# Number of propagation steps batched into one query, which lets them reuse one shuffle of the edges.
_STEPS_PER_QUERY = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Add a PageRank `score` to `nodes(node, ...)`, running `iterations` iterations from a uniform distribution.

    `edges(source, node, share)` should be materialized, with each source's shares summing to 1. Dangling nodes
    distribute their score evenly across all nodes.

    Each iteration adds a uniform teleport term that depends on a global sum, and computing that sum would
    require a separate job per iteration. Because the update is linear, unit mass is instead propagated from
    every node with no global aggregation, and the final score is a weighted sum over the propagation steps.
    """
    node_count = nodes.count()
    if node_count == 0 or iterations == 0:
        return nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    mass_df = _propagate_mass(edges, iterations, damping)
    mass_by_step = dict(mass_df.groupBy("step").agg(F.sum("mass")).collect())

    # teleport_terms[k] is the uniform term added k iterations ago to bring the sum of the scores back to 1.
    teleport_terms = [1 / node_count]
    for _ in range(iterations):
        propagated_mass = sum(
            term * mass_by_step.get(k + 1, 0.0) for k, term in enumerate(teleport_terms)
        )
        teleport_terms.insert(0, (1 - propagated_mass) / node_count)

    contributions = mass_df.groupBy("node").agg(
        F.sum(F.col("mass") * F.get(F.lit(teleport_terms), "step")).alias("score")
    )
    return nodes.join(contributions, "node", "left").withColumn(
        "score", F.coalesce("score", F.lit(0.0)) + teleport_terms[0]
    )


def _propagate_mass(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Propagate unit mass from every node along the edges, returning `(node, step, mass)` for each step."""
    source_distribution = KeyDistribution.of(edges, "source")
    materialized, pending = [], []
    outgoing = edges.withColumn("mass", F.lit(1.0))
    for step in range(1, steps + 1):
        incoming = outgoing.groupBy("node").agg(
            (F.sum(F.col("mass") * F.col("share")) * damping).alias("mass")
        )
        pending.append(incoming.withColumn("step", F.lit(step)))
        if len(pending) == _STEPS_PER_QUERY or step == steps:
            materialized.append(materialize(reduce(DataFrame.unionByName, pending)))
            incoming = materialized[-1].where(F.col("step") == step)
            pending = []
        outgoing = source_distribution.join(
            edges, incoming.select(F.col("node").alias("source"), "mass")
        )
    return reduce(DataFrame.unionByName, materialized)
