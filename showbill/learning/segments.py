"""Segment customers by the recency, frequency and monetary value (RFM) of their purchases for live gigs."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.distributed.threads import parallel_map
from showbill.model import CUSTOMER
from showbill.operators.customers import get_dated_visits
from showbill.operators.schedule import get_live_gigs
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def segment_customers(
    tables: Tables, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Return each customer's RFM metrics and k-means `segment`, numbered by ascending purchase frequency."""
    customers = materialize(_customer_purchase_metrics(tables))
    features = _standardise_features(
        customers,
        [F.log1p("gigs"), F.log1p("spend"), F.col("idle_days").cast("double")],
    )
    if not features:
        return customers.withColumn("segment", F.lit(0))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid, strict=True)
        )

    distances = F.array(
        *map(
            squared_distance,
            _fit_centroids(customers, features, num_segments, num_runs),
        )
    )
    return customers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _customer_purchase_metrics(tables: Tables) -> DataFrame:
    totals = (
        get_dated_visits(tables)
        .groupBy(*CUSTOMER)
        .agg(
            F.count("*").alias("gigs"),
            F.sum("spend").alias("spend"),
            F.max("day").alias("last_seen"),
        )
    )
    latest_gig_date = get_live_gigs(tables).agg(F.max("gigdate").cast("date")).scalar()
    return totals.withColumn(
        "idle_days", F.datediff(latest_gig_date, "last_seen")
    ).drop("last_seen")


def _standardise_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping any that are constant."""
    means, stddevs = df.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    feature_stats = zip(features, means, stddevs, strict=True)
    return [
        (feature - mean) / stddev for feature, mean, stddev in feature_stats if stddev
    ]


def _fit_centroids(
    customers: DataFrame, features: list[Column], num_segments: int, num_runs: int
) -> list[list[float]]:
    """Return the sorted centroids of the best of several runs, since k-means can converge to a poor local optimum."""
    # Collapse customers with identical metrics into one weighted point, so there are far fewer rows to cluster.
    profiles = materialize(customers.groupBy("gigs", "spend", "idle_days").count())
    points = profiles.select(
        array_to_vector(F.array(*features)).alias("features"), "count"
    )
    estimators = [
        KMeans(k=num_segments, weightCol="count", seed=seed, tol=1e-2)
        for seed in range(num_runs)
    ]
    models = parallel_map(
        customers.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
