"""Predict one-year customer retention from purchases for live gigs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.learning.linear import (
    OUTLIER_FRACTION,
    Features,
    LinearModel,
    fit_logistic,
)
from showbill.model import CUSTOMER
from showbill.operators.customers import get_dated_visits
from showbill.sources.tables import Tables


def customer_histories(tables: Tables, cutoff: date) -> DataFrame:
    """Return each customer's purchase metrics as of the cutoff (`now`) and one year earlier (`then`)."""

    def aggregate_metrics(as_of: Column) -> Column:
        days_ago = F.datediff(as_of, "day")
        is_prior_visit = days_ago > 0
        return F.struct(
            F.count_if(is_prior_visit).alias("gigs"),
            F.count_if(days_ago.between(1, 365)).alias("gigs_last_year"),
            F.count_if(days_ago.between(366, 730)).alias("gigs_year_before"),
            F.sum(F.when(is_prior_visit, F.col("spend"))).alias("spend"),
            F.min(F.when(is_prior_visit, days_ago)).alias("idle_days"),
            F.max(F.when(is_prior_visit, days_ago)).alias("known_days"),
        )

    past_visits = get_dated_visits(tables).where(F.col("day") < cutoff)
    cutoff_date = F.lit(cutoff)
    prior_year_date = F.add_months(F.lit(cutoff), -12)
    return past_visits.groupBy(*CUSTOMER).agg(
        aggregate_metrics(cutoff_date).alias("now"),
        aggregate_metrics(prior_year_date).alias("then"),
    )


def _return_features(metrics: Column) -> Features:
    metric_names = (
        "gigs",
        "gigs_last_year",
        "gigs_year_before",
        "spend",
        "idle_days",
        "known_days",
    )
    return {
        **{name: F.log1p(metrics[name]) for name in metric_names},
        "idle_years": metrics["idle_days"] / 365,
        "came_twice": metrics["gigs"] > 1,
    }


def fit_returns(
    histories: DataFrame, outliers: float = OUTLIER_FRACTION
) -> LinearModel:
    """Fit a retention model on customers known a year before the cutoff, labelled by whether they returned since."""
    existing_customers = histories.where(F.col("then.gigs") > 0)
    return fit_logistic(
        existing_customers,
        _return_features(F.col("then")),
        F.col("now.gigs") > F.col("then.gigs"),
        outliers,
    )


def predict_returns(model: LinearModel, histories: DataFrame) -> DataFrame:
    """Predict the probability that each customer buys again in the year after the cutoff."""
    probability = model.probability(_return_features(F.col("now")))
    return histories.select(
        *CUSTOMER, F.col("now.gigs").alias("past_gigs"), probability.alias("p_return")
    )
