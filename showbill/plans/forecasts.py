"""Forecasting jobs that train on gigs before a cutoff date.

Each forecast publishes its fitted model alongside its predictions. Pass that target as `model_from` in a later
run to score new rows with the saved model instead of retraining.

`outliers` is the fraction of training values to winsorize in each tail of every numeric feature. Values outside
the resulting bounds are clipped during both training and scoring. With 0, the bounds span the full training range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from showbill.learning import gigs, pricing, recommending, returning, season, segments
from showbill.learning.linear import OUTLIER_FRACTION, LinearModel
from showbill.plans.targets import publish_table
from showbill.sources.scratch import materialize, scratch_scope
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import load_tables

CUTOFF = date(2025, 1, 1)


def _load_model(
    spark: SparkSession, folder: str | None, name: str
) -> LinearModel | None:
    return (
        LinearModel.from_table(Snapshot.current(spark, folder).read(name))
        if folder
        else None
    )


def predict_ticket_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    model_from: str | None = None,
    outliers: float = OUTLIER_FRACTION,
) -> DataFrame:
    """Forecast ticket sales for upcoming gigs."""
    tables = load_tables(spark, source)
    with scratch_scope():
        facts = materialize(gigs.gig_facts(tables))
        model = _load_model(spark, model_from, "sales_model") or gigs.fit_sales(
            tables, facts, cutoff, outliers
        )
        forecast = gigs.predict_sales(model, facts, cutoff)
        return publish_table(
            spark, target, "sales_forecast", forecast, sales_model=model.to_table(spark)
        )


def predict_cancellations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    model_from: str | None = None,
    outliers: float = OUTLIER_FRACTION,
) -> DataFrame:
    """Predict the cancellation risk of upcoming gigs."""
    with scratch_scope():
        facts = materialize(gigs.gig_facts(load_tables(spark, source)))
        model = _load_model(spark, model_from, "risk_model") or gigs.fit_cancellations(
            facts, cutoff, outliers
        )
        risks = gigs.predict_cancellations(model, facts, cutoff)
        return publish_table(
            spark, target, "cancellation_risks", risks, risk_model=model.to_table(spark)
        )


def predict_returning_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    model_from: str | None = None,
    outliers: float = OUTLIER_FRACTION,
) -> DataFrame:
    """Predict each existing customer's probability of buying again in the next year."""
    with scratch_scope():
        histories = materialize(
            returning.customer_histories(load_tables(spark, source), cutoff)
        )
        model = _load_model(spark, model_from, "return_model") or returning.fit_returns(
            histories, outliers
        )
        predictions = returning.predict_returns(model, histories)
        return publish_table(
            spark,
            target,
            "return_chances",
            predictions,
            return_model=model.to_table(spark),
        )


def suggest_adult_prices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: date = CUTOFF,
    model_from: str | None = None,
    outliers: float = OUTLIER_FRACTION,
    rare_markups: float = pricing.MARKUP_TAIL_FRACTION,
) -> DataFrame:
    """Suggest the adult price that maximizes each upcoming gig's revenue, subject to venue capacity.

    Candidates are all integer prices in the historical markup range, with `rare_markups` trimmed from each tail.
    """
    tables = load_tables(spark, source)
    with scratch_scope():
        facts = materialize(gigs.gig_facts(tables))
        if model_from:
            model = pricing.PriceModel.from_snapshot(
                Snapshot.current(spark, model_from)
            )
        else:
            model = pricing.fit_prices(tables, facts, cutoff, outliers, rare_markups)
        suggestions = pricing.suggest_prices(model, facts, cutoff)
        return publish_table(
            spark, target, "suggested_prices", suggestions, **model.to_tables(spark)
        )


def plan_season(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_night: date | None = None,
    nights: int = 28,
    gigs_per_act: int = 1,
    outliers: float = OUTLIER_FRACTION,
) -> DataFrame:
    """Plan a season of valid, conflict-free gigs to maximize expected profit, by default after the last gig."""
    tables = load_tables(spark, source)
    config = season.Season(
        first_night or season.day_after_last_gig(tables, if_none=CUTOFF),
        nights,
        gigs_per_act,
    )
    with scratch_scope():
        sales_model = gigs.fit_sales(
            tables, gigs.gig_facts(tables), config.first_night, outliers
        )
        return publish_table(
            spark,
            target,
            "season_plan",
            season.plan_season(tables, sales_model, config),
        )


def recommend_acts(
    spark: SparkSession, source: str, target: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Publish five recommended headliners per customer, excluding those they have already bought tickets for."""
    with scratch_scope():
        recommendations = recommending.recommend_acts(
            load_tables(spark, source), cutoff
        )
        return publish_table(spark, target, "recommendations", recommendations)


def segment_customers(spark: SparkSession, source: str) -> DataFrame:
    """Split customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(load_tables(spark, source))
