"""Forecasts for upcoming gigs from features known at planning time: date, venue, lineup, fees and price.

Each model trains on gigs before a cutoff date and scores gigs on or after it. To avoid target leakage,
a scored gig's tickets and status are never used as features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.functions.clock import timestamp_ntz_literal
from showbill.functions.rules import is_live
from showbill.learning.linear import (
    OUTLIER_FRACTION,
    Features,
    LinearModel,
    fit_linear,
    fit_logistic,
)
from showbill.model import RUNNING_ORDER
from showbill.operators.lookups import get_adult_prices
from showbill.operators.seating import with_sales, with_venues
from showbill.sources.scratch import materialize
from showbill.sources.tables import Tables


def gig_facts(tables: Tables) -> DataFrame:
    """Return every gig with its venue, set count, total fees, closing act's standard fee and adult price."""
    lineups = tables.act_gig.groupBy("gigid").agg(
        F.count("*").alias("sets"),
        F.sum("actfee").alias("fees"),
        F.max(F.struct(*RUNNING_ORDER))["actid"].alias("actid"),
    )
    lineups = tables.groups("act_gig", "actid").join(
        lineups, tables.act.select("actid", "standardfee")
    )
    gigs = with_venues(tables, tables.gig, "left").drop("gigtitle", "venuename")
    return gigs.join(lineups, "gigid", "left").join(
        get_adult_prices(tables), "gigid", "left"
    )


def is_past(cutoff: date) -> Column:
    """Return whether the gig starts before the cutoff date."""
    return F.col("gigdate") < timestamp_ntz_literal(cutoff)


def is_on_sale() -> Column:
    """Return whether a `gig_facts` row is a live gig with a known venue and a lineup."""
    return is_live() & F.col("capacity").isNotNull() & F.col("sets").isNotNull()


def _log_amount_features(column: str) -> Features:
    """Return the log-transformed column and an indicator for non-positive or null values."""
    log_value = F.log(F.when(F.col(column) > 0, F.col(column)))
    return {f"log_{column}": log_value, f"no_{column}": log_value.isNull()}


def venue_features() -> Features:
    return _log_amount_features("capacity")


def closing_act_features() -> Features:
    return _log_amount_features("standardfee")


def date_features() -> Features:
    """One-hot encode the weekday and month, with Monday and January as the reference categories."""
    weekdays = {f"weekday_{day}": F.weekday("gigdate") == day for day in range(1, 7)}
    return weekdays | {
        f"month_{month}": F.month("gigdate") == month for month in range(2, 13)
    }


def price_features() -> Features:
    return _log_amount_features("adult_price")


def appeal_features() -> Features:
    """Return the non-price demand features: venue, closing act and date."""
    return venue_features() | closing_act_features() | date_features()


def _sales_features() -> Features:
    return appeal_features() | price_features()


def _risk_features() -> Features:
    return (
        _sales_features() | _log_amount_features("fees") | _log_amount_features("sets")
    )


def past_sales(tables: Tables, facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the training gigs for sales models, with their ticket counts in `sold`."""
    return materialize(with_sales(tables, facts.where(is_on_sale() & is_past(cutoff))))


def fit_sales(
    tables: Tables, facts: DataFrame, cutoff: date, outliers: float = OUTLIER_FRACTION
) -> LinearModel:
    """Fit a linear regression that predicts ln(1 + tickets sold)."""
    return fit_linear(
        past_sales(tables, facts, cutoff), _sales_features(), F.log1p("sold"), outliers
    )


def capped_ticket_sales(log_demand: Column) -> Column:
    """Convert ln(1 + demand) to ticket sales, clipped between 0 and the venue's capacity."""
    return F.greatest(F.least(F.expm1(log_demand), "capacity"), F.lit(0.0))


def predict_sales(model: LinearModel, facts: DataFrame, cutoff: date) -> DataFrame:
    """Predict ticket sales for each upcoming gig that is on sale."""
    forecast = capped_ticket_sales(model.score(_sales_features()))
    return facts.where(is_on_sale() & ~is_past(cutoff)).select(
        "gigid", forecast.alias("predicted_sold")
    )


def fit_cancellations(
    facts: DataFrame, cutoff: date, outliers: float = OUTLIER_FRACTION
) -> LinearModel:
    """Fit a logistic regression that predicts whether a gig is cancelled."""
    return fit_logistic(
        facts.where(is_past(cutoff)), _risk_features(), ~is_live(), outliers
    )


def predict_cancellations(
    model: LinearModel, facts: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the cancellation probability of each upcoming gig."""
    return facts.where(~is_past(cutoff)).select(
        "gigid", model.probability(_risk_features()).alias("risk")
    )
