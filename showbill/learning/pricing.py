"""Suggest the revenue-maximising adult ticket price for upcoming gigs.

Popularity confounds price: expensive gigs sell more because popular acts charge more. To isolate the price
effect, a first regression estimates a base price (`going_rate`) from the venue and closing act. A second models
how sales respond to the markup over that base price. Suggestions are limited to commonly observed markups to
avoid extrapolation. Other price types are assumed to move with the adult price.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from showbill.learning.gigs import (
    appeal_features,
    closing_act_features,
    is_on_sale,
    is_past,
    past_sales,
    venue_features,
    capped_ticket_sales,
)
from showbill.learning.linear import (
    OUTLIER_FRACTION,
    Features,
    LinearModel,
    rounded_quantiles,
    fit_linear,
)
from showbill.sources.snapshots import Snapshot
from showbill.sources.tables import Tables

# Default fraction of historical markups at each tail that is treated as too rare to suggest.
MARKUP_TAIL_FRACTION = 0.05

_MAX_PRICE = 2**31 - 1


@dataclass(frozen=True)
class PriceModel:
    """A pricing model in which ln(1 + demand) is linear in the markup (price / base price)."""

    going_rate: LinearModel
    demand: LinearModel
    lowest_markup: float
    highest_markup: float

    def to_tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        markups = pa.table(
            {"lowest": [self.lowest_markup], "highest": [self.highest_markup]}
        )
        return {
            "going_rate_model": self.going_rate.to_table(spark),
            "demand_model": self.demand.to_table(spark),
            "markup_range": spark.createDataFrame(markups),
        }

    @classmethod
    def from_snapshot(cls, snapshot: Snapshot) -> PriceModel:
        models = [
            LinearModel.from_table(snapshot.read(name))
            for name in ("going_rate_model", "demand_model")
        ]
        return cls(*models, *snapshot.read("markup_range").first())


def _base_price_features() -> Features:
    """Return base price features. The date is excluded so that monthly noise does not carry into suggestions."""
    return venue_features() | closing_act_features()


def fit_prices(
    tables: Tables,
    facts: DataFrame,
    cutoff: date,
    outliers: float = OUTLIER_FRACTION,
    markup_tail: float = MARKUP_TAIL_FRACTION,
) -> PriceModel:
    """Fit the base price and demand models on past gigs with a positive adult price."""
    priced_gigs = past_sales(tables, facts.where(F.col("adult_price") > 0), cutoff)
    base_price_model = fit_linear(
        priced_gigs, _base_price_features(), F.log("adult_price"), outliers
    )
    markup = F.col("adult_price") / F.exp(
        base_price_model.score(_base_price_features())
    )
    demand_model = fit_linear(
        priced_gigs, appeal_features() | {"markup": markup}, F.log1p("sold"), outliers
    )
    min_markup, max_markup = priced_gigs.agg(
        rounded_quantiles(markup, [markup_tail, 1 - markup_tail])
    ).first()[0] or (1.0, 1.0)
    return PriceModel(base_price_model, demand_model, min_markup, max_markup)


def suggest_prices(model: PriceModel, facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the optimal integer price for each upcoming gig, with its expected sales and revenue.

    Revenue at the listed price is included for comparison. It is extrapolated outside the model's markup range.
    """
    slope = model.demand.terms["markup"].weight
    base_price = F.col("going_rate")
    zero_price_log_demand = F.col("free_demand")
    upcoming_gigs = facts.where(is_on_sale() & ~is_past(cutoff)).withColumns(
        {
            "going_rate": F.exp(model.going_rate.score(_base_price_features())),
            "free_demand": model.demand.score(appeal_features()),
        }
    )

    def estimate_sales(price: Column) -> Column:
        return capped_ticket_sales(zero_price_log_demand + slope * price / base_price)

    def estimate_revenue(price: Column) -> Column:
        return price * estimate_sales(price)

    best_price = best_integer_price(
        estimate_revenue,
        base_price * model.lowest_markup,
        base_price * model.highest_markup,
    )
    return upcoming_gigs.withColumn("suggested_price", best_price).select(
        "gigid",
        F.col("adult_price").alias("listed_price"),
        "suggested_price",
        estimate_sales(F.col("suggested_price")).alias("expected_sold"),
        estimate_revenue(F.col("suggested_price")).alias("expected_income"),
        estimate_revenue(F.col("adult_price")).alias("income_at_listed_price"),
    )


def best_integer_price(
    revenue_fn: Callable[[Column], Column], lower_bound: Column, upper_bound: Column
) -> Column:
    """Return the revenue-maximising integer price within the rounded bounds, taking the lowest price on ties.

    Revenue rises while the gig sells out or demand is inelastic, and then falls, so binary search finds the peak
    in a range of any width. The upper bound can only beat that result if demand increases with price.
    """

    def round_price(amount: Column) -> Column:
        return F.greatest(F.least(F.round(amount), F.lit(_MAX_PRICE)), F.lit(1)).cast(
            "long"
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        mid = F.shiftright(bounds[0] + bounds[1], 1)
        is_increasing = (mid < bounds[1]) & (revenue_fn(mid + 1) > revenue_fn(mid))
        return F.when(is_increasing, F.array(mid + 1, bounds[1])).otherwise(
            F.array(bounds[0], mid)
        )

    min_price = round_price(lower_bound)
    max_price = round_price(upper_bound)
    peak_price = F.aggregate(
        F.array_repeat(F.lit(0), _MAX_PRICE.bit_length()),
        F.array(min_price, max_price),
        bisect_bounds,
    )[0]
    candidates = F.transform(
        F.array(peak_price, max_price),
        lambda price: F.struct(-revenue_fn(price), price.alias("price")),
    )
    return F.array_min(candidates)["price"].cast("int")
