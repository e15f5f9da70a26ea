"""ML jobs: accuracy on held-out data, no leakage of future data, and reuse of saved models."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from showbill.learning import season
from showbill.learning.gigs import fit_sales, gig_facts, capped_ticket_sales
from showbill.learning.pricing import best_integer_price
from showbill.learning.recommending import top_unseen_links
from showbill.plans import forecasts
from showbill.sources.tables import load_tables
from tests.support.hungarian import max_matching_weight
from tests.support.one_by_one import ROW_TYPES, ReferenceModel, find_first_violation
from tests.support.sample import ZOE
from tests.support.tables import connect_duckdb, get_expected_row_counts, rows

pytestmark = pytest.mark.side_by_side

TRAIN_CUTOFF = datetime(2025, 1, 1)
CUSTOMER_KEY = ["customername", "customeremail"]

PURCHASES_SQL = """
    SELECT customername, customeremail, actid, bool_or(gigdate < '2025-01-01') AS in_history
    FROM ticket JOIN gig USING (gigid)
    JOIN (SELECT * FROM act_gig QUALIFY ontime = max(ontime) OVER (PARTITION BY gigid)) USING (gigid)
    WHERE gigstatus <> 'Cancelled' GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def run_reference_query(source: str, sql: str) -> pd.DataFrame:
    result = connect_duckdb(source).execute(sql)
    return pd.DataFrame(
        result.fetchall(), columns=[column[0] for column in result.description]
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def normalize_rows(df) -> list[tuple]:
    return sorted(
        (
            tuple(round(v, 6) if isinstance(v, float) else v for v in row)
            for row in rows(df)
        ),
        key=str,
    )


def test_sales_forecasts_beat_mean_occupancy_baseline(spark, large):
    gigs = run_reference_query(
        large,
        """SELECT gigid, gigdate, capacity, count(ticketid) AS sold
           FROM gig JOIN venue USING (venueid) LEFT JOIN ticket USING (gigid)
           WHERE gigstatus <> 'Cancelled' AND gigid IN (SELECT gigid FROM act_gig) GROUP BY ALL""",
    )
    train = gigs[(gigs.gigdate < TRAIN_CUTOFF) & (gigs.capacity > 0)]
    holdout = gigs[gigs.gigdate >= TRAIN_CUTOFF].merge(
        forecasts.predict_ticket_sales(spark, large).toPandas(), "outer"
    )

    def mean_abs_log_error(predicted):
        return (np.log1p(predicted) - np.log1p(holdout.sold)).abs().mean()

    assert holdout.predicted_sold.between(0, holdout.capacity).all()
    assert mean_abs_log_error(holdout.predicted_sold) < 0.9 * mean_abs_log_error(
        holdout.capacity * (train.sold / train.capacity).mean()
    )


def test_cancellation_risk_exceeds_auc_threshold(spark, large):
    gigs = run_reference_query(
        large,
        "SELECT gigid, gigstatus = 'Cancelled' AS cancelled FROM gig WHERE gigdate >= '2025-01-01'",
    )
    scored = gigs.merge(
        forecasts.predict_cancellations(spark, large).toPandas(), "outer"
    )
    assert len(scored) == len(gigs) and scored.risk.between(0, 1).all()
    assert area_under_roc(scored.risk, scored.cancelled) > 0.66


def test_customer_return_probability_exceeds_auc_threshold(spark, large):
    customers = run_reference_query(
        large,
        """SELECT customername, customeremail, count(DISTINCT gigid) FILTER (gigdate < '2025-01-01') AS past_gigs,
                  bool_or(year(gigdate) = 2025) AS returned
           FROM ticket JOIN gig USING (gigid) WHERE gigstatus <> 'Cancelled' GROUP BY ALL HAVING past_gigs > 0""",
    )
    scored = customers.merge(
        forecasts.predict_returning_customers(spark, large).toPandas(), "outer"
    )
    assert len(scored) == len(customers) and scored.p_return.between(0, 1).all()
    assert area_under_roc(scored.p_return, scored.returned) > 0.67


def test_segments_explain_most_of_the_variance(spark, large):
    customers = run_reference_query(
        large,
        """SELECT customername, customeremail, count(DISTINCT gigid) AS gigs, sum(cost) AS spend,
                  (SELECT max(gigdate) FROM gig WHERE gigstatus <> 'Cancelled')::DATE - max(gigdate)::DATE AS idle_days
           FROM ticket JOIN gig USING (gigid) WHERE gigstatus <> 'Cancelled' GROUP BY customername, customeremail""",
    )
    segmented = customers.merge(
        forecasts.segment_customers(spark, large).toPandas(), "outer"
    )
    features = pd.DataFrame(
        {
            "often": np.log1p(segmented.gigs),
            "much": np.log1p(segmented.spend),
            "idle": segmented.idle_days,
        }
    )
    features = (features - features.mean()) / features.std(ddof=0)
    unexplained_variance = (
        ((features - features.groupby(segmented.segment).transform("mean")) ** 2)
        .to_numpy()
        .mean()
    )
    assert len(segmented) == len(customers) and set(segmented.segment) == set(range(5))
    assert unexplained_variance < 0.3


def test_recommendations_exceed_macro_recall_threshold(spark, large):
    purchases = run_reference_query(large, PURCHASES_SQL)
    history = purchases[purchases.in_history]
    holdout = purchases[~purchases.in_history & purchases.actid.isin(history.actid)]
    holdout = holdout.merge(history[CUSTOMER_KEY].drop_duplicates())
    scored = holdout.merge(
        forecasts.recommend_acts(spark, large).toArrow().to_pandas(), "left"
    )
    assert scored.choice.notna().groupby(scored.actid).mean().mean() > 0.1


def test_recommends_five_unseen_acts_per_customer_or_all_remaining(
    splitting_spark, messy_dir
):
    seen_acts = defaultdict(set)
    recommended = defaultdict(dict)
    for *customer, actid, in_history in (
        connect_duckdb(messy_dir).execute(PURCHASES_SQL).fetchall()
    ):
        if in_history:
            seen_acts[*customer].add(actid)
    for *customer, rank, actid in rows(
        forecasts.recommend_acts(splitting_spark, messy_dir)
    ):
        recommended[*customer][actid] = rank

    candidates = set().union(*seen_acts.values())
    assert set(recommended) <= set(seen_acts)
    assert any(len(candidates - acts) < 5 for acts in seen_acts.values())
    for customer, acts in seen_acts.items():
        assert set(recommended[customer]) <= candidates - acts
        assert sorted(recommended[customer].values()) == list(
            range(1, min(5, len(candidates - acts)) + 1)
        )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.predict_ticket_sales,
        forecasts.predict_returning_customers,
        forecasts.suggest_adult_prices,
        forecasts.recommend_acts,
    ],
)
def test_future_gig_tickets_do_not_leak_into_predictions(
    spark, folder_of, messy_tables, messy_dir, job
):
    future_gigids = {
        gigid
        for gigid, _, _, gigdate, _ in messy_tables["gig"]
        if gigdate >= TRAIN_CUTOFF
    }
    past_tickets = [
        ticket for ticket in messy_tables["ticket"] if ticket[1] not in future_gigids
    ]
    past_tickets_dir = folder_of(**{**messy_tables, "ticket": past_tickets})
    assert normalize_rows(job(spark, past_tickets_dir)) == normalize_rows(
        job(spark, messy_dir)
    )


def test_future_gig_status_does_not_leak_into_cancellation_risk(
    spark, folder_of, messy_tables, messy_dir
):
    gigs = [
        (*gig[:4], "Cancelled" if gig[3] >= TRAIN_CUTOFF else gig[4])
        for gig in messy_tables["gig"]
    ]
    cancelled_dir = folder_of(**{**messy_tables, "gig": gigs})
    risks = [
        normalize_rows(forecasts.predict_cancellations(spark, source))
        for source in (cancelled_dir, messy_dir)
    ]
    assert risks[0] == risks[1]


@pytest.mark.parametrize(
    "job", [forecasts.predict_ticket_sales, forecasts.suggest_adult_prices]
)
def test_saved_model_scores_without_ticket_history(
    spark, folder_of, messy_tables, messy_dir, target, job
):
    original_predictions = normalize_rows(job(spark, messy_dir, target))
    assert (
        normalize_rows(
            job(spark, folder_of(**{**messy_tables, "ticket": []}), model_from=target)
        )
        == original_predictions
    )


@pytest.mark.parametrize(
    ("job", "table", "is_kept"),
    [
        (forecasts.predict_cancellations, "gig", lambda gig: gig[3] >= TRAIN_CUTOFF),
        (
            forecasts.predict_returning_customers,
            "ticket",
            lambda ticket: ticket[4] == "Box Office",
        ),
    ],
)
def test_saved_classifier_reproduces_predictions(
    spark, folder_of, messy_tables, messy_dir, target, job, table, is_kept
):
    original_predictions = normalize_rows(job(spark, messy_dir, target))
    subset_dir = folder_of(
        **{**messy_tables, table: list(filter(is_kept, messy_tables[table]))}
    )
    reloaded_predictions = normalize_rows(job(spark, subset_dir, model_from=target))
    assert reloaded_predictions and set(reloaded_predictions) <= set(
        original_predictions
    )


def test_pricing_maximises_revenue_for_known_demand_curve(spark, folder_of):
    rng = Random(11)
    prices = {gigid: rng.randint(10, 50) for gigid in range(150)}
    starts = {
        gigid: datetime(2024, 1, 1, 20) + timedelta(days=2 * gigid) for gigid in prices
    }
    # Demand falls by a factor of e for every price increase of 30, so revenue peaks at a price of 30.
    sales = [
        gigid
        for gigid, price in prices.items()
        for _ in range(round(300 * math.exp(-price / 30)))
    ]
    prices[999], starts[999] = 12, datetime(2025, 6, 1, 20)
    source = folder_of(
        venue=[(1, "Hall", 0, 500)],
        act=[(1, "Alpha", "rock", 1, 100)],
        gig=[(gigid, 1, "Gig", start, "GoingAhead") for gigid, start in starts.items()],
        act_gig=[(1, gigid, 100, start, 60) for gigid, start in starts.items()],
        gig_ticket=[(gigid, "A", price) for gigid, price in prices.items()],
        ticket=[
            (ticketid, gigid, "A", prices[gigid], *ZOE)
            for ticketid, gigid in enumerate(sales)
        ],
    )
    [suggestion] = forecasts.suggest_adult_prices(spark, source).collect()
    assert suggestion.suggested_price in (30, 31)
    assert suggestion.expected_sold == pytest.approx(300 / math.e, rel=0.05)
    assert suggestion.expected_income > suggestion.income_at_listed_price


def test_season_plan_is_valid_feasible_and_conflict_free(
    spark, messy_tables, messy_dir
):
    tables = load_tables(spark, messy_dir)
    reference = ReferenceModel(messy_tables)
    season_config = season.Season(date(2025, 3, 29), nights=4, gigs_per_act=2)
    model = fit_sales(tables, gig_facts(tables), season_config.first_night)
    plan = season.plan_season(tables, model, season_config).collect()

    active_gigs = {
        gig.gigid: gig for gig in reference.rows["gig"] if gig.gigstatus != "Cancelled"
    }
    daily_bookings = Counter(
        {("venue", gig.venueid, gig.gigdate.date()) for gig in active_gigs.values()}
    )
    daily_bookings.update(
        {
            ("act", p.actid, p.ontime.date())
            for p in reference.rows["act_gig"]
            if p.gigid in active_gigs
        }
    )
    feasible_pairs = {
        pair[:2] for pair in get_expected_row_counts("feasible_pairs", messy_dir)
    }
    for gig in plan:
        daily_bookings.update(
            [
                ("venue", gig.venueid, gig.gigdate.date()),
                ("act", gig.actid, gig.gigdate.date()),
            ]
        )
        assert (gig.venueid, gig.actid) in feasible_pairs and gig.expected_profit > 0
        assert not find_first_violation(
            gig.gigdate,
            [ROW_TYPES["act_gig"](gig.actid, 0, gig.actfee, gig.gigdate, gig.duration)],
        )
    assert max(daily_bookings.values()) == 1
    assert max(Counter(gig.actid for gig in plan).values()) <= 2


def test_season_plan_maximises_expected_profit(spark, data_dir):
    tables = load_tables(spark, str(data_dir / "sf0.01"))
    season_config = season.Season(date(2026, 1, 1), nights=7)
    model = fit_sales(tables, gig_facts(tables), season_config.first_night)
    optimal_profit = max_matching_weight(
        rows(
            season.season_offers(tables, model, season_config).select(
                "slot", "actid", "expected_profit"
            )
        )
    )
    total_profit = sum(
        profit
        for (profit,) in rows(
            season.plan_season(tables, model, season_config), "expected_profit"
        )
    )
    assert total_profit == pytest.approx(optimal_profit, abs=0.001)


def test_best_integer_price_matches_brute_force(spark):
    rng = Random(12)
    curves = [
        (
            gigid,
            rng.uniform(0, 9),
            rng.uniform(-0.004, 0.0005),
            rng.choice([0, 5, 50, 10**6]),
            1000 + gigid,
        )
        for gigid in range(200)
    ]
    gigs_df = spark.createDataFrame(
        curves, "gigid long, free double, slope double, capacity int, lowest int"
    )

    def revenue_at(price):
        return price * capped_ticket_sales(F.col("free") + F.col("slope") * price)

    best_price = best_integer_price(revenue_at, F.col("lowest"), F.lit(5005))
    prices_df = gigs_df.withColumn(
        "price", F.explode(F.sequence("lowest", F.lit(5005)))
    )
    expected_df = prices_df.groupBy("gigid").agg(
        F.min(F.struct(-revenue_at(F.col("price")), "price"))["price"]
    )
    assert dict(rows(gigs_df.select("gigid", best_price))) == dict(rows(expected_df))


def test_top_unseen_links_finds_acts_ranked_below_many_seen_acts(spark):
    links_df = spark.range(1, 300).selectExpr(
        "0L AS act", "id AS neighbour", "1000 - id AS score"
    )
    history_df = spark.createDataFrame(
        [(1, 200, act) for act in range(200)], "customer long, reach long, act long"
    )
    top_acts = rows(
        top_unseen_links(history_df, links_df, 5).orderBy(F.desc("score")), "act"
    )
    assert top_acts[:5] == [(act,) for act in range(200, 205)]
