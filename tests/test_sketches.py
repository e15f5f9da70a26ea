"""Test approximate aggregates against exact results."""

import math

import pytest

from showbill.operators import sketches
from showbill.plans import audiences
from showbill.plans.catalog import get_reference_sql
from showbill.sources.snapshots import Snapshot
from tests.support.tables import connect_duckdb, rows

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.parametrize("data", ["generated", "messy"]),
]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


@pytest.fixture(scope="module")
def sources(data_dir, messy_dir) -> dict[str, str]:
    return {"generated": str(data_dir / "sf0.1"), "messy": messy_dir}


def test_estimates_yearly_total_and_range_audience_sizes(spark, sources, data, target):
    source = sources[data]
    estimates = rows(audiences.approx_audience_sizes(spark, source, target))
    sketches_df = Snapshot.current(spark, target).read("audience_sketches")
    estimates += [
        (name, "Range", *metrics)
        for name, *metrics in rows(
            sketches.estimate_audience_between(sketches_df, 2020, 2023)
        )
    ]

    exact_result = connect_duckdb(source).execute(
        f"""SELECT actname, label, count(*), count(DISTINCT [customername, customeremail])
            FROM (SELECT *, unnest([year::VARCHAR, 'Total', if(year BETWEEN 2020 AND 2023, 'Range', NULL)]) AS label
                  FROM ({get_reference_sql("headline_tickets")}))
            WHERE ticketid IS NOT NULL AND label IS NOT NULL GROUP BY ALL"""
    )
    for estimated_row, exact_row in zip(
        sorted(estimates), sorted(exact_result.fetchall()), strict=True
    ):
        assert estimated_row[:3] == exact_row[:3] and is_close(
            estimated_row[3], exact_row[3]
        )


def test_spend_quantile_rank_error_is_within_half_a_percent(spark, sources, data):
    source = sources[data]
    spends_by_year = connect_duckdb(source).execute(
        """SELECT year, list(spend ORDER BY spend)
           FROM (SELECT year(gigdate) AS year, customername, customeremail, sum(cost) AS spend
                 FROM ticket JOIN gig USING (gigid) WHERE gigstatus <> 'Cancelled' GROUP BY ALL)
           GROUP BY year"""
    )
    spends_by_year = dict(spends_by_year.fetchall())
    quantiles = rows(audiences.approx_spend_quantiles(spark, source))
    assert len(quantiles) == 5 * len(spends_by_year)
    for year, percentile, customer_count, spend in quantiles:
        min_rank = math.floor((percentile - 0.5) * customer_count / 100)
        max_rank = math.ceil((percentile + 0.5) * customer_count / 100)
        assert customer_count == len(spends_by_year[year])
        assert spend in spends_by_year[year][max(min_rank - 1, 0) : max_rank]
