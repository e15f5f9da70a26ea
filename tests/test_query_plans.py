"""Query plans apply column pruning and partial aggregation to the largest table before shuffling it."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from showbill.operators import audit, finance, headliners, regulars, replay, schedule
from showbill.plans import money, schedules
from tests.support.sample import TABLES


@pytest.fixture(autouse=True)
def explain_stored_steps(monkeypatch):
    """Print the plan of each Parquet write, since materialized steps do not appear in a job's final plan."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def find_table_scans(table: str, plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (finance.tickets_to_sell, ["gigid", "cost"]),
        (finance.average_ticket_price, ["gigid", "cost"]),
        (headliners.headline_sales, ["gigid"]),
        (audit.audit_gigs, ["gigid"]),
        (regulars.regular_customers, ["gigid", "customername", "customeremail"]),
    ],
)
def test_reports_scan_tickets_once_with_column_pruning(t, capsys, report, columns):
    plan = get_query_plan(report(t), capsys)
    [scan] = find_table_scans("ticket", plan)
    assert (
        re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", scan)[1])
        == columns
    )
    assert "partial_" in plan and "Python" not in plan


def test_lineup_pushes_down_gig_filter(t, capsys):
    [scan] = find_table_scans("act_gig", get_query_plan(schedule.lineup(t, 3), capsys))
    assert "EqualTo(gigid,3)" in scan


def test_check_gigs_pushes_down_gig_filter_to_every_scan(spark, folder_of, capsys):
    source = folder_of(**{**TABLES, "venue": [(1, "Hall", 100, 3)]})
    result_df = schedules.check_gigs(spark, source, gigid=1)
    plan = get_query_plan(result_df, capsys)
    assert all(
        "EqualTo(gigid,1)" in scan
        for table in ("gig", "act_gig", "ticket")
        for scan in find_table_scans(table, plan)
    )
    assert result_df.collect() == [(1, True, "VENUE OVERLOAD")]
    assert schedules.check_gigs(spark, source, gigid=99).collect() == [
        (99, False, "GIG NOT FOUND")
    ]


def test_replay_aggregates_tickets_once_for_seat_counts_and_both_audits(t, capsys):
    change = replay.replay_with_audit(t)
    aggregation_scans = [
        scan
        for scan in find_table_scans("ticket", capsys.readouterr().out)
        if "struct<gigid:bigint,cost:int>" in scan
    ]
    assert len(aggregation_scans) == 1
    assert not [
        scan
        for audit_df in change.replaced.values()
        for scan in find_table_scans("ticket", get_query_plan(audit_df, capsys))
    ]


def test_feasible_gigs_uses_single_plan_when_every_venue_is_a_hot_key(
    splitting_spark, messy_dir, capsys
):
    plan = get_query_plan(money.feasible_gigs(splitting_spark, messy_dir), capsys)
    assert len(find_table_scans("act", plan)) == 1
    assert plan.count("Arguments: rangepartitioning") == 2
