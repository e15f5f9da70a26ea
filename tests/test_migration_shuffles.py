"""Source and migrated tables are compared in one shuffle, except for skewed keys, which are spread across partitions."""

from collections import Counter

import pytest

from showbill.model import MIGRATED_TABLES
from showbill.operators.migration import diff_tables
from showbill.plans import quality
from tests.support.sample import BOB, TABLES, ZOE
from tests.support.tables import count_rows, get_expected_row_counts


def add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows)]


def get_diff_plan(tables) -> str:
    return (
        diff_tables(tables.ticket, tables.migrated_ticket, "ticketid")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_diff_uses_one_shuffle_and_one_sort(sample_with):
    plan = get_diff_plan(sample_with(migrated_ticket=add_row_numbers(TABLES["ticket"])))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        2,
        1,
        1,
    )


def test_no_task_sorts_more_than_one_table(spark, messy_dir):
    tasks_per_table = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        quality.reconcile_migration(spark, messy_dir).rdd.getNumPartitions()
        == len(MIGRATED_TABLES) * tasks_per_table
    )


@pytest.mark.parametrize("session", ["spark", "splitting_spark"])
def test_counts_null_and_duplicate_ids_with_and_without_skew_handling(
    request, folder_of, session
):
    large_id, min_id = 2**40, -(2**63)
    source_rows = [(1, 1, "A", 5, *ZOE)] * 3 + [
        (1, 1, "A", 5, *BOB),
        (large_id, 1, "A", 5, "Cy", None),
        (None, 1, "A", 5, *ZOE),
    ]
    migrated_rows = [
        *source_rows[1:4],
        (1, 1, "A", 6, *ZOE),
        (large_id, 1, "A", 5, None, "Cy"),
        source_rows[-1],
        *[(None,) * 6] * 9,
    ]
    source = folder_of(
        ticket=[*source_rows, (999, 1, "", 0, "", "")],
        migrated_ticket=add_row_numbers(
            [*migrated_rows, (999, 1, "", 0, "", ""), (min_id, 1, "A", 5, *BOB)]
        ),
        gig_ticket=TABLES["gig_ticket"][:2] * 4,
    )
    actual = count_rows(
        quality.reconcile_migration(request.getfixturevalue(session), source)
    )
    assert actual == get_expected_row_counts("reconcile_migration", source)
    assert actual == Counter(
        [
            ("ticket", 1, 4, 4, 1, 1, "cost"),
            ("ticket", large_id, 1, 1, 1, 1, "customername,customeremail"),
            ("ticket", min_id, 0, 1, 0, 1, None),
            ("ticket", None, 1, 10, 0, 9, None),
            ("gig_ticket", 1, 8, 0, 8, 0, None),
        ]
    )
