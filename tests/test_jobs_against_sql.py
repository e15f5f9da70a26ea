"""Run every job on generated, messy and empty tables, comparing results with reference SQL where available."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from showbill.plans.catalog import discover_jobs, get_reference_sql
from tests.support.tables import connect_duckdb, rows

pytestmark = [pytest.mark.side_by_side, pytest.mark.parametrize("job", discover_jobs())]

SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}

# Sort columns for the reports that guarantee row order.
SORT_KEYS = {
    "lineup": ("gigid", "slot"),
    "tickets_to_sell": ("gigid",),
    "headline_sales": ("act_rank", "year"),
    "regular_customers": ("actname", "place"),
    "feasible_gigs": ("venuename", "place"),
}

SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every Parquet write, so intermediate and published outputs are covered too."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, path):
        check_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


def round_floats(records: list[tuple]) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in records
    )


def run_and_check(spark, source: str, job: str) -> list[tuple]:
    result_df = discover_jobs()[job](spark, source)
    actual_rows = rows(result_df)

    check_plan(result_df)
    if job in SORT_KEYS:
        positions = [result_df.columns.index(column) for column in SORT_KEYS[job]]
        keys = [[row[position] for position in positions] for row in actual_rows]
        assert keys == sorted(keys)
    if sql := get_reference_sql(job):
        connection = connect_duckdb(source)
        connection.execute(f"CREATE TABLE expected AS {sql}")
        expected_schema = [
            column[:2] for column in connection.execute("DESCRIBE expected").fetchall()
        ]
        assert [
            (name, SQL_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ] == expected_schema
        assert round_floats(actual_rows) == round_floats(
            connection.execute("FROM expected").fetchall()
        )
    return actual_rows


def test_on_generated_tables(spark, checked_writes, data_dir, job):
    assert run_and_check(spark, str(data_dir / "sf0.01"), job)


def test_on_messy_tables_with_hot_key_splitting(
    splitting_spark, checked_writes, messy_dir, job
):
    assert run_and_check(splitting_spark, messy_dir, job)


def test_on_empty_tables(spark, empty_dir, job):
    run_and_check(spark, empty_dir, job)
