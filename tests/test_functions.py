"""Edge cases for column expressions. The malformed numbers and timestamps are synthetic test data."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showbill.functions import clock, text
from showbill.model import ID, NUMBER, TIME
from tests.support.tables import at, rows

pytestmark = pytest.mark.side_by_side


def evaluate_cases(spark, column_fn, cases: dict) -> dict:
    """Map each key of `cases` to its `column_fn` result. Keys must be all strings or all naive datetimes."""
    dtype = (
        "string" if all(isinstance(value, str) for value in cases) else "timestamp_ntz"
    )
    input_df = spark.createDataFrame(pa.table({"given": list(cases)}), f"given {dtype}")
    return dict(rows(input_df.select("given", column_fn(F.col("given")))))


def test_fold_only_trims_spaces_and_lowercases_ascii(spark):
    cases = {
        "  Big  Hall ": "big  hall",
        "\tTAB\n": "\ttab\n",
        " ÉCHO ": "Écho",
        "İI": "İi",
        "ЗАЛ": "ЗАЛ",
        " ": "",
    }
    assert evaluate_cases(spark, text.fold, cases) == cases


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            NUMBER,
            {"0" * 30 + "7": 7, "-0": 0},
            ["+7", " 7", "7\n", "7.0", "٧", "-", ""],
        ),
        (NUMBER, {str(-(2**31)): -(2**31)}, [str(2**31)]),
        (ID, {str(2**63 - 1): 2**63 - 1}, [str(2**63), "1e3", "1L"]),
        (
            TIME,
            {"2024-02-29 23:59:59": at("2024-02-29 23:59:59")},
            ["2023-02-29 20:00:00", "2024-01-01 24:00:00"],
        ),
        (
            TIME,
            {"2024-03-31 01:30:00": at("2024-03-31 01:30")},
            ["2024-01-01T20:00:00", "2024-01-01 20:00:00.5"],
        ),
    ],
)
def test_strict_cast_parses_valid_values_and_nulls_invalid_ones(
    spark, kind, readable, unreadable
):
    cases = readable | dict.fromkeys(unreadable)
    assert (
        evaluate_cases(spark, lambda col: text.strict_cast(col, kind), cases) == cases
    )


def test_floor_to_minutes_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    cases = {
        at("2025-03-30 01:59:59.9"): at("2025-03-30 01:00"),
        at("1969-12-31 23:30"): at("1969-12-31 23:00"),
    }
    assert (
        evaluate_cases(spark, lambda col: clock.floor_to_minutes(col, 60), cases)
        == cases
    )


def test_plus_minutes_ignores_dst(spark):
    cases = {
        at("2025-03-30 00:45"): at("2025-03-30 01:45"),
        at("2025-10-26 01:30"): at("2025-10-26 02:30"),
    }
    assert (
        evaluate_cases(spark, lambda col: clock.plus_minutes(col, 60), cases) == cases
    )


def test_latest_first_sorts_descending_with_microsecond_precision(spark):
    timestamps = [
        at("9999-12-31 23:59"),
        at("2025-01-01 00:00:00.000001"),
        at("2025-01-01"),
        at("0001-01-02"),
    ]
    sort_keys = evaluate_cases(spark, clock.latest_first, dict.fromkeys(timestamps))
    assert sorted(reversed(timestamps), key=sort_keys.get) == timestamps


def test_timestamp_ntz_literal_converts_date_to_midnight(spark):
    assert rows(
        spark.range(1).select(clock.timestamp_ntz_literal(date(2025, 7, 1)))
    ) == [(at("2025-07-01 00:00"),)]
