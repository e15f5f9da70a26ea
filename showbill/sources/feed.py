r"""Parse the bulk feed, in which each text line holds one incoming row for a stored table.

A payload holds the table's columns in order, separated by tabs, with no quoting. A field that is exactly
`\N` is null. Parsing and validation are driven by the declarations in `showbill.model`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.functions.text import strict_cast
from showbill.model import STORED_TABLES, TEXT

SEPARATOR = "\t"
NULL_MARKER = r"\N"


def split_fields(lines: DataFrame) -> DataFrame:
    """Split the payload into the `fields` array column that this module's expressions require."""
    return lines.withColumn("fields", F.split("payload", SEPARATOR))


def matches_table(table: str) -> Column:
    """Check that the line targets `table` and has the expected number of fields."""
    return (F.col("tablename") == table) & (
        F.size("fields") == len(STORED_TABLES[table])
    )


def _raw_field(table: str, column: str) -> Column:
    return F.get("fields", list(STORED_TABLES[table]).index(column))


def is_null(table: str, column: str) -> Column:
    return _raw_field(table, column) == NULL_MARKER


def value(table: str, column: str) -> Column:
    """Cast a field to its declared type, returning null if it is null or cannot be parsed."""
    data_type = STORED_TABLES[table][column].type
    raw_value = _raw_field(table, column)
    return (
        F.when(raw_value != NULL_MARKER, raw_value)
        if data_type == TEXT
        else strict_cast(raw_value, data_type)
    )


def parse_columns(table: str) -> list[Column]:
    """Return the expressions that parse a line into the typed columns of `table`."""
    return [value(table, column).alias(column) for column in STORED_TABLES[table]]


def by_table(build_expr: Callable[[str], Column], table_names: Iterable[str]) -> Column:
    """Select the expression for each line's target table, or null if that table is not in `table_names`."""
    return F.coalesce(
        *[
            F.when(F.col("tablename") == table, build_expr(table))
            for table in table_names
        ]
    )


def fault(table: str) -> Column:
    """Return a line's first row-level validation error, or null if it has none. Key constraints are not checked."""
    fields = STORED_TABLES[table]
    null_flags = {column: is_null(table, column) for column in fields}
    values = {column: value(table, column) for column in fields}
    checks = {
        outcomes.MALFORMED: [
            ~F.size("fields").eqNullSafe(len(fields)),
            *[~null_flags[column] & values[column].isNull() for column in fields],
        ],
        outcomes.NULL_VALUE: null_flags.values(),
        outcomes.OUT_OF_RANGE: [
            field.out_of_range(values[column]) for column, field in fields.items()
        ],
        outcomes.TOO_LONG: [
            field.too_long(values[column]) for column, field in fields.items()
        ],
    }
    return F.coalesce(
        *[
            F.when(reduce(or_, conditions), error_code)
            for error_code, conditions in checks.items()
        ]
    )
