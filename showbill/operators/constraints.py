"""Count violations of the declared constraints, which Parquet does not enforce.

Every check returns `(table_name, column_name, rule, bad_rows)`, with one row per constraint even if it has
no violations. The `check_*` functions validate incoming feed lines, and `find_stored_violations` validates
the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showbill.functions.exact import or_zero
from showbill.model import CHILD_TABLES, PRIMARY_KEYS, STORED_TABLES, Field
from showbill.operators.loading import get_stored_ids
from showbill.sources import feed
from showbill.sources.tables import Tables


@dataclass(frozen=True)
class Constraint:
    """A constraint on a stored column, as identified in violation reports."""

    table: str
    column: str
    rule: str

    @property
    def field(self) -> Field:
        return STORED_TABLES[self.table][self.column]


def _build_constraints(
    format_rule: Callable[[Field], str], applies_to: Callable[[Field], bool]
) -> list[Constraint]:
    return [
        Constraint(table, column, format_rule(field))
        for table, fields in STORED_TABLES.items()
        for column, field in fields.items()
        if applies_to(field)
    ]


NOT_NULL = _build_constraints(lambda _: "NOT NULL", lambda _: True)
RANGES = _build_constraints(
    lambda f: f"> {f.minimum - 1}" if f.minimum else ">= 0",
    lambda f: f.minimum is not None,
)
LENGTHS = _build_constraints(
    lambda f: f"LENGTH <= {f.max_length}", lambda f: f.max_length is not None
)
FOREIGN_KEYS = _build_constraints(
    lambda f: f"REFERENCES {f.parent}", lambda f: f.parent is not None
)
UNIQUE_KEYS = [
    Constraint(table, column, "PRIMARY KEY") for table, column in PRIMARY_KEYS.items()
]


def _build_violation_report(
    df: DataFrame, counts: Mapping[Constraint, Column]
) -> DataFrame:
    """Evaluate all violation counts in a single pass and return one row per constraint."""
    result_structs = [
        F.struct(
            F.lit(constraint.table).alias("table_name"),
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.rule).alias("rule"),
            or_zero(count).alias("bad_rows"),
        )
        for constraint, count in counts.items()
    ]
    return df.agg(F.array(*result_structs).alias("answers")).select(F.inline("answers"))


def _count_violating_lines(
    lines: DataFrame,
    constraints: list[Constraint],
    violates: Callable[[Constraint], Column],
) -> DataFrame:
    well_formed = feed.split_fields(lines).select(
        "fields",
        F.coalesce(
            *[F.when(feed.matches_table(table), table) for table in STORED_TABLES]
        ).alias("tablename"),
    )
    return _build_violation_report(
        well_formed,
        {
            c: F.count_if((F.col("tablename") == c.table) & violates(c))
            for c in constraints
        },
    )


def check_not_null(lines: DataFrame) -> DataFrame:
    """Count incoming rows with a null value, per column."""
    return _count_violating_lines(
        lines, NOT_NULL, lambda c: feed.is_null(c.table, c.column)
    )


def check_ranges(lines: DataFrame) -> DataFrame:
    """Count incoming rows with a parseable number below the column's minimum."""
    return _count_violating_lines(
        lines, RANGES, lambda c: c.field.out_of_range(feed.value(c.table, c.column))
    )


def check_lengths(lines: DataFrame) -> DataFrame:
    """Count incoming rows with a value that exceeds the column's maximum length."""
    return _count_violating_lines(
        lines, LENGTHS, lambda c: c.field.too_long(feed.value(c.table, c.column))
    )


def _incoming_value(constraint: Constraint) -> Column:
    return F.when(
        feed.matches_table(constraint.table),
        feed.value(constraint.table, constraint.column),
    )


def _all_ids(t: Tables, lines: DataFrame, tables: Collection[str]) -> DataFrame:
    """Return `(tablename, id)` for the stored and incoming rows of the given tables. Unparseable ids are null."""
    incoming_id = F.coalesce(
        *[_incoming_value(key) for key in UNIQUE_KEYS if key.table in tables]
    )
    incoming = feed.split_fields(lines.where(F.col("tablename").isin(*tables)))
    return get_stored_ids(t, tables).unionByName(
        incoming.select("tablename", incoming_id.alias("id"))
    )


def _count_duplicate_keys(ids: DataFrame) -> DataFrame:
    duplicate_counts = ids.groupBy("tablename", "id").agg(
        F.greatest(F.count("id") - 1, F.lit(0)).alias("surplus")
    )
    counts = {
        key: F.sum(F.when(F.col("tablename") == key.table, F.col("surplus")))
        for key in UNIQUE_KEYS
    }
    return _build_violation_report(duplicate_counts, counts)


def _count_orphans(references: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Count orphans per foreign key. In `references(number, id)`, `number` is the key's index in `FOREIGN_KEYS`."""
    parent_table = F.get(F.lit([key.field.parent for key in FOREIGN_KEYS]), "number")
    reference_counts = (
        references.groupBy("number", "id")
        .agg(F.count("id").alias("uses"))
        .withColumn("tablename", parent_table)
    )
    orphans = reference_counts.join(
        parent_ids.distinct(), ["tablename", "id"], "left_anti"
    )
    counts = {
        key: F.sum(F.when(F.col("number") == index, F.col("uses")))
        for index, key in enumerate(FOREIGN_KEYS)
    }
    return _build_violation_report(orphans, counts)


def check_primary_keys(t: Tables, lines: DataFrame) -> DataFrame:
    """Count the rows that would duplicate a primary key if all incoming rows were loaded."""
    return _count_duplicate_keys(_all_ids(t, lines, PRIMARY_KEYS))


def check_foreign_keys(t: Tables, lines: DataFrame) -> DataFrame:
    """Count incoming rows that reference an act or gig missing from both the stored and incoming data."""
    fk_values = F.array(*[_incoming_value(key) for key in FOREIGN_KEYS])
    child_rows = feed.split_fields(
        lines.where(F.col("tablename").isin([key.table for key in FOREIGN_KEYS]))
    )
    return _count_orphans(
        child_rows.select(F.posexplode(fk_values).alias("number", "id")),
        _all_ids(t, lines, CHILD_TABLES),
    )


def find_stored_violations(t: Tables) -> DataFrame:
    """Run the not-null, range, length, primary key and foreign key checks on the stored tables."""
    violation_conditions = {
        **{c: F.col(c.column).isNull() for c in NOT_NULL},
        **{c: c.field.out_of_range(F.col(c.column)) for c in RANGES},
        **{c: c.field.too_long(F.col(c.column)) for c in LENGTHS},
    }
    reports = [
        _build_violation_report(
            t[table],
            {
                c: F.count_if(condition)
                for c, condition in violation_conditions.items()
                if c.table == table
            },
        )
        for table in STORED_TABLES
    ]
    references = [
        t[key.table].select(F.lit(index).alias("number"), F.col(key.column).alias("id"))
        for index, key in enumerate(FOREIGN_KEYS)
    ]
    reports.append(_count_duplicate_keys(get_stored_ids(t, PRIMARY_KEYS)))
    reports.append(
        _count_orphans(
            reduce(DataFrame.unionByName, references), get_stored_ids(t, CHILD_TABLES)
        )
    )
    return reduce(DataFrame.unionByName, reports)
