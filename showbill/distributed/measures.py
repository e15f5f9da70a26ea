"""Window measures that can be computed per slice and then merged. Evaluated by `KeyDistribution.running`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


@dataclass(frozen=True)
class Measure:
    """A window function and the logic to merge its partial results when a group is split into slices."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's partial result within its own slice."""
    summary: Callable[[Column], Column]
    """Aggregates a whole slice, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the other slices' summaries."""
    merge: Callable[[Column, Column], Column]
    """Combines `within` and `carry` into the row's result over the whole group."""


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative(value: ColumnOrName, aggregate: Callable, merge: Callable) -> Measure:
    return Measure(
        within=lambda window: aggregate(value).over(_running_frame(window)),
        summary=lambda _: aggregate(value),
        carry=lambda summary, summary_window: aggregate(summary).over(
            _preceding_frame(summary_window)
        ),
        merge=merge,
    )


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the running sum, including the current row."""
    return _cumulative(
        value, F.sum, lambda partial, carry: F.coalesce(partial + carry, partial, carry)
    )


def highest(value: ColumnOrName) -> Measure:
    """Return a measure for the running maximum, including the current row and ignoring nulls."""
    return _cumulative(value, F.max, F.greatest)


def lowest(value: ColumnOrName) -> Measure:
    """Return a measure for the running minimum, including the current row and ignoring nulls."""
    return _cumulative(value, F.min, F.least)


def row_number() -> Measure:
    """Return a measure for the 1-based row number."""
    return replace(
        total(F.lit(1)), within=lambda window: F.row_number().over(window).cast("long")
    )


def lag(value: ColumnOrName) -> Measure:
    """Return a measure for the previous row's value, or null for the first row. `value` must not be null."""
    return Measure(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda summary, summary_window: F.lag(summary).over(summary_window),
        merge=F.coalesce,
    )


def lead(value: ColumnOrName) -> Measure:
    """Return a measure for the next row's value, or null for the last row. `value` must not be null."""
    return Measure(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, summary_window: F.lead(summary).over(summary_window),
        merge=F.coalesce,
    )


def group_total(value: ColumnOrName) -> Measure:
    """Return a measure for the sum over the whole group, repeated on each row."""
    return Measure(
        within=lambda window: F.sum(value).over(_full_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _full_frame(summary_window)
        ),
        merge=lambda _, carry: carry,
    )
