"""Schedule validation rules shared by audits, new gigs, withdrawals and repairs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from showbill import outcomes
from showbill.functions.clock import on_different_dates, plus_minutes
from showbill.model import CANCELLED


def is_live() -> Column:
    """Return whether the gig is not cancelled. Status is free text, so only an exact `CANCELLED` match cancels it."""
    return F.col("gigstatus") != CANCELLED


@dataclass(frozen=True)
class ScheduleRules:
    """Constraints on a valid schedule. Limits are inclusive."""

    max_gap_minutes: int = 20
    max_set_minutes: int = 120

    def latest_start(self, previous_end: Column) -> Column:
        """Return the latest valid start time for the next performance."""
        return plus_minutes(previous_end, self.max_gap_minutes)

    def changeover_breaches(
        self, previous_end: Column, ontime: Column
    ) -> dict[str, Column]:
        """Map each rule on the gap between performances to its violation condition."""
        return {
            outcomes.TIME_CONFLICT: ontime < previous_end,
            outcomes.TIME_INTERVAL_TOO_LARGE: ontime > self.latest_start(previous_end),
        }

    def set_breaches(self, ontime: Column, duration: Column) -> dict[str, Column]:
        """Map each rule on a single performance to its violation condition."""
        return {
            outcomes.ACT_OVERTIME: duration > self.max_set_minutes,
            outcomes.DATE_CROSSED: on_different_dates(
                ontime, plus_minutes(ontime, duration)
            ),
        }

    def breaches(
        self, previous_end: Column, ontime: Column, duration: Column
    ) -> dict[str, Column]:
        """Return the violation conditions for all four rules, in evaluation order."""
        return self.changeover_breaches(previous_end, ontime) | self.set_breaches(
            ontime, duration
        )

    def first_breach(
        self, previous_end: Column, ontime: Column, duration: Column
    ) -> Column:
        """Return the name of the first rule that a performance violates, or null."""
        checks = self.breaches(previous_end, ontime, duration)
        return F.coalesce(
            *[F.when(is_violated, rule) for rule, is_violated in checks.items()]
        )

    def bad_changeover(self, previous_end: Column, ontime: Column) -> Column:
        """Return whether a performance starts too early or too late."""
        too_early, too_late = self.changeover_breaches(previous_end, ontime).values()
        return too_early | too_late

    def bad_set(self, ontime: Column, duration: Column) -> Column:
        """Return whether a performance is too long or reaches midnight."""
        too_long, past_midnight = self.set_breaches(ontime, duration).values()
        return too_long | past_midnight


DEFAULT_RULES = ScheduleRules()
