"""Change sets describing how a batch of requests modifies the stored tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from showbill.sources.tables import Tables


@dataclass(frozen=True)
class TableEdit:
    """A change to a stored table that affects only rows belonging to `gigs(gigid)`."""

    gigs: DataFrame
    rows_after: Callable[[Tables], DataFrame]
    """Returns the edited table, or the edited subset if the input tables hold only a subset of rows."""
    holders: DataFrame | None = None
    """The `file_path` of every row of the affected gigs, if already found while computing the change."""


@dataclass(frozen=True)
class ChangeSet:
    """A set of changes that has been computed but not yet published.

    Appends (`added`), partial updates (`edited`) and full overwrites (`replaced`) are tracked separately to
    minimise the data written on publish. `records` holds the outcomes, emails and quarantined lines that must
    be published atomically with the tables.
    """

    added: Mapping[str, DataFrame] = field(default_factory=dict)
    edited: Mapping[str, TableEdit] = field(default_factory=dict)
    replaced: Mapping[str, DataFrame] = field(default_factory=dict)
    records: Mapping[str, DataFrame] = field(default_factory=dict)

    def applied_to(self, t: Tables) -> Tables:
        """Return the tables with this change set applied."""
        edited = {name: edit.rows_after(t) for name, edit in self.edited.items()}
        return t.replace(**edited).append(**self.added).replace(**self.replaced)
