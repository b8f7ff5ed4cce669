"""Table snapshots: the folders that hold a table's data, plus metadata for downstream jobs."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from starwright.errors import ConflictError

# The partition column used by all partitioned tables.
PARTITION_COLUMN = "part"


def part_of(folder: str) -> int | None:
    """Parse the partition value from a folder path, or return None if the folder is unpartitioned."""
    match = re.search(rf"/{PARTITION_COLUMN}=(\d+)$", folder)
    return match and int(match[1])


@dataclass(frozen=True)
class AppliedLoads:
    """The load dates applied to an SCD Type 2 table (``days``) and its high-water mark (``horizon``), as ISO dates.

    Merging a load dated on or before the high-water mark would close versions before they start.
    """

    days: list[str] = field(default_factory=list)
    horizon: str = str(date.min)

    def plus(self, load_dates: Iterable[date]) -> AppliedLoads:
        """Return a copy that also records the given load dates as applied."""
        applied = sorted({*self.days, *map(str, load_dates)})
        return AppliedLoads(applied, max([self.horizon, *applied]))

    def reaching(self, day: date | None) -> AppliedLoads:
        """Return a copy with a high-water mark of at least ``day``, for a version created outside a load."""
        return replace(self, horizon=max(self.horizon, str(day or date.min)))

    def rolled_back(self, day: date) -> AppliedLoads:
        """Return a copy with the loads after ``day`` removed and the high-water mark capped at ``day``."""
        return AppliedLoads(
            [applied for applied in self.days if applied <= str(day)],
            min(self.horizon, str(day)),
        )


@dataclass(frozen=True)
class Snapshot:
    """Data written for a table. Publishing it replaces the table, or appends to it if ``append`` is set.

    Jobs read ``columns``; SQL queries also see ``extras``. If ``loads`` is None, the table keeps its applied loads.
    """

    table: str
    columns: dict[str, str]
    folders: list[str]
    rows: int | None = None
    append: bool = False
    notes: dict[str, Any] = field(default_factory=dict)
    base_folders: list[str] | None = None
    extras: dict[str, str] = field(default_factory=dict)
    loads: AppliedLoads | None = None

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> Snapshot:
        """Deserialize a snapshot from its manifest entry."""
        return cls(
            **{**entry, "loads": entry.get("loads") and AppliedLoads(**entry["loads"])}
        )

    @property
    def applied(self) -> AppliedLoads:
        """The loads applied to a published SCD2 table, empty if none are recorded."""
        return self.loads or AppliedLoads()

    @property
    def base(self) -> Snapshot | None:
        """The pre-merge snapshot recorded by ``based_on``, if any."""
        return (
            None
            if self.base_folders is None
            else Snapshot(self.table, self.columns, self.base_folders)
        )

    @property
    def parts(self) -> set[int | None]:
        """The partition values of the folders, including None if any folder is unpartitioned."""
        return set(map(part_of, self.folders))

    def require_open_for(self, load_date: date) -> None:
        """Raise ``ConflictError`` unless ``load_date`` is after the table's high-water mark."""
        if str(load_date) <= self.applied.horizon:
            raise ConflictError(
                f"{self.table} is written up to {self.applied.horizon} and cannot take {load_date}"
            )

    def based_on(self, base: Snapshot) -> Snapshot:
        """Return a copy that references the pre-merge snapshot, so the merge can be reapplied."""
        return replace(self, base_folders=base.folders)

    def holding(self, loads: AppliedLoads) -> Snapshot:
        """Return a copy with the given applied loads, which persist until a job replaces them."""
        return replace(self, loads=loads)

    def only(self, columns: Iterable[str], extras: Iterable[str] = ()) -> Snapshot:
        """Return a copy projected to the given columns, hiding intermediate columns from readers."""
        dtypes = {**self.columns, **self.extras}
        return replace(
            self,
            columns={name: dtypes[name] for name in columns},
            extras={name: dtypes[name] for name in extras},
        )

    def named(self, table: str) -> Snapshot:
        """Return this snapshot under another table name, without copying data."""
        return replace(self, table=table)

    def appended(self) -> Snapshot:
        """Return a copy that appends to the table when published."""
        return replace(self, append=True)

    def noting(self, **notes: Any) -> Snapshot:
        """Return a copy with added metadata for downstream jobs, which is discarded when the table changes."""
        return replace(self, notes={**self.notes, **notes})

    def plus(self, other: Snapshot) -> Snapshot:
        """Return the union of this snapshot and ``other``, without copying data."""
        row_count = (
            None if self.rows is None or other.rows is None else self.rows + other.rows
        )
        columns = {**self.columns, **other.columns}
        extras = {**self.extras, **other.extras}
        folders = self.folders if other.rows == 0 else self.folders + other.folders
        return Snapshot(self.table, columns, folders, row_count, extras=extras)

    def split(self, partitions: Collection[int]) -> tuple[Snapshot, Snapshot]:
        """Split into two snapshots: the folders that may contain rows of ``partitions``, and the rest."""
        selected = {None, *partitions}
        affected = [folder for folder in self.folders if part_of(folder) in selected]
        unaffected = [
            folder for folder in self.folders if part_of(folder) not in selected
        ]
        return Snapshot(self.table, self.columns, affected), Snapshot(
            self.table, self.columns, unaffected, None if unaffected else 0
        )
