"""Data quality check definitions. Each can list its violations; ``check_report`` counts them."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from bestiary.operators import violations

STATUS_BY_SEVERITY = {"error": "fail", "warn": "warn"}


class CheckTarget(NamedTuple):
    """A reference to one or more columns of a table."""

    relation: str
    columns: tuple[str, ...]


class KeyCounts(NamedTuple):
    """A key value with its row counts in the checked table and the referenced table."""

    value: Column
    is_null: Column
    rows: Column
    key_rows: Column


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on a table. ``column`` is a column name or a comma-separated list."""

    kind: ClassVar[str]

    relation: str
    column: str
    severity: str = field(default="error", kw_only=True)

    def __post_init__(self):
        if self.severity not in STATUS_BY_SEVERITY:
            raise ValueError(
                f"Severity {self.severity!r} is not in {list(STATUS_BY_SEVERITY)}"
            )

    @property
    def label(self) -> tuple[str, str, str]:
        """The check's identifier in a report: ``relation``, ``check_kind``, ``column_name``."""
        return self.relation, self.kind, self.column

    @property
    def subject(self) -> CheckTarget:
        return CheckTarget(self.relation, tuple(self.column.split(",")))

    @property
    def key(self) -> CheckTarget:
        """The referenced parent key, or the checked columns themselves if there is no parent."""
        return self.subject

    @property
    def reads(self) -> set[str]:
        return {self.relation, self.key.relation}

    @abstractmethod
    def violations(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the violations, with one row per failure counted in the report."""


class RowCheck(Check):
    """A check evaluated independently on each row."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def violations(self, tables):
        return tables[self.relation].filter(self.is_broken())


class KeyCheck(Check):
    """A check on the row counts per key value, within one table or across tables."""

    @abstractmethod
    def failures(self, counts: KeyCounts) -> Column:
        """Return the failure count for a key value, or null if there are no failures."""


class NotNull(RowCheck, KeyCheck):
    """Counts one failure per row with a null value."""

    kind = "not_null"

    def is_broken(self):
        return isnull(self.column)

    def failures(self, counts):
        return when(counts.is_null, counts.rows)


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """Counts one failure per row outside the inclusive bounds. Nulls pass."""

    kind = "accepted_range"

    least: float | None = None
    greatest: float | None = None

    def is_broken(self):
        return violations.is_out_of_range(col(self.column), self.least, self.greatest)


class Unique(KeyCheck):
    """Counts one failure per distinct non-null value that has duplicates."""

    kind = "unique"

    def failures(self, counts):
        return when(~counts.is_null & (counts.rows > 1), 1)

    def violations(self, tables):
        return violations.find_duplicate_values(tables[self.relation], self.column)


class UniqueCombination(KeyCheck):
    """Counts one failure per composite key that has duplicates, using null-safe equality."""

    kind = "unique_combination"

    def failures(self, counts):
        return when(counts.rows > 1, 1)

    def violations(self, tables):
        return violations.find_duplicate_combinations(
            tables[self.relation], self.subject.columns
        )


@dataclass(frozen=True)
class AcceptedValues(KeyCheck):
    """Counts one failure per distinct non-null value that is not in ``values``."""

    kind = "accepted_values"

    values: tuple

    def failures(self, counts):
        return when(
            (counts.rows > 0) & violations.is_unaccepted(counts.value, self.values), 1
        )

    def violations(self, tables):
        return violations.find_unaccepted_values(
            tables[self.relation], self.column, self.values
        )


@dataclass(frozen=True)
class Relationships(KeyCheck):
    """Counts one failure per row whose non-null foreign key is missing from the parent column."""

    kind = "relationships"

    parent: str
    parent_column: str

    @property
    def key(self):
        return CheckTarget(self.parent, (self.parent_column,))

    def failures(self, counts):
        return when(~counts.is_null & (counts.key_rows == 0), counts.rows)

    def violations(self, tables):
        child_df = tables[self.relation]
        parent_df = tables[self.parent]
        return violations.find_orphan_rows(
            child_df, self.column, parent_df, self.parent_column
        )


class Reconciliation(Relationships):
    """Counts one failure per row with no match in the other table. Null keys never match."""

    kind = "reconciliation"

    def failures(self, counts):
        return when(counts.is_null | (counts.key_rows == 0), counts.rows)

    def violations(self, tables):
        df = tables[self.relation]
        reference_df = tables[self.parent]
        return violations.find_unmatched_rows(
            df, self.column, reference_df, self.parent_column
        )
