"""Declare how a flat table is normalized into dimension tables and one fact table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

ACTIVE = "Active"
INACTIVE = "Inactive"


@dataclass(frozen=True)
class ParsedTime:
    """A timestamp ``column`` parsed from the string column ``source`` of an input file."""

    column: str
    source: str


@dataclass(frozen=True)
class StatusRule:
    """A rule for the status ``column``: a member is inactive if its latest ``time`` is at or before ``cutoff``.

    A timezone-naive cutoff is interpreted as UTC. Members with no timestamp get the status in ``untimed``.
    """

    column: str
    time: str
    cutoff: datetime
    untimed: str | None = ACTIVE


@dataclass(frozen=True)
class NaturalDimension:
    """A dimension whose natural ``key`` is a column of the flat table.

    An attribute that is another dimension's key acts as a foreign key, forming a snowflake schema.
    Rows with a null key collapse into a single member, unless ``drop_null_key`` is set.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    drop_null_key: bool = False
    status: StatusRule | None = None

    def __post_init__(self) -> None:
        if not self.attributes:
            raise ValueError(f"{self.table} needs at least one attribute")

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns in order."""
        return (
            self.key,
            *self.attributes,
            *([self.status.column] if self.status else []),
        )


@dataclass(frozen=True)
class GeneratedDimension:
    """A dimension with a surrogate ``key`` for each distinct combination of ``attributes`` that has no nulls.

    Keys are consecutive integers from 1, ordered by ``order_by`` and then by the remaining attributes.
    With ``content_keys`` they are a hash of the attributes instead, so the fact table needs no lookup.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    content_keys: bool = False

    def __post_init__(self) -> None:
        if not self.attributes:
            raise ValueError(f"{self.table} needs at least one attribute")
        if not set(self.order_by) <= set(self.attributes):
            raise ValueError(f"{self.table} can only be ordered by its own attributes")

    @property
    def role(self) -> str:
        """The short name used in reports: ``provider`` for the key ``provider_id``."""
        return self.key.removesuffix("_id")

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns in order."""
        return (self.key, *self.attributes)

    @property
    def numbering_order(self) -> tuple[str, ...]:
        """The sort order for assigning surrogate keys. Includes all attributes to avoid ties."""
        return tuple(dict.fromkeys((*self.order_by, *self.attributes)))


Dimension = NaturalDimension | GeneratedDimension


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per ``key``. Its ``attributes`` are surrogate keys and flat table columns.

    Duplicate keys are resolved by keeping the first row, sorted ascending by the flat table columns
    in ``survivor_order`` and then by the attributes.
    """

    table: str
    key: str
    attributes: tuple[str, ...]
    survivor_order: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The table's columns in order."""
        return (self.key, *self.attributes)


@dataclass(frozen=True)
class KeyCheck:
    """A named group of surrogate keys that are validated together against the source."""

    name: str
    dimensions: tuple[GeneratedDimension, ...]


@dataclass(frozen=True)
class Layout:
    """A complete snowflake schema. Without ``checks``, each surrogate key is validated separately."""

    dimensions: tuple[Dimension, ...]
    fact: Fact
    checks: tuple[KeyCheck, ...] = ()
    times: tuple[ParsedTime, ...] = ()

    def __post_init__(self) -> None:
        for field in ("table", "key"):
            names = [getattr(table, field) for table in self.tables]
            if len(set(names)) < len(names):
                raise ValueError(f"Each {field} name may be used once, but got {names}")
        missing_keys = [
            dimension.key
            for dimension in self.generated
            if dimension.key not in self.fact.attributes
        ]
        if missing_keys:
            raise ValueError(
                f"{self.fact.table} must carry the generated keys {missing_keys}"
            )
        for child, parent in self.links:
            if child != self.fact and parent in self.generated:
                raise ValueError(
                    f"Only the fact can hold the generated key {parent.key}, not {child.table}"
                )
        invalid_names = [
            name
            for table in self.tables
            for name in table.columns
            if "." in name or "`" in name
        ]
        if invalid_names:
            raise ValueError(
                f"Spark misreads dots and backticks in column names: {invalid_names}"
            )

    @property
    def tables(self) -> tuple[Dimension | Fact, ...]:
        """The dimension tables, followed by the fact table."""
        return (*self.dimensions, self.fact)

    @property
    def natural(self) -> tuple[NaturalDimension, ...]:
        """The dimensions with natural keys."""
        return tuple(
            dimension
            for dimension in self.dimensions
            if isinstance(dimension, NaturalDimension)
        )

    @property
    def generated(self) -> tuple[GeneratedDimension, ...]:
        """The dimensions with surrogate keys."""
        return tuple(
            dimension
            for dimension in self.dimensions
            if isinstance(dimension, GeneratedDimension)
        )

    @property
    def flat_columns(self) -> tuple[str, ...]:
        """The columns required in the flat table."""
        names = [
            name for table in self.tables for name in (table.key, *table.attributes)
        ]
        names += [
            dimension.status.time for dimension in self.natural if dimension.status
        ]
        surrogate_keys = {dimension.key for dimension in self.generated}
        return tuple(
            name
            for name in dict.fromkeys([*names, *self.fact.survivor_order])
            if name not in surrogate_keys
        )

    @property
    def fact_source_columns(self) -> tuple[str, ...]:
        """The flat table columns used to build a fact row."""
        attributes_by_key = {
            dimension.key: dimension.attributes for dimension in self.generated
        }
        return tuple(
            dict.fromkeys(
                source
                for name in self.fact.columns
                for source in attributes_by_key.get(name, (name,))
            )
        )

    @property
    def delivered_columns(self) -> tuple[str, ...]:
        """The columns required in an input file: ``flat_columns`` with parsed timestamps replaced by their sources."""
        source_cols = {
            parsed_time.column: parsed_time.source for parsed_time in self.times
        }
        return tuple(
            dict.fromkeys(source_cols.get(name, name) for name in self.flat_columns)
        )

    @property
    def key_checks(self) -> tuple[KeyCheck, ...]:
        """The checks that validate the surrogate keys."""
        return self.checks or tuple(
            KeyCheck(dimension.role, (dimension,)) for dimension in self.generated
        )

    @property
    def links(self) -> tuple[tuple[Dimension | Fact, Dimension], ...]:
        """All foreign keys, as (referencing table, referenced dimension) pairs."""
        return tuple(
            (child, parent)
            for child in self.tables
            for parent in self.dimensions
            if parent.key in child.attributes
        )

    def with_content_keys(self) -> Layout:
        """Return a copy of the layout in which every surrogate key is a hash of the member's attributes."""

        def enable_content_keys(dimension: Dimension) -> Dimension:
            return (
                replace(dimension, content_keys=True)
                if dimension in self.generated
                else dimension
            )

        checks = tuple(
            KeyCheck(check.name, tuple(map(enable_content_keys, check.dimensions)))
            for check in self.checks
        )
        return replace(
            self,
            dimensions=tuple(map(enable_content_keys, self.dimensions)),
            checks=checks,
        )
