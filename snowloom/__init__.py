"""Normalize a wide, flat table into a snowflake schema on Spark, validate it, and update it incrementally."""

from snowloom.operators.dimensions import build_dimension
from snowloom.operators.facts import build_fact
from snowloom.plans.layout import (
    Fact,
    GeneratedDimension,
    KeyCheck,
    Layout,
    NaturalDimension,
    ParsedTime,
    StatusRule,
)
from snowloom.plans.layout_file import read_layout
from snowloom.plans.visits import VISITS
from snowloom.sources.export import Export
from snowloom.sources.store import TableStore
from snowloom.warehouse.migration import normalize_export
from snowloom.warehouse.snowflake import Snowflake

__all__ = [
    "VISITS",
    "Export",
    "Fact",
    "GeneratedDimension",
    "KeyCheck",
    "Layout",
    "NaturalDimension",
    "ParsedTime",
    "Snowflake",
    "StatusRule",
    "TableStore",
    "build_dimension",
    "build_fact",
    "normalize_export",
    "read_layout",
]
