"""Read a layout from a TOML file, so that another flat table can be normalized without writing code."""

from __future__ import annotations

import tomllib
from datetime import datetime
from pathlib import Path
from typing import Any

from snowloom.plans.layout import (
    Dimension,
    Fact,
    GeneratedDimension,
    Layout,
    NaturalDimension,
    ParsedTime,
    StatusRule,
)


def read_layout(path: str | Path) -> Layout:
    """The layout that a file declares, as in ``examples/order_lines.toml``.

    ``[fact]`` and each of the ``[[dimensions]]`` take the fields of the class of that name, and
    ``generated = true`` marks a dimension whose key is made. ``[times]`` names the text column of each
    timestamp. A missing or unknown field raises ``ValueError``.
    """
    try:
        return _parse_layout(**tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except TypeError as error:
        raise ValueError(f"{path} is no valid layout: {error}") from error


def _parse_layout(
    dimensions: list[dict[str, Any]],
    fact: dict[str, Any],
    times: dict[str, str] | None = None,
) -> Layout:
    return Layout(
        dimensions=tuple(
            _parse_dimension(**_lists_to_tuples(fields)) for fields in dimensions
        ),
        fact=Fact(**_lists_to_tuples(fact)),
        times=tuple(
            ParsedTime(column, source) for column, source in (times or {}).items()
        ),
    )


def _parse_dimension(generated: bool = False, **fields: Any) -> Dimension:
    if "status" in fields:
        fields["status"] = _parse_status_rule(**fields["status"])
    return GeneratedDimension(**fields) if generated else NaturalDimension(**fields)


def _parse_status_rule(cutoff: Any, **fields: Any) -> StatusRule:
    # The cutoff may be a TOML date, date-time or string.
    return StatusRule(cutoff=datetime.fromisoformat(str(cutoff)), **fields)


def _lists_to_tuples(fields: dict[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in fields.items()
    }
