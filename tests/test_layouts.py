"""Tests for layout definitions in Python and in TOML files."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from snowloom import (
    VISITS,
    Fact,
    GeneratedDimension,
    Layout,
    NaturalDimension,
    read_layout,
)
from snowloom.plans.visits import FLAT_COLUMNS

ROOM = GeneratedDimension("DimRoom", "room_id", ("room",))
BED = NaturalDimension("DimBed", "bed_id", ("room_id",))


def test_visit_layout_maps_all_47_columns_to_eleven_tables():
    assert len(FLAT_COLUMNS) == 47
    assert sorted(VISITS.delivered_columns) == sorted(FLAT_COLUMNS)
    assert len(VISITS.tables) == 11


def test_visit_layout_has_expected_foreign_keys():
    dimension_foreign_keys = {
        (source.table, target.table)
        for source, target in VISITS.links
        if source != VISITS.fact
    }
    assert dimension_foreign_keys == {
        ("DimBilling", "DimInsurance"),
        ("DimInsurance", "DimPatient"),
    }
    assert {target for source, target in VISITS.links if source == VISITS.fact} == set(
        VISITS.dimensions
    )


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (
            lambda: NaturalDimension("DimGuest", "guest_id", ()),
            "at least one attribute",
        ),
        (
            lambda: GeneratedDimension(
                "DimRoom", "room_id", ("room",), order_by=("floor",)
            ),
            "its own attributes",
        ),
        (
            lambda: Layout((ROOM, ROOM), Fact("FactStay", "stay_id", ("room_id",))),
            "may be used once",
        ),
        (
            lambda: Layout((ROOM,), Fact("FactStay", "stay_id", ("nights",))),
            "must carry the generated keys",
        ),
        (
            lambda: Layout(
                (ROOM, BED), Fact("FactStay", "stay_id", ("room_id", "bed_id"))
            ),
            "Only the fact",
        ),
        (
            lambda: Layout((), Fact("FactStay", "stay no.", ("nights",))),
            "dots and backticks",
        ),
    ],
)
def test_rejects_invalid_layout_definitions(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()


def test_read_layout_parses_example_file():
    layout = read_layout(Path(__file__).parents[1] / "examples" / "order_lines.toml")
    assert [table.table for table in layout.tables] == [
        "DimCustomer",
        "DimProduct",
        "DimLineState",
        "FactOrder",
    ]
    assert layout.natural[0].status.cutoff == datetime(2000, 12, 31)
    assert layout.generated[0].numbering_order == ("p_type", "p_brand", "p_size")
    assert (
        "o_orderdate" in layout.delivered_columns
        and "ordered_at" not in layout.delivered_columns
    )


def test_read_layout_reports_unknown_field_by_name(tmp_path):
    layout_path = tmp_path / "layout.toml"
    layout_path.write_text(
        'dimensions = []\n[fact]\ntable = "F"\nkey = "id"\nattributes = []\ncolour = "red"\n'
    )
    with pytest.raises(ValueError, match="colour"):
        read_layout(layout_path)
