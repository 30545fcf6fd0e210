"""Small input tables with far more data quality issues than real data.

All people, contacts and diagnoses are synthetic, and the text is deliberately malformed.
Values are low-cardinality, so key collisions are frequent, and each id column has a hot key with a third of the rows.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

from snowloom.plans.visits import FLAT_COLUMNS, GENERATED_KEYS, VISIT
from snowloom.sources.tables import STORED_DIMENSION_TABLES, STORED_PERSONAL_TABLES
from tests.support import write_tables

Record = dict[str, Any]

EDGE_CASE_STRINGS = (
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn",
    "NULL",
    "\\N",
    "#comment",
    "00417e21",
    "Ren\u00e9e",
    "Rene\u0301e",
    "no\u00a0break",
    "\U0001f600",
    "\uff5e",
    "long " * 3000,
)

_TIMES = (
    "1969-12-31 23:59:59.5",
    "2018-06-30 23:59:59.999999",
    "2021-12-30T12:00:00",
    "2021-12-31",
    "2021-12-31 00:00:00.000001",
    "2022-01-30 00:00:00",
    "2022-01-30 00:00:00.000002",
    "2023-01-15 08:30:00.5",
    " 2024-02-29 10:00:00 ",
    "2025-01-01 00:00:00",
    "2021-12-31T00:30+01:00",
    "2021-12-30 23:00:01Z",
    "2021-12-30 22:00:03",
    "2021-12-31 00:30:02",
    "2022-02-30",
    "03/14/2022",
    "",
)
_AMOUNTS = (
    "100.00",
    "20.5",
    "0",
    "-30.25",
    "999999999999.99",
    "$1,204.50",
    "12,50",
    "1.234",
    "NaN",
    "",
)
_VALUES = {
    "visit_datetime": _TIMES,
    "lab_result_date": _TIMES,
    "billing_total_charge": _AMOUNTS,
    "billing_amount_paid": _AMOUNTS,
    "billing_date": (
        "2024-12-01",
        "2024-11-30",
        "2024-10-02",
        "2024-10-01",
        "2025-01-05",
        "2023-02-29",
        "",
    ),
    "billing_payment_status": ("Paid", "Denied", " denied ", "PENDING"),
    "patient_first_name": (
        "Ann",
        "Anna",
        " ann",
        "Hanna",
        "Jo",
        "Ren\u00e9e",
        "Rene\u0301e",
        "",
    ),
    "patient_last_name": ("Meyer", "Maier", "Mayer", "Li", "L\U0001f600"),
    "patient_date_of_birth": (
        "1984-12-31",
        "1985-01-01",
        "2000-02-29",
        "2030-01-01",
        "1900-01-01",
        "never",
    ),
    "patient_phone": ("555-0100", "(555) 0100", "n/a", *["000-000-0000"] * 20),
    "patient_email": (
        "ann@example.com",
        " ANN@example.com",
        "",
        *["none@desk.invalid"] * 20,
    ),
    "doctor_name": (
        "Ren\u00e9e Roe",
        "RENE\u0301E  ROE",
        "Ren\u00e9e\u00a0Roe ",
        "Renee Roe",
        "",
    ),
    "room_number": ("107", "13", "2"),
    "prescription_dosage": ("250mg", "1.5 G", "10 MG", "5  mg", "-5mg", "two pills"),
    "prescription_duration_days": (
        "1",
        "14.0",
        "31",
        "400",
        "0",
        "2.5",
        "-3",
        "ongoing",
    ),
    "lab_result_value": ("1", "1.5", "2.25", "-3", "1000", "<4.1", "NaN"),
}


def write_dirty_input_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables to a data directory."""
    rng = Random(seed)
    visits = generate_dirty_visits(300, seed)
    return write_tables(
        output_dir,
        legacy_visits=visits,
        visit_feed=generate_dirty_feed(150, seed + 1),
        export_lines=_generate_export_lines(rng, visits),
        stored_fact=_add_duplicates(
            rng, [_generate_stored_fact_row(rng) for _ in range(200)]
        ),
        **_generate_stored_dimensions(rng, visits),
        **_generate_sales_tables(rng),
        **_generate_stored_personal_tables(rng, visits),
    )


def generate_dirty_visits(count: int, seed: int) -> list[Record]:
    """Generate flat visit rows, plus duplicates of some of them."""
    rng = Random(seed)
    return _add_duplicates(rng, [_generate_flat_row(rng) for _ in range(count)])


def generate_dirty_feed(count: int, seed: int) -> list[Record]:
    """Generate out-of-order feed records, including duplicate deliveries."""
    rng = Random(seed)
    records = [
        {
            "record_id": record_id,
            "exported_at": datetime(2025, 1, 7)
            + timedelta(hours=12 * rng.randrange(6)),
        }
        | _generate_flat_row(rng)
        for record_id in rng.sample(range(-100, 1000), count)
    ]
    return _add_duplicates(rng, records)


def format_csv_line(values: Iterable[str | None]) -> str:
    """Format one record with Python's CSV writer, omitting the line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _add_duplicates(rng: Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_choice_or_null(rng: Random, values: Sequence[Any]) -> Any:
    return None if rng.random() < 0.1 else rng.choice(values)


def _id(rng: Random) -> str | None:
    return (
        "00000000"
        if rng.random() < 1 / 3
        else _random_choice_or_null(rng, ["", " 1", "1e1", *map(str, range(60))])
    )


def _generate_flat_row(rng: Random) -> Record:
    def generate_value(column: str) -> str | None:
        if column.endswith("_id"):
            return _id(rng)
        free_text = (
            EDGE_CASE_STRINGS if rng.random() < 0.1 else ("Alpha", "alpha ", "Beta")
        )
        return _random_choice_or_null(rng, _VALUES.get(column, free_text))

    return {column: generate_value(column) for column in FLAT_COLUMNS}


def _generate_stored_fact_row(rng: Random) -> Record:
    return {
        "visit_id": _id(rng),
        **{key: _random_choice_or_null(rng, range(-2, 14)) for key in GENERATED_KEYS},
    }


def _generate_stored_dimensions(
    rng: Random, visits: list[Record]
) -> dict[str, list[Record]]:
    tables = {}
    for dimension, name in STORED_DIMENSION_TABLES.items():
        distinct_members = dict.fromkeys(
            tuple(visit[column] for column in dimension.attributes) for visit in visits
        )
        duplicate_member, *other_members = [
            member for member in distinct_members if None not in member
        ][:8]
        members = [
            duplicate_member,
            duplicate_member,
            *other_members,
            ("unused",) * len(dimension.attributes),
        ]
        keys = rng.sample(range(-2, 12), len(members))
        tables[name] = [
            dict(zip(dimension.columns, (key, *member)))
            for key, member in zip(keys, members)
        ]
    return tables


def _generate_stored_personal_tables(
    rng: Random, visits: list[Record]
) -> dict[str, list[Record]]:
    timestamps = [datetime(2020, 1, 1), datetime(2021, 12, 31)] * 3 + [
        datetime(2021, 12, 31, microsecond=1)
    ]

    def generate_row(columns: Sequence[str]) -> Record:
        derived = {
            "visit_date": _random_choice_or_null(rng, timestamps),
            "patient_status": _random_choice_or_null(rng, ["Active", "Inactive"]),
        }
        row = _generate_stored_fact_row(rng) | rng.choice(visits) | derived
        if rng.random() < 0.3:
            row[rng.choice(columns[:3])] = _random_choice_or_null(rng, ["7", "unknown"])
        return {name: row[name] for name in columns}

    return {
        name: _add_duplicates(
            rng,
            [generate_row(table.columns) for _ in range(120 if table == VISIT else 80)],
        )
        for table, name in STORED_PERSONAL_TABLES.items()
    }


def _generate_export_lines(rng: Random, visits: list[Record]) -> Iterator[Record]:
    headers = {
        "plain.csv": FLAT_COLUMNS,
        "shuffled.csv": [*rng.sample(FLAT_COLUMNS, len(FLAT_COLUMNS)), "note", ""],
        "marked.csv": ["\ufeffVISIT_ID", *(name.upper() for name in FLAT_COLUMNS[1:])],
        "lacking.csv": FLAT_COLUMNS[1:],
        "repeating.csv": [*FLAT_COLUMNS, "Visit_Type"],
    }
    files = {
        "only_header.csv": [format_csv_line(FLAT_COLUMNS)],
        "blank_header.csv": ["", format_csv_line(FLAT_COLUMNS)],
    }
    for name, header in headers.items():
        columns = [column.lstrip("\ufeff").lower() for column in header]
        valid_lines = [
            format_csv_line(map(visit.get, columns)) for visit in rng.sample(visits, 20)
        ]
        dirty_lines = [
            "",
            valid_lines[0],
            valid_lines[1] + ",surplus",
            valid_lines[2][:40],
            valid_lines[3] + '"x',
            '"",,',
            '7,"cut, off',
        ]
        files[name] = [format_csv_line(header), *valid_lines, *dirty_lines]
    for name, lines in files.items():
        for position, line in enumerate(lines):
            yield {"file_name": name, "line_no": 3 * position - 1, "line_text": line}


def _generate_sales_tables(rng: Random) -> dict[str, list[Record]]:
    def generate_rows(
        key_column: str, keys: Iterable[int], **columns: Sequence[Any]
    ) -> list[Record]:
        return [
            {key_column: key}
            | {
                name: _random_choice_or_null(rng, values)
                for name, values in columns.items()
            }
            for key in keys
        ]

    order_dates = [
        datetime(1999, 1, 1),
        datetime(2000, 12, 31),
        datetime(2000, 12, 31, microsecond=1),
    ]
    order_keys = rng.choices(range(45), k=150)
    return {
        "lineitem": generate_rows(
            "l_orderkey",
            order_keys,
            l_partkey=range(22),
            l_returnflag="ANR",
            l_linestatus="FO",
        ),
        "orders": generate_rows(
            "o_orderkey", range(40), o_custkey=range(27), o_orderdate=order_dates
        ),
        "customer": generate_rows(
            "c_custkey", range(25), c_name="AB", c_nationkey=range(3), c_mktsegment="XY"
        ),
        "part": generate_rows(
            "p_partkey", range(20), p_brand="AB", p_type="XY", p_size=[2, 13, 107]
        ),
    }
