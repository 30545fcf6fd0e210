"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = {
    "en": "th he in er an wh ing ly tion st".split(),
    "de": "sch ch ung keit ein ü ß pf tz ver".split(),
    "fr": "eau aux é è ou oi ment que ç elle".split(),
    "ru": "ов ни ст ра ко ль ый же по я".split(),
}

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """id row key shard block content root item count first rare bits score n_links n_lines class_id kept
    holder high low label turn start length offset ids hashes vector order weight""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12 345 !?",
    "  two  spaces\tand a tab \r\n",
    "▁ the space mark, ﬁ, é, \x00, 語 and 🙂",
    "a" * 3000,
    "<|endoftext|> <s> it's ΟΔΟΣ  end",
]


def generate_text(seed: Any, n_words: int, language: str = "en") -> str:
    """Generate deterministic sentences of synthetic words from the language's syllables."""
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    return (
        create_df(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, an id with two texts, and null ids."""
    duplicate_id_rows = [
        (50, generate_text("twice", 30)),
        (50, generate_text("twice", 30)),
        (51, generate_text("one", 30)),
        (51, generate_text("other", 30)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-40, generate_text("long", 200_000)),
        *duplicate_id_rows,
        (None, generate_text("no id", 30)),
        (None, None),
    ]


def brute_force_connected_components(
    items: dict[int, Any], is_linked: Callable[[Any, Any], bool]
) -> list[tuple]:
    """Compare all pairs and return (id, degree, root, is_root) per item, where root is its component's smallest id."""
    neighbours = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    roots: dict[int, int] = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (key := stack.pop()) not in roots:
                roots[key] = root
                stack += neighbours[key]
    return [
        (key, len(neighbours[key]), roots[key], key == roots[key])
        for key in sorted(items)
    ]
