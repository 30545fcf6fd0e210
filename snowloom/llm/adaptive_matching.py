"""Adaptive prediction by partial matching (PPM): a text's code length under a model of its own preceding bytes.

This measures repetitiveness and requires no training. The coder matches ``context_trie``, with escape
method D and full exclusion. Instead of updating a trie byte by byte, the visits to each node are sorted
by position, so the running count at any position is a rank in that order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column

from snowloom.llm.arrays import RaggedArray, lengths_to_offsets
from snowloom.llm.chunks import MEGABYTE, batch_udf, sanitize_text
from snowloom.llm.partial_matching import MAX_ORDER, check_order, text_grams

# Sorting is fastest when a chunk's arrays fit in the CPU cache.
CHUNK_BYTES = MEGABYTE // 16


def adaptive_code_length(
    text: Column | str, order: int = MAX_ORDER, fold_case: bool = False
) -> Column:
    """Return the code length in bits of each text, including its end marker, starting from an empty model.

    A null or empty text costs 8 bits for the end marker. Rows are scored independently, without a shuffle, so
    identical texts get identical lengths. A task needs about 150 bytes of memory per byte of its longest text.
    """
    check_order(order)

    def compute_code_lengths(texts: pa.Array) -> pa.Array:
        grams = text_grams(texts, order, fold_case)
        return pa.array(
            np.add.reduceat(
                -np.log2(_byte_probabilities(grams, order)), grams.offsets[:-1]
            )
        )

    return batch_udf(compute_code_lengths, "double", CHUNK_BYTES)(sanitize_text(text))


@dataclass(frozen=True)
class _LevelStats:
    """Running statistics for one trie level, where ``nodes`` holds the node visited at each byte position.

    For each position, ``totals`` counts prior visits to the node, ``counts`` those with the same byte, and
    ``kinds`` the distinct bytes seen there. ``novel`` lists each node's distinct bytes in first-seen order.
    """

    nodes: np.ndarray
    totals: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    novel: RaggedArray
    history: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, symbols: np.ndarray) -> _LevelStats:
        history, counts = _index_occurrences(nodes << 8 | symbols)
        node_history, totals = _index_occurrences(nodes)
        positions = node_history % len(nodes)
        is_novel = counts[positions] == 0
        novel = RaggedArray(
            symbols[positions], lengths_to_offsets(np.bincount(nodes))
        ).where(is_novel)
        n_novel_before = np.empty_like(nodes)
        n_novel_before[positions] = np.cumsum(is_novel) - is_novel
        return cls(
            nodes, totals, counts, n_novel_before - novel.offsets[nodes], novel, history
        )

    def count_before(self, positions: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Count prior occurrences of each symbol at the node visited at the corresponding position."""
        base_keys = (self.nodes[positions] << 8 | symbols) * len(self.nodes)
        return np.searchsorted(self.history, base_keys + positions) - np.searchsorted(
            self.history, base_keys
        )


def _index_occurrences(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ``key * len(keys) + position`` values and, per position, its key's prior occurrence count."""
    indices = np.arange(len(keys))
    history = np.sort(keys * len(keys) + indices)
    sorted_keys, positions = np.divmod(history, len(keys))
    prior_counts = np.empty_like(indices)
    prior_counts[positions] = indices - np.maximum.accumulate(
        indices * (np.diff(sorted_keys, prepend=-1) != 0)
    )
    return history, prior_counts


def _byte_probabilities(grams: RaggedArray, order: int) -> np.ndarray:
    """Return each byte's probability, backing off to a shorter context only for bytes unseen in the longer one."""
    symbols = (grams.values & 0xFF).astype(np.uint8)
    level = _LevelStats.of(grams.row_numbers(), symbols)
    probs = 1 / np.where(level.counts == 0, 256 - level.kinds, 1)
    for length in range(1, order + 1):
        next_level = _LevelStats.of(
            pd.factorize(level.nodes << 8 | grams.values >> 8 * length & 0xFF)[0],
            symbols,
        )
        escaped = np.flatnonzero(next_level.counts == 0)
        totals = level.totals[escaped] - _excluded_counts(level, next_level, escaped)
        probs[escaped] *= _symbol_or_escape_probability(
            level.counts[escaped],
            level.kinds[escaped] - next_level.kinds[escaped],
            totals,
        )
        level = next_level
    return probs * _symbol_or_escape_probability(
        level.counts, level.kinds, level.totals
    )


def _excluded_counts(
    level: _LevelStats, next_level: _LevelStats, positions: np.ndarray
) -> np.ndarray:
    """For each position, sum the level's counts of the bytes excluded by an escape from the longer context."""
    excluded = np.zeros_like(positions)
    n_distinct = next_level.kinds[positions]
    rows = np.flatnonzero(n_distinct)
    novel_starts = next_level.novel.offsets[next_level.nodes[positions]]
    for rank in range(n_distinct.max()):
        rows = rows[n_distinct[rows] > rank]
        excluded[rows] += level.count_before(
            positions[rows], next_level.novel.values[novel_starts[rows] + rank]
        )
    return excluded


def _symbol_or_escape_probability(
    counts: np.ndarray, n_distinct: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the byte's probability if seen in the context, else the escape probability (1 if the total is zero)."""
    numerators = np.where(counts > 0, counts - 0.5, n_distinct / 2)
    return np.divide(numerators, totals, out=np.ones(len(totals)), where=totals > 0)
