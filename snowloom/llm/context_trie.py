"""A byte context trie for prediction by partial matching (PPM), with escape method D and full exclusion.

An n-gram packs a context and its next byte into one integer, with the next byte least significant. The
trie has one level per context length, and a context's parent is the context without its oldest byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd


def low_bytes_mask(n_bytes: int) -> int:
    """Return a bitmask for the lowest (most recent) ``n_bytes`` bytes of an n-gram."""
    return (1 << 8 * n_bytes) - 1


@dataclass(frozen=True)
class TrieLevel:
    """Statistics for all contexts of one length.

    For each context, ``totals`` counts its occurrences, ``kinds`` the distinct bytes that follow it, and
    ``in_parent`` how often those bytes follow its parent, which is the count excluded there after an escape.
    """

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    kinds: np.ndarray
    in_parent: np.ndarray


def extend_trie(
    levels: Sequence[TrieLevel], grams: np.ndarray, counts: np.ndarray, order: int
) -> list[TrieLevel]:
    """Add levels up to ``order``, given the counts of all n-grams of that order that contribute to them."""
    levels = list(levels)
    for length in range(len(levels), order + 1):
        gram_indices, level_grams = pd.factorize(grams & low_bytes_mask(length + 1))
        level_counts = np.bincount(gram_indices, counts)
        nodes, contexts = pd.factorize(level_grams >> 8)
        parent_counts = (
            levels[-1].counts[
                levels[-1].grams.get_indexer(level_grams & low_bytes_mask(length))
            ]
            if levels
            else level_counts
        )
        context_stats = (
            np.bincount(nodes, weights)
            for weights in (level_counts, None, parent_counts)
        )
        levels.append(
            TrieLevel(
                pd.Index(level_grams), level_counts, pd.Index(contexts), *context_stats
            )
        )
    return levels


def code_lengths(levels: Sequence[TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, given its context.

    Prediction starts at the longest known context, where each distinct byte contributes half a count to
    the escape. An escape excludes those bytes and backs off to the parent context. Bytes unseen even in
    the empty context share the remaining probability mass uniformly.
    """
    probs = np.ones(len(grams))
    excluded_total = np.zeros(len(grams))
    excluded_distinct = np.zeros(len(grams))
    is_unmatched = np.ones(len(grams), bool)
    for length, level in reversed(list(enumerate(levels))):
        rows = np.flatnonzero(is_unmatched)
        nodes = level.contexts.get_indexer(grams[rows] >> 8 & low_bytes_mask(length))
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        total = level.totals[nodes] - excluded_total[rows]
        n_distinct = level.kinds[nodes] - excluded_distinct[rows]
        gram_indices = level.grams.get_indexer(grams[rows] & low_bytes_mask(length + 1))
        found = gram_indices >= 0
        escapes = (gram_indices < 0) & (n_distinct > 0)
        probs[rows[found]] *= (level.counts[gram_indices[found]] - 0.5) / total[found]
        probs[rows[escapes]] *= 0.5 * n_distinct[escapes] / total[escapes]
        is_unmatched[rows[found]] = False
        excluded_total[rows], excluded_distinct[rows] = (
            level.in_parent[nodes],
            level.kinds[nodes],
        )
    probs[is_unmatched] /= 256 - excluded_distinct[is_unmatched]
    return -np.log2(probs)
