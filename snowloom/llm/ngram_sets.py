"""Exact Jaccard similarity of word n-gram sets, computed within one task. Every text must have at least one word."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from snowloom.llm.arrays import RaggedArray
from snowloom.llm.words import numbered_shingles

CELLS_PER_MATRIX = 1 << 21


def _ngram_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct n-gram ids of each text in ascending order."""
    shingles = numbered_shingles(texts, width)
    packed_keys = np.sort(shingles.row_numbers() << 32 | shingles.values)
    return RaggedArray(packed_keys & 0xFFFFFFFF, shingles.offsets).where(
        np.diff(packed_keys, prepend=-1) != 0
    )


def similarities(texts: pa.Array, others: pa.Array, width: int) -> pa.Array:
    """Compute the exact row-wise Jaccard similarity of ``texts`` with ``others``, which should have low cardinality."""
    others = others.dictionary_encode()
    sets = _ngram_sets(pa.concat_arrays([texts, others.dictionary]), width)
    row_ids = sets.row_numbers()
    right_rows = others.indices.to_numpy().astype(np.int64) + len(texts)
    left = slice(sets.offsets[len(texts)])
    is_common = np.isin(
        right_rows[row_ids[left]] << 32 | sets.values[left],
        (row_ids << 32 | sets.values)[left.stop :],
    )
    intersection_sizes = np.bincount(row_ids[left], is_common)
    return pa.array(
        intersection_sizes
        / (sets.lengths[: len(texts)] + sets.lengths[right_rows] - intersection_sizes)
    )


def tile_comparison(
    tile: pa.Table, threshold: float, width: int
) -> Callable[[slice, slice], np.ndarray]:
    """Return a function that flags row pairs whose exact Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by multiplying binary incidence matrices over the shared n-grams.
    """
    sets = _ngram_sets(tile["text"].combine_chunks(), width)
    row_ids, sizes = sets.row_numbers(), sets.lengths
    is_shared = np.bincount(sets.values) > 1

    def compare(left: slice, right: slice) -> np.ndarray:
        spans = [
            slice(sets.offsets[rows.start], sets.offsets[rows.stop])
            for rows in (left, right)
        ]
        in_both = is_shared.copy()
        for span in spans:
            in_both &= np.bincount(sets.values[span], minlength=len(in_both)) > 0
        columns = np.where(in_both, np.cumsum(in_both) - 1, -1)[sets.values]
        n_columns = int(in_both.sum())
        step = CELLS_PER_MATRIX // max(left.stop - left.start, right.stop - right.start)

        def build_incidence(rows: slice, span: slice, start_col: int) -> np.ndarray:
            matrix = np.zeros(
                (rows.stop - rows.start, min(step, n_columns - start_col)), np.float32
            )
            in_range = (columns[span] >= start_col) & (columns[span] < start_col + step)
            matrix[
                row_ids[span][in_range] - rows.start,
                columns[span][in_range] - start_col,
            ] = 1
            return matrix

        intersection_sizes = np.zeros(
            (left.stop - left.start, right.stop - right.start)
        )
        for start_col in range(0, n_columns, step):
            intersection_sizes += (
                build_incidence(left, spans[0], start_col)
                @ build_incidence(right, spans[1], start_col).T
            )
        return (
            intersection_sizes
            / (sizes[left, None] + sizes[None, right] - intersection_sizes)
            >= threshold
        )

    return compare
