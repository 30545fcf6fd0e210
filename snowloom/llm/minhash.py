"""MinHash signatures with LSH banding. Similar texts are very likely to share a band; dissimilar texts rarely do."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from snowloom.llm.arrays import RaggedArray, lengths_to_offsets, splitmix64_mix
from snowloom.llm.words import hashed_shingles


@dataclass(frozen=True)
class Banding:
    """LSH parameters for a signature of ``bands`` bands with ``rows`` MinHash values each."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Choose the longest (most selective) bands, then the fewest, that reach ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two documents with the given similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def band_hashes(texts: pa.Array, banding: Banding, width: int) -> pa.Array:
    """Return one hash per band of each text's MinHash signature. Texts without n-grams get no hashes."""
    shingles = hashed_shingles(texts, width)
    values = (shingles.values >> 32).astype(np.uint32)
    has_shingles = shingles.lengths > 0
    starts = shingles.offsets[:-1][has_shingles]
    # The values are already hashed, so multiplying by a random odd number is an adequate permutation.
    multipliers = (
        splitmix64_mix(
            np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
        ).astype(np.uint32)
        | 1
    )
    signature = np.stack(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    )
    hashes = splitmix64_mix(np.arange(banding.bands, dtype=np.uint64))[:, None]
    for row in signature.reshape(banding.rows, banding.bands, len(starts)):
        hashes = splitmix64_mix(hashes + row)
    return RaggedArray(
        hashes.T.ravel().view(np.int64),
        lengths_to_offsets(has_shingles * banding.bands),
    ).to_lists()
