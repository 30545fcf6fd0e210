"""Split texts into words and shingles (word n-grams) for text comparison.

Shingles ignore case and the type and amount of ASCII whitespace. A text shorter than the shingle width
yields a single shingle of all its words; a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snowloom.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    splitmix64_mix,
    concat_ranges,
)

SHINGLE_WORDS = 5


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary of the texts, which must be non-null, and each text as indices into it.

    Words are split on ASCII whitespace. Every text ends with one empty word as its end-of-text marker.
    """
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, RaggedArray(
        encoded.indices.to_numpy(), lengths_to_offsets(words.value_lengths().to_numpy())
    )


def hashed_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's shingles, in order, as 64-bit hashes that are stable across calls and machines."""
    vocabulary, words = split_words(pc.utf8_lower(texts))
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    return _reduce_word_windows(
        RaggedArray(hashes[words.values], words.offsets),
        width,
        lambda acc, word: splitmix64_mix(acc * 3 + word),
    )


def numbered_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's shingles, in order, as integer ids that are collision-free within a single call."""
    vocabulary, words = split_words(pc.utf8_lower(texts))
    words = RaggedArray(words.values.astype(np.int64), words.offsets)
    return _reduce_word_windows(
        words, width, lambda acc, word: pd.factorize(acc * len(vocabulary) + word)[0]
    )


def _reduce_word_windows(
    words: RaggedArray,
    width: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> RaggedArray:
    """Reduce each sliding window of ``width`` words to one value. Short texts are padded with the end-of-text marker."""
    n_words = words.lengths - 1
    n_windows = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], n_windows)
    text_ends = np.repeat(words.offsets[1:] - 1, n_windows)
    acc = words.values[starts]
    for offset in range(1, width):
        acc = reduce_fn(acc, words.values[np.minimum(starts + offset, text_ends)])
    return RaggedArray(acc, lengths_to_offsets(n_windows))
