"""Tokenize documents and pass them to a sequence packer in pools of bounded size."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from snowloom.llm.arrays import RaggedArray
from snowloom.llm.chunks import MEGABYTE, iter_chunks
from snowloom.llm.ids import partition_shards_round_robin

POOL_BYTES = 4 * MEGABYTE
REMEMBERED_BYTES = 40 * MEGABYTE
WORDS_PER_CALL = 200
# A sequence id is the shard number shifted left by this many bits, plus the sequence's index within the shard.
SHARD_SHIFT = 32

_BYTES = np.arange(256)
_IS_VISIBLE_ASCII = (_BYTES > 0x20) & (_BYTES < 0x7F)
# Bytes that never start a Unicode whitespace character in UTF-8.
_STARTS_NO_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_IS_SMALL_LETTER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_ENDS_CLAUSE = np.isin(_BYTES, list(b".,"))
_ENDS_SENTENCE = np.isin(_BYTES, list(b".!?"))
_SEPARATOR = "\0"
_PROBE = ' One  line, it\'s 12345 "long".\n\nAnother!\n\tÜber alles? x\r\n  -  ΟΔΟΣ 語   end. \n'


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the ``tokenizers`` JSON format, and its end-of-document token id."""

    definition: str
    size: int
    end_id: int

    @classmethod
    def read(cls, path: str, end_id: int) -> Vocabulary:
        """Read the file eagerly on the driver, so executors don't need access to it."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(
            definition,
            max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1),
            end_id,
        )

    def tokenizer(self) -> Tokenizer:
        """Create a tokenizer with truncation and padding disabled, regardless of its definition."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


@dataclass(frozen=True)
class DocumentPool:
    """Consecutive documents of a shard. ``sentence_ends`` are offsets into ``tokens.values``."""

    ids: pa.Array
    tokens: RaggedArray
    sentence_ends: np.ndarray
    first_sequence_id: int


class Encoder:
    """Produces the same ids as a tokenizer several times faster by caching the ids of each distinct word.

    This is exact for tokenizers that split on whitespace before merging, such as byte-level and word-level
    BPE. If a tokenizer fails a probe for this, texts are tokenized whole and no sentence ends are reported.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._plain = None
        self._separating = vocabulary.tokenizer()
        expected_ids = self._separating.encode(_PROBE, add_special_tokens=False).ids
        added_tokens = self._separating.get_added_tokens_decoder().values()
        self._separating.add_tokens([_SEPARATOR])
        self._by_words = not any(
            token.lstrip or token.rstrip or re.search(r"\s", token.content)
            for token in added_tokens
        )
        self._forget()
        self._by_words &= (
            self.encode(pa.array([_PROBE]))[0].values[:-1].tolist() == expected_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's token ids followed by the end id, and the token offsets where sentences or lines end."""
        text = RaggedArray.of_bytes(texts)
        words = self._cut_into_words(text)
        encoded = words.to_binaries().dictionary_encode()
        ids = RaggedArray.of_lists(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        first_words = np.searchsorted(words.offsets, text.offsets)
        bounds = ids.offsets[first_words]
        tokens = RaggedArray(
            np.insert(ids.values, bounds[1:], self._vocabulary.end_id),
            bounds + np.arange(len(bounds)),
        )

        is_sentence_start = np.zeros(len(words.offsets), bool)
        inner_offsets = words.offsets[1:-1]
        is_sentence_start[1:-1] = _ENDS_SENTENCE[text.values[inner_offsets - 1]] | (
            text.values[inner_offsets] == ord("\n")
        )
        is_sentence_start[first_words] = False
        sentence_starts = np.flatnonzero(is_sentence_start)
        return (
            tokens,
            ids.offsets[sentence_starts]
            + np.searchsorted(first_words, sentence_starts)
            - 1,
        )

    def _cut_into_words(self, text: RaggedArray) -> RaggedArray:
        """Split before spaces and newlines, unless that changes whitespace merges, and before trailing periods and commas."""
        is_boundary = np.zeros(len(text.values) + 1, bool)
        if self._by_words:
            data = text.values
            space_positions = (
                np.flatnonzero((data[1:-1] == ord(" ")) | (data[1:-1] == ord("\n"))) + 1
            )
            precedes_word = (data[space_positions] == ord(" ")) & _STARTS_NO_SPACE[
                data[space_positions + 1]
            ]
            is_boundary[space_positions] = (
                _IS_VISIBLE_ASCII[data[space_positions - 1]] | precedes_word
            )
            punct_positions = (
                space_positions[_ENDS_CLAUSE[data[space_positions - 1]]] - 1
            )
            is_boundary[punct_positions] = _IS_SMALL_LETTER[data[punct_positions - 1]]
        is_boundary[text.offsets] = True
        return RaggedArray(text.values, np.flatnonzero(is_boundary))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget()
        # Look up the cached words in the requested ones, so the hash table is built on the smaller side.
        word_indices = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words.slice(start, WORDS_PER_CALL)
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        """Tokenize words as one joined string for speed, or individually if any of them contains the separator."""
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        if self._by_words:
            (joined,) = self._separating.encode_batch_fast(
                [_SEPARATOR.join(word_strings)], add_special_tokens=False
            )
            ids = np.array(joined.ids, np.int32)
            is_separator = ids == self._separating.token_to_id(_SEPARATOR)
            if is_separator.sum() == len(words) - 1:
                return (
                    RaggedArray(ids, np.r_[0, np.flatnonzero(is_separator), len(ids)])
                    .where(~is_separator)
                    .to_lists()
                )
        self._plain = self._plain or self._vocabulary.tokenizer()
        encodings = self._plain.encode_batch_fast(
            word_strings, add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def pack_pools(
    sharded_df: DataFrame,
    n_shards: int,
    vocabulary: Vocabulary,
    pack_fn: Callable[[DocumentPool], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Shuffle rows of ``shard``, ``id`` and ``text`` once, then pack each shard's documents in id order.

    Each shard is streamed in pools of about ``POOL_BYTES``, whose boundaries depend only on that shard's rows.
    ``pack_fn`` must assign consecutive ``sequence_id`` values, starting at the pool's ``first_sequence_id``.
    """
    # A Python worker reuses one copy of a broadcast variable across its tasks, so they share the word cache.
    worker_cache = sharded_df.sparkSession.sparkContext.broadcast({})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark allocates one core per task.
        chunks = iter_chunks(batch.columns for batch in batches)
        rows = (
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk))
        )
        for shard, documents in groupby(rows, itemgetter(2)):
            if "encoder" not in worker_cache.value:
                worker_cache.value["encoder"] = Encoder(vocabulary)
            encoder = worker_cache.value["encoder"]
            next_id = shard << SHARD_SHIFT
            for ids, texts in _iter_pools(documents):
                packed = pack_fn(
                    DocumentPool(
                        pa.array(ids, pa.int64()),
                        *encoder.encode(pa.array(texts, pa.binary())),
                        next_id,
                    )
                )
                next_id = packed["sequence_id"][-1].as_py() + 1
                yield packed
                # The word cache is reallocated as it grows with each pool, and Arrow would retain the old buffers.
                pa.default_memory_pool().release_unused()

    partitioned_df = partition_shards_round_robin(
        sharded_df.selectExpr("binary(text) text", "bigint(id) id", "int(shard) shard"),
        "shard",
        n_shards,
    )
    return partitioned_df.sortWithinPartitions("shard", "id", "text").mapInArrow(
        pack_partition, schema
    )


def _iter_pools(
    documents: Iterator[tuple[bytes, int, int]],
) -> Iterator[tuple[list[int], list[bytes]]]:
    ids, texts, n_bytes = [], [], 0
    for text, doc_id, _ in documents:
        ids.append(doc_id)
        texts.append(text)
        n_bytes += len(text) + 1
        if n_bytes >= POOL_BYTES:
            yield ids, texts
            ids, texts, n_bytes = [], [], 0
    if ids:
        yield ids, texts
