"""Sample SentencePiece segmentations (subword regularization; Kudo, 2018) that decode losslessly.

The possible segmentations of a text form a lattice. A forward pass sums the path weights up to each
byte, and a backward pass samples one path from those sums. Each random number is a hash of the row key
and a position in the text, so results are deterministic across partitioning, batching and retries.

The lattice splits into independent parts wherever two adjacent bytes never occur together in a piece.
These parts, mostly words, repeat often, so the forward pass runs once per distinct part and sampling
runs once per occurrence.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from snowloom.llm.arrays import (
    RaggedArray,
    splitmix64_mix,
    concat_ranges,
    to_struct_array,
)
from snowloom.llm.chunks import iterator_udf, sanitize_text

SPACE_MARK = "▁"
PARTS_PER_LATTICE = 250_000


class PieceSampler:
    """Column functions that encode and decode with a SentencePiece model, which must have byte fallback.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples uniformly,
    and large values give the most probable one. A unigram model provides piece probabilities. A BPE model
    only provides ranks, so its probabilities are assumed to follow Zipf's law.

    Encoding is lossless: texts are not normalized, and both out-of-vocabulary characters and the model's
    own whitespace marker are encoded as bytes. A null or empty text has no pieces. Rows with the same key
    and text get the same pieces, and null is a valid key. A different ``seed`` gives different samples.
    """

    def __init__(self, model_file: str, alpha: float = 0.5, seed: int = 0) -> None:
        self._pieces = _PieceTrie.of(
            SentencePieceProcessor(model_file=str(model_file)), alpha
        )
        self._seed = seed

    def encode(self, text: Column | str, key: Column | str) -> Column:
        """Return the piece ids of one sampled segmentation of the whole text."""
        return iterator_udf(self._pieces.encode, "array<int>")(
            sanitize_text(text), self._row_seed(key)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. Null, control and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        return iterator_udf(self._pieces.decode, "string")(ids)

    def round_trip(self, text: Column | str, key: Column | str) -> Column:
        """Return a struct of the sampled ``ids`` and their ``decoded`` text, computed in a single Python UDF."""
        trie = self._pieces

        def encode_and_decode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
            ids = trie.encode(texts, seeds)
            return to_struct_array(ids=ids, decoded=trie.decode(ids))

        round_trip_udf = iterator_udf(
            encode_and_decode, "ids array<int>, decoded string"
        )
        return round_trip_udf(sanitize_text(text), self._row_seed(key))

    def _row_seed(self, key: Column | str) -> Column:
        return xxhash64(lit(self._seed).cast("long"), key)


@dataclass(frozen=True)
class _Lattice:
    """Edges grouped by their last byte. ``chance`` is an edge's probability given that a piece ends there."""

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    chance: np.ndarray

    def draw(self, ends: np.ndarray, uniform: np.ndarray) -> np.ndarray:
        """Sample one edge per end position by inverse transform sampling, given uniform values in [0, 1)."""
        edges = self.first_edge[ends]
        residual = uniform - self.chance[edges]
        pending = np.flatnonzero(residual >= 0)
        while len(pending):
            edges[pending] += 1
            residual[pending] -= self.chance[edges[pending]]
            pending = pending[residual[pending] >= 0]
        return edges


@dataclass(frozen=True)
class _PieceTrie:
    """An array-backed trie of a model's pieces. The root is -1; transition n (``node * 256 + byte``) leads to node n."""

    spellings: pa.Array
    log_weights: np.ndarray
    byte_pieces: np.ndarray
    prefix: bytes
    steps: pd.Index
    piece_of_node: np.ndarray
    joinable: np.ndarray

    @classmethod
    def of(cls, model: SentencePieceProcessor, alpha: float) -> _PieceTrie:
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_pieces)):
            raise ValueError("Lossless decoding needs a model with byte fallback")
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = {
            piece: model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        transitions: dict[int, int] = {}
        piece_by_node = {}
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True  # Never split before a UTF-8 continuation byte.
        for piece, piece_bytes in normal_pieces.items():
            node = -1
            for byte in piece_bytes:
                node = transitions.setdefault(node * 256 + byte, len(transitions))
            piece_by_node[node] = piece
            for pair in pairwise(piece_bytes):
                joinable[pair] = True
        bytes_by_piece = normal_pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(byte_pieces)
        }
        return cls(
            spellings=pa.array(
                [bytes_by_piece.get(piece, b"") for piece in ids], pa.binary()
            ),
            log_weights=alpha * _log_probabilities(model, list(normal_pieces)),
            byte_pieces=np.array(byte_pieces, np.int32),
            prefix=(
                b" "
                if model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
                else b""
            ),
            steps=pd.Index(list(transitions), dtype=np.int64),
            piece_of_node=np.array(
                [piece_by_node.get(node, -1) for node in range(len(transitions))],
                np.int32,
            ),
            joinable=joinable.ravel(),
        )

    def encode(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        """Sample the pieces of each text. Lattices are built for one batch of parts at a time, even for long texts."""
        texts = texts.cast(pa.binary())
        prefixed = pc.binary_join_element_wise(self.prefix, texts, b"")
        text = RaggedArray.of_bytes(pc.if_else(pc.equal(texts, b""), texts, prefixed))
        part_offsets = self._cut_into_parts(text)
        row_counters = seeds.to_numpy() - text.offsets[:-1]
        piece_ending_at = np.empty(len(text.values), np.int32)
        for start in range(0, len(part_offsets) - 1, PARTS_PER_LATTICE):
            bounds = part_offsets[start : start + PARTS_PER_LATTICE + 1]
            byte_range = slice(bounds[0], bounds[-1])
            rows = np.searchsorted(text.offsets, bounds[:-1], side="right") - 1
            parts = RaggedArray(text.values[byte_range], bounds - bounds[0])
            piece_ending_at[byte_range] = self._sample_backward(
                parts, row_counters[rows] + bounds[0]
            )
        return (
            RaggedArray(piece_ending_at, text.offsets)
            .where(piece_ending_at >= 0)
            .to_lists()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Concatenate each row's pieces and strip the prefix added during encoding."""
        ids = RaggedArray.of_lists(id_lists)
        ids = ids.where((ids.values >= 0) & (ids.values < len(self.spellings)))
        piece_bytes = RaggedArray.of_bytes(
            self.spellings.take(ids.values.astype(np.int32))
        )
        texts = (
            RaggedArray(piece_bytes.values, piece_bytes.offsets[ids.offsets])
            .to_binaries()
            .to_pylist()
        )
        return pa.array(
            [text.removeprefix(self.prefix).decode(errors="replace") for text in texts],
            pa.string(),
        )

    def _cut_into_parts(self, text: RaggedArray) -> np.ndarray:
        is_boundary = np.ones(len(text.values) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[
            text.values[:-1].astype(np.uint16) << 8 | text.values[1:]
        ]
        is_boundary[text.offsets] = True
        return np.flatnonzero(is_boundary)

    def _find_edges(self, parts: RaggedArray) -> tuple[np.ndarray, ...]:
        """Return the start offset, length and id of every piece that occurs in a part, longest first."""
        char_starts = np.flatnonzero(parts.values & 0xC0 != 0x80)
        char_widths = np.diff(char_starts, append=len(parts.values))
        remaining_bytes = (
            np.repeat(parts.offsets[1:], parts.lengths)[char_starts] - char_starts
        )
        has_piece = np.zeros(len(char_starts), bool)
        active = np.arange(len(char_starts))
        nodes = np.full(len(char_starts), -1)
        length = 0
        edges = []
        while len(active):
            nodes = self.steps.get_indexer(
                nodes * 256 + parts.values[char_starts[active] + length]
            )
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            pieces = self.piece_of_node[nodes]
            matched = active[pieces >= 0]
            edges.append(
                (
                    char_starts[matched],
                    np.full(len(matched), length, np.int32),
                    pieces[pieces >= 0],
                )
            )
            has_piece[matched[char_widths[matched] == length]] = True
            can_extend = remaining_bytes[active] > length
            active = active[can_extend]
            nodes = nodes[can_extend]
        oov_positions = concat_ranges(char_starts[~has_piece], char_widths[~has_piece])
        fallback_edges = (
            oov_positions,
            np.ones(len(oov_positions), np.int32),
            self.byte_pieces[parts.values[oov_positions]],
        )
        return tuple(map(np.concatenate, zip(*reversed(edges), fallback_edges)))

    def _filter_forward(self, parts: RaggedArray) -> _Lattice:
        """Run the forward pass: sum the path weights up to each byte, vectorized across parts."""
        first, length, piece = self._find_edges(parts)
        n_bytes = len(parts.values)
        depth = concat_ranges(np.zeros(len(parts), np.int64), parts.lengths)
        last = first + length - 1
        order = np.argsort(depth[last] * n_bytes + last, kind="stable")
        first = first[order]
        last = last[order]
        length = length[order]
        piece = piece[order]
        group_offsets = np.flatnonzero(np.diff(last, prepend=-1, append=-2))
        ends = last[group_offsets[:-1]]

        # The extra trailing element holds the weight of the empty path, from which every part starts.
        log_sum = np.zeros(n_bytes + 1)
        predecessors = np.where(depth[first] == 0, n_bytes, first - 1)
        log_path = self.log_weights[piece]
        for low, high in pairwise(
            np.flatnonzero(np.diff(depth[ends], prepend=-1, append=-2)).tolist()
        ):
            edges = slice(group_offsets[low], group_offsets[high])
            log_path[edges] += log_sum[predecessors[edges]]
            log_sum[ends[low:high]] = np.logaddexp.reduceat(
                log_path[edges], group_offsets[low:high] - edges.start
            )

        edge_probs = np.exp(log_path - log_sum[last])
        edge_probs[group_offsets[1:] - 1] = (
            np.inf
        )  # Each byte's last edge absorbs any rounding error.
        first_edge = np.zeros(n_bytes, np.int64)
        first_edge[ends] = group_offsets[:-1]
        return _Lattice(first_edge, piece, length, edge_probs)

    def _sample_backward(self, parts: RaggedArray, counters: np.ndarray) -> np.ndarray:
        """Return the sampled piece ending at each byte, or -1. Each draw hashes the part's counter plus the position."""
        encoded = parts.to_binaries().dictionary_encode()
        distinct_parts = RaggedArray.of_bytes(encoded.dictionary)
        lattice = self._filter_forward(distinct_parts)
        piece_ending_at = np.full(len(parts.values), -1, np.int32)
        # Per part: the position of its last unsampled byte, that byte's lattice position, and the bytes remaining.
        pos, lattice_pos, remaining = (
            parts.offsets[1:] - 1,
            distinct_parts.offsets[1:][encoded.indices.to_numpy()] - 1,
            parts.lengths,
        )
        while len(pos):
            edges = lattice.draw(
                lattice_pos,
                (splitmix64_mix((counters + pos).view(np.uint64)) >> 11) * 2.0**-53,
            )
            piece_ending_at[pos] = lattice.piece[edges]
            length = lattice.length[edges]
            active = np.flatnonzero(remaining > length)
            pos, lattice_pos, remaining = (
                (values - length)[active] for values in (pos, lattice_pos, remaining)
            )
            counters = counters[active]
        return piece_ending_at


def _log_probabilities(model: SentencePieceProcessor, plain: list[int]) -> np.ndarray:
    """Return the log probability of every id. Fallback bytes are less likely than any normal (``plain``) piece."""
    scores = np.array([model.get_score(piece) for piece in plain])
    if np.array_equal(
        scores, scores.round()
    ):  # Integer scores are BPE ranks, and pieces are listed in rank order.
        zipf = 1 / np.arange(1, len(plain) + 1)
        scores = np.log(zipf / zipf.sum())
    log_probabilities = np.full(model.get_piece_size(), scores.min() - 1)
    log_probabilities[plain] = scores
    return log_probabilities
