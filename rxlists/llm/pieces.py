"""Reproducible, lossless SentencePiece encoding with subword sampling.

Each segmentation is sampled in proportion to the product of its piece probabilities, raised to the
power ``alpha`` (Kudo, "Subword Regularization", 2018). Forward filtering sums over all paths through
the piece lattice; backward sampling then samples one path, starting from the end.

The lattice splits into independent segments, mostly words, whose boundaries no piece can cross.
Forward filtering depends only on a segment's bytes, so identical segments share the result. Each
occurrence still samples its own path.
"""

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from rxlists.llm.batches import (
    Memo,
    to_binary_array,
    break_long_runs,
    flatten_binary_array,
    balanced_ranges,
    slice_batches_by_size,
)
from rxlists.llm.shipping import broadcast_model
from rxlists.llm.tables import select_texts

# Smoothing parameter. Lower values give more varied segmentations; 0 samples uniformly.
ALPHA = 0.5

# Target amount of text per lattice, in bytes.
LATTICE_BYTES = 2**18

# Number of lattices whose segments are deduplicated and looked up in one batch.
SHARED_LATTICES = 16

# Force a piece boundary after this many bytes of unbroken text, such as one repeated letter.
MAX_SEGMENT_LENGTH = 1024

# Sentinel prepended to each text. It never occurs in UTF-8, so no piece can cross it.
_BOUNDARY_BYTE = 0xFF

# One node per segment byte: the log of the total weight of all paths from the segment start through
# that byte, and the longest piece ending there. Each segment starts with a sentinel node scoring 0.
_LATTICE_NODE_DTYPE = np.dtype([("forward", np.float64), ("longest", np.int32)])


class ReversedTrie:
    """Double-array trie of reversed pieces. A node's child is at ``bases[node] + byte``."""

    def __init__(self, pieces: dict[bytes, int]) -> None:
        preceding_bytes = defaultdict(set)
        for text in pieces:
            for i, byte in enumerate(text):
                preceding_bytes[text[i + 1 :]].add(byte)
        nodes = {b"": 0}
        parents = {}
        bases = {}
        size = 256
        for suffix in sorted(preceding_bytes, key=len):
            node = nodes[suffix]
            labels = preceding_bytes[suffix]
            bases[node] = size - min(labels)
            size = bases[node] + max(labels) + 1
            for byte in labels:
                nodes[bytes([byte]) + suffix], parents[bases[node] + byte] = (
                    bases[node] + byte,
                    node,
                )
        self._parents, self._pieces = np.full((2, size + 256), -1, np.int32)
        self._bases = np.zeros(size + 256, np.int64)
        self._parents[list(parents)] = list(parents.values())
        self._bases[list(bases)] = list(bases.values())
        self._pieces[[nodes[text] for text in pieces]] = list(pieces.values())
        # Non-terminal nodes inherit the longest piece on their path. Parents are visited first.
        for node, parent in parents.items():
            if self._pieces[node] < 0:
                self._pieces[node] = self._pieces[parent]

    def longest_pieces(self, data: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
        """Return the ID of the longest piece ending at each byte, falling back to the byte piece."""
        padded = np.append(data, np.uint8(_BOUNDARY_BYTE))
        deepest = np.zeros(len(data), np.int64)
        positions = np.arange(len(data))
        nodes = deepest
        depth = 0
        while len(positions):
            children = self._bases.take(nodes) + padded.take(positions - depth)
            active = np.flatnonzero(self._parents.take(children) == nodes)
            positions = positions.take(active)
            nodes = children.take(active)
            depth = depth + 1
            deepest[positions] = nodes
        longest = self._pieces.take(deepest)
        return np.where(longest < 0, byte_ids.take(data), longest)


class PieceModel:
    """Vocabulary of a SentencePiece model with byte fallback, stored for vectorized lookups.

    Pieces are matched against raw UTF-8 bytes without normalization. Out-of-vocabulary characters,
    such as a literal ``▁``, are encoded as byte pieces.
    """

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            model.id_to_piece(piece_id).replace("▁", " ").encode(): piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        texts = {piece_id: text for text, piece_id in pieces.items()}
        texts.update(
            {piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)}
        )
        self.texts = pa.array(
            [texts.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        self.lengths = pc.binary_length(self.texts).to_numpy().astype(np.int64)
        self.log_probs = _log_probabilities(
            np.array(model.get_score(list(ids))), self.byte_ids
        )
        self.endings, self.n_endings = _build_suffix_table(
            pieces, self.byte_ids, len(ids)
        )
        self.trie = ReversedTrie(pieces)
        self.inner_pairs = np.zeros(2**16, bool)
        self.inner_pairs[
            [a << 8 | b for text in pieces for a, b in zip(text, text[1:])]
        ] = True

    def decode(self, piece_ids: pa.Array) -> list[str | None]:
        """Decode each list of IDs to text, skipping null, control and unknown IDs."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (ids < 0) | (ids >= len(self.texts))
        known_ids = pa.array(ids, mask=is_unknown if is_unknown.any() else None)
        data, offsets = flatten_binary_array(self.texts.take(known_ids).fill_null(b""))
        counts = pc.list_value_length(piece_ids).fill_null(0).to_numpy()
        texts = to_binary_array(
            data, offsets[np.append(0, np.cumsum(counts))]
        ).to_pylist()
        return [
            text.removeprefix(b" ").decode(errors="replace") if is_valid else None
            for text, is_valid in zip(texts, piece_ids.is_valid().to_pylist())
        ]


class PieceSampler:
    """Samples text segmentations from a ``PieceModel``."""

    def __init__(self, model: PieceModel, alpha: float = ALPHA) -> None:
        self._model = model
        self._weights = np.where(
            model.endings < 0, -np.inf, alpha * model.log_probs[model.endings]
        )
        self._lengths = np.where(model.endings < 0, 1, model.lengths[model.endings])
        # Sampling tries the pieces ending at a position longest first and always accepts the last.
        self._shorter = model.endings[min(1, len(model.endings) - 1)]
        self._draw_weights = np.where(model.n_endings > 1, self._weights[0], np.inf)
        self._filtered = Memo(pa.binary())

    def encode(self, texts: pa.Array, seeds: np.ndarray) -> pa.Array:
        """Encode each text as a list of piece IDs, determined only by the text and its seed."""
        texts = texts.cast(pa.binary())
        prefixes = pc.if_else(
            pc.equal(texts, b""),
            bytes([_BOUNDARY_BYTE]),
            bytes([_BOUNDARY_BYTE]) + b" ",
        )
        data, offsets = flatten_binary_array(
            pc.binary_join_element_wise(prefixes, texts, b"")
        )
        bounds = self._cuts(data)
        data, offsets = break_long_runs(
            data, offsets, bounds, MAX_SEGMENT_LENGTH, _BOUNDARY_BYTE
        )
        if len(data) > bounds[-1]:
            bounds = self._cuts(data)

        base_states = _splitmix64(seeds.view(np.uint64)) - offsets[:-1].view(np.uint64)
        ids = [np.empty(0, np.int32)]
        id_offsets = np.zeros(len(offsets), np.int64)
        for forward, longest, end_nodes, chunk_bounds in self._lattices(data, bounds):
            rng_states = np.repeat(
                base_states, np.diff(np.searchsorted(chunk_bounds[:-1], offsets))
            )
            rng_states = _splitmix64(rng_states + chunk_bounds[:-1].view(np.uint64))
            sampled = self._sample(
                forward, longest, end_nodes, chunk_bounds - chunk_bounds[0], rng_states
            )
            ends = np.flatnonzero(
                (sampled >= 0)
                & (data[chunk_bounds[0] : chunk_bounds[-1]] != _BOUNDARY_BYTE)
            )
            ids.append(sampled.take(ends))
            id_offsets += np.searchsorted(ends, offsets - chunk_bounds[0])
        return pa.ListArray.from_arrays(id_offsets, np.concatenate(ids))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return segment boundaries: offsets between bytes that are never adjacent in a piece."""
        is_interior = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), LATTICE_BYTES):
            chunk = data[start : start + LATTICE_BYTES + 1]
            pairs = chunk[:-1].astype(np.uint16) << 8 | chunk[1:]
            is_interior[start + 1 : start + len(chunk)] = self._model.inner_pairs.take(
                pairs
            )
        return np.flatnonzero(~is_interior)

    def _lattices(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each lattice's forward scores, longest pieces, segment end nodes and boundaries."""
        for start, stop in balanced_ranges(
            np.diff(bounds), 2 * SHARED_LATTICES * LATTICE_BYTES
        ):
            batch_bounds = bounds[start : stop + 1]
            segments = to_binary_array(data, batch_bounds).dictionary_encode()
            distinct = segments.dictionary.view(pa.string())
            packed, offsets = flatten_binary_array(
                self._filtered.look_up(distinct, self._filter)
            )
            forward, longest = (
                packed.view(_LATTICE_NODE_DTYPE)[field].copy()
                for field in _LATTICE_NODE_DTYPE.names
            )
            end_nodes = offsets[1:] // _LATTICE_NODE_DTYPE.itemsize - 1
            codes = segments.indices.to_numpy()
            for first in range(0, len(codes), step := LATTICE_BYTES // 8):
                chunk_end_nodes = end_nodes.take(codes[first : first + step])
                yield forward, longest, chunk_end_nodes, batch_bounds[
                    first : first + step + 1
                ]

    def _filter(self, segments: pa.Array) -> pa.Array:
        """Run forward filtering, vectorized across segments, and return each one's packed nodes."""
        prefixed = pc.binary_join_element_wise(
            bytes([_BOUNDARY_BYTE]), segments.view(pa.binary()), b""
        )
        data, offsets = flatten_binary_array(prefixed)
        forward = np.zeros(len(data))
        longest = np.empty(len(data), np.int32)
        for first, last in balanced_ranges(np.diff(offsets), LATTICE_BYTES // 8):
            chunk = slice(offsets[first], offsets[last])
            longest[chunk] = self._model.trie.longest_pieces(
                data[chunk], self._model.byte_ids
            )
        for first in range(0, len(segments), step := LATTICE_BYTES // 32):
            bounds = offsets[first : first + step + 1]
            positions, stops = bounds[:-1] + 1, bounds[1:]
            while len(active := np.flatnonzero(positions < stops)):
                positions = positions.take(active)
                stops = stops.take(active)
                sums, log_scales = self._incoming(
                    forward, positions, longest.take(positions)
                )
                forward[positions] = np.log(sums) + log_scales
                positions += 1
        return to_binary_array(
            np.rec.fromarrays([forward, longest], _LATTICE_NODE_DTYPE), offsets
        )

    def _sample(
        self,
        forward: np.ndarray,
        longest: np.ndarray,
        nodes: np.ndarray,
        bounds: np.ndarray,
        rng_states: np.ndarray,
    ) -> np.ndarray:
        """Run vectorized backward sampling and return the piece ID ending at each byte, or -1."""
        piece_ids = np.full(bounds[-1], -1, np.int32)
        starts, positions = bounds[:-1], bounds[1:] - 1
        while len(positions):
            rng_states = _splitmix64(rng_states)
            uniforms = (rng_states >> 12).view(np.int64) * 2.0**-52
            piece_ids[positions] = sampled = self._draw(
                forward, nodes, longest.take(nodes), uniforms
            )
            lengths = self._model.lengths.take(sampled)
            active = np.flatnonzero((positions := positions - lengths) >= starts)
            starts = starts.take(active)
            positions = positions.take(active)
            rng_states = rng_states.take(active)
            nodes = (nodes - lengths).take(active)
        return piece_ids

    def _draw(
        self,
        forward: np.ndarray,
        nodes: np.ndarray,
        longest: np.ndarray,
        uniforms: np.ndarray,
    ) -> np.ndarray:
        """Select one of the pieces ending at each node by inverse transform sampling."""
        sampled = pieces = longest.astype(np.int64)
        pending = np.arange(len(nodes))
        log_totals = forward.take(nodes)
        while len(pending):
            weights = forward.take(nodes - self._model.lengths.take(pieces))
            weights += self._draw_weights.take(pieces)
            weights -= log_totals
            active = np.flatnonzero(
                (uniforms := uniforms - np.exp(weights, out=weights)) >= 0
            )
            pending = pending.take(active)
            nodes = nodes.take(active)
            log_totals = log_totals.take(active)
            uniforms = uniforms.take(active)
            sampled[pending] = pieces = self._shorter.take(pieces.take(active))
        return sampled

    def _incoming(
        self, forward: np.ndarray, places: np.ndarray, longest: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scaled sum of incoming path weights at each position, and its log scale."""
        depth = self._model.n_endings.take(longest).max()
        weights = forward.take(places - self._lengths[:depth].take(longest, axis=1))
        weights += self._weights[:depth].take(longest, axis=1)
        log_scales = weights.max(axis=0)
        weights -= log_scales
        sums, *remaining_rows = np.exp(weights, out=weights)
        for row in remaining_rows:
            sums += row
        return sums, log_scales


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    alpha: float = ALPHA,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_pieces``, ``piece_ids`` and ``lossless``.

    Sampling depends only on the text, the row's ``key`` and ``seed``, so retries are deterministic.
    Change the seed to resample for a new epoch. Duplicate rows get the same segmentation, and null
    keys are treated like any other key.

    ``lossless`` is true if the IDs decode to the original text. Null and empty texts have no pieces.
    Texts of any length are encoded without truncation, one bounded lattice at a time. No shuffle is
    required. Each worker keeps a bounded cache of forward-filtered segments, which does not affect
    the output.
    """
    model = PieceModel(model_path)
    model_broadcast = broadcast_model(
        documents.sparkSession, (model, PieceSampler(model, alpha))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sampler = model_broadcast.value
        for batch in slice_batches_by_size(batches, SHARED_LATTICES * LATTICE_BYTES):
            piece_ids = sampler.encode(batch["text"], batch["seed"].to_numpy())
            decoded = pa.array(model.decode(piece_ids), pa.string())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_pieces": pc.list_value_length(piece_ids).cast(pa.int64()),
                    "piece_ids": piece_ids,
                    "lossless": pc.equal(decoded, batch["text"]),
                }
            )

    input_df = select_texts(documents, xxhash64(lit(seed), key).alias("seed"))
    schema = "doc_id bigint, n_pieces bigint, piece_ids array<int>, lossless boolean"
    return input_df.mapInArrow(encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` from any encoder of the same model, returning ``doc_id`` and ``text``.

    A null list decodes to null. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = broadcast_model(encoded.sparkSession, PieceModel(model_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["piece_ids"]).fill_null(0).to_numpy()
            for start, stop in balanced_ranges(sizes, LATTICE_BYTES):
                texts = pa.array(
                    model_broadcast.value.decode(batch["piece_ids"][start:stop]),
                    pa.string(),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:stop], "text": texts}
                )

    input_df = encoded.select(col("doc_id").cast("bigint"), "piece_ids")
    return input_df.mapInArrow(decode_batches, "doc_id bigint, text string")


def _log_probabilities(scores: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
    """Return unigram log probabilities, estimated by Zipf's law if scores are BPE merge ranks."""
    if (scores == np.rint(scores)).all():
        frequencies = 1 / (1 + np.minimum(-scores, len(scores)))
        scores = np.log(frequencies / (1 / np.arange(1, len(scores) + 1)).sum())
    scores[byte_ids] = scores.min()
    return scores


def _build_suffix_table(
    pieces: dict[bytes, int], byte_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a table of suffix piece IDs (one column per piece, padded with -1) and their counts.

    If a piece's last character is out of vocabulary, its column includes the last byte's piece.
    """
    columns = [[piece_id] for piece_id in range(vocab_size)]
    for text, piece_id in pieces.items():
        columns[piece_id] = [
            pieces[text[i:]] for i in range(len(text)) if text[i:] in pieces
        ]
        if text.decode()[-1].encode() not in pieces:
            columns[piece_id].append(byte_ids[text[-1]])
    counts = np.array([len(column) for column in columns])
    depth = counts.max()
    return (
        np.array(
            [column + [-1] * (depth - len(column)) for column in columns]
        ).T.copy(),
        counts,
    )


def _splitmix64(states: np.ndarray) -> np.ndarray:
    """Return the next SplitMix64 value for each state."""
    states = states + 0x9E3779B97F4A7C15
    states ^= states >> 30
    states *= 0xBF58476D1CE4E5B9
    states ^= states >> 27
    states *= 0x94D049BB133111EB
    states ^= states >> 31
    return states
