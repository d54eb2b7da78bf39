"""Sampled segmentations follow the lattice distribution, are deterministic and decode losslessly."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rxlists.llm import pieces
from rxlists.llm.batches import Memo
from rxlists.llm.jobs import PIECE_VOCABULARY
from rxlists.llm.pieces import PieceModel, PieceSampler, decode_pieces, encode_pieces
from rxlists.llm.tables import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

MODEL_PATH = get_tokenizer_path(PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_PATH)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


def enumerate_segmentations(text, processor):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if not processor.is_unknown(piece_id := processor.piece_to_id(text[:end])):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(text[end:], processor)
            )


@pytest.mark.parametrize(
    "text, alpha", [("unrest", 0.0), ("unrest", 0.5), ("an  ox", 0.1)]
)
def test_samples_match_exact_segmentation_distribution(model, library, text, alpha):
    paths = list(enumerate_segmentations(f" {text}".replace(" ", "▁"), library))
    weights = {
        path: math.exp(alpha * model.log_probs[list(path)].sum()) for path in paths
    }
    n = 40_000

    samples = PieceSampler(model, alpha).encode(pa.array([text] * n), np.arange(n))

    counts = Counter(map(tuple, samples.to_pylist()))
    total = sum(weights.values())
    assert set(counts) <= set(paths)
    assert sum(abs(counts[path] / n - weights[path] / total) for path in paths) < 0.035


@given(st.lists(st.text() | st.text(" ▁\n\x00ing日本😀é"), min_size=1))
@settings(deadline=None)
def test_any_text_round_trips_through_both_decoders(model, library, texts):
    samples = PieceSampler(model, 0.1).encode(pa.array(texts), np.arange(len(texts)))
    assert model.decode(samples) == texts
    assert [library.decode(ids) for ids in samples.to_pylist()] == texts


def test_sampling_is_independent_of_batching_and_lattice_size(model, monkeypatch):
    texts = pa.array([generate_text(1, 300), "a" * 2000, generate_text(2, 300)])
    sampler = PieceSampler(model)
    batched = sampler.encode(texts, np.array([7, 8, 9])).to_pylist()
    monkeypatch.setattr(pieces, "LATTICE_BYTES", 50)
    unbatched = [
        sampler.encode(texts[i : i + 1], np.array([7 + i]))[0].as_py() for i in range(3)
    ]
    assert unbatched == batched
    assert model.decode(pa.array(batched)) == texts.to_pylist()


def test_trie_matches_are_cached_but_each_occurrence_is_resampled(model, monkeypatch):
    input_sizes = []
    longest_pieces = model.trie.longest_pieces

    def longest_pieces_spy(data, byte_ids):
        input_sizes.append(len(data))
        return longest_pieces(data, byte_ids)

    monkeypatch.setattr(model.trie, "longest_pieces", longest_pieces_spy)
    sampler = PieceSampler(model)
    sampler.encode(pa.array(["unrest and wonder"] * 500), np.arange(500))
    samples = sampler.encode(pa.array(["wonder and unrest"] * 500), np.arange(500))

    assert sum(input_sizes) < 2 * len("unrest and wonder")
    assert len(set(map(tuple, samples.to_pylist()))) > 20


@pytest.mark.parametrize("memo_bytes", [0, 1, 2**20])
def test_sampling_is_independent_of_cache_state(model, monkeypatch, memo_bytes):
    texts = pa.array([generate_text(3, 500), "日本語 é" * 50, ""])
    seeds = np.arange(3)
    expected = PieceSampler(model).encode(texts, seeds)
    monkeypatch.setattr(
        pieces, "Memo", lambda result_type: Memo(result_type, memo_bytes)
    )
    sampler = PieceSampler(model)
    sampler.encode(pa.array([generate_text(4, 500)]), np.arange(1))
    assert sampler.encode(texts, seeds) == sampler.encode(texts, seeds) == expected


def test_edge_case_rows_round_trip_and_encode_deterministically(spark):
    def collect_segmentations(df):
        return to_multiset((row.doc_id, tuple(row.piece_ids)) for row in df.collect())

    encoded_df = encode_pieces(make_documents_df(spark, EDGE_CASE_ROWS), MODEL_PATH)

    assert to_multiset(decode_pieces(encoded_df, MODEL_PATH)) == to_multiset(
        (i, text or "") for i, text in EDGE_CASE_ROWS
    )
    assert encoded_df.filter("NOT lossless OR n_pieces != size(piece_ids)").isEmpty()
    reordered_df = make_documents_df(spark, reversed(EDGE_CASE_ROWS), n_partitions=1)
    assert collect_segmentations(encoded_df) == collect_segmentations(
        encode_pieces(reordered_df, MODEL_PATH)
    )
    assert collect_segmentations(encoded_df) != collect_segmentations(
        encode_pieces(reordered_df, MODEL_PATH, seed=1)
    )


def test_decodes_sentencepiece_output_and_invalid_ids(spark, library):
    rows = [
        (1, [1, *library.encode("as  usual"), 2]),
        (2, None),
        (3, [None, -1, 10**6, 258]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id int, piece_ids array<int>")
    assert dict(decode_pieces(encoded_df, MODEL_PATH).collect()) == {
        1: "as  usual",
        2: None,
        3: "�",
    }


def test_empty_table(spark):
    assert decode_pieces(
        encode_pieces(make_documents_df(spark, []), MODEL_PATH), MODEL_PATH
    ).isEmpty()
