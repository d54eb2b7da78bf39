"""Token shards store exactly the tokenizer's ids, in order, and support arbitrary range reads."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxlists.llm.grammar import Grammar, compress
from rxlists.llm.jobs import WORD_VOCABULARY, token_store_index
from rxlists.llm.tables import read_corpus_table, get_tokenizer_path
from rxlists.llm.text_encoder import TextEncoder
from rxlists.llm.token_store import read_documents, read_token_range, write_token_store
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text

VOCABULARY_PATH = get_tokenizer_path(WORD_VOCABULARY)


def build_reference_stream(rows):
    """Yield (doc_id, start offset, packed token ids) per document by tokenizing its full text."""
    tokenizer = Tokenizer.from_file(VOCABULARY_PATH)
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        yield doc_id, start, np.array(ids, "<u4").tobytes()
        start += len(ids)


@given(
    st.lists(st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 40))),
    st.data(),
)
@settings(deadline=None)
def test_grammar_decodes_any_range_losslessly(repeats, data):
    ids = np.array(
        [70_000] + [token for pattern, count in repeats for token in pattern * count],
        "u4",
    )
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))

    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_compress_nests_rules_and_merges_most_frequent_pair_first():
    grammar = compress(np.array([7, 8, 9] * 10 + [8, 9, 1] * 20, "u4"))
    assert grammar.alphabet[grammar.rules[0]].tolist() == [8, 9]

    nested_grammar = compress(
        np.tile(np.random.default_rng(0).integers(0, 500, 200), 50)
    )
    assert (
        len(nested_grammar.sequence) <= 100 and nested_grammar.rule_lengths.max() >= 200
    )
    assert len(compress(np.zeros(100_000, "u4")).sequence) < 30


def test_large_alphabet_uses_32_bit_symbols():
    ids = np.tile(np.arange(40_000, dtype="u4"), 6)
    grammar = Grammar.from_bytes(compress(ids).to_bytes())

    assert grammar.sequence.itemsize == 4 and len(grammar.sequence) < len(ids) / 10
    assert (grammar.decode(0, len(ids)) == ids).all()


@pytest.mark.parametrize(
    "name, by_word", [(WORD_VOCABULARY, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_full_text_tokenization(name, by_word):
    path = get_tokenizer_path(name)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    edge_case_fragments = [*"aJÉßµªΣİ'sT.1<= \n\x1c\x85 ̸̌ ", "<|endoftext|>", "'re"]
    text_strategy = st.lists(
        st.sampled_from(edge_case_fragments) | st.characters(codec="utf-8")
    ).map("".join)

    @given(st.lists(text_strategy, min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_encodings_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]

    assert encoder.by_word == by_word
    assert_encodings_match()


@pytest.mark.parametrize(
    "unit", ["a.", "12,5;", "Qm9/x+Z=", "日本語です。", "it's.<|endoftext|>,"]
)
def test_text_without_whitespace_is_tokenized_in_small_chunks(unit, monkeypatch):
    encoder = TextEncoder(VOCABULARY_PATH)
    text = unit * 20_000
    chunk_sizes = []
    tokenize = encoder._ask
    monkeypatch.setattr(
        encoder,
        "_ask",
        lambda texts: chunk_sizes.extend(map(len, texts.to_pylist()))
        or tokenize(texts),
    )

    ids, _ = encoder.encode(pa.array([text]))

    expected = Tokenizer.from_file(VOCABULARY_PATH).encode(
        text, add_special_tokens=False
    )
    assert ids.tolist() == expected.ids
    assert max(chunk_sizes) < 5000


def test_edge_case_rows_round_trip_and_support_range_reads(
    spark, as_if_large, tmp_path
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, generate_text(doc_id, 60)) for doc_id in range(10, 60)
    ]
    write_token_store(
        make_documents_df(spark, rows),
        str(tmp_path),
        VOCABULARY_PATH,
        2,
        shard_tokens=500,
    )
    expected = list(build_reference_stream(rows))

    assert read_documents(spark, str(tmp_path)).orderBy("start").collect() == expected
    rows_in_range = (
        read_documents(spark, str(tmp_path), between=(-7, 31))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in expected[1:] if row[0] <= 31]
    shard_slices = (
        read_token_range(spark, str(tmp_path), 333, 9001).orderBy("start").collect()
    )
    stream = b"".join(ids for _, _, ids in expected)
    assert len(shard_slices) > 1 and shard_slices[0].start == 333
    assert (
        b"".join(shard_slice.ids for shard_slice in shard_slices)
        == stream[4 * 333 : 4 * 9001]
    )


def test_empty_table_produces_empty_store(spark, tmp_path):
    write_token_store(make_documents_df(spark, []), str(tmp_path), VOCABULARY_PATH, 2)
    assert read_documents(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_index_matches_reference(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (i, start, len(ids) // 4, zlib.crc32(ids))
        for i, start, ids in build_reference_stream(rows)
    ]
    assert token_store_index(spark, sample_dir).orderBy("start").collect() == expected
