"""Tests that bucketed lexicon sums match a plain dictionary lookup."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from rxlists.llm.batches import split_words
from rxlists.llm.lexicon import (
    Lexicon,
    pack_entries,
    pack_occurrences,
    sum_word_values,
    hash_words,
)
from tests.llm.support import generate_text


def test_similar_words_have_no_hash_collisions():
    words = [
        "".join(letters)
        for n in range(1, 9)
        for letters in product("ab\x00é", repeat=n)
    ]
    assert len(set(hash_words(pa.array(words)))) == len(words)


@pytest.fixture
def tiny_batches(spark):
    """Force a bucket's entries and occurrences to span multiple Arrow batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("n_buckets", [1, 7, 5000])
def test_sums_match_dictionary_lookup(spark, tiny_batches, n_buckets):
    texts = [*(generate_text(seed, 40) for seed in range(10)), "", "ba " * 100_000]
    vocabulary = sorted({"ba", *" ".join(texts[:5]).split()})
    values = {word: index + 1 for index, word in enumerate(vocabulary)}
    entries = [
        pack_entries(
            pa.array(shard), np.array([values[word] for word in shard]), n_buckets
        )
        for shard in (vocabulary[start::5] for start in range(5))
    ]
    words_by_offset = {
        offset: split_words(pa.array(texts[offset : offset + 4]))
        for offset in (0, 4, 8)
    }
    occurrences = [
        pack_occurrences(words, np.arange(len(words.distinct)), offset, n_buckets)
        for offset, words in words_by_offset.items()
    ]
    entries, occurrences = (
        spark.createDataFrame(pa.Table.from_batches(batches))
        for batches in (entries, occurrences)
    )

    totals = dict(sum_word_values(occurrences, Lexicon(entries, n_buckets)).collect())

    assert totals == {
        row_idx: sum(values.get(word, 0) for word in text.split())
        for row_idx, text in enumerate(texts)
        if text
    }
