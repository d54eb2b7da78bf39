"""Sum per-word values for each document using a lexicon too large to broadcast.

Both sides are bucketed by a 64-bit word hash and shuffled as packed arrays: a slice of documents
stores each distinct word once, plus two bytes per occurrence. A task loads one lexicon bucket at a
time and streams the occurrences, so skew from frequent words can't exhaust its memory.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxlists.llm.batches import (
    EncodedWords,
    to_binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    expand_runs,
    find_run_starts,
    slice_batches_by_size,
)

# Words per bucket bounds a task's memory; occurrences per bucket bounds its workload.
WORDS_PER_BUCKET = 2**20
OCCURRENCES_PER_BUCKET = 2**26

# An occurrence identifies its document by a 16-bit offset from ``first_row``.
MAX_SLICE_ROWS = 2**16

ENTRIES_SCHEMA = "bucket bigint, keys binary, values binary"
OCCURRENCES_SCHEMA = (
    "bucket bigint, keys binary, first_row bigint, counts binary, owners binary"
)

_BYTES_PER_LOOKUP = 2**20


class Lexicon(NamedTuple):
    """A DataFrame of ``pack_entries`` rows and the bucket count used to pack them."""

    entries: DataFrame
    n_buckets: int


def choose_bucket_count(n_words: int, n_occurrences: int, n_cores: int) -> int:
    """Return a bucket count that bounds bucket size and keeps every core busy."""
    return max(
        n_words // WORDS_PER_BUCKET + 1,
        n_occurrences // OCCURRENCES_PER_BUCKET + 1,
        2 * n_cores,
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by summing hashes of its (position, byte) pairs. Words must be non-empty."""
    data, offsets = flatten_binary_array(words)
    positions = expand_runs(np.ones(len(words), np.int64), np.diff(offsets))
    byte_hashes = (positions << 8 | data).view(np.uint64)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        byte_hashes *= multiplier
        byte_hashes ^= byte_hashes >> 30
    return np.add.reduceat(byte_hashes, offsets[:-1])


def pack_entries(words: pa.Array, values: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pack distinct words and their values into one row per bucket.

    Values are stored as integers so that their sums are order-independent.
    """
    order, bounds, packed = _bucket_words(words, n_buckets)
    return packed.append_column(
        "values", to_binary_array(values.astype(np.int64)[order], bounds)
    )


def pack_occurrences(
    words: EncodedWords, word_indices: np.ndarray, first_row: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack the occurrences of the distinct words at ``word_indices`` into one row per bucket.

    Documents are numbered from ``first_row``.
    """
    order, bounds, packed = _bucket_words(words.distinct.take(word_indices), n_buckets)
    ranks = np.full(len(words.distinct), -1)
    ranks[word_indices[order]] = np.arange(len(word_indices))
    lengths = np.diff(words.offsets)
    occurrences = ranks[words.codes] << 16 | np.repeat(
        np.arange(len(lengths), dtype=np.uint16), lengths
    )
    occurrences = np.sort(occurrences[occurrences >= 0])
    counts = np.bincount(occurrences >> 16)
    return (
        packed.append_column("first_row", pa.repeat(first_row, len(packed)))
        .append_column("counts", to_binary_array(counts.astype(np.int32), bounds))
        .append_column(
            "owners",
            to_binary_array(
                occurrences.astype(np.uint16), lengths_to_offsets(counts)[bounds]
            ),
        )
    )


def sum_word_values(occurrences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the ``total`` word value per ``row`` in ``occurrences``. Unknown words count as 0."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A bucket with no entries reuses the previous lookup table, where none of its keys can match.
        entry_batches = []
        keys = np.zeros(1, np.uint64)
        values = np.zeros(1, np.int64)
        for batch in _split_batches_by_bucket(batches):
            if batch["values"][0].is_valid:
                same_bucket = (
                    entry_batches
                    and entry_batches[0]["bucket"][0] == batch["bucket"][0]
                )
                entry_batches = [*entry_batches, batch] if same_bucket else [batch]
                continue
            if entry_batches:
                entries = pa.concat_batches(entry_batches)
                entry_batches = []
                keys = _unpack(entries["keys"], np.uint64)
                order = np.argsort(keys)
                keys = keys[order]
                values = _unpack(entries["values"], np.int64)[order]
            for chunk in slice_batches_by_size([batch], _BYTES_PER_LOOKUP, "owners"):
                yield from _partial_sums(chunk, keys, values).to_batches()

    combined_df = lexicon.entries.unionByName(occurrences, allowMissingColumns=True)
    # Entries have a null ``first_row``, so they sort before the occurrences in their bucket.
    sorted_df = combined_df.repartition("bucket").sortWithinPartitions(
        "bucket", "first_row"
    )
    partial_sums_df = sorted_df.mapInArrow(
        sum_partition, "row bigint, value_sum bigint"
    )
    return partial_sums_df.groupBy("row").sum("value_sum").toDF("row", "total")


def _bucket_words(
    words: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Bucket words by hash key and return the sort order, bucket offsets and packed keys."""
    keys = hash_words(words)
    order = np.argsort(keys)
    buckets = ((keys[order] >> 32) * n_buckets >> 32).astype(np.int64)
    bounds = np.append(find_run_starts(buckets), len(keys))
    packed = {
        "bucket": buckets[bounds[:-1]],
        "keys": to_binary_array(keys[order], bounds),
    }
    return order, bounds, pa.record_batch(packed)


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches so each slice holds either entries or occurrences from a single bucket."""
    for batch in batches:
        is_occurrence = batch["values"].is_null().to_numpy(zero_copy_only=False)
        starts = find_run_starts(
            2 * batch["bucket"].to_numpy() + is_occurrence
        ).tolist()
        yield from (
            batch[start:stop] for start, stop in pairwise([*starts, len(batch)])
        )


def _partial_sums(
    occurrences: pa.RecordBatch, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    lookup_keys = _unpack(occurrences["keys"], np.uint64)
    positions = np.searchsorted(keys, lookup_keys).clip(max=len(keys) - 1)
    word_values = np.where(keys[positions] == lookup_keys, values[positions], 0)
    n_occurrences = pc.binary_length(occurrences["owners"]).to_numpy() // 2
    rows = np.repeat(occurrences["first_row"].to_numpy(), n_occurrences) + _unpack(
        occurrences["owners"], np.uint16
    )
    row_values = pa.table(
        {
            "row": rows,
            "value": np.repeat(word_values, _unpack(occurrences["counts"], np.int32)),
        }
    )
    return row_values.group_by("row", use_threads=False).aggregate([("value", "sum")])


def _unpack(packed: pa.Array, dtype: type) -> np.ndarray:
    return flatten_binary_array(packed)[0].view(dtype)
