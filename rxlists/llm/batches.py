"""Array helpers for tasks that process Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


class Memo:
    """Cache of function results keyed by string, which stops growing once it reaches ``max_bytes``.

    Python workers reuse broadcast values, so a cache stored in one persists across tasks.
    """

    def __init__(self, result_type: pa.DataType, max_bytes: int = 48 * 2**20) -> None:
        self._keys = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._max_bytes = max_bytes

    def look_up(
        self, distinct_keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each distinct key, passing only cache misses to ``compute``."""
        positions = pc.index_in(self._keys, distinct_keys)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_keys)), hit_indices)
        new_keys = distinct_keys.take(miss_indices)
        new_results = compute(new_keys)
        results = pa.concat_arrays(
            [self._results.filter(positions.is_valid()), new_results]
        )
        if self._keys.nbytes + self._results.nbytes < self._max_bytes:
            self._keys = pa.concat_arrays([self._keys, new_keys])
            self._results = pa.concat_arrays([self._results, new_results])
        return results.take(np.argsort(np.concatenate([hit_indices, miss_indices])))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all runs ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def rank_within_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    starts = find_run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def balanced_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into similarly sized ranges that exceed ``target_size`` by at most one item."""
    offsets = lengths_to_offsets(sizes + 1)
    n_ranges = -(-offsets[-1] // target_size)
    starts = find_run_starts(offsets[:-1] * n_ranges // max(offsets[-1], 1))
    return pairwise([*starts.tolist(), len(sizes)])


def break_long_runs(
    data: np.ndarray,
    offsets: np.ndarray,
    bounds: np.ndarray,
    max_bytes: int,
    separator: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Insert separators into long UTF-8 runs between ``bounds``; return new data and offsets."""
    long_runs = np.flatnonzero(np.diff(bounds) > max_bytes)
    if not len(long_runs):
        return data, offsets
    n_splits = (bounds[long_runs + 1] - bounds[long_runs] - 1) // max_bytes
    splits = np.repeat(bounds[long_runs], n_splits) + max_bytes * expand_runs(
        np.ones_like(long_runs), n_splits
    )
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return np.insert(data, splits, separator), offsets + np.searchsorted(
        splits, offsets
    )


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` of ``column`` each. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in balanced_ranges(sizes, max_bytes):
            yield batch.slice(start, stop - start)


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose item ``i`` is the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    n_empty_before = np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), offsets - n_empty_before
    )
