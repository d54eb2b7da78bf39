"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 2000)."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxlists.llm.batches import lengths_to_offsets, rank_within_runs, find_run_starts

# A rule stores two symbols and a length, so it needs at least this many occurrences to save space.
MIN_PAIR_COUNT = 5

# Maximum number of distinct pairs replaced in the first pass. The limit quadruples with each pass.
FIRST_PASS_PAIRS = 256

# Stop when few frequent pairs remain and a pass shrinks the sequence by less than this fraction.
MIN_GAIN = 0.02

_SLOT_BITS = 18


class Grammar(NamedTuple):
    """A compressed symbol sequence with the alphabet and rules needed to decode it.

    A terminal ``s < len(alphabet)`` is the token id ``alphabet[s]``. A nonterminal is the pair of
    earlier symbols ``rules[s - len(alphabet)]`` and expands to ``rule_lengths[s - len(alphabet)]`` ids.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> dict[str, bytes]:
        """Serialise fields as little-endian: ``choose_symbol_dtype`` for symbols, else uint32."""
        return {name: values.tobytes() for name, values in self._asdict().items()}

    @classmethod
    def from_bytes(cls, buffers: dict[str, bytes]) -> "Grammar":
        alphabet = np.frombuffer(buffers["alphabet"], "<u4")
        symbol_dtype = choose_symbol_dtype(len(alphabet))
        return cls(
            alphabet,
            np.frombuffer(buffers["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(buffers["rule_lengths"], "<u4"),
            np.frombuffer(buffers["sequence"], symbol_dtype),
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only the symbols in that range."""
        lengths = np.concatenate(
            [np.ones(len(self.alphabet), np.int64), self.rule_lengths]
        )
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        first = np.searchsorted(offsets, start, "right") - 1
        symbols = self.sequence[first : np.searchsorted(offsets, stop)]
        ids = self._expansions(symbols, lengths).take(symbols).flatten().to_numpy()
        return ids[start - offsets[first] : stop - offsets[first]]

    def _expansions(self, requested: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return a list of token ids per symbol, empty for symbols not in ``requested``."""
        is_requested = np.bincount(requested, minlength=len(lengths)) > 0
        offsets = lengths_to_offsets(lengths * is_requested)
        ids = np.empty(offsets[-1], "<u4")
        symbols = np.flatnonzero(is_requested)
        positions = offsets[:-1][is_requested]
        while len(symbols):
            is_terminal = symbols < len(self.alphabet)
            ids[positions[is_terminal]] = self.alphabet[symbols[is_terminal]]
            left, right = self.rules[symbols[~is_terminal] - len(self.alphabet)].T
            positions = np.concatenate(
                [positions[~is_terminal], positions[~is_terminal] + lengths[left]]
            )
            symbols = np.concatenate([left, right])
        return pa.LargeListArray.from_arrays(offsets, ids)


def choose_symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return uint16 if that leaves at least half of the symbol range for rules, otherwise uint32."""
    return np.dtype("<u2" if alphabet_size <= 2**15 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent adjacent pairs with new symbols.

    Each pass replaces a batch of pairs. When two overlap, the more frequent one takes precedence,
    as it would if they were replaced one at a time.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype("<u4")
    symbol_dtype = choose_symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_present) - 1).astype(symbol_dtype).take(ids)
    rules = np.empty((0, 2), symbol_dtype)
    lengths = np.ones(len(alphabet), "<u4")

    max_pairs = FIRST_PASS_PAIRS
    should_continue = True
    while should_continue and (
        n_free_symbols := np.iinfo(symbol_dtype).max - len(lengths)
    ):
        positions, ranks = _drop_overlapping_pairs(
            *_find_frequent_pairs(sequence, min(max_pairs, n_free_symbols))
        )
        is_frequent = np.bincount(ranks) >= MIN_PAIR_COUNT
        if not is_frequent.any():
            break
        replace_mask = is_frequent[ranks]
        positions = positions[replace_mask]
        rule_indices = (np.cumsum(is_frequent) - 1)[ranks[replace_mask]]
        rule_positions = np.empty(is_frequent.sum(), np.int64)
        rule_positions[rule_indices] = positions
        new_rules = np.column_stack(
            [sequence[rule_positions], sequence[rule_positions + 1]]
        )

        should_continue = (
            len(positions) >= MIN_GAIN * len(sequence)
            or len(new_rules) >= max_pairs / 4
        )
        max_pairs *= 4
        sequence[positions] = len(lengths) + rule_indices
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[1:][positions] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1, dtype="<u4")])
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and frequency rank of each occurrence of the top ``max_pairs`` pairs."""
    bits = 8 * sequence.itemsize
    pairs = sequence[:-1].astype(f"u{2 * sequence.itemsize}") << bits | sequence[1:]
    ordered = np.sort(pairs)
    repeats = ordered[MIN_PAIR_COUNT - 1 :].compress(
        ordered[MIN_PAIR_COUNT - 1 :] == ordered[: 1 - MIN_PAIR_COUNT]
    )
    starts = find_run_starts(repeats)
    if not len(starts):
        return starts, starts

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return keys * (0x9E3779B97F4A7C15 >> 64 - 2 * bits) >> 2 * bits - _SLOT_BITS

    # Break ties by hash: if consecutive pairs ranked in order, overlap removal would keep only the first.
    by_count = np.lexsort(
        (hash_to_slots(repeats[starts] ** 3), -np.diff(starts, append=len(repeats)))
    )
    top_pairs = repeats[starts[by_count[:max_pairs]]]
    # On a hash collision, the less frequent pair is deferred to the next pass.
    rank_table = np.zeros(2**_SLOT_BITS, sequence.dtype)
    rank_table[hash_to_slots(top_pairs)[::-1]] = np.arange(len(top_pairs))[::-1]
    ranks = rank_table.take(hash_to_slots(pairs))
    positions = np.flatnonzero(top_pairs.take(ranks) == pairs)
    return positions, ranks.take(positions)


def _drop_overlapping_pairs(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the pairs that overlap a more frequent one, and every second pair in a run ``aaaa``."""
    overlap = np.diff(positions) == 1
    drop_mask = np.zeros(len(positions), bool)
    drop_mask[1:] = overlap & (ranks[1:] > ranks[:-1])
    drop_mask[:-1] |= overlap & (ranks[:-1] > ranks[1:])

    run_indices = np.flatnonzero(overlap & (ranks[1:] == ranks[:-1])) + 1
    drop_mask[
        run_indices[
            rank_within_runs(run_indices - np.arange(len(run_indices))) % 2 == 0
        ]
    ] = True
    keep_indices = np.flatnonzero(~drop_mask)
    return positions.take(keep_indices), ranks.take(keep_indices).astype(np.intp)
