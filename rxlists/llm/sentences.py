"""Split texts into sentences of lowercase words, rejoining words split by common obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxlists.llm.batches import (
    to_binary_array,
    break_long_runs,
    flatten_binary_array,
    lengths_to_offsets,
    rank_within_runs,
    find_run_starts,
)

# Force a sentence break after this many words without a sentence terminator.
MAX_SENTENCE_WORDS = 48

# Force a word break after this many bytes without whitespace.
MAX_WORD_BYTES = 1024

_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END = np.array([chr(byte) in ".!?" for byte in range(256)])


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    Word ``words[codes[i]]`` belongs to sentence ``places[i]``, and sentence ``s`` belongs to text
    ``owners[s]``. The original words come first, in order, followed by the rejoined words.
    """

    words: pa.Array
    codes: np.ndarray
    places: np.ndarray
    owners: np.ndarray

    def without_repeats(self) -> "Sentences":
        """Deduplicate words within each sentence. Word order is not preserved."""
        pairs = np.sort(self.places << 32 | self.codes)
        pairs = pairs[find_run_starts(pairs)]
        return self._replace(codes=pairs & 2**32 - 1, places=pairs >> 32)

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum word scores by sentence, given one score per distinct word."""
        return np.bincount(
            self.places, word_scores[self.codes], len(self.owners)
        ).astype(float)

    def best_words(
        self, word_scores: np.ndarray, top_n: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return text indices and words for the ``top_n[t]`` top-scoring sentences of each text ``t``.

        Words within a sentence are sorted by descending score.
        """
        score_order = np.lexsort((-self.sums(word_scores), self.owners))
        top_sentences = np.sort(
            score_order[rank_within_runs(self.owners) < top_n[self.owners]]
        )
        occurrences = np.flatnonzero(np.isin(self.places, top_sentences))
        occurrences = occurrences[
            np.lexsort(
                (-word_scores[self.codes[occurrences]], self.places[occurrences])
            )
        ]
        offsets = np.append(find_run_starts(self.places[occurrences]), len(occurrences))
        words = pa.ListArray.from_arrays(
            offsets, self.words.take(self.codes[occurrences])
        )
        return self.owners[top_sentences], words


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences at newlines and at ``.!?`` followed by whitespace.

    Words are runs of letters and digits. Fragments separated only by punctuation (``w.o.r.d``,
    ``wo-rd``) and consecutive single letters (``w o r d``) are also emitted as one rejoined word.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    normalized = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", "-")
    data, text_offsets = flatten_binary_array(
        pc.binary_join_element_wise(normalized, "\n", "")
    )

    run_starts = np.append(0, np.flatnonzero(data <= ord(" ")) + 1)
    data, text_offsets = break_long_runs(
        data, text_offsets, run_starts, MAX_WORD_BYTES, ord(" ")
    )

    in_word = _IS_WORD_BYTE.take(data)
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = word_boundaries[0::2]
    stops = word_boundaries[1::2]
    is_space = data <= ord(" ")
    is_terminator = (data == ord("\n")) | (
        is_space & np.roll(_IS_SENTENCE_END.take(data), 1)
    )
    after_space, after_terminator = (
        _has_mark_before_word(mask, starts) for mask in (is_space, is_terminator)
    )

    is_sentence_start = (
        rank_within_runs(np.cumsum(after_terminator)) % MAX_SENTENCE_WORDS == 0
    )
    sentence_indices = np.cumsum(is_sentence_start) - 1

    word_bytes = data[in_word]
    offsets = lengths_to_offsets(stops - starts)
    original_words = to_binary_array(word_bytes, offsets).cast(pa.string())
    is_single_char = pc.utf8_length(original_words).to_numpy() == 1
    is_continuation = ~after_terminator & (
        ~after_space | is_single_char & np.roll(is_single_char, 1)
    )
    group_bounds = np.append(np.flatnonzero(~is_continuation), len(starts))
    fragmented_groups = np.flatnonzero(np.diff(group_bounds) > 1)
    rejoined_words = (
        to_binary_array(word_bytes, offsets[group_bounds])
        .take(fragmented_groups)
        .cast(pa.string())
    )

    encoded = pa.concat_arrays([original_words, rejoined_words]).dictionary_encode()
    return Sentences(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.concatenate(
            [sentence_indices, sentence_indices[group_bounds[fragmented_groups]]]
        ),
        np.searchsorted(text_offsets, starts[is_sentence_start], "right") - 1,
    )


def _has_mark_before_word(mask: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """Return whether a flagged byte separates each word from the previous one (true for the first)."""
    return np.roll(np.logical_or.reduceat(mask, word_starts), 1)
