"""Token ids from a vocabulary of the ``tokenizers`` library, without encoding any word twice."""

import os
import re
from array import array
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxlists.llm.batches import (
    Memo,
    to_binary_array,
    flatten_binary_array,
    balanced_ranges,
    split_words,
)

_BYTES_PER_CALL = 2**12
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PROBE_TEXT = f" The,1 \t\n\v\f\r Été's b2b in_to {_LATIN_LETTERS}."

# A long word is cut where punctuation follows a Latin letter, a digit, a hiragana or an ideograph.
_SPLIT_POINT_PATTERN = re.compile(
    r"[A-Za-z0-9\u3041-\u3096\u4e00-\u9fa5](?=[.,:;/+=、。，])"
)
_CHUNK_PATTERN = re.compile(
    rf".{{{_BYTES_PER_CALL},}}?{_SPLIT_POINT_PATTERN.pattern}|.+", re.DOTALL
)


class TextEncoder:
    """Gives the ids that the tokenizer gives for whole texts, without added special tokens.

    A tokenizer that drops white space, ignores case and parts letters from punctuation gives a word
    the same ids wherever it stands. It is asked once per word, which is several times faster.
    Any other is asked for whole texts. Ids are held as binaries of unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_str(
            Path(tokenizer_path).read_text(encoding="utf-8")
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._heads = Memo(pa.binary())
        self._tails = Memo(pa.binary())
        self.by_word = self._words_stand_alone()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, end to end, and the offset of each text among them."""
        data, offsets = (
            self._encode_words(texts)
            if self.by_word
            else flatten_binary_array(self._ask(texts))
        )
        return data.view(np.uint32), offsets // 4

    def _words_stand_alone(self) -> bool:
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT])
        return (
            self._tokenizer.pre_tokenizer is not None
            and all(
                token.split() == [token] and not token[0].isalpha() for token in added
            )
            and not any(map(_SPLIT_POINT_PATTERN.search, added))
            and self._encode_words(probe)[0].tobytes() == self._ask(probe)[0].as_py()
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        heads, tails = (
            part.dictionary_encode() for part in _split_latin_prefixes(words.distinct)
        )
        word_ids = pc.binary_join_element_wise(
            self._heads.look_up(heads.dictionary, self._ask_model).take(heads.indices),
            self._tails.look_up(tails.dictionary, self._ask_in_pieces).take(
                tails.indices
            ),
            b"",
        )
        data, offsets = flatten_binary_array(word_ids.take(words.codes))
        return data, offsets[words.offsets]

    def _ask(self, texts: pa.Array) -> pa.Array:
        # A task has one core, but by default the library starts a thread for each on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        calls = (
            self._tokenizer.encode_batch_fast(
                texts[start:stop].tolist(), add_special_tokens=False
            )
            for start, stop in balanced_ranges(
                pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
            )
        )
        return _pack_token_ids(
            encoding.ids for encodings in calls for encoding in encodings
        )

    def _ask_in_pieces(self, words: pa.Array) -> pa.Array:
        """The library takes hundreds of bytes per token, so long words go to it piece by piece."""
        long = pc.greater(pc.binary_length(words), _BYTES_PER_CALL)
        pieces = (
            pa.array(_CHUNK_PATTERN.findall(word))
            for word in words.filter(long).to_pylist()
        )
        joined = pa.array(
            [b"".join(self._ask(some).to_pylist()) for some in pieces], pa.binary()
        )
        return pc.replace_with_mask(
            self._ask(pc.if_else(long, "", words)), long, joined
        )

    def _ask_model(self, heads: pa.Array) -> pa.Array:
        """Lower-case letters need no normalizing or splitting, just the model's own alphabet."""
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        alphabet = {ord(letter): split(letter)[0][0] for letter in _LATIN_LETTERS}
        spelled = (
            head.translate(alphabet) for head in heads.to_numpy(zero_copy_only=False)
        )
        return _pack_token_ids(
            [token.id for token in tokenize(head)] if head else [] for head in spelled
        )


def _pack_token_ids(lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), [0]
    for some in lists:
        ids.fromlist(some)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, np.uint32), np.array(offsets))


def _split_latin_prefixes(words: pa.Array) -> list[pa.Array]:
    """The Latin letters that each word starts with, in lower case, and the rest of it.

    Where a character beyond ASCII follows, it may belong to them, so the whole word is the rest.
    """
    data, offsets = flatten_binary_array(words)
    cuts = (
        offsets[1:] - pc.binary_length(pc.utf8_ltrim(words, _LATIN_LETTERS)).to_numpy()
    )
    clean = (cuts == offsets[1:]) | (np.append(data, np.uint8(0))[cuts] < 0x80)
    bounds = np.repeat(offsets, 2)[:-1]
    bounds[1::2] = np.where(clean, cuts, offsets[:-1])
    parts = to_binary_array(data, bounds).cast(pa.string())
    heads = np.arange(0, len(parts), 2)
    return [pc.utf8_lower(parts.take(heads)), parts.take(heads + 1)]
