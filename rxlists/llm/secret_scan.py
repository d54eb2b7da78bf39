r"""Detect secrets by comparing a string's likelihood as random characters and as an identifier.

Two character-level Markov models are trained on labelled samples. Each long run of key characters
is scored by their log-likelihood ratio and reported as ``random`` if it meets the threshold.

Base spans are detected independently of the models. For each kind, they are the leftmost,
non-overlapping matches of these patterns:

- ``assign``: ``(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)``,
  case-insensitive, if the value has at least 6 characters
- ``access``: ``AKIA[A-Z0-9]+`` with at least 20 characters
- ``hex``: ``[0-9a-f]+`` with at least 24 characters
"""

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    elt,
    explode,
    initcap,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sha2,
    struct,
    substr,
    translate,
    unhex,
    upper,
    xxhash64,
)

from rxlists.llm.batches import lengths_to_offsets
from rxlists.llm.shipping import broadcast_model
from rxlists.llm.spans import Scanner, Span, find_spans, mask_spans
from rxlists.llm.tables import select_texts
from rxlists.sources.scratch import stage_as_parquet

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

# Characters used in keys and identifiers. The space marks a string boundary.
ALPHABET = (
    " " + string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
)

# Interpolation weights for the trigram, bigram and character-class models. The class model reduces
# false positives on words from languages that are missing from the training samples.
ORDER_WEIGHTS = (0.3, 0.3, 0.4)

_CLASS_SIZES = (1, 26, 26, 10, 4)
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}


@dataclass(frozen=True)
class RandomnessModel:
    """A character trigram classifier that separates random strings from ordinary ones.

    ``log_ratios[a, b, c]`` is the log-likelihood ratio (random vs. ordinary) of ``c`` following
    ``ab``. A string is classified as random if its total is at least ``min_ratio`` and its
    per-character mean is at least ``min_ratio_per_char``.
    """

    log_ratios: np.ndarray
    min_ratio: float = 10.0
    min_ratio_per_char: float = 0.4

    def log_likelihood_ratios(self, strings: list[str]) -> np.ndarray:
        """Return the natural log of P(string | random) / P(string | ordinary) for each string."""
        codes = _encode_characters("".join(f"  {text}" for text in strings))
        trigram_scores = self.log_ratios[codes[:-2], codes[1:-1], codes[2:]]
        starts = lengths_to_offsets(
            np.array([len(text) + 2 for text in strings], np.int64)
        )[:-1]
        return np.add.reduceat(np.append(trigram_scores, 0.0), starts)

    def scan_texts(self, texts: list[str]) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then ``KINDS`` order."""
        spans_by_text = [_find_assignments(text) for text in texts]
        matches_by_text = map(_CANDIDATE_PATTERN.finditer, texts)
        candidates = [
            (spans, match)
            for spans, matches in zip(spans_by_text, matches_by_text)
            for match in matches
        ]
        ratios = self.log_likelihood_ratios([match[0] for _, match in candidates])
        for (spans, match), ratio in zip(candidates, ratios.tolist()):
            threshold = max(self.min_ratio, self.min_ratio_per_char * len(match[0]))
            if ratio >= threshold and any(map(str.isalpha, match[0])):
                spans.append(Span("random", *match.span()))
            for kind, pattern in _KEY_PATTERNS.items():
                key_matches = pattern.finditer(match.string, *match.span())
                spans += [
                    Span(kind, *key_match.span(), True) for key_match in key_matches
                ]
        return [
            sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))
            for spans in spans_by_text
        ]


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Return ``doc_id`` and its secret ``spans``, sorted by start offset and then ``KINDS`` order.

    Each input row produces one output row, including duplicates and null IDs. Texts are scanned
    in full, in linear time; null and empty texts have no spans. No shuffle is required.
    """
    return find_spans(documents, _make_scanner(documents, model))


def redact_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """Mask secrets in ``text`` with placeholders like ``[ACCESS]``, keeping all rows and columns."""
    return mask_spans(documents, _make_scanner(documents, model))


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models on all rows of ``sample`` (string) and ``is_random`` (boolean).

    Rows with nulls and characters outside ``ALPHABET`` are ignored. If either label is missing, the
    model classifies nothing as random. At most ``2 * len(ALPHABET) ** 3`` counts are collected.
    """
    padded = concat(lit("  "), col("sample"))
    trigrams = regexp_extract_all(
        padded, lit(f"(?=([{ALPHABET}]{{2}}[{ALPHABET[1:]}]))")
    )
    labelled = samples.filter(col("is_random").isNotNull())
    labelled_trigrams = labelled.select(
        col("is_random").cast("int"), explode(trigrams).alias("trigram")
    )
    trigram_counts = labelled_trigrams.groupBy("is_random", "trigram").count().toArrow()

    counts = np.zeros((2, *[len(ALPHABET)] * 3))
    codes = _encode_characters("".join(trigram_counts["trigram"].to_pylist())).reshape(
        -1, 3
    )
    counts[trigram_counts["is_random"].to_numpy(), *codes.T] = trigram_counts[
        "count"
    ].to_numpy()
    log_ratios = np.zeros(counts.shape[1:], np.float32)
    if counts[0].any() and counts[1].any():
        log_ratios[..., 1:] = np.log(
            _transition_probabilities(counts[1]) / _transition_probabilities(counts[0])
        )[..., 1:]
    return RandomnessModel(log_ratios)


def bootstrap_samples(
    documents: DataFrame, max_documents: int = 2_000, max_samples: int = 30_000
) -> DataFrame:
    """Generate up to ``max_samples`` training samples per label from an unlabelled corpus.

    Ordinary samples are phrases from up to ``max_documents`` documents, sampled by hash and
    formatted in common identifier styles. Random samples are digests in common key encodings.
    """
    texts = select_texts(documents)
    sampled_ids = (
        texts.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    three_word_pattern = lit(r"\b((?:[A-Za-z]{1,30} ){2}[A-Za-z]{1,30})\b")
    phrases = stage_as_parquet(
        texts.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select(explode(regexp_extract_all("text", three_word_pattern)).alias("phrase"))
        .distinct()
        .orderBy(xxhash64("phrase"), "phrase")
        .limit(max_samples)
    )
    phrase = col("phrase")
    sample_structs = [
        struct(
            _choose_by_hash(make_variants(phrase), phrase).alias("sample"),
            lit(label).alias("is_random"),
        )
        for make_variants, label in (
            (_identifier_styles, False),
            (_key_encodings, True),
        )
    ]
    return phrases.select(inline(array(*sample_structs)))


def _identifier_styles(phrase: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = crc32(phrase.cast("binary")) % 3000
    return [
        join_words(phrase, ""),
        join_words(upper(phrase), ""),
        join_words(initcap(phrase), ""),
        join_words(phrase, "/"),
        join_words(phrase, "_"),
        join_words(upper(phrase), "_"),
        concat(join_words(initcap(phrase), ""), number),
        concat_ws("-", join_words(phrase, "-"), number, number % 13),
        repeat(substr(lit(ALPHABET), number % (len(ALPHABET) - 1) + 2, lit(1)), 8),
    ]


def _key_encodings(phrase: Column) -> list[Column]:
    digest = sha2(phrase, 256)
    base64 = F.base64(unhex(digest.substr(1, 60)))
    base36 = concat(
        conv(digest.substr(1, 15), 16, 36), conv(digest.substr(16, 15), 16, 36)
    )
    return [
        digest.substr(1, 32),
        upper(digest.substr(1, 32)),
        base64,
        translate(base64, "+/", "-_"),
        base36,
        lower(base36),
    ]


def _choose_by_hash(choices: list[Column], seed: Column) -> Column:
    return elt(pmod(F.hash(seed), len(choices)) + 1, *choices)


def _transition_probabilities(trigram_counts: np.ndarray) -> np.ndarray:
    """Return P(next | previous two characters), interpolated using ``ORDER_WEIGHTS``.

    Unseen contexts back off to lower-order models.
    """

    def smooth(counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
        return (counts + prior) / (counts.sum(axis=-1, keepdims=True) + 1)

    bigram_counts = trigram_counts.sum(axis=0)
    membership = np.repeat(np.eye(len(_CLASS_SIZES)), _CLASS_SIZES, axis=0)
    class_transitions = smooth(
        membership.T @ bigram_counts @ membership, membership.mean(axis=0)
    )
    class_probs = membership @ (class_transitions / _CLASS_SIZES) @ membership.T
    bigram_probs = smooth(bigram_counts, class_probs)
    trigram_probs = smooth(trigram_counts, bigram_probs)
    return sum(
        weight * probs
        for weight, probs in zip(
            ORDER_WEIGHTS, (trigram_probs, bigram_probs, class_probs)
        )
    )


def _encode_characters(text: str) -> np.ndarray:
    """Map each character to its ``ALPHABET`` index. Unknown characters map to 0, the boundary."""
    lookup = np.zeros(256, np.uint8)
    lookup[list(ALPHABET.encode())] = range(len(ALPHABET))
    return lookup[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


def _find_assignments(text: str) -> list[Span]:
    # Lowercase as ASCII to preserve character offsets, which str.lower can shift.
    matches = _ASSIGNMENT_PATTERN.finditer(
        text.encode("ascii", "replace").lower().decode()
    )
    return [
        Span("assign", *match.span(), True) for match in matches if len(match[1]) >= 6
    ]


def _make_scanner(documents: DataFrame, model: RandomnessModel) -> Scanner:
    model_broadcast = broadcast_model(documents.sparkSession, model)
    return lambda texts: model_broadcast.value.scan_texts(texts)
