"""Score toxicity with a sentence-level support vector machine (SVM) using a subsequence kernel.

The SVM is linear in Nyström features (Williams and Seeger, 2001) with words as landmarks.
Subsequences may skip characters, so a toxic word with an inserted, repeated or deleted letter stays
close to its landmark. A document's sentence margins are then calibrated into a probability.

Training examples may be single sentences or whole documents. All sentences of a clean example are
treated as clean. In a toxic example, only the highest-scoring sentences are labelled toxic, as in
multiple-instance learning (Andrews et al., 2002).
"""

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    length,
    lit,
    log,
    xxhash64,
)

from rxlists.llm.batches import (
    Memo,
    balanced_ranges,
    find_run_starts,
    slice_batches_by_size,
)
from rxlists.llm.sentences import Sentences, split_sentences
from rxlists.llm.shipping import broadcast_model
from rxlists.llm.string_kernel import Landmarks, fit_svm
from rxlists.llm.tables import map_arrow_batches, select_texts
from rxlists.sources.scratch import stage_as_parquet

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.7

# Sentences above this margin add to their text's total and are labelled toxic in toxic examples.
_SUSPECT_MARGIN = -0.5

_BYTES_PER_SLICE = 3 * 2**20
_WORDS_PER_MATRIX = 10_000
_MAX_LANDMARK_LENGTH = 40


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the toxicity model.

    At most ``max_examples`` per label are sampled by id hash. Each of the ``passes`` selects the
    ``toxic_sentences`` or ``clean_sentences`` sentences per example that currently score highest,
    and collects one kernel value per sentence and landmark. ``cost`` is the penalty for a margin
    violation. Each toxic sentence is augmented with a variant that has a letter inserted into its
    highest-scoring word, with penalty ``variant_cost``.
    """

    max_examples: int = 3000
    toxic_sentences: int = 5
    clean_sentences: int = 2
    passes: int = 2
    toxic_landmarks: int = 224
    clean_landmarks: int = 96
    cost: float = 2.0
    variant_cost: float = 0.7


class SentenceScorer:
    """Computes a sentence's margin as the weighted sum of its landmark kernels plus ``bias``."""

    def __init__(
        self, landmarks: Landmarks, weights: np.ndarray, bias: float = 0.0
    ) -> None:
        self.landmarks = landmarks
        self.weights = weights.astype(np.float32)
        self.bias = bias
        self._memo = Memo(pa.float64(), max_bytes=16 * 2**20)

    def word_scores(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""

        def compute_scores(words: pa.Array) -> pa.Array:
            # Round to multiples of a power of two so later sums don't depend on summation order.
            sums = self.landmarks.weighted_sums(words, self.weights)
            return pa.array(np.rint(sums * 2**24) / 2**24)

        return self._memo.look_up(distinct_words, compute_scores).to_numpy()

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the calibration features of each text.

        These are an intercept, the maximum sentence margin shifted and clipped to [0, 2], and
        log1p of the total clipped excess over ``_SUSPECT_MARGIN``. Lower margins don't accumulate,
        so length alone can't make a text toxic.
        """
        sentences = split_sentences(texts).without_repeats()
        margins = sentences.sums(self.word_scores(sentences.words)) + self.bias
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.owners, np.minimum(margins, 1) + 1)
        total_excess = np.bincount(
            sentences.owners, np.clip(margins - _SUSPECT_MARGIN, 0, 1), len(texts)
        )
        return np.column_stack(
            [np.ones(len(texts)), max_scores, np.log1p(total_excess)]
        )


class ToxicityModel(NamedTuple):
    """The SVM scorer and its logistic calibration weights. ``TrainingConfig`` bounds its size."""

    scorer: SentenceScorer
    calibration: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            (self.scorer.evidence(texts.fill_null("")) * self.calibration).sum(axis=1)
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` in [0, 1] for every row, based only on its full text.

    Null and empty texts get the same score as a text of confidently clean sentences. Duplicate rows
    and null ids are kept. No shuffle is needed.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            scores = model_bc.value.scores(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    model_bc = broadcast_model(documents.sparkSession, model)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            yield batch.filter(model_bc.value.scores(batch["text"]) < threshold)

    return map_arrow_batches(documents, filter_batches, "text")


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the sentences or documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Null labels and labels with no matching text are ignored. Examples are deduplicated and labelled
    toxic if any duplicate is. If no word distinguishes the two classes, the model classifies
    everything as clean.
    """
    examples = _sample_examples(documents, labels, config.max_examples)
    scorer = _choose_landmarks(examples, config)
    if not scorer.landmarks.words:
        return ToxicityModel(scorer, np.array([-10.0, 0.0, 0.0]))

    projection = scorer.landmarks.nystrom_map()
    clean_features = np.empty((0, projection.shape[1]), np.float32)
    for _ in range(config.passes):
        hard_negatives, positives, variants = _build_training_features(
            examples, scorer, config
        )
        clean_features = np.vstack([clean_features, hard_negatives @ projection])
        counts = [len(clean_features), len(positives), len(variants)]
        weights, bias = fit_svm(
            np.vstack([clean_features, positives @ projection, variants @ projection]),
            signs=np.repeat([-1, 1, 1], counts),
            costs=np.repeat([config.cost, config.cost, config.variant_cost], counts),
        )
        scorer = SentenceScorer(scorer.landmarks, projection @ weights, bias)
    return ToxicityModel(scorer, _calibrate(examples, scorer))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct ``text`` values with a ``toxic`` label and a text hash as ``example`` id."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    toxic, clean = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (True, False)
    )
    labelled = select_texts(documents).join(broadcast(toxic.union(clean)), "doc_id")
    deduplicated = labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = deduplicated.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return stage_as_parquet(examples.withColumn("example", xxhash64("text")))


def _choose_landmarks(examples: DataFrame, config: TrainingConfig) -> SentenceScorer:
    """Select the words most associated with toxic examples, plus similar clean words, as landmarks.

    The returned scorer is only suitable for ranking.
    """
    occurrences = stage_as_parquet(_first_word_occurrences(examples))
    # Count contexts rather than examples so near-duplicates don't make all their words look toxic.
    contexts = occurrences.drop("example").distinct().groupBy("word")
    is_toxic = col("toxic")
    counts = stage_as_parquet(
        contexts.agg(
            count_if(is_toxic).alias("n_toxic"), count_if(~is_toxic).alias("n_clean")
        )
    )
    toxic_words = _find_toxic_word_candidates(
        counts, occurrences.filter(is_toxic), config.toxic_landmarks
    )
    if not toxic_words:
        return SentenceScorer(Landmarks([]), np.empty(0))
    weights = np.log1p(list(toxic_words.values()))
    landmarks_bc = broadcast_model(counts.sparkSession, Landmarks(list(toxic_words)))

    def score_false_positive_risk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarity = landmarks_bc.value.weighted_sums(batch["word"], weights)
            risk = similarity * np.log1p(batch["n_clean"].to_numpy())
            yield pa.record_batch({"word": batch["word"], "risk": risk})

    clean_candidates = counts.filter(
        (col("n_clean") > 0) & ~col("word").isin(list(toxic_words))
    )
    risks = clean_candidates.mapInArrow(
        score_false_positive_risk, "word string, risk double"
    )
    clean_words = dict(
        risks.orderBy(desc("risk"), "word").limit(config.clean_landmarks).collect()
    )
    landmarks = Landmarks([*toxic_words, *clean_words])
    return SentenceScorer(
        landmarks, np.pad(weights, (0, len(clean_words))), bias=-np.inf
    )


def _find_toxic_word_candidates(
    counts: DataFrame, toxic_occurrences: DataFrame, limit: int
) -> dict[str, float]:
    """Return words overrepresented in toxic examples, mapped to their log-likelihood ratios.

    In a large vocabulary, some words are overrepresented by chance. A word below the significance
    threshold therefore qualifies only if it occurs in a toxic example with no significant word.
    """
    n_words, n_toxic, n_clean = counts.agg(
        count("*"), F.sum("n_toxic"), F.sum("n_clean")
    ).first()
    if not (n_toxic and n_clean):
        return {}
    base_rate = n_toxic / (n_toxic + n_clean)
    word_rate = expr("n_toxic / (n_toxic + n_clean)")
    clean_term = coalesce(
        col("n_clean") * log((1 - word_rate) / (1 - base_rate)), lit(0)
    )
    ratio = (col("n_toxic") * log(word_rate / base_rate) + clean_term).alias("ratio")
    candidates = counts.filter(word_rate > (1 + base_rate) / 2).select("word", ratio)

    def collect_top_words(words: DataFrame, n: int) -> dict[str, float]:
        return dict(words.orderBy(desc("ratio"), xxhash64("word")).limit(n).collect())

    significant = collect_top_words(
        candidates.filter(col("ratio") >= math.log(n_words)), limit
    )
    covered_examples = (
        toxic_occurrences.filter(col("word").isin(list(significant)))
        .select("example")
        .distinct()
    )
    uncovered_occurrences = toxic_occurrences.join(
        broadcast(covered_examples), "example", "left_anti"
    )
    fallback_words = candidates.join(
        uncovered_occurrences.select("word").distinct(), "word"
    )
    return significant | collect_top_words(fallback_words, limit - len(significant))


def _first_word_occurrences(examples: DataFrame) -> DataFrame:
    """Return each word's first occurrence per example, with its neighbours' hash as ``context``."""

    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            words, codes, sentence_ids, sentence_to_text = split_sentences(
                batch["text"]
            )
            order = np.argsort(sentence_ids, kind="stable")
            codes, text_ids = np.append(codes[order], 0), np.append(
                sentence_to_text[sentence_ids[order]], -1
            )
            _, first_indices = np.unique(
                text_ids[:-1] * len(words) + codes[:-1], return_index=True
            )
            before, word, after = (
                words.take(
                    pa.array(
                        codes[indices],
                        mask=text_ids[indices] != text_ids[first_indices],
                    )
                )
                for indices in (first_indices - 1, first_indices, first_indices + 1)
            )
            toxic, example = (
                batch[name].take(text_ids[first_indices])
                for name in ("toxic", "example")
            )
            yield pa.record_batch(
                {
                    "before": before,
                    "word": word,
                    "after": after,
                    "toxic": toxic,
                    "example": example,
                }
            )

    schema = "before string, word string, after string, toxic boolean, example bigint"
    short_words = examples.mapInArrow(find_first_occurrences, schema).filter(
        length("word") <= _MAX_LANDMARK_LENGTH
    )
    return short_words.select(
        "word", "toxic", "example", F.hash("before", "after").alias("context")
    )


def _build_training_features(
    examples: DataFrame, scorer: SentenceScorer, config: TrainingConfig
) -> list[np.ndarray]:
    """Return landmark kernel matrices for clean sentences, toxic ones and toxic typo variants."""
    scorer_bc = broadcast_model(examples.sparkSession, scorer)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            sentences = split_sentences(batch["text"]).without_repeats()
            yield from _select_most_toxic_sentences(
                batch, sentences, scorer_bc.value, config
            )

    schema = "example bigint, toxic boolean, kernel binary, variant binary"
    features = examples.mapInArrow(extract_features, schema).toArrow()
    features = features.sort_by([("example", "ascending"), ("kernel", "ascending")])

    def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
        values = np.frombuffer(b"".join(column.drop_null().to_pylist()), np.float16)
        return values.reshape(-1, len(scorer.weights)).astype(np.float32)

    kernels = to_matrix(features["kernel"])
    is_toxic = features["toxic"].to_numpy()
    scores = kernels[is_toxic] @ scorer.weights
    starts = find_run_starts(features["example"].to_numpy()[is_toxic])
    max_scores = np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
    )
    is_positive = (scores == max_scores) | (scores + scorer.bias > _SUSPECT_MARGIN)
    return [
        kernels[~is_toxic],
        kernels[is_toxic][is_positive],
        to_matrix(features["variant"])[is_positive],
    ]


def _select_most_toxic_sentences(
    batch: pa.RecordBatch,
    sentences: Sentences,
    scorer: SentenceScorer,
    config: TrainingConfig,
) -> Iterator[pa.RecordBatch]:
    def encode_kernels(word_lists: pa.Array) -> list[bytes]:
        return [
            row.tobytes()
            for row in scorer.landmarks.sentence_kernel(word_lists).astype(np.float16)
        ]

    sentence_limits = np.where(
        batch["toxic"], config.toxic_sentences, config.clean_sentences
    )
    text_ids, top_sentences = sentences.best_words(
        scorer.word_scores(sentences.words), sentence_limits
    )
    for start, stop in balanced_ranges(
        np.diff(top_sentences.offsets), _WORDS_PER_MATRIX
    ):
        chunk = top_sentences[start:stop]
        features = batch.select(["example", "toxic"]).take(text_ids[start:stop])
        toxic_sentences = chunk.filter(features["toxic"]).to_pylist()
        variants = iter(
            encode_kernels(
                pa.array(
                    [_insert_typo(words) for words in toxic_sentences],
                    top_sentences.type,
                )
            )
        )
        aligned_variants = [
            next(variants) if label else None for label in features["toxic"].to_pylist()
        ]
        features = features.append_column(
            "kernel", pa.array(encode_kernels(chunk), pa.binary())
        )
        yield features.append_column("variant", pa.array(aligned_variants, pa.binary()))


def _insert_typo(words: list[str]) -> list[str]:
    """Insert a letter into the sentence's first word, choosing the letter and position by hash."""
    position_hash, letter_index = divmod(
        zlib.crc32(" ".join(words).encode()), len(string.ascii_lowercase)
    )
    position = position_hash % len(words[0]) + 1
    return [
        words[0][:position]
        + string.ascii_lowercase[letter_index]
        + words[0][position:],
        *words[1:],
    ]


def _calibrate(examples: DataFrame, scorer: SentenceScorer) -> np.ndarray:
    """Fit the logistic calibration weights using Newton's method with weak L2 regularization."""
    scorer_bc = broadcast_model(examples.sparkSession, scorer)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            features = scorer_bc.value.evidence(batch["text"]).tolist()
            yield pa.record_batch({"toxic": batch["toxic"], "evidence": features})

    rows = examples.mapInArrow(
        extract_features, "toxic boolean, evidence array<double>"
    ).collect()
    labels, features = map(np.array, zip(*sorted(rows)))
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge @ weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
