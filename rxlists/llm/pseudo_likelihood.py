"""Score documents by masked pseudo-log-likelihood using a model trained on the same corpus.

The score is the sum of log P(word | left and right context) over a document (Salazar et al.,
"Masked Language Model Scoring", 2020). Text is split on ASCII whitespace, and each frequent word
gets its own token. For a rare word, the network predicts the last byte, and document frequency
determines the word's probability among those ending in that byte. Document frequencies are
discounted by one so that a document cannot inflate the score of its own words. The discounted
probability mass goes to a right-to-left byte bigram spelling model, which prevents gibberish from
scoring well through a single high-probability unknown token.

Counting and training use the full corpus. Size-bounded shards are trained in parallel, in rounds of
increasing size, and each round's averaged parameters initialize the next (McDonald et al., 2010).
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rxlists.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    find_run_starts,
    slice_batches_by_size,
    split_words,
)
from rxlists.llm.lexicon import (
    ENTRIES_SCHEMA,
    MAX_SLICE_ROWS,
    OCCURRENCES_SCHEMA,
    Lexicon,
    choose_bucket_count,
    pack_entries,
    pack_occurrences,
    sum_word_values,
)
from rxlists.llm.shipping import broadcast_model
from rxlists.llm.tables import select_texts
from rxlists.llm.window_network import BOUNDARY_TOKEN, WindowNetwork
from rxlists.sources.scratch import stage_as_parquet

# Longer words use the spelling model regardless of frequency, which bounds the vocabulary size.
MAX_TOKEN_BYTES = 64

# The first training round has one shard; each later round multiplies the count by this factor.
ROUND_GROWTH_FACTOR = 6

_NETWORKS_PER_AVERAGE = 16
_BYTES_PER_SLICE = 8 * 2**20
_STEPS_PER_NAT = 2**20
_N_PAIRS = 256 * 257
_FIRST_BYTE_TOKEN = BOUNDARY_TOKEN + 1
_FIRST_WORD_TOKEN = _FIRST_BYTE_TOKEN + 256


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the masked language model.

    The network has ``side ** 2`` tokens, ``width`` hidden units, and a context window of ``reach``
    tokens on each side.
    """

    side: int = 64
    width: int = 16
    reach: int = 2
    epochs: int = 1
    batch_size: int = 2048
    rate: float = 0.1
    tokens_per_shard: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not _FIRST_WORD_TOKEN < self.side**2 <= 2**16:
            raise ValueError("side must be from 17 to 256")


class Vocabulary(NamedTuple):
    """Frequent ``words``, token counts, and the spelling model for rare words.

    ``spelling[b, a]`` is log P(byte ``a`` precedes byte ``b``); ``a = 256`` marks the word start.
    For rare words ending in ``b``, ``novelty[b]`` is the log of the probability mass reserved for
    the spelling model, and ``ending_totals[b]`` is the sum of their document frequencies.
    """

    words: pa.Array
    token_counts: np.ndarray
    spelling: np.ndarray
    novelty: np.ndarray
    ending_totals: np.ndarray

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's token ID and the log-probability of its spelling given that token."""
        bigrams, offsets = _byte_bigram_indices(words)
        vocab_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        last_bytes = bigrams[offsets[1:] - 1] // 257
        tokens = np.where(
            vocab_indices < 0,
            _FIRST_BYTE_TOKEN + last_bytes,
            _FIRST_WORD_TOKEN + vocab_indices,
        )
        spelling_log_probs = np.add.reduceat(self.spelling.take(bigrams), offsets[:-1])
        spelling_log_probs += self.novelty[last_bytes]
        return tokens.astype(np.uint16), np.where(
            vocab_indices < 0, spelling_log_probs, 0.0
        )

    def gains(self, rare_words: pa.Array, n_docs: np.ndarray) -> np.ndarray:
        """Return the log-probability gain over ``encode`` for words in two or more documents."""
        tokens, spelling_log_probs = self.encode(rare_words)
        discounted_probs = (n_docs - 1) / (
            self.ending_totals[tokens - _FIRST_BYTE_TOKEN] + 1
        )
        return np.logaddexp(0, np.log(discounted_probs) - spelling_log_probs)


class MaskedLanguageModel(NamedTuple):
    """A fitted model for scoring documents.

    ``vocabulary`` and ``network`` are broadcast, and ``TrainingConfig`` bounds their size.
    ``gains`` covers every rare word found in multiple documents, so it is a distributed table.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    gains: Lexicon


class _TokenizedCorpus(NamedTuple):
    """Tokenized ``documents`` and their rare-word occurrences (``uses``), linked by ``row``."""

    documents: DataFrame
    uses: DataFrame


def score_corpus(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit a model and score the same documents as in ``score_documents``, tokenizing only once."""
    return _score(*_fit(documents, config))


def fit_masked_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> MaskedLanguageModel:
    """Fit a model on the full corpus. A corpus with no words gives a uniform token distribution."""
    return _fit(documents, config)[1]


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``mean_log_likelihood`` per row.

    Higher scores indicate text closer to the training data; use the mean to compare texts of
    different lengths. Null and empty texts have no tokens, a log-likelihood of 0 and a null mean.
    Identical texts get identical scores. Duplicate rows and null IDs are preserved, and texts are
    never truncated.
    """
    return _score(_tokenize(documents, model.vocabulary, model.gains.n_buckets), model)


def count_words(documents: DataFrame) -> DataFrame:
    """Return each distinct ``word`` with its exact occurrence (``n``) and row (``n_docs``) counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            words = split_words(batch["text"])
            doc_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
            word_doc_keys = np.sort(words.codes.astype(np.int64) << 32 | doc_indices)
            n = np.bincount(words.codes)
            n_docs = np.bincount(word_doc_keys[find_run_starts(word_doc_keys)] >> 32)
            yield pa.record_batch({"word": words.distinct, "n": n, "n_docs": n_docs})

    partial_counts = select_texts(documents).mapInArrow(
        count_partition, "word string, n bigint, n_docs bigint"
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in ("n", "n_docs")]
    )


def build_vocabulary(word_counts: DataFrame, n_tokens: int) -> Vocabulary:
    """Build a vocabulary from the most frequent words, breaking ties in lexicographic order."""
    short_words = word_counts.where(octet_length("word") <= MAX_TOKEN_BYTES)
    top_rows = (
        short_words.orderBy(desc("n"), "word")
        .limit(n_tokens - _FIRST_WORD_TOKEN)
        .collect()
    )
    frequent_words = pa.array([row.word for row in top_rows], pa.string())

    def count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Layout: byte bigram counts, then distinct words and document frequencies by last byte.
        totals = np.zeros(_N_PAIRS + 512, np.int64)
        for rare_batch in _filter_rare_words(batches, frequent_words):
            bigrams, offsets = _byte_bigram_indices(rare_batch["word"])
            np.add.at(
                totals, bigrams, np.repeat(rare_batch["n"].to_numpy(), np.diff(offsets))
            )
            last_byte_indices = _N_PAIRS + bigrams[offsets[1:] - 1] // 257
            np.add.at(totals, last_byte_indices, 1)
            np.add.at(totals, last_byte_indices + 256, rare_batch["n_docs"].to_numpy())
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_totals = word_counts.mapInArrow(count_bytes, "cell bigint, n bigint")
    sparse_totals = partial_totals.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        sparse_totals["cell"].to_numpy(), sparse_totals["n"].to_numpy(), _N_PAIRS + 512
    )
    bigram_counts = totals[:_N_PAIRS].reshape(256, 257)
    n_distinct, ending_totals = totals[_N_PAIRS:].reshape(2, 256)

    token_counts = np.zeros(n_tokens)
    # A byte's word-final count is its total count minus the times it precedes another byte.
    last_byte_counts = bigram_counts.sum(axis=1) - bigram_counts[:, :256].sum(axis=0)
    token_counts[_FIRST_BYTE_TOKEN:_FIRST_WORD_TOKEN] = last_byte_counts
    token_counts[_FIRST_WORD_TOKEN:][: len(top_rows)] = [row.n for row in top_rows]
    smoothed_counts = bigram_counts + 0.01
    spelling = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))
    novelty = np.log1p(n_distinct) - np.log1p(ending_totals)
    return Vocabulary(frequent_words, token_counts, spelling, novelty, ending_totals)


def _fit(
    documents: DataFrame, config: TrainingConfig
) -> tuple[_TokenizedCorpus, MaskedLanguageModel]:
    word_counts = stage_as_parquet(count_words(documents))
    vocabulary = build_vocabulary(word_counts, config.side**2)
    gains = _build_gain_lexicon(word_counts.where(col("n_docs") > 1), vocabulary)
    tokenized = _tokenize(documents, vocabulary, gains.n_buckets)
    network = _train(tokenized.documents, vocabulary, config)
    return tokenized, MaskedLanguageModel(vocabulary, network, gains)


def _build_gain_lexicon(multi_doc_words: DataFrame, vocabulary: Vocabulary) -> Lexicon:
    vocab_broadcast = broadcast_model(multi_doc_words.sparkSession, vocabulary)
    parallelism = multi_doc_words.sparkSession.sparkContext.defaultParallelism
    n_rare_occurrences = int(vocabulary.token_counts[:_FIRST_WORD_TOKEN].sum())
    n_buckets = choose_bucket_count(
        multi_doc_words.count(), n_rare_occurrences, parallelism
    )

    def pack_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rare_batch in _filter_rare_words(batches, vocab_broadcast.value.words):
            gains = vocab_broadcast.value.gains(
                rare_batch["word"], rare_batch["n_docs"].to_numpy()
            )
            yield pack_entries(
                rare_batch["word"], np.rint(gains * _STEPS_PER_NAT), n_buckets
            )

    return Lexicon(multi_doc_words.mapInArrow(pack_gains, ENTRIES_SCHEMA), n_buckets)


def _filter_rare_words(
    batches: Iterator[pa.RecordBatch], frequent_words: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE, "word"):
        yield batch.filter(pc.invert(pc.is_in(batch["word"], frequent_words)))


def _byte_bigram_indices(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte's flat index into the spelling table, along with the word offsets."""
    data, offsets = flatten_binary_array(words)
    previous_bytes = np.roll(data, 1).astype(np.int32)
    previous_bytes[offsets[:-1]] = 256
    return data.astype(np.int32) * 257 + previous_bytes, offsets


def _tokenize(
    documents: DataFrame, vocabulary: Vocabulary, n_buckets: int
) -> _TokenizedCorpus:
    """Compute each document's 16-bit ``tokens``, ``spelling`` score and sharding hash (``draw``).

    Documents and occurrences are staged in one table to keep row IDs consistent if a task retries.
    """
    vocab_broadcast = broadcast_model(documents.sparkSession, vocabulary)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        step = MAX_SLICE_ROWS
        slices = (
            batch.slice(start, step)
            for batch in batches
            for start in range(0, len(batch), step)
        )
        for batch_slice in slice_batches_by_size(slices, _BYTES_PER_SLICE):
            words = split_words(batch_slice["text"])
            doc_ids = batch_slice["doc_id"].fill_null(0).to_pandas()
            tokens, spelling_log_probs = vocab_broadcast.value.encode(words.distinct)
            doc_batch = pa.record_batch(
                {
                    "row": batch_slice["row"],
                    "doc_id": batch_slice["doc_id"],
                    "tokens": to_binary_array(tokens[words.codes], words.offsets),
                    "spelling": _sum_runs(
                        spelling_log_probs[words.codes], np.diff(words.offsets)
                    ),
                    "copy": doc_ids.groupby(doc_ids).cumcount().to_numpy(),
                }
            )
            rare_indices = np.flatnonzero(tokens < _FIRST_WORD_TOKEN)
            occurrences = pack_occurrences(
                words, rare_indices, batch_slice["row"][0].as_py(), n_buckets
            )
            combined = pa.concat_tables(
                map(pa.table, (doc_batch, occurrences)), promote_options="default"
            )
            yield from combined.to_batches()

    texts = select_texts(documents, monotonically_increasing_id().alias("row"))
    schema = "row bigint, doc_id bigint, tokens binary, spelling double, copy bigint"
    staged = stage_as_parquet(
        texts.mapInArrow(tokenize_partition, f"{schema}, {OCCURRENCES_SCHEMA}")
    )
    # Salt the hash for duplicate IDs to avoid skewing a single shard.
    shard_hash = xxhash64("doc_id", when(col("copy") > 0, col("row"))).alias("draw")
    doc_columns = ["row", "doc_id", "tokens", "spelling"]
    return _TokenizedCorpus(
        staged.where("row IS NOT NULL").select(*doc_columns, shard_hash),
        staged.where("bucket IS NOT NULL").drop(*doc_columns, "copy"),
    )


def _train(
    tokenized: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> WindowNetwork:
    network = WindowNetwork(
        vocabulary.token_counts, config.reach, config.width, config.seed
    )
    n_shards = math.ceil(vocabulary.token_counts.sum() / config.tokens_per_shard)
    for epoch in range(config.epochs if n_shards else 0):
        shard = pmod(xxhash64("draw", lit(epoch)), n_shards)
        sharded = tokenized.select(shard.alias("shard"), "draw", "tokens")
        first_shard, round_size = 0, 1
        while first_shard < n_shards:
            round_docs = sharded.where(
                col("shard").between(first_shard, first_shard + round_size - 1)
            )
            round_docs = round_docs.withColumn("shard", col("shard") - first_shard)
            shard_states = _train_shards(
                round_docs, network, config, [config.seed, epoch, first_shard]
            )
            network.state = _average_states(
                shard_states, min(round_size, n_shards - first_shard), network.state
            )
            first_shard = first_shard + round_size
            round_size = round_size * ROUND_GROWTH_FACTOR
    return network


def _train_shards(
    round_docs: DataFrame,
    network: WindowNetwork,
    config: TrainingConfig,
    seed: list[int],
) -> DataFrame:
    """Train a network copy per ``shard`` and return its ``state`` and token count (``weight``)."""
    network_broadcast = broadcast_model(round_docs.sparkSession, network)

    def train_shard(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        local_network = copy.deepcopy(network_broadcast.value)
        tokens, lengths = _unpack_tokens(
            table.sort_by("draw")["tokens"].combine_chunks()
        )
        local_network.train(
            tokens, lengths, config.batch_size, config.rate, [*seed, shard]
        )
        return pa.table(
            {
                "shard": [shard],
                "weight": [len(tokens)],
                "state": [local_network.state.tobytes()],
            }
        )

    non_empty_docs = round_docs.where(length("tokens") > 0)
    return non_empty_docs.groupBy("shard").applyInArrow(
        train_shard, "shard bigint, weight bigint, state binary"
    )


def _average_states(
    shard_states: DataFrame, n_shards: int, current_state: np.ndarray
) -> np.ndarray:
    """Compute the weighted mean of the states, using tree aggregation to bound per-task memory."""

    def average_group(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        weights = table["weight"].to_pylist()
        total_weight = pc.sum(table["weight"]).as_py()
        states = (
            np.frombuffer(state.as_buffer(), np.float32) for state in table["state"]
        )
        state = sum(
            state * (weight / total_weight) for state, weight in zip(states, weights)
        )
        return pa.table(
            {
                "shard": table["group"][:1],
                "weight": [total_weight],
                "state": [state.tobytes()],
            }
        )

    while n_shards > 1:
        groups = shard_states.withColumn(
            "group", expr(f"shard div {_NETWORKS_PER_AVERAGE}")
        )
        shard_states = groups.groupBy("group").applyInArrow(
            average_group, shard_states.schema
        )
        n_shards = math.ceil(n_shards / _NETWORKS_PER_AVERAGE)
    states = [np.frombuffer(row.state, np.float32) for row in shard_states.collect()]
    return states[0].reshape(current_state.shape).copy() if states else current_state


def _score(tokenized: _TokenizedCorpus, model: MaskedLanguageModel) -> DataFrame:
    network_broadcast = broadcast_model(tokenized.documents.sparkSession, model.network)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE // 4, "tokens"):
            tokens, lengths = _unpack_tokens(batch["tokens"])
            network_scores = _sum_runs(
                network_broadcast.value.log_probabilities(tokens, lengths), lengths
            )
            base_scores = network_scores + batch["spelling"].to_numpy()
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "base": base_scores,
                }
            )

    schema = "row bigint, doc_id bigint, n_tokens bigint, base double"
    # Use a sort-merge join: both sides have a row per document, so neither should be broadcast.
    gains = sum_word_values(tokenized.uses, model.gains).hint("merge")
    joined = tokenized.documents.mapInArrow(score_partition, schema).join(
        gains, "row", "left"
    )
    log_likelihood = col("base") + zeroifnull("total") / _STEPS_PER_NAT
    scores = joined.select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
    return scores.withColumn(
        "mean_log_likelihood", try_divide("log_likelihood", "n_tokens")
    )


def _unpack_tokens(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_binary_array(tokens)
    return data.view(np.uint16), np.diff(offsets) // 2


def _sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(run_indices, values, len(lengths)).astype(np.float64)
