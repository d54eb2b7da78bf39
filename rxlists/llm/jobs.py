"""Jobs that run each corpus operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from rxlists.llm import pii, secret_scan, toxicity
from rxlists.llm.cosine_search import nearest_by_cosine
from rxlists.llm.mixing import MixtureConfig, plan_copies, word_count
from rxlists.llm.pieces import encode_pieces
from rxlists.llm.product_search import top_k_by_inner_product, to_fixed_point
from rxlists.llm.pseudo_likelihood import score_corpus
from rxlists.llm.simhash import find_near_duplicate_groups
from rxlists.llm.spans import build_span_report
from rxlists.llm.tables import read_corpus_table, get_tokenizer_path
from rxlists.llm.token_store import read_documents, write_token_store
from rxlists.sources.scratch import new_scratch_path, stage_as_parquet
from rxlists.sources.tables import ensure_min_partitions

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

MIXTURE = MixtureConfig(weights=(1, 2, 3), volume=1.0, max_repeats=3)


def token_store_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Re-Pair token shards, then read them back to build a document index.

    Each row has the document's ``start`` offset in the token stream, ``n_tokens`` including the EOS
    token, and the CRC-32 of its token ids.
    """
    path = f"{out_dir or new_scratch_path(spark)}/tokens"
    documents = read_corpus_table(spark, data_dir, "documents")
    write_token_store(
        documents, path, get_tokenizer_path(WORD_VOCABULARY), EOS_TOKEN_ID
    )
    return read_documents(spark, path).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: emails, addresses, phone numbers and account numbers."""
    return build_span_report(pii.find_pii(_read_texts(spark, data_dir)), pii.BASE_KINDS)


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the passwords, keys and other random-looking strings in each document."""
    samples = secret_scan.bootstrap_samples(
        read_corpus_table(spark, data_dir, "documents")
    )
    model = secret_scan.fit_randomness_model(samples)
    secrets_df = secret_scan.find_secrets(_read_texts(spark, data_dir), model)
    return build_span_report(secrets_df, secret_scan.BASE_KINDS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those ``held_out`` from training."""
    model = train_toxicity_model(spark, data_dir)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(_read_texts(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on ``labels``, holding out a third of them for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    return toxicity.fit_toxicity_model(documents, labels.filter(~_is_held_out()))


def product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20.

    Embeddings are first quantised to fixed point with a step size of 1/64.
    """
    vectors = to_fixed_point(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a bidirectional model fitted on the corpus."""
    return score_corpus(_read_texts(spark, data_dir))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document (``taken``), including repeats."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes_df = stage_as_parquet(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )
    return plan_copies(sizes_df, MIXTURE, col("size")).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        (col("document.size") * col("copies")).alias("taken"),
        "document.source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it round-trips."""
    return encode_pieces(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_VOCABULARY)
    )


JOBS = (
    token_store_index,
    personal_data_report,
    cosine_neighbours,
    secret_report,
    toxicity_scores,
    product_neighbours,
    mixture_report,
    pseudo_likelihoods,
    simhash_groups,
    sampled_pieces,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
