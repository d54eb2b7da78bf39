"""Tests for the string kernel, the SVM built on it and its accuracy. The insults are synthetic."""

import math
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxlists.llm import string_kernel
from rxlists.llm.jobs import toxicity_scores
from rxlists.llm.sentences import split_sentences
from rxlists.llm.string_kernel import Landmarks, fit_svm
from rxlists.llm.tables import read_corpus_table
from rxlists.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    make_labelled_sentences,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
WORDS = ["numbskull", "numbxskull", "dimwit", "banana", "a", "çğé", "日本語"]


def reference_kernel(left, right):
    def extract_features(word):
        normalized = re.sub(r"(.)\1+", r"\1", f"^{word}$")
        weights = Counter()
        for indices in combinations(
            range(len(normalized)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            n_skipped = indices[-1] - indices[0] + 1 - len(indices)
            if n_skipped <= string_kernel.MAX_SKIPPED:
                weights["".join(normalized[i] for i in indices)] += (
                    string_kernel.GAP_DECAY**n_skipped
                )
        return weights

    a = extract_features(left)
    b = extract_features(right)
    cosine = (
        sum(a[key] * b[key] for key in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    return cosine**string_kernel.DEGREE


@pytest.fixture(scope="module")
def model(spark):
    sentences, labels = make_labelled_sentences()
    edge_case_labels = [(1, 1), (2, 0), (5, None), (5, 0), (None, 1), (404, 1)]
    documents_df = make_documents_df(spark, sentences + EDGE_CASE_ROWS)
    return fit_toxicity_model(
        documents_df, spark.createDataFrame(labels + edge_case_labels, LABELS_SCHEMA)
    )


def test_kernel_matches_gapped_subsequence_reference():
    expected = [
        [reference_kernel(word, landmark) for landmark in WORDS] for word in WORDS
    ]
    assert Landmarks(WORDS).kernel(pa.array(WORDS)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_nystrom_features_reproduce_kernel_against_landmarks():
    landmarks = Landmarks(WORDS)
    gram_matrix = landmarks.kernel(pa.array(WORDS))
    cross_kernel = landmarks.kernel(pa.array(["dimwits", "nana"]))
    projection = landmarks.nystrom_map()
    assert (cross_kernel @ projection) @ (gram_matrix @ projection).T == pytest.approx(
        cross_kernel, abs=1e-4
    )


def test_svm_finds_maximum_margin():
    features = np.array([[1.0, 5], [9, -5], [-1, 5], [-7, 0]])
    weights, bias = fit_svm(features, np.array([1, 1, -1, -1]), np.full(4, 1000.0))
    assert [*weights, bias] == pytest.approx([1, 0, 0], abs=0.01)


def test_splits_sentences_and_rejoins_fragmented_words():
    texts = pa.array(["A d-IM.wit! No\nx", "", "so é f g?"])
    words, word_ids, sentence_ids, doc_indices = split_sentences(texts)

    assert doc_indices.tolist() == [0, 0, 0, 2]
    assert [
        " ".join(words.take(word_ids[sentence_ids == s]).to_pylist()) for s in range(4)
    ] == [
        "a d im wit adimwit",
        "no",
        "x",
        "so é f g éfg",
    ]


@pytest.mark.parametrize(
    "insult",
    [
        "NUMBSKULL",
        "d.i.m.w.i.t",
        "d i m w i t",
        "dim​wit",
        "blooockhead",
        "blockxhead",
        "numbsqkull",
        "nincompop",
    ],
)
def test_detects_obfuscated_insults(model, insult):
    assert model.scores(pa.array([f"Bake limo {insult} nura."]))[0] >= THRESHOLD


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} dimwit")]
    )

    scores = score_toxicity(documents_df, model).collect()

    assert to_multiset(
        (doc_id, score >= THRESHOLD) for doc_id, score in scores
    ) == to_multiset([(9, True)] + [(doc_id, False) for doc_id, _ in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for _, score in scores)
    assert len({score for doc_id, score in scores if doc_id in (5, 6)}) == 1
    assert to_multiset(drop_toxic(documents_df, model)) == to_multiset(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )
    assert model.scores(pa.array(["", "?"]))[0] < 0.1


@pytest.mark.parametrize("labels", [[], [(4, 1)], [(4, 1), (1, 0)], [(4, 0), (5, 0)]])
def test_drops_no_documents_when_training_data_lacks_a_class(spark, labels):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS[:-1] if labels else [])
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert to_multiset(drop_toxic(documents_df, model)) == to_multiset(documents_df)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    scores = toxicity_scores(spark, sample_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    true_labels = dict(labels_df.select("doc_id", "toxic").collect())
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in scores if row.held_out])
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(col("toxic") - is_held_out.cast("int"))
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_corpus_table(spark, sample_dir, "documents").drop(
        "lang", "source"
    )
    documents_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(scores)
