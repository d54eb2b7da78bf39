"""Tests for running corpus jobs from the CLI and on executors without the package installed."""

import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from rxlists.llm.__main__ import main
from rxlists.llm.pii import scan_texts
from rxlists.llm.tables import read_corpus_table


@pytest.mark.parametrize(
    "job, expected",
    [
        ("pseudo_likelihoods", "every(log_likelihood < 0)"),
        ("sampled_pieces", "every(lossless AND n_pieces > 0)"),
    ],
)
def test_job_writes_one_row_per_document(spark, sample_dir, tmp_path, job, expected):
    main([job, "--data", sample_dir, "--out", str(tmp_path)], spark)

    result = spark.read.parquet(f"{tmp_path}/results/{job}")
    n_documents = read_corpus_table(spark, sample_dir, "documents").count()
    assert result.selectExpr("count(*)", expected).first() == (n_documents, True)


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys; assert pickle.load(sys.stdin.buffer)(['a@b.example'])[0]"
    )
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(scan_texts),
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )
