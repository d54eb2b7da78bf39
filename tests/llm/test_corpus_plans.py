"""Tests for the physical plan properties that let the operators scale to a large corpus."""

import re

import pytest

from rxlists.llm.jobs import MIXTURE, PIECE_VOCABULARY, cosine_neighbours
from rxlists.llm.mixing import mix_sources
from rxlists.llm.pieces import encode_pieces
from rxlists.llm.pii import find_pii
from rxlists.llm.simhash import fingerprint_documents
from rxlists.llm.tables import read_corpus_table, get_tokenizer_path


@pytest.fixture
def documents(spark, sample_dir):
    return read_corpus_table(spark, sample_dir, "documents")


@pytest.fixture
def plan_of(as_if_large, capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_scans_prune_columns_and_avoid_shuffle(documents, plan_of):
    pieces = encode_pieces(documents, get_tokenizer_path(PIECE_VOCABULARY))
    for df in (find_pii(documents), fingerprint_documents(documents), pieces):
        plan = plan_of(df)
        assert (
            "ReadSchema: struct<doc_id:bigint,text:string>" in plan
            and "Exchange" not in plan
        )


def test_mixing_avoids_python_udfs_and_shuffle(documents, plan_of):
    plan = plan_of(mix_sources(documents, MIXTURE))
    assert not re.search(r"\) (\w*(Python|Arrow|Pandas)|Exchange)", plan)


def test_cosine_neighbours_avoids_joins_and_broadcasts(spark, sample_dir, plan_of):
    assert not re.search(
        "Join|Cartesian|Broadcast", plan_of(cosine_neighbours(spark, sample_dir))
    )
