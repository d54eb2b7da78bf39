"""Check that model predictions are accurate on held-out rows, deterministic and complete."""

import re
from collections import Counter
from datetime import datetime
from statistics import mean

from rxlists.operators.sheets import column_roles
from rxlists.plans.archive import column_role_prediction
from rxlists.plans.archive_sql import HEADER_PROMOTE, NORMALIZE_HEADERS, SCHEMA_GATE
from rxlists.plans.market import atc_group_prediction
from rxlists.sources.scratch import materialize
from tests.support.odd_tables import SPECS
from tests.support.tables import append_rows, assert_rows_equal, copy_tables, run_sql

OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 2, 1)

ROLE_EXAMPLES_SQL = f"""
SELECT source_id, fetched_at, dataset, col_idx,
       CASE WHEN column_name IS NULL THEN 'unlabelled' WHEN fetched_at = latest THEN 'test'
            ELSE 'train' END, column_name
FROM ({NORMALIZE_HEADERS})
SEMI JOIN ({HEADER_PROMOTE}) USING (source_id, fetched_at, dataset, col_idx)
JOIN (SELECT source_id, dataset, max(fetched_at) AS latest FROM ({SCHEMA_GATE})
      WHERE status = 'accepted' GROUP BY ALL) USING (source_id, dataset)"""


def compute_test_accuracy(rows: list) -> float:
    return mean(row.predicted == row.label for row in rows if row.subset == "test")


def make_licence_row(
    published_at: datetime,
    row_idx: int,
    barcode: str,
    substance: str | None,
    atc_code: str | None,
):
    return (
        1,
        published_at,
        row_idx,
        barcode,
        None,
        substance,
        atc_code,
        None,
        None,
        None,
    )


def test_atc_prediction_beats_majority_class_baseline(spark, sample_dir):
    rows = atc_group_prediction(spark, sample_dir).collect()

    ((majority_label, _),) = Counter(
        row.label for row in rows if row.subset == "train"
    ).most_common(1)
    baseline_accuracy = mean(
        row.label == majority_label for row in rows if row.subset == "test"
    )
    assert compute_test_accuracy(rows) >= baseline_accuracy + 0.5
    assert_rows_equal(atc_group_prediction(spark, sample_dir), rows)


def test_atc_prediction_learns_stems_from_training_rows_only(spark, tmp_path):
    rows = [
        make_licence_row(OLD, 0, "12", "enalapril", "A01"),
        make_licence_row(NEW, 0, " 12", "enalapril", "c09AA02"),
        make_licence_row(NEW, 1, "13", "amoksisilin", "J01CA04"),
        make_licence_row(NEW, 2, "20", "ramipril", "Z99"),
        make_licence_row(NEW, 3, "21", "AMPİSİLİN", "J1"),
        make_licence_row(NEW, 4, "22", None, None),
        make_licence_row(NEW, 5, "BARKOD", "ETKİN MADDE", "B01"),
    ]
    append_rows(tmp_path, "licence_rows", rows)

    predictions = {
        row.barkod: row[1:]
        for row in atc_group_prediction(spark, str(tmp_path)).collect()
    }

    assert predictions.pop("22") in [
        ("unlabelled", None, "C"),
        ("unlabelled", None, "J"),
    ]
    assert predictions == {
        "12": ("train", "C", "C"),
        "13": ("train", "J", "J"),
        "20": ("test", "Z", "C"),
        "21": ("unlabelled", None, "J"),
    }


def test_atc_prediction_is_null_without_training_rows(spark, tmp_path):
    append_rows(
        tmp_path, "licence_rows", [make_licence_row(NEW, 0, "10", "ramipril", "C09")]
    )

    assert_rows_equal(
        atc_group_prediction(spark, str(tmp_path)), [("10", "test", "C", None)]
    )


def test_role_prediction_is_accurate_with_lower_confidence_for_unmapped_columns(
    spark, sample_dir
):
    rows = column_role_prediction(spark, sample_dir).collect()

    def compute_mean_confidence(subset: str) -> float:
        return mean(row.confidence for row in rows if row.subset == subset)

    assert compute_test_accuracy(rows) >= 0.95
    assert compute_mean_confidence("test") > compute_mean_confidence("unlabelled") + 0.3
    assert_rows_equal(column_role_prediction(spark, sample_dir), rows)


def test_labels_are_sort_merge_joined_before_building_features(
    spark, sample_dir, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(column_roles, "materialize", explain_and_materialize)
    column_role_prediction(spark, sample_dir)

    plan = capsys.readouterr().out
    above_join, join_strategy, below_join = re.split(
        r"(\w+Join) \[source_id#\w+, fetched_at", plan
    )
    assert join_strategy == "SortMergeJoin"
    assert "features" in above_join and "features" not in below_join


def test_every_edge_case_column_gets_a_role_from_its_dataset_spec(
    spark, odd_dir, as_if_large
):
    result_df = column_role_prediction(spark, odd_dir)

    expected = [
        tuple(row.values()) for row in run_sql(odd_dir, ROLE_EXAMPLES_SQL).to_pylist()
    ]
    assert_rows_equal(result_df.drop("predicted", "confidence"), expected)
    roles_by_dataset = {spec.dataset: spec.names for spec in SPECS}
    assert all(
        r.predicted in roles_by_dataset[r.dataset] and 0 <= r.confidence <= 1
        for r in result_df.collect()
    )


def test_role_prediction_has_zero_confidence_without_training_rows(
    spark, odd_dir, tmp_path
):
    copy_tables(odd_dir, tmp_path, "dataset_specs", "source_catalog")
    sheet_key = 2, NEW, "REFERANS BAZLI İLAÇ LİSTESİ"
    rows = [(*sheet_key, 1, [("text", "FİRMA ADI")]), (*sheet_key, 2, [("text", " ")])]
    append_rows(tmp_path, "sheet_rows", rows)

    result_df = column_role_prediction(spark, str(tmp_path))

    assert_rows_equal(
        result_df, [(2, NEW, "drug_prices", 0, "test", "firma_adi", "ilac_adi", 0.0)]
    )
