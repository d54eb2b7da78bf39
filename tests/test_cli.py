"""End-to-end CLI tests. The pages and corrupt files are synthetic test data."""

import json
from datetime import datetime

import pytest

from rxlists.cli import main
from rxlists.jobs import JOBS
from rxlists.standard_lists import STANDARD_SPECS
from tests.support.odd_tables import specs_to_rows
from tests.support.tables import append_rows, assert_rows_equal
from tests.support.workbooks import cells, build_workbook

BASE_DATE = datetime(2024, 1, 1)


def build_price_list_workbook(*rows: list) -> bytes:
    grid = dict(
        enumerate([cells("Başlık"), cells("GERÇEK KAYNAK FİYAT", "İlaç Adı"), *rows])
    )
    return build_workbook({"REFERANS BAZLI İLAÇ LİSTESİ": grid})


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, *flags: str) -> int:
        return main(
            [job, "--data", f"{tmp_path}/data", "--out", f"{tmp_path}/out", *flags],
            spark,
        )

    (tmp_path / "data").mkdir()
    (tmp_path / "out").mkdir()
    return run_job


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])

    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_refresh_and_clean_across_daily_polls(run, tmp_path, caplog):
    data_dir = tmp_path / "data"
    output_file = tmp_path / "out/sources/1/ilac_fiyatlari.jsonl"
    raw_name = "ilac_fiyat_listesi.xlsx"
    append_rows(data_dir, "dataset_specs", specs_to_rows(STANDARD_SPECS))
    source = (1, 1, "Fiyat_Listesi", 0, "https://a.example", "/", raw_name)
    append_rows(data_dir, "source_catalog", [source])

    def poll(day: int, version: str, content: bytes | None) -> int:
        ts = datetime(2024, 1, day)
        page = f'<a href="/{version}">'
        append_rows(
            data_dir,
            "page_captures",
            [(day, day, 1, ts, ts, "https://a.example/", page)],
        )
        if content is not None:
            append_rows(data_dir, "downloads", [(day, day, version, day, ts)])
            append_rows(data_dir, "workbooks", [(day, 1, raw_name, ts, content)])
        caplog.clear()
        return run("refresh_and_clean")

    initial_output = '{"ilac_adi":"ŞURUP","gercek_kaynak_fiyat":"12.5"}\n'
    assert poll(1, "a.xlsx", build_price_list_workbook(cells(12.5, " ŞURUP "))) == 0
    assert {"updated=true", "summary=İndirilenler: Fiyat_Listesi"} <= set(
        caplog.messages
    )
    assert output_file.read_text(encoding="utf-8") == initial_output

    assert poll(2, "b.xlsx", content=None) == 1
    assert {"updated=false", "summary=Yeni dosya bulunamadı."} <= set(caplog.messages)
    assert output_file.read_text(encoding="utf-8") == initial_output

    assert poll(3, "b.xlsx", b"cut off") == 1
    assert output_file.read_text(encoding="utf-8") == initial_output

    assert poll(4, "c.xlsx", build_price_list_workbook()) == 0
    assert output_file.read_text(encoding="utf-8") == ""


def test_clean_folder_processes_all_specs_before_failing(spark, run, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    header = cells("RUHSAT TARİHİ", "BARKOD")
    licences = {5: header, 6: cells(datetime(2020, 1, 15), "007"), 9: cells(None, 1001)}
    files = {
        "ruhsatli_ilaclar_listesi.xlsx": build_workbook(
            {"RUHSATLI ÜRÜNLER LİSTESİ": licences}
        ),
        "ilac_fiyat_listesi.XLSX": build_price_list_workbook(),
        "etkin_madde_listesi.xlsx": b"",
        "skrs_erecete_listesi.xlsx": build_workbook({"AKTİF ÜRÜNLER LİSTESİ": {}}),
    }
    for name, content in files.items():
        (data_dir / name).write_bytes(content)
    for spec in STANDARD_SPECS:
        (out_dir / spec.output_name).write_text("earlier")

    assert run("clean_folder") == 1

    assert_rows_equal(
        spark.read.parquet(f"{out_dir}/results/clean_folder").select(
            "dataset", "status", "n_rows"
        ),
        [
            ("licensed_products", "written", 2),
            ("drug_prices", "written", 0),
            ("active_substances", "error", None),
            ("eprescription_active", "no_columns", None),
            ("eprescription_passive", "sheet_missing", None),
            ("foreign_substances", "skipped", None),
        ],
    )
    assert {
        p.name: p.read_text()
        for p in out_dir.glob("*.jsonl")
        if p.read_text() != "earlier"
    } == {
        "ilac_fiyatlari.jsonl": "",
        "ruhsatli_urunler.jsonl": '{"barkod":"007","ruhsat_tarihi":1579046400000}\n'
        '{"barkod":"1001","ruhsat_tarihi":null}\n',
    }


def test_clean_folder_skips_all_specs_when_input_is_empty(spark, run, tmp_path):
    assert run("clean_folder") == 0

    report_df = spark.read.parquet(f"{tmp_path}/out/results/clean_folder")
    assert_rows_equal(report_df.select("status"), [("skipped",)] * len(STANDARD_SPECS))


def test_clean_folder_applies_custom_specs_to_each_site(spark, run, tmp_path):
    spec = {
        "dataset": "stock",
        "raw_name": "stok, 1.xlsx",
        "sheet": "S",
        "header_row": 0,
        "output_name": "stok.jsonl",
        "column_map": [{"header": "adet", "name": "n"}],
    }
    specs_file = tmp_path / "specs.json"
    for site in ("a", "_b ç"):
        (tmp_path / "data" / site).mkdir()
        grid = {0: cells("ADET"), 1: cells(3), 2: cells(site)}
        (tmp_path / "data" / site / spec["raw_name"]).write_bytes(
            build_workbook({"S": grid})
        )

    specs_file.write_text(json.dumps([spec | {"sheet": ""}]))
    assert run("clean_folder", "--specs", str(specs_file)) == 2
    assert not list((tmp_path / "out").iterdir())

    specs_file.write_text(json.dumps([spec]))
    assert run("clean_folder", "--specs", str(specs_file), "--keep-mixed") == 0
    for site in ("a", "_b ç"):
        lines = (tmp_path / "out" / site / "stok.jsonl").read_text(encoding="utf-8")
        assert lines == f'{{"n":"3"}}\n{{"n":"{site}"}}\n'
    report_df = spark.read.parquet(f"{tmp_path}/out/results/clean_folder")
    assert_rows_equal(
        report_df.select("folder", "n_rows", "n_mixed"), [("a/", 2, 1), ("_b ç/", 2, 1)]
    )


def test_single_file_output_is_ordered_and_overwrites_even_when_empty(run, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    append_rows(data_dir, "dataset_specs", specs_to_rows(STANDARD_SPECS))
    for file_id in (10, 9):
        content = build_price_list_workbook(
            *[cells(file_id, f"A{n}") for n in range(12)]
        )
        append_rows(
            data_dir,
            "workbooks",
            [(file_id, 1, "ilac_fiyat_listesi.xlsx", BASE_DATE, content)],
        )
    (out_dir / "ruhsatli_urunler.jsonl").write_text("earlier")

    assert (
        run("drug_prices", "--single-file")
        == run("licensed_products", "--single-file")
        == 0
    )

    assert (out_dir / "ruhsatli_urunler.jsonl").read_text() == ""
    assert (out_dir / "ilac_fiyatlari.jsonl").read_text().splitlines() == [
        f'{{"ilac_adi":"A{n}","gercek_kaynak_fiyat":"{file_id}"}}'
        for file_id in (9, 10)
        for n in range(12)
    ]


def test_unreachable_output_dir_fails_before_reading_input(run, tmp_path):
    (tmp_path / "out" / "sources").write_text("a file in the way")

    with pytest.raises(OSError, match="tasks can't reach"):
        run("clean_all")


def test_standard_catalog_covers_existing_and_new_sites(spark, run, tmp_path):
    sources = [
        (4, 1, "Other", 0, "https://a.example", "/other", "other.xlsx"),
        (6, 1, "Fiyat_Listesi", 9, "https://c.example", "/later", "x.xlsx"),
        (5, 1, "Fiyat_Listesi", 9, "https://b.example", "/prices", "x.xlsx"),
    ]
    append_rows(tmp_path / "data", "source_catalog", sources)

    assert run("standard_catalog", "--new-site-url", "https://new.example") == 0

    catalog_df = spark.read.parquet(f"{tmp_path}/out/results/standard_catalog")
    url_prefix = "https://a.example/dinamikmodul/"
    assert_rows_equal(
        catalog_df.select(
            "source_name", "ordinal", "source_id", "default_url", "page_url"
        ),
        [
            ("Ruhsatli_Urunler", 0, None, url_prefix + "85", url_prefix + "85"),
            ("Fiyat_Listesi", 1, 5, url_prefix + "100", "https://b.example/prices"),
            ("SKRS_E-Recete", 2, None, url_prefix + "43", url_prefix + "43"),
            ("Etkin_Madde", 3, None, url_prefix + "108", url_prefix + "108"),
            ("Yurtdisi_Etkin_Madde", 4, None, url_prefix + "126", url_prefix + "126"),
        ],
    )
    new_sources = sorted(spark.read.parquet(f"{tmp_path}/out/new_sources").collect())
    assert [row[:2] for row in new_sources] == [
        (source_id, 2) for source_id in range(7, 12)
    ]
    assert new_sources[1][4:] == (
        "https://new.example",
        "/dinamikmodul/100",
        "ilac_fiyat_listesi.xlsx",
    )
