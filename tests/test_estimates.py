"""Check that sketch-based jobs stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from rxlists.plans.archive import approx_distinct_cells, frequent_cell_values
from rxlists.plans.exports_sql import PRICE_PARSE
from rxlists.plans.market import approx_price_quantiles
from rxlists.plans.products import near_duplicate_editions
from tests.support.tables import append_rows, copy_tables, load_rows, run_sql

BASE_DATE = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def overflowing_dir(odd_dir, tmp_path_factory) -> str:
    """Create tables with more values than any of the sketches can represent exactly."""
    data_dir = str(tmp_path_factory.mktemp("overflowing"))
    rng = Random(1)

    def make_random_cell() -> tuple[str, str]:
        value = int(rng.paretovariate(0.5)) if rng.random() < 0.3 else rng.random()
        return "text", f"ş{value}"

    copy_tables(odd_dir, data_dir, "source_catalog")
    for source_id in (1, 6):
        rows = [
            (source_id, BASE_DATE, "S", n, [make_random_cell() for _ in range(10)])
            for n in range(6000)
        ]
        append_rows(data_dir, "sheet_rows", rows)
    prices = [f"{rng.lognormvariate(4, 1):.2f}" for _ in range(60_000)]
    append_rows(
        data_dir,
        "price_rows",
        [(1, BASE_DATE, n, "x", "y", price) for n, price in enumerate(prices)],
    )
    licences = [
        (1, BASE_DATE + timedelta(day), n, str(first_barcode + n), *[None] * 6)
        for day, first_barcode in enumerate([0, 0, 0, 600, 5000])
        for n in range(12_000)
    ]
    append_rows(data_dir, "licence_rows", licences)
    return data_dir


@pytest.fixture(params=["odd", "sample", "overflowing"])
def data_dir(request) -> str:
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


def iter_tracked_cells(data_dir: str):
    raw_names = {
        row.source_id: row.raw_name for row in load_rows(data_dir, "source_catalog")
    }
    for row in load_rows(data_dir, "sheet_rows"):
        for cell in filter(None, row.cells):
            value = (cell["text"] or "").strip()
            if (
                row.source_id in raw_names
                and value
                and cell["kind"] not in (None, "blank")
            ):
                yield row.source_id, raw_names[row.source_id], cell["kind"], value


def test_distinct_counts(spark, data_dir):
    distinct_values = defaultdict(set)
    for source_id, raw_name, _, value in iter_tracked_cells(data_dir):
        for group in (("source", str(source_id)), ("list", raw_name), ("all", "")):
            distinct_values[group].add(value)

    rows = approx_distinct_cells(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(distinct_values)
    for scope, name, estimate in rows:
        assert estimate == pytest.approx(
            len(distinct_values[scope, name]), rel=0.05, abs=2
        )


def test_frequent_values(spark, data_dir):
    texts = [
        (name, value)
        for _, name, kind, value in iter_tracked_cells(data_dir)
        if kind == "text"
    ]
    counts = Counter(texts)
    totals = Counter(name for name, _ in texts)

    rows = frequent_cell_values(spark, data_dir).collect()

    frequent_keys = {
        key for key, count in counts.items() if count * 1000 >= totals[key[0]]
    }
    assert frequent_keys and frequent_keys <= {row[:2] for row in rows}
    for name, value, estimate, n_cells in rows:
        assert n_cells == totals[name]
        assert (
            counts[name, value] >= n_cells / 2000 >= abs(estimate - counts[name, value])
        )


def test_price_quantiles(spark, data_dir):
    prices_by_month = defaultdict(list)
    prices = run_sql(data_dir, f"FROM ({PRICE_PARSE}) WHERE price > 0 ORDER BY price")
    for row in prices.to_pylist():
        prices_by_month[row["published_at"].date().replace(day=1)].append(row["price"])

    rows = approx_price_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(
        (m, len(p)) for m, p in prices_by_month.items()
    )
    for month, n_prices, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, price in zip((0.25, 0.5, 0.75, 0.99), estimates):
            min_rank = bisect_left(prices_by_month[month], price) + 1
            max_rank = bisect_right(prices_by_month[month], price)
            tolerance = 0.005 * n_prices + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_prices <= max_rank + tolerance
            )


def test_near_duplicate_editions(spark, data_dir):
    barcode_sets = defaultdict(set)
    for row in load_rows(data_dir, "licence_rows"):
        barcode = (row.barkod or "").strip()
        if barcode.isascii() and barcode.isdigit():
            barcode_sets[row.site_id, row.published_at].add(barcode)
    exact_jaccard = {
        (*a, *b): len(barcode_sets[a] & barcode_sets[b])
        / len(barcode_sets[a] | barcode_sets[b])
        for a, b in combinations(sorted(barcode_sets), 2)
    }

    rows = near_duplicate_editions(spark, data_dir).collect()

    estimates = {row[:4]: row.similarity for row in rows}
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.85
    }
    assert len(estimates) == len(rows)
    assert similar_pairs and similar_pairs <= set(estimates)
    assert estimates == pytest.approx(
        {pair: exact_jaccard[pair] for pair in estimates}, abs=0.03
    )
    assert min(estimates.values()) >= 0.8
