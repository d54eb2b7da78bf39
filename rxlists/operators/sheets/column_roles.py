"""Classify columns by their cell contents to suggest mappings for renamed headers."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    concat,
    exp,
    length,
    lit,
    map_contains_key,
    map_from_entries,
    posexplode,
    rint,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from rxlists.functions.binding import evaluate_once
from rxlists.functions.cells import is_filled
from rxlists.functions.text import strip
from rxlists.operators.common.classifier import score_labels
from rxlists.operators.common.joins import salted_join
from rxlists.operators.sheets.cleaning import GridCleaner
from rxlists.operators.sheets.layouts import ACCEPTED_FILTER, build_header_cells
from rxlists.sources.scratch import materialize

# Categorical cell features: name -> (number of categories, SQL expression for the category index).
CELL_FEATURES = {
    "kind": (7, "find_in_set(kind, 'text,int,float,bool,datetime,time')"),
    "length": (16, "least(floor(log2(length(text) + 1) * 2.5), 15)"),
    "words": (6, "least(octet_length(text) - octet_length(replace(text, ' ', '')), 5)"),
    "digits": (3, "int(text RLIKE '[0-9]') + int(ascii(text) BETWEEN 48 AND 57)"),
    "marks": (
        8,
        "int(text LIKE '%.%') + 2 * int(text LIKE '%,%') + 4 * int(text LIKE '%/%')",
    ),
    "ending": (32, "IF(ending BETWEEN 48 AND 57, 0, ending % 32)"),
}

# Histograms are normalized to this many cells, so long columns don't outweigh short ones.
CELLS_PER_COLUMN = 100

# Baseline per-cell likelihood for "no role". A role must exceed it to be a better fit than none.
UNLIKELY_CELL_PROBABILITY = 0.005


def predict_roles(cleaner: GridCleaner) -> DataFrame:
    """Predict the output column for each non-empty column with a header in the accepted editions.

    Columns with a mapped header are the labelled examples: those in each source's latest edition
    are held out as ``test`` and the rest are ``train``. Unmapped columns are ``unlabelled``. The
    model uses only the dataset and cell contents, never the header or position.

    ``confidence`` is normalized over the dataset's roles plus a "no role" baseline, so it is low
    for a column that has no counterpart in the spec.
    """
    column_key = [*cleaner.key, "col_idx"]
    subset = (
        when(col("label").isNull(), "unlabelled")
        .when(col("fetched_at") == col("latest_at"), "test")
        .otherwise("train")
    )
    # Both sides grow with the archive, but compress so well that Spark underestimates their size.
    # A sort-merge join avoids holding either side in memory and can spill to disk.
    examples = materialize(
        _compute_column_histograms(cleaner, column_key)
        .join(_label_editions(cleaner).hint("merge"), cleaner.key)
        .filter(map_contains_key("labels", col("col_idx")))
        .withColumn("label", col("labels")[col("col_idx")])
        .withColumn("features", evaluate_once(array_to_vector(col("shares"))))
        .select(*column_key, "features", subset.alias("subset"), "label", "first_role")
        .withColumn("role", concat("dataset", lit("/"), "label"))
    )
    prefix = concat("dataset", lit("/"))
    dataset_scores = F.filter("scores", lambda entry: entry["label"].startswith(prefix))
    scored = (
        score_labels(examples, "role")
        .withColumn("scores", dataset_scores)
        .withColumn("best", array_max("scores"))
    )

    def to_likelihood(score: Column) -> Column:
        """Return the per-cell likelihood, undoing the model's split of probability by feature."""
        return exp(score / CELLS_PER_COLUMN) * len(CELL_FEATURES) ** len(CELL_FEATURES)

    baseline = lit(UNLIKELY_CELL_PROBABILITY)
    total = aggregate(
        "scores.score", baseline, lambda acc, score: acc + to_likelihood(score)
    )
    predicted = substr("best.label", length(prefix) + 1)
    return scored.select(
        *column_key,
        "subset",
        "label",
        coalesce(predicted, "first_role").alias("predicted"),
        zeroifnull(to_likelihood(col("best.score")) / total).alias("confidence"),
    )


def _label_editions(cleaner: GridCleaner) -> DataFrame:
    """Return accepted editions with ``labels``, mapping header position to output column or null."""
    series_key = ["source_id", "dataset"]
    accepted = cleaner.layouts.filter(ACCEPTED_FILTER)
    latest = accepted.groupBy(*series_key).agg(F.max("fetched_at").alias("latest_at"))
    labels = transform(
        build_header_cells(), lambda cell: struct(cell.col_idx, cell.column_name)
    )
    return salted_join(accepted, latest, series_key, spread_by=["fetched_at"]).select(
        *cleaner.key,
        "latest_at",
        map_from_entries(labels).alias("labels"),
        col("column_map")[0]["name"].alias("first_role"),
    )


def _compute_column_histograms(
    cleaner: GridCleaner, column_key: list[str]
) -> DataFrame:
    """Compute ``shares`` per column: the concatenated, normalized histograms of ``CELL_FEATURES``.

    Rows loaded twice barely affect the proportions, so deduplication is skipped to avoid a shuffle.
    """
    cells = (
        cleaner.grid.data_rows()
        .select(*cleaner.key, posexplode("cells").alias("col_idx", "cell"))
        .filter(is_filled(col("cell")))
        .select(*column_key, "cell.kind", strip("cell.text").alias("text"))
        .withColumn("ending", F.expr("ascii(right(text, 1))"))
        .selectExpr(
            *column_key,
            *[f"{expr} AS {feature}" for feature, (_, expr) in CELL_FEATURES.items()],
        )
    )
    counts_sql = ", ".join(
        f"sum(int({feature} = {category}))"
        for feature, (n_categories, _) in CELL_FEATURES.items()
        for category in range(n_categories)
    )
    histograms = cells.groupBy(*column_key).agg(
        F.expr(f"array({counts_sql})").alias("counts"), F.count("*").alias("n")
    )
    shares = transform(
        "counts", lambda count: rint(count * CELLS_PER_COLUMN / col("n"))
    )
    return histograms.select(
        *column_key, shares.cast("array<smallint>").alias("shares")
    )
