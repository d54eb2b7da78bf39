"""Predict a product's ATC main group from its substance and product names."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    col,
    concat,
    flatten,
    left,
    lit,
    right,
    transform,
    when,
)

from rxlists.functions.codes import atc_main_group
from rxlists.functions.text import words
from rxlists.operators.common.classifier import score_labels
from rxlists.operators.common.ordered import last_row_per_group
from rxlists.operators.lists.editions import EDITION_KEY, filter_barcoded_rows
from rxlists.sources.scratch import materialize

N_FEATURES = 1 << 16

# Generic names encode their drug class in a suffix or prefix, e.g. "-pril", "-olol" and "sef-".
SUFFIX_LENGTHS = (4, 5, 6)
PREFIX_LENGTH = 4

# Combination products are classified by their first substance, so its features get this weight.
LEADING_WEIGHT = 4


def predict_main_groups(licence_rows: DataFrame) -> DataFrame:
    """Predict the first letter of the ATC code of every barcode, from its latest row.

    Barcodes without a usable code are ``unlabelled``. Of the rest, those that end in 0 or 1 are
    held out as ``test`` and the others are ``train``. Features come only from the substances and
    the product name.
    """
    name_columns = ["etkin_madde", "urun_adi"]
    rows = filter_barcoded_rows(
        licence_rows.select(
            *EDITION_KEY, "row_idx", "barkod", "atc_kodu", *name_columns
        )
    )
    latest = last_row_per_group(
        rows, ["barkod"], ["published_at", -col("site_id"), -col("row_idx")]
    )
    label = atc_main_group(col("atc_kodu"))
    subset = (
        when(label.isNull(), "unlabelled")
        .when(col("barkod").rlike(r"[01]\z"), "test")
        .otherwise("train")
    )
    examples = materialize(
        latest.withColumn("words", words("etkin_madde")).select(
            "barkod",
            subset.alias("subset"),
            label.alias("label"),
            _build_feature_tokens().alias("tokens"),
        )
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=N_FEATURES
    )
    scored = score_labels(hashing_tf.transform(examples), "label")
    return scored.selectExpr(
        "barkod", "subset", "label", "array_max(scores).label AS predicted"
    )


def _build_feature_tokens() -> Column:
    def expand_with_affixes(word: Column) -> Column:
        suffixes = [concat(lit("-"), right(word, lit(n))) for n in SUFFIX_LENGTHS]
        return array(word, concat(left(word, lit(PREFIX_LENGTH)), lit("-")), *suffixes)

    def tag_tokens(tag: str, tokens: Column) -> Column:
        return transform(tokens, lambda token: concat(lit(tag), token))

    leading_tokens = tag_tokens(
        "first:", flatten(transform(F.slice("words", 1, 1), expand_with_affixes))
    )
    token_groups = array(
        flatten(array_repeat(leading_tokens, LEADING_WEIGHT)),
        array_distinct("words"),
        tag_tokens("name:", words("urun_adi")),
    )
    return flatten(array_compact(token_groups))
