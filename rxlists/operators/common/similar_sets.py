"""Find pairs of sets with high Jaccard similarity using MinHash LSH."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from rxlists.functions.binding import evaluate_once
from rxlists.operators.common.aggregates import multiset_fingerprint
from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import materialize

# Two sets form a candidate pair if all MinHash values in any band match. The probability is 99.7%
# at similarity 0.8, 12% at 0.5, and 0.2% at 0.3.
N_BANDS = 32
HASHES_PER_BAND = 8

# Theta sketches are exact for sets of up to 2^10 items. For larger sets, the similarity has a
# standard error of about 0.01.
SKETCH_SIZE_LOG2 = 10

# Pair expansion joins each row to all others with its key, costing far more per row than a lookup.
_PAIR_EXPANSION_ROWS_PER_SALT = 200


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``set_a < set_b`` with their ``similarity``, given ``set_id`` and ``item`` rows.

    Identical sets are deduplicated by fingerprint before comparison and are always reported. Other
    candidate pairs come from MinHash LSH and are scored on bounded-size theta sketches, so no full
    set is ever collected. The bands are tuned for thresholds of 0.8 and above.
    """
    members = materialize(members.select("set_id", "item").distinct())
    sets = materialize(
        members.groupBy("set_id").agg(
            multiset_fingerprint(col("item")).alias("content"),
            theta_sketch_agg("item", SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    distinct_sets = materialize(
        sets.groupBy("content").agg(
            F.min("set_id").alias("set_id"), min_by("sketch", "set_id").alias("sketch")
        )
    )
    deduped = salted_join(
        members, distinct_sets.drop("sketch"), ["set_id"], spread_by=["item"]
    )
    similar = _compute_similarity(
        _find_lsh_candidate_pairs(deduped), distinct_sets
    ).filter(col("similarity") >= threshold)
    identical = distinct_sets.selectExpr(
        "content AS content_a", "content AS content_b", "1D AS similarity"
    )
    return _expand_to_set_pairs(materialize(similar.unionByName(identical)), sets)


def _find_lsh_candidate_pairs(members: DataFrame) -> DataFrame:
    """Return fingerprint pairs that share an LSH bucket, emitted only for their first matching band."""
    by_band = Window.partitionBy("content").orderBy("band")
    preceding_bands = by_band.rowsBetween(Window.unboundedPreceding, -1)
    bands = explode(sequence(lit(1), lit(N_BANDS))).alias("band")
    min_hashes = [
        F.min(xxhash64("item", "band", lit(seed))) for seed in range(HASHES_PER_BAND)
    ]
    buckets = materialize(
        members.select("content", xxhash64("item").alias("item"))
        .select("*", bands)
        .groupBy("content", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .select(
            "content",
            "bucket",
            collect_list("bucket").over(preceding_bands).alias("earlier"),
        )
    )
    left, right = (
        buckets.selectExpr(
            "bucket", f"content AS content_{side}", f"earlier AS earlier_{side}"
        )
        for side in "ab"
    )
    candidate_pairs = salted_join(
        left, right, ["bucket"], ["content_a"], "inner", _PAIR_EXPANSION_ROWS_PER_SALT
    )
    is_first_match = (
        "content_a < content_b AND NOT arrays_overlap(earlier_a, earlier_b)"
    )
    return materialize(
        candidate_pairs.filter(is_first_match).select("content_a", "content_b")
    )


def _compute_similarity(pairs: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    for side, other in ("ab", "ba"):
        sketches = distinct_sets.selectExpr(
            f"content AS content_{side}", f"sketch AS sketch_{side}"
        )
        pairs = salted_join(
            pairs, sketches, [f"content_{side}"], spread_by=[f"content_{other}"]
        )
    union = theta_union("sketch_a", "sketch_b", SKETCH_SIZE_LOG2 + 2)
    intersection = theta_intersection("sketch_a", "sketch_b")
    similarity = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return pairs.select(
        "content_a", "content_b", evaluate_once(similarity).alias("similarity")
    )


def _expand_to_set_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand fingerprint pairs into set id pairs, salting the joins to distribute the fan-out."""
    for side in "ab":
        set_ids = sets.selectExpr(f"content AS content_{side}", f"set_id AS set_{side}")
        pairs = salted_join(
            set_ids,
            pairs,
            [f"content_{side}"],
            [f"set_{side}"],
            "inner",
            _PAIR_EXPANSION_ROWS_PER_SALT,
        )
    return pairs.filter("content_a != content_b OR set_a < set_b").select(
        least("set_a", "set_b").alias("set_a"),
        greatest("set_a", "set_b").alias("set_b"),
        "similarity",
    )
