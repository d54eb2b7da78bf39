"""Exact edit-distance joins that avoid an all-pairs comparison within each group."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    nullifzero,
    overlay,
    reverse,
    sequence,
    sha2,
    split,
    substring,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import materialize, stage_as_parquet

# Buckets with more candidates than this are split further before comparison.
BUCKET_SIZE = 32


def edit_distance_join(
    texts: DataFrame,
    candidates: DataFrame,
    within: Sequence[str],
    max_distance: int,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Join each ``text`` to every ``candidate`` within ``max_distance`` edits, adding ``distance``.

    Pairs must match on the ``within`` columns and retain the other columns of both rows. Both
    inputs are read several times, and their strings must be unique within each group.

    Candidates are first bucketed by length. Oversized buckets are split using the pigeonhole
    principle (Li et al., "Pass-Join", 2011): if a candidate is divided into ``max_distance + 1``
    segments, any matching text contains one of them unchanged at a nearby offset. Removing that
    segment from both strings preserves their distance, so a bucket that is still oversized (e.g.
    many names ending in "TABLET") is split again on the remainders. No matches are lost, and
    comparisons run only within small buckets.
    """
    bucket_key = [*within, "_bucket"]
    index = candidates.withColumns(
        _initial_bucket_columns(col("candidate"), F.length("candidate"))
    )
    candidate_lengths = sequence(
        F.length("text") - max_distance, F.length("text") + max_distance
    )
    probes = texts.withColumn("_size", explode(candidate_lengths))
    probes = probes.withColumns(_initial_bucket_columns(col("text"), col("_size")))

    def join_on_bucket(probes: DataFrame, index: DataFrame) -> DataFrame:
        left = probes.drop("_rest", "_size")
        right = index.drop("_rest", "_size")
        return salted_join(left, right, bucket_key, spread_by=["text"])

    pair_dfs = []
    while True:
        # Remainders of up to max_distance characters can't be split; alphabet size bounds their count.
        splittable = index.filter(col("_size") > max_distance)
        probed = probes.select(*bucket_key).distinct()
        oversized = materialize(
            _find_oversized_buckets(splittable, bucket_key, bucket_size).join(
                probed, bucket_key
            )
        )
        if oversized.isEmpty():
            pair_dfs.append(join_on_bucket(probes, index))
            break
        pair_dfs.append(
            join_on_bucket(
                probes,
                salted_join(index, oversized, bucket_key, ["candidate"], "left_anti"),
            )
        )
        index = _trim_common_affixes(
            salted_join(index, oversized, bucket_key, ["candidate"])
        )
        probes = _trim_common_affixes(
            salted_join(probes, oversized, bucket_key, ["text"])
        )
        index = stage_as_parquet(_split_by_segment(index, max_distance, shifted=False))
        probes = stage_as_parquet(
            _split_by_segment(probes, max_distance, shifted=True).distinct()
        )

    distance = levenshtein("text", "candidate", max_distance).alias("distance")
    scored_pairs = (
        reduce(DataFrame.unionByName, pair_dfs).drop("_bucket").select("*", distance)
    )
    return scored_pairs.filter("distance >= 0").distinct()


def find_one_edit_links(texts: DataFrame) -> DataFrame:
    """Return ``id`` edges with the same connected components as all ``text`` pairs one edit apart.

    Texts are grouped by their single-character deletion variants. Within a group, each links to the
    text equal to the variant, or else to the lowest id with a deletion at the same position. Group
    size is bounded by alphabet size and text length, and each member yields at most one edge.
    """
    deletions = texts.withColumn("gap", explode(sequence(lit(0), F.length("text"))))
    is_original = col("gap") == 0
    variant = when(is_original, col("text")).otherwise(
        overlay("text", lit(""), "gap", 1)
    )
    variants = deletions.select("id", "gap", unhex(sha2(variant, 256)).alias("form"))
    neighbour_id = coalesce(
        F.min(when(is_original, col("id"))).over(Window.partitionBy("form")),
        F.min("id").over(Window.partitionBy("form", "gap")),
    )
    return variants.select("id", neighbour_id.alias("partner")).filter("id != partner")


def _initial_bucket_columns(
    text: Column, candidate_length: Column
) -> dict[str, Column]:
    """Return the initial bucket id, remaining text and remaining candidate length columns."""
    return {
        "_bucket": xxhash64(candidate_length),
        "_rest": text,
        "_size": candidate_length,
    }


def _find_oversized_buckets(
    index: DataFrame, bucket_key: Sequence[str], bucket_size: int
) -> DataFrame:
    """Return buckets to split, with their common prefix (``_head``) and suffix (``_tail``) lengths."""

    def common_prefix_length(text: Column) -> Column:
        min_chars = split(F.min(text), "")
        max_chars = split(F.max(text), "")
        first_difference = array_position(
            zip_with(min_chars, max_chars, lambda a, b: a == b), False
        )
        return coalesce(nullifzero(first_difference) - 1, F.size(min_chars)).cast("int")

    bucket_stats = index.groupBy(*bucket_key).agg(
        count("*").alias("count"),
        common_prefix_length(col("_rest")).alias("_head"),
        common_prefix_length(reverse("_rest")).alias("_tail"),
    )
    return bucket_stats.filter(col("count") > bucket_size).drop("count")


def _trim_common_affixes(rows: DataFrame) -> DataFrame:
    """Trim each bucket's common prefix and suffix so that the next segments are more selective.

    Removing equally many characters from the same end of two strings never increases their distance.
    """
    return rows.withColumns(
        {
            "_rest": expr("substring(_rest, _head + 1, length(_rest) - _head - _tail)"),
            "_size": expr("greatest(_size - _head - _tail, 0)"),
        }
    ).drop("_head", "_tail")


def _split_by_segment(rows: DataFrame, max_distance: int, shifted: bool) -> DataFrame:
    """Explode each row into one sub-bucket per segment, removing that segment from ``_rest``.

    With ``shifted`` (the probe side), segment ``i`` may be offset by up to ``i`` preceding edits,
    provided the remaining ``max_distance - i`` edits can cover the difference in length.
    """
    segment, shift, size, remainder = map(col, ("_segment", "_shift", "_size", "_rest"))
    max_shift = segment if shifted else lit(0)
    begin, end = (
        floor(size * boundary / (max_distance + 1))
        for boundary in (segment, segment + 1)
    )
    start = (begin + shift + 1).cast("int")
    length = (end - begin).cast("int")
    is_valid_shift = (
        (start >= 1)
        & (end + shift <= F.length(remainder))
        & (F.abs(F.length(remainder) - size - shift) <= max_distance - segment)
    )
    return (
        rows.withColumn("_segment", explode(sequence(lit(0), lit(max_distance))))
        .withColumn("_shift", explode(sequence(-max_shift, max_shift)))
        .filter(is_valid_shift)
        .withColumns(
            {
                "_bucket": xxhash64(
                    "_bucket", segment, substring(remainder, start, length)
                ),
                "_rest": overlay(remainder, lit(""), start, length),
                "_size": size - length,
            }
        )
        .drop("_segment", "_shift")
    )
