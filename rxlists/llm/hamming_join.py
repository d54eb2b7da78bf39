"""Link all 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

Spark assigns the fingerprints to size-bounded buckets so that every matching pair shares a bucket.
Each task builds a trie per bucket and traverses pairs of nodes, pruning a pair as soon as its
number of differing bits exceeds the maximum distance.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    lit,
    sequence,
    transform,
    xxhash64,
)

from rxlists.llm.batches import find_run_starts
from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import stage_as_parquet

# A bucket with more fingerprints than this is split again.
BUCKET_SIZE = 2048

# Broadcast the table of oversized buckets up to this row count; above it, use a salted join.
MAX_BROADCAST_BUCKETS = 200_000

_FINGERPRINTS_PER_FOREST = 50_000
_NODE_PAIRS_PER_STEP = 2**16


class Trie(NamedTuple):
    """Path-compressed tries whose leaves, nodes 0 to n - 1, are the sorted fingerprints.

    A node covers the fingerprints from ``first`` to ``last``. ``ones`` and ``zeros`` mask the bits
    that are set and clear in all of them, including shared bits outside the common prefix.
    """

    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    last: np.ndarray
    ones: np.ndarray
    zeros: np.ndarray


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return (``node``, ``root``) edges that connect fingerprints within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs. Input
    ``fingerprint`` values must be distinct. Matches are merged within each bucket, so the number of
    edges for a dense cluster is linear in its size.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be from 0 to 16")

    def find_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, values in _iter_bucket_chunks(batches):
            order = np.lexsort((values.view(np.uint64), buckets))
            values = values[order]
            roots = find_leaf_components(
                build_trie(buckets[order], values.view(np.uint64)), max_distance
            )
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"node": values[non_roots], "root": values[roots[non_roots]]}
            )

    # A bucket larger than 2**max_distance always has enough varying bits to be split.
    bucketed_df = _assign_buckets(
        fingerprints, max_distance, max(bucket_size, 2**max_distance)
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    return sorted_df.mapInArrow(find_partition_links, "node bigint, root bigint")


def build_trie(buckets: np.ndarray, values: np.ndarray) -> Trie:
    """Build one trie per bucket, bottom-up. Node ``n + i`` separates leaves ``i`` and ``i + 1``.

    If those leaves are in different buckets, the node is unused and has no children.
    """
    n = len(values)
    left = np.full(2 * n, -1)
    right = np.full(2 * n, -1)
    first, last = np.arange(2 * n), np.arange(2 * n)
    ones = np.resize(values, 2 * n)
    zeros = np.resize(~values, 2 * n)

    splits = np.flatnonzero(buckets[1:] == buckets[:-1])
    powers = np.uint64(1) << np.arange(64, dtype=np.uint64)
    heights = np.searchsorted(powers, values[splits] ^ values[splits + 1], "right")
    by_height = np.argsort(heights, kind="stable")
    ending_at = np.arange(n)
    starting_at = np.arange(n)
    for level in np.split(splits[by_height], find_run_starts(heights[by_height])[1:]):
        nodes = n + level
        low = ending_at[level]
        high = starting_at[level + 1]
        left[nodes], right[nodes] = low, high
        first[nodes], last[nodes] = first[low], last[high]
        ones[nodes], zeros[nodes] = ones[low] & ones[high], zeros[low] & zeros[high]
        starting_at[first[nodes]] = ending_at[last[nodes]] = nodes
    return Trie(left, right, first, last, ones, zeros)


def find_leaf_components(trie: Trie, max_distance: int) -> np.ndarray:
    """Label each leaf with the smallest leaf index in its connected component within its bucket."""
    n = len(trie.left) // 2
    roots = np.arange(n)
    sizes = trie.last - trie.first
    # Every leaf pair has one lowest common ancestor, so starting from siblings covers it exactly once.
    internal_nodes = np.flatnonzero(trie.left >= 0)
    stack = [(trie.left[internal_nodes], trie.right[internal_nodes])]
    while stack:
        a, b = stack.pop()
        if len(a) > _NODE_PAIRS_PER_STEP:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
            continue
        differing_bits = trie.ones[a] & trie.zeros[b] | trie.zeros[a] & trie.ones[b]
        within_distance = np.flatnonzero(
            np.bitwise_count(differing_bits) <= max_distance
        )
        a, b = a[within_distance], b[within_distance]
        larger = np.where(sizes[a] >= sizes[b], a, b)
        smaller, is_leaf_pair = a + b - larger, larger < n
        roots = _union_components(roots, larger[is_leaf_pair], smaller[is_leaf_pair])
        larger = larger[~is_leaf_pair]
        smaller = smaller[~is_leaf_pair]
        if len(larger):
            children = np.concatenate([trie.left[larger], trie.right[larger]])
            stack.append((children, np.tile(smaller, 2)))
    return roots


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each leaf pair ``(a[i], b[i])`` and return the updated ``roots``."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return (``bucket``, ``fingerprint``) rows where every matching pair shares a bounded bucket.

    The varying bits of an oversized bucket are split into ``max_distance + 1`` masks. A matching
    pair agrees on at least one mask, so the bucket is replaced by one bucket per mask and value.
    All fingerprints start in one bucket, so the same logic splits large corpora and dense clusters.
    """
    bucketed_df = stage_as_parquet(
        fingerprints.select(lit(0).cast("bigint").alias("bucket"), "fingerprint")
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    completed_dfs = []
    while True:
        stats_df = bucketed_df.groupBy("bucket").agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _split_bits_into_masks(col("varying"), max_distance + 1).alias("masks")
        oversized_df = stage_as_parquet(
            stats_df.filter(col("size") > bucket_size).select("bucket", masks)
        )
        n_oversized = oversized_df.count()
        if not n_oversized:
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        if n_oversized <= MAX_BROADCAST_BUCKETS:
            joined_df = stage_as_parquet(
                bucketed_df.join(broadcast(oversized_df), "bucket", "left")
            )
        else:
            joined_df = stage_as_parquet(
                salted_join(
                    bucketed_df, oversized_df, ["bucket"], ["fingerprint"], "left"
                )
            )
        completed_dfs.append(joined_df.filter(col("masks").isNull()).drop("masks"))
        masked_value = col("fingerprint").bitwiseAND(col("mask"))
        bucketed_df = joined_df.withColumn("mask", explode("masks")).select(
            xxhash64("bucket", "mask", masked_value).alias("bucket"), "fingerprint"
        )


def _split_bits_into_masks(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``n_masks`` masks."""
    powers = lit([1 << shift for shift in range(63)] + [-(2**63)])
    set_bits = F.filter(powers, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(n_masks - 1)), build_mask)


def _iter_bucket_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by bucket into size-bounded chunks without splitting any bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        if buffer.shape[1] >= _FINGERPRINTS_PER_FOREST:
            last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield buffer[:, :last_bucket_start]
            buffer = buffer[:, last_bucket_start:]
    yield buffer
