"""Helpers for aggregating a group without shuffling all its rows to a single task."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, spark_partition_id, xxhash64

N_MERGE_SALTS = 256


def merge_salt() -> Column:
    """Return a salt to use as an extra grouping key in the first stage of a sketch merge.

    Every task emits a sketch for a large group. Without salting, one task would merge them all.
    """
    return spark_partition_id() % N_MERGE_SALTS


def multiset_fingerprint(column: Column) -> Column:
    """Return an order-independent 128-bit aggregate hash that is equal for equal multisets."""
    hash_sums = [
        F.sum(xxhash64(lit(seed), column).cast("decimal(28,0)")) for seed in (1, 2)
    ]
    return concat_ws(":", *hash_sums)
