"""Join helpers for skewed keys and inputs of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from rxlists.sources.scratch import materialize

# Target rows per salt for a hot key. Exceeded when the key would need more than MAX_SALTS salts.
ROWS_PER_SALT = 10_000
MAX_SALTS = 50_000

# Size limits for the tables that this module broadcasts.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_IDS = 2_000_000
MAX_BROADCAST_BYTES = 64 << 20


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting the hot keys of ``rows`` to avoid skew.

    A key with more than ``rows_per_salt`` rows is salted with a hash of the ``spread_by`` columns,
    and its ``lookup`` rows are replicated for each salt. Other keys are joined normally. Unlike
    AQE skew handling, this also works when ``lookup`` is an aggregate on the join key.

    Only the hashes of the ``MAX_HOT_KEYS`` largest keys are broadcast; any other key has less than
    ``1 / MAX_HOT_KEYS`` of the rows. ``rows`` is read twice, so it should be cheap or materialized.

    Salting is skipped if Spark can auto-broadcast the lookup, unless ``rows_per_salt`` is set.
    Joins with a high fan-out pass a low ``rows_per_salt`` and are always salted.
    """
    if rows_per_salt is None and _is_auto_broadcast(lookup):
        return rows.join(lookup, list(on), how)
    rows_per_salt = rows_per_salt or ROWS_PER_SALT
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*[col(name).cast(dtypes[name]) for name in on])
    hot_keys = broadcast(
        rows.groupBy(key_hash.alias("_key"))
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(desc("count"), "_key")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key", f"least(ceil(count / {rows_per_salt}), {MAX_SALTS}) AS _salts"
        )
    )
    is_hot = key_hash == col("_key")
    n_salts = expr("coalesce(_salts, 1)")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, is_hot, "left").select(
            *df.columns, salt.alias("_salt")
        )

    # Include the input partition id in the hash so that exact duplicates are distributed too.
    salted_rows = with_salt(
        rows, pmod(xxhash64(spark_partition_id(), *spread_by), n_salts)
    )
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def broadcast_if_small(ids: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a narrow table and add a broadcast hint if it is within the size limits.

    This avoids shuffling wide rows, such as pages or workbooks, when filtering them by id. Returns
    the table and whether the hint was applied.
    """
    ids = materialize(ids)
    as_text = concat_ws("", *[col(name).cast("string") for name in ids.columns])
    n_rows, n_bytes = ids.agg(
        count("*"), zeroifnull(F.sum(octet_length(as_text)))
    ).first()
    can_broadcast = n_rows <= MAX_BROADCAST_IDS and n_bytes <= MAX_BROADCAST_BYTES
    return (broadcast(ids) if can_broadcast else ids), can_broadcast


def join_by_id(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Join wide ``rows`` to a table of distinct ids, minimizing the rows shuffled.

    A small id table is broadcast. Otherwise a broadcast Bloom filter of ``MAX_BROADCAST_IDS``
    64-bit words drops almost all non-matching rows before the exact join.
    """
    ids, is_broadcast = broadcast_if_small(ids)
    if not is_broadcast:
        word_index = pmod(xxhash64(key), MAX_BROADCAST_IDS)
        mask = expr(
            " | ".join(f"shiftleft(1L, hash({key}, {seed}) & 63)" for seed in range(3))
        )
        bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        rows = rows.join(broadcast(bloom_filter), might_contain, "left_semi")
    return rows.join(ids, key)


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    plan = df._jdf.queryExecution().optimizedPlan()
    return (
        int(str(plan.stats().sizeInBytes())) <= plan.conf().autoBroadcastJoinThreshold()
    )
