"""Mix sources to target weights by repeating or thinning their documents, in built-in functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rxlists.operators.common.joins import salted_join
from rxlists.operators.common.ordered import scan_in_order
from rxlists.sources.scratch import stage_as_parquet

# The rates are broadcast up to this size, and meet the documents in a salted join beyond it.
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_RATE = 64


@dataclass(frozen=True)
class MixtureConfig:
    """What the mixed corpus should consist of.

    ``weights`` maps sources to weights, with 0 for those it leaves out. A sequence instead is dealt
    over the sources in code-point order, null last, and starts again when it runs out. The sources
    share ``volume`` times the corpus size by weight. None gives more than ``max_repeats`` times its
    own size; the excess is shared again among the others, as far as they can take it.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def mix_sources(
    documents: DataFrame, mixture: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """The mixed corpus: every row as often as ``plan_copies`` says, with its columns unchanged."""
    plan = plan_copies(documents, mixture, size)
    copies = plan.select("document", explode(array_repeat(lit(0), col("copies"))))
    return copies.select("document.*")


def plan_copies(
    documents: DataFrame, mixture: MixtureConfig, size: Column | None = None
) -> DataFrame:
    """Every row as a struct ``document``, with ``source_size``, ``target`` and its ``copies``.

    A source's rate is its target over its size. Each of its documents is taken ``floor(rate)``
    times, and once more with a probability of the rate's fraction. A hash of ``doc_id`` decides,
    so reruns and retried tasks agree, and so do rows that share an id or lack one.

    ``size`` defaults to the words in ``text``, and null counts as 0. Null is a source like any
    other. Repeated rows each count. A source of size 0 has target 0 and gives no copies.
    """
    source = col("source").cast("string")
    rows = documents.select(
        struct("*").alias("document"),
        # Never null, and ordered as the sources are, with null last.
        coalesce(concat(lit("0"), source), lit("1")).alias("key"),
        coalesce(word_count(col("text")) if size is None else size, lit(0)).alias(
            "size"
        ),
        xxhash64(lit(mixture.seed), "doc_id").alias("draw"),
    )
    sources = stage_as_parquet(
        rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    )
    targets = _add_target_sizes(
        stage_as_parquet(_add_weights(sources, mixture.weights)), mixture
    )

    rows = rows.drop("size")
    n_bytes = sources.agg(F.sum(octet_length("key") + _BYTES_PER_RATE)).first()[0] or 0
    if n_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(targets), "key")
    else:
        joined = salted_join(rows, targets, ["key"], spread_by=["draw"])

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    rate = least(rate, lit(mixture.max_repeats))
    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    copies = floor(rate) + (uniform < rate - floor(rate)).cast("int")
    return joined.select(
        "document", "source_size", "target", copies.cast("int").alias("copies")
    )


def _add_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = lit(["1" if source is None else f"0{source}" for source in weights])
        by_key = map_from_arrays(
            keys, lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", coalesce(try_element_at(by_key, "key"), lit(0.0))
        )
    numbered = scan_in_order(
        sources.withColumn("all", lit(0)), ["all"], ["key"], position="nth"
    )
    cycle = lit([float(weight) for weight in weights])
    weight = get(cycle, ((col("nth") - 1) % len(weights)).cast("int"))
    return numbered.select("key", "source_size", weight.alias("weight"))


def _add_target_sizes(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Raise the size per unit of weight until no further source reaches its limit.

    Each step is one aggregate over the sources, and yields a single row.
    """
    limit = col("source_size") * mixture.max_repeats
    weight = col("weight")
    level, n_full = 0.0, -1
    while True:
        full = limit < weight * level
        sums = sources.agg(
            count_if(full).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(when(full, limit).otherwise(0)).alias("given"),
            # A sum of decimals doesn't depend on the order of its terms.
            F.sum(when(~full, weight.cast("decimal(38,18)"))).alias("open_weight"),
        ).first()
        if sums.n_full == n_full or not sums.open_weight:
            target = least(limit.cast("double"), weight * level)
            return sources.select("key", "source_size", target.alias("target"))
        rest = mixture.volume * sums.size - sums.given
        level = max(level, rest / float(sums.open_weight))
        n_full = sums.n_full
