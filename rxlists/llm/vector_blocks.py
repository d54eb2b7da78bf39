"""Top-k vector search of queries against all candidates, one pair of bounded blocks at a time."""

import heapq
import math
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from rxlists.llm.batches import rank_within_runs

# Average number of vector components per query or candidate block.
COMPONENTS_PER_BLOCK = 2**22

_RESULTS_PER_BATCH = 50_000
_SCORE_TYPES = {"double": pa.float64(), "bigint": pa.int64()}


class VectorBlock(NamedTuple):
    """Vectors of the same dimension, stored as the rows of a matrix."""

    ids: np.ndarray
    vectors: np.ndarray


class TopKMatches:
    """Tracks the top ``k`` matches for each query in a block, using one min-heap per query.

    ``floors`` holds the minimum score a candidate needs to be considered for each query.
    """

    def __init__(self, n_queries: int, k: int) -> None:
        self.k = k
        self.floors = np.full(n_queries, -np.inf)
        self._heaps: list[list[tuple]] = [[] for _ in range(n_queries)]

    def offer(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Update the heaps with (query index, candidate id) pairs and their exact scores."""
        order = np.lexsort((~vec_ids, scores, query_indices))[::-1]
        top_k = order[rank_within_runs(query_indices[order]) < self.k]
        for query_index, vec_id, score in zip(
            *(values[top_k].tolist() for values in (query_indices, vec_ids, scores))
        ):
            heap = self._heaps[query_index]
            push = heapq.heappush if len(heap) < self.k else heapq.heappushpop
            push(heap, (score, -vec_id))
            if len(heap) == self.k:
                self.floors[query_index] = heap[0][0]

    def rows(self, query_ids: np.ndarray) -> list[tuple]:
        """Return the matches as (query id, candidate id, score) tuples."""
        return [
            (query_id, -negated_id, score)
            for query_id, heap in zip(query_ids.tolist(), self._heaps)
            for score, negated_id in heap
        ]


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return coalesce(forall(vector, lambda x: F.abs(x) < float("inf")), lit(False))


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search_fn: Callable[[VectorBlock, VectorBlock, TopKMatches], None],
    score_type: str,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both sides are hash-partitioned into blocks by ``vec_id``, so duplicate vectors cause no skew,
    and ``search_fn`` runs on every pair of blocks. Neither side is broadcast or collected. Only
    vectors of the same dimension are compared. Rows with null ids are dropped, and rows sharing an
    id are deduplicated by keeping the vector that sorts first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = (
        df.select("vec_id", "embedding") for df in (queries, candidates)
    )
    n_query_blocks = _count_blocks(
        queries, components_per_block, extra_per_vector=8 * k
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_candidate_blocks = max(
        _count_blocks(candidates, components_per_block),
        math.ceil(parallelism / n_query_blocks),
    )
    block_counts = {
        "query_block": n_query_blocks,
        "candidate_block": n_candidate_blocks,
    }
    fields = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": _SCORE_TYPES[score_type],
    }

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        if not (len(query_rows) and len(candidate_rows)):
            return pa.schema(fields).empty_table()
        query_block = _to_block(query_rows)
        top_k = TopKMatches(len(query_rows), k)
        search_fn(query_block, _to_block(candidate_rows), top_k)
        return pa.Table.from_struct_array(
            pa.array(top_k.rows(query_block.ids), pa.struct(fields))
        )

    def merge_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        ranked = (
            (*row, rank)
            for _, matches in groupby(rows, itemgetter(0))
            for rank, row in enumerate(
                heapq.nsmallest(k, matches, lambda r: (-r[2], r[1])), 1
            )
        )
        while chunk := list(islice(ranked, _RESULTS_PER_BATCH)):
            results = pa.array(chunk, pa.struct({**fields, "rank": pa.int32()}))
            yield pa.RecordBatch.from_struct_array(results)

    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    query_groups = _assign_blocks(queries, "query_block", block_counts).groupBy(
        "length", *block_counts
    )
    candidate_groups = _assign_blocks(
        candidates, "candidate_block", block_counts
    ).groupBy("length", *block_counts)
    return (
        query_groups.cogroup(candidate_groups)
        .applyInArrow(search_block_pair, schema)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_top_k, f"{schema}, rank int")
        .select("query_id", "rank", "vec_id", "score")
    )


def _count_blocks(
    vectors: DataFrame, components_per_block: int, extra_per_vector: int = 1
) -> int:
    total = vectors.agg(F.sum(size("embedding") + extra_per_vector)).first()[0]
    return math.ceil((total or 1) / components_per_block)


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_counts: dict[str, int]
) -> DataFrame:
    """Hash each vector to a ``block_col`` block and replicate it per block of the other side."""
    (other_col,) = block_counts.keys() - {block_col}
    grouped = vectors.filter(col("vec_id").isNotNull()).groupBy("vec_id")
    return grouped.agg(F.min("embedding").alias("vector")).select(
        col("vec_id").cast("bigint").alias("id"),
        "vector",
        size("vector").alias("length"),
        pmod(xxhash64("vec_id"), block_counts[block_col]).cast("int").alias(block_col),
        explode(sequence(lit(0), lit(block_counts[other_col] - 1))).alias(other_col),
    )


def _to_block(table: pa.Table) -> VectorBlock:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return VectorBlock(
        table["id"].to_numpy(),
        components.reshape(len(table), table["length"][0].as_py()),
    )
