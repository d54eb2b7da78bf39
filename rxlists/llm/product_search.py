"""Exact top-k integer inner product search, using branch and bound over a columnar layout.

Candidates are stored by dimension (de Vries et al., "Efficient k-NN Search on Vertically Decomposed
Data", 2002), and inner products are accumulated one block of dimensions at a time. The remaining
dimensions contribute at most the product of the two vectors' residual norms, so a pair is pruned
as soon as its upper bound falls below the query's k-th best score.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, forall, transform

from rxlists.llm.vector_blocks import (
    COMPONENTS_PER_BLOCK,
    TopKMatches,
    VectorBlock,
    is_finite,
    search_in_blocks,
)

QUERIES_PER_TILE = 64
CANDIDATES_PER_TILE = 2048
DIMENSION_BLOCKS = 6

# Compact the unpruned pairs into a list once they make up at most this fraction of a tile. Above
# that, a dense matrix product over the whole tile is faster.
COMPACTION_THRESHOLD = 0.1

_INT64_INFO = np.iinfo(np.int64)


class ColumnarVectors(NamedTuple):
    """Vectors stored as columns. ``remaining[b]`` bounds each residual norm after block ``b``."""

    blocks: list[np.ndarray]
    remaining: np.ndarray


def to_fixed_point(vectors: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, quantizing each component to int64 ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    finite_df = vectors.filter(is_finite(col("embedding")))
    return finite_df.select("vec_id", quantized.alias("embedding"))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Embeddings are integer arrays, and ``score`` is their exact inner product, clamped to the int64
    range. Ties are broken by ascending ID. Self-matches are excluded, and a query returns fewer
    rows, or none, if there are too few candidates. Vectors that are null or contain a null are
    dropped; zero vectors are kept. See ``search_in_blocks`` for ID and vector length edge cases.
    """
    has_no_nulls = forall("embedding", lambda x: x.isNotNull())
    valid_dfs = [df.filter(has_no_nulls) for df in (queries, candidates)]
    return search_in_blocks(
        *valid_dfs, k, _search_columnar, "bigint", components_per_block
    )


def _search_columnar(
    queries: VectorBlock, candidates: VectorBlock, best: TopKMatches
) -> None:
    sum_squares = [
        np.square(side.vectors, dtype=float).sum(axis=0)
        for side in (queries, candidates)
    ]
    # Process the highest-contributing dimensions first so that the bounds tighten early.
    dimension_blocks = np.array_split(
        np.argsort(-sum_squares[0] * sum_squares[1], kind="stable"), DIMENSION_BLOCKS
    )
    dtype = _choose_exact_dtype(queries.vectors, candidates.vectors)
    query_tiles = {
        query_start: _to_columnar(
            queries.vectors[query_start : query_start + QUERIES_PER_TILE],
            dimension_blocks,
            dtype,
        )
        for query_start in range(0, len(queries.ids), QUERIES_PER_TILE)
    }
    for start, stop in _iter_growing_tiles(len(candidates.ids), 2 * best.k):
        candidate_tile = _to_columnar(
            candidates.vectors[start:stop], dimension_blocks, dtype
        )
        for query_start, query_tile in query_tiles.items():
            thresholds = best.floors[query_start : query_start + QUERIES_PER_TILE]
            rows, columns, scores = find_pairs_reaching_threshold(
                query_tile, candidate_tile, thresholds
            )
            rows = rows + query_start
            ids = candidates.ids[columns + start]
            not_self_match = queries.ids[rows] != ids
            scores = np.clip(
                scores[not_self_match], _INT64_INFO.min, _INT64_INFO.max
            ).astype(np.int64)
            best.offer(rows[not_self_match], ids[not_self_match], scores)


def find_pairs_reaching_threshold(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and scores of pairs meeting the query's threshold."""
    # Relax the thresholds slightly: thresholds and sums beyond 53 bits are rounded when compared.
    thresholds = np.where(
        thresholds > _INT64_INFO.min, thresholds - np.abs(thresholds) * 1e-12, -np.inf
    )
    block_iter = zip(
        queries.blocks, candidates.blocks, queries.remaining, candidates.remaining
    )

    scores = 0
    for left, right, left_norms, right_norms in block_iter:
        scores += left.T @ right
        active = scores >= thresholds[:, None] - np.outer(left_norms, right_norms)
        if np.count_nonzero(active) <= COMPACTION_THRESHOLD * active.size:
            break

    rows, columns = np.divmod(np.flatnonzero(active), active.shape[1])
    scores = scores[rows, columns]
    for left, right, left_norms, right_norms in block_iter:
        scores += (left.take(rows, axis=1) * right.take(columns, axis=1)).sum(axis=0)
        active = np.flatnonzero(
            scores >= thresholds[rows] - left_norms[rows] * right_norms[columns]
        )
        rows = rows[active]
        columns = columns[active]
        scores = scores[active]
    return rows, columns, scores


def _to_columnar(
    vectors: np.ndarray, dimension_blocks: list[np.ndarray], dtype: type
) -> ColumnarVectors:
    blocks = [vectors.T[dimensions] for dimensions in dimension_blocks]
    squared_norms = np.array(
        [np.square(block, dtype=float).sum(axis=0) for block in blocks]
    )
    residual_norms = np.zeros_like(squared_norms)
    residual_norms[:-1] = np.sqrt(np.cumsum(squared_norms[:0:-1], axis=0)[::-1]) * (
        1 + 1e-9
    )
    return ColumnarVectors([block.astype(dtype) for block in blocks], residual_norms)


def _choose_exact_dtype(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Return ``float`` if inner products must fit in 53 bits, else ``object`` (unbounded ints)."""
    max_abs = [
        max(int(v.max(initial=0)), -int(v.min(initial=0)))
        for v in (queries, candidates)
    ]
    return float if max_abs[0] * max_abs[1] * queries.shape[1] < 2**53 else object


def _iter_growing_tiles(
    n_candidates: int, initial_size: int
) -> Iterator[tuple[int, int]]:
    """Yield tile ranges, starting small because pruning cannot begin until the heaps are full."""
    start, size = 0, initial_size
    while start < n_candidates:
        stop = start + min(size, CANDIDATES_PER_TILE)
        yield start, stop
        start, size = stop, 3 * stop
