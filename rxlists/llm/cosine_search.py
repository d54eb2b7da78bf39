"""Cosine nearest-neighbour search: prune pairs with int8 tiles, then rescore the rest exactly."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from rxlists.llm.vector_blocks import (
    COMPONENTS_PER_BLOCK,
    TopKMatches,
    VectorBlock,
    is_finite,
    search_in_blocks,
)

QUERIES_PER_TILE = 256
CANDIDATES_PER_TILE = 4096

_COMPONENTS_PER_RESCORE = 2**20

# Allows for float32 rounding error when computing the bounds.
_ROUNDING_TOLERANCE = 1e-5


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated by ``steps * codes``, with L2 error bounded by ``errors``."""

    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    components_per_block: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the double-precision cosine similarity of the original vectors; ties go to the
    smaller id. Pruning uses guaranteed error bounds, so the search is exact. Self-matches are
    excluded, and a query returns fewer rows, or none, if there are too few candidates. Null vectors,
    zero vectors and vectors with a null or non-finite component are filtered out. See
    ``search_in_blocks`` for edge cases involving ids and vector dimensions.
    """
    vector = col("embedding")
    is_valid = is_finite(vector) & exists(vector, lambda x: x != 0)
    valid_dfs = [df.filter(is_valid) for df in (queries, candidates)]
    return search_in_blocks(
        *valid_dfs, k, _search_tiles, "double", components_per_block
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """L2-normalise the vectors and quantise them to int8 with a per-vector step size."""
    unit_vectors = _rescale_vectors(vectors)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    steps = np.abs(unit_vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit_vectors / steps).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - steps * codes, axis=1) + _ROUNDING_TOLERANCE
    return QuantisedVectors(
        codes, steps[:, 0].astype(np.float32), errors.astype(np.float32)
    )


def estimate_cosines(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of estimated cosine similarities and an error bound for each row.

    With x = x' + e and y = y' + f, the error is dot(x, y) - dot(x', y') = dot(e, y) + dot(x', f),
    which is at most |e| + (1 + |e|)|f|.
    """
    # NumPy matmul is only fast for floats. Use one wide enough to sum int8 products exactly.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimates = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    estimates *= right.steps
    estimates *= left.steps[:, None]
    return estimates, left.errors + (1 + left.errors) * right.errors.max()


def _search_tiles(
    queries: VectorBlock, candidates: VectorBlock, best: TopKMatches
) -> None:
    candidate_tiles = {
        start: quantise(candidates.vectors[start : start + CANDIDATES_PER_TILE])
        for start in range(0, len(candidates.ids), CANDIDATES_PER_TILE)
    }
    for query_start in range(0, len(queries.ids), QUERIES_PER_TILE):
        query_slice = slice(query_start, query_start + QUERIES_PER_TILE)
        query_tile = quantise(queries.vectors[query_slice])
        for start, candidate_tile in candidate_tiles.items():
            estimates, error_bounds = estimate_cosines(query_tile, candidate_tile)
            thresholds = best.floors[query_slice]
            # Until a heap is full, prune with the tile's own lower bounds. Allow for one self-match.
            if np.isinf(thresholds).any() and estimates.shape[1] > best.k:
                lower_bounds = (
                    np.partition(estimates, -best.k - 1)[:, -best.k - 1] - error_bounds
                )
                thresholds = np.maximum(thresholds, lower_bounds)
            keep_mask = (
                estimates
                >= (thresholds - error_bounds).astype(estimates.dtype)[:, None]
            )
            rows, columns = np.divmod(np.flatnonzero(keep_mask), keep_mask.shape[1])
            _rescore(queries, candidates, rows + query_start, columns + start, best)


def _rescore(
    queries: VectorBlock,
    candidates: VectorBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    best: TopKMatches,
) -> None:
    """Update ``best`` with exact cosine similarities. Equal vectors get equal scores in any tile."""
    non_self_pairs = np.flatnonzero(queries.ids[rows] != candidates.ids[columns])
    n_chunks = (
        len(non_self_pairs) * queries.vectors.shape[1] // _COMPONENTS_PER_RESCORE + 1
    )
    for pairs in np.array_split(non_self_pairs, n_chunks):
        left = _rescale_vectors(queries.vectors[rows[pairs]])
        right = _rescale_vectors(candidates.vectors[columns[pairs]])
        norm_products = np.sqrt((left * left).sum(axis=1)) * np.sqrt(
            (right * right).sum(axis=1)
        )
        scores = (left * right).sum(axis=1) / norm_products
        best.offer(rows[pairs], candidates.ids[columns[pairs]], scores)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two so squares can't overflow, preserving cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
