"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and a support vector machine built on it."""

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxlists.llm.batches import (
    flatten_binary_array,
    balanced_ranges,
    lengths_to_offsets,
    expand_runs,
    find_run_starts,
)

# Length of the character subsequences used to compare words, including word boundary markers.
SUBSEQUENCE_LENGTH = 3

# Maximum characters a subsequence may skip, and the weight decay applied per skipped character.
MAX_SKIPPED = 3
GAP_DECAY = 0.875

# Cosine similarity is raised to this power so that weak matches don't accumulate.
DEGREE = 3

_FEATURE_BITS = 20
_CHARACTERS_PER_CHUNK = 2**13


class SparseFeatures(NamedTuple):
    """A sparse COO matrix with an L2-normalized row per word and a column per hashed subsequence."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class Landmarks:
    """Reference words for kernel evaluation, with an inverted index on their subsequences.

    The kernel between two sentences is the sum of the kernels between their distinct words. A
    sentence-landmark kernel is therefore a sum over words, and each word is compared only once.
    """

    def __init__(self, words: list[str]) -> None:
        self.words = words
        features = subsequence_features(pa.array(words, pa.string()))
        order = np.argsort(features.columns, kind="stable")
        self._landmarks = features.rows[order]
        self._values = features.values[order]
        counts = np.bincount(features.columns, minlength=2**_FEATURE_BITS)
        self._starts = lengths_to_offsets(counts).astype(np.int32)

    def kernel_chunks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in chunks with a bounded number of rows."""
        byte_lengths = pc.binary_length(words).to_numpy()
        for start, stop in balanced_ranges(byte_lengths, _CHARACTERS_PER_CHUNK):
            rows, columns, values = subsequence_features(words[start:stop])
            posting_starts = self._starts[columns]
            counts = self._starts[columns + 1] - posting_starts
            posting_indices = expand_runs(posting_starts, counts)
            flat_indices = (
                np.repeat(rows * len(self.words), counts)
                + self._landmarks[posting_indices]
            )
            products = np.repeat(values, counts) * self._values[posting_indices]
            cosines = np.zeros((stop - start, len(self.words)), np.float32)
            np.add.at(cosines.reshape(-1), flat_indices, products)
            yield math.prod([cosines] * DEGREE)

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the full word-by-landmark kernel matrix."""
        return np.vstack(
            [np.empty((0, len(self.words)), np.float32), *self.kernel_chunks(words)]
        )

    def sentence_kernel(self, sentences: pa.Array) -> np.ndarray:
        """Return the sentence-by-landmark kernel matrix. Sentences must be non-empty word lists."""
        encoded = sentences.flatten().dictionary_encode()
        starts = lengths_to_offsets(pc.list_value_length(sentences).to_numpy())[:-1]
        return np.add.reduceat(
            self.kernel(encoded.dictionary)[encoded.indices.to_numpy()], starts
        )

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ weights``, with rounding independent of a word's position."""
        sums = ((chunk * weights).sum(axis=1) for chunk in self.kernel_chunks(words))
        return np.concatenate([[], *sums])

    def nystrom_map(self) -> np.ndarray:
        """Return the projection matrix from landmark kernel values to Nystrom features."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(pa.array(self.words, pa.string()))
        )
        above_tolerance = eigenvalues > 1e-4
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def subsequence_features(words: pa.Array) -> SparseFeatures:
    """Extract each word's gap-weighted subsequences, collapsing consecutive repeated characters."""
    padded = pc.binary_join_element_wise("^", words, "$", "")
    characters = np.frombuffer(
        flatten_binary_array(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    characters = characters[find_run_starts(characters)].astype(np.uint64)
    word_indices = np.cumsum(characters == ord("^"), dtype=np.uint64) - 1

    # One sortable key per occurrence: word index, subsequence hash, number of skipped characters.
    keys = []
    for offsets in combinations(
        range(1, SUBSEQUENCE_LENGTH + MAX_SKIPPED), SUBSEQUENCE_LENGTH - 1
    ):
        positions = np.flatnonzero(
            word_indices[: -offsets[-1]] == word_indices[offsets[-1] :]
        )
        hashes = np.zeros(len(positions), np.uint64)
        for offset in (0, *offsets):
            hashes = (hashes + characters[positions + offset]) * 0x9E3779B97F4A7C15
        flat_indices = (
            word_indices[positions] << _FEATURE_BITS | hashes >> 64 - _FEATURE_BITS
        )
        keys.append(flat_indices << 4 | offsets[-1] + 1 - SUBSEQUENCE_LENGTH)
    keys = np.sort(np.concatenate(keys)).view(np.int64)

    starts = find_run_starts(keys >> 4)
    prefix_sums = np.append(0, np.cumsum((GAP_DECAY ** np.arange(16))[keys & 15]))
    values = np.diff(prefix_sums[starts], append=prefix_sums[-1])
    flat_indices = keys[starts] >> 4
    rows = flat_indices >> _FEATURE_BITS
    values /= np.sqrt(np.bincount(rows, values * values))[rows]
    return SparseFeatures(
        rows, flat_indices & 2**_FEATURE_BITS - 1, values.astype(np.float32)
    )


def fit_svm(
    features: np.ndarray, signs: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss and return its weights and bias.

    Minimizes ``|w|^2 / 2 + sum(cost * max(0, 1 - sign * (w @ x + b))^2)`` using Newton's method in
    the primal (Keerthi and DeCoste, 2005) with a step-halving line search.
    """
    signed_features = np.column_stack([features, np.ones(len(signs), features.dtype)])
    signed_features *= signs[:, None]
    weights = np.zeros(signed_features.shape[1], signed_features.dtype)

    def loss(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate / 2
            + costs @ np.maximum(0, 1 - signed_features @ candidate) ** 2
        )

    for _ in range(50):
        violates_margin = signed_features @ weights < 1
        support_vectors = signed_features[violates_margin]
        scaled_costs = 2 * costs[violates_margin].astype(signed_features.dtype)
        hessian = (
            np.eye(len(weights)) + (support_vectors.T * scaled_costs) @ support_vectors
        )
        step = (
            np.linalg.solve(hessian, scaled_costs @ support_vectors).astype(
                signed_features.dtype
            )
            - weights
        )
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(best_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = best_weights
    return weights[:-1], float(weights[-1])
