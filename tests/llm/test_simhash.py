"""SimHash groups match the connected components of a brute-force fingerprint comparison."""

import random

import numpy as np
import pytest
import xxhash

from rxlists.llm import hamming_join
from rxlists.llm.hamming_join import (
    build_trie,
    find_leaf_components,
    find_hamming_links,
)
from rxlists.llm.jobs import simhash_groups
from rxlists.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rxlists.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(adjacency):
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = new_labels
    return labels.tolist()


def close(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def make_clustered_fingerprints(seed):
    """Generate fingerprint chains with up to 6 bit flips per step, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.getrandbits(64) if rng.random() < 0.1 else fingerprints[-1] ^ flip_mask
        )
    return sorted(
        {
            *fingerprints,
            *(fingerprints[9] ^ rng.getrandbits(14) << 50 for _ in range(250)),
        }
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_trie_join_matches_brute_force_within_each_bucket(max_distance):
    fingerprints = np.array(
        make_clustered_fingerprints(1) + make_clustered_fingerprints(2), np.uint64
    )
    buckets = np.arange(len(fingerprints)) >= len(make_clustered_fingerprints(1))

    roots = find_leaf_components(build_trie(buckets, fingerprints), max_distance)

    adjacency = close(fingerprints, max_distance) & (buckets[:, None] == buckets)
    assert roots.tolist() == find_connected_components(adjacency)


def test_splitting_oversized_buckets_preserves_components(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(hamming_join, "MAX_BROADCAST_BUCKETS", 1)
    fingerprints = make_clustered_fingerprints(3)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_fingerprints], "fingerprint bigint"
    )

    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in find_hamming_links(fingerprints_df, 4, bucket_size=30).collect():
        a, b = map(signed_fingerprints.index, edge)
        adjacency[a, b] = adjacency[b, a] = True

    assert find_connected_components(adjacency) == find_connected_components(
        close(fingerprints, 4)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    original = generate_text(1, 3000)
    extra_rows = [
        (21, original.upper()),
        (20, original + " indeed"),
        (22, generate_text(2, 3000)),
    ]
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS + extra_rows)
    canonical_ids = {2: 1, 3: 1, 6: 5, 21: 20}

    groups = find_near_duplicate_groups(documents_df).collect()
    assert to_multiset(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ) == to_multiset(
        (doc_id, compute_reference_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text in EDGE_CASE_ROWS + extra_rows
    )
    expected_rows = {
        row for row in EDGE_CASE_ROWS + extra_rows if row[0] not in canonical_ids
    }
    assert to_multiset(drop_near_duplicates(documents_df)) == to_multiset(
        make_documents_df(spark, expected_rows)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    rows = sorted(read_corpus_table(spark, sample_dir, "documents").collect())
    fingerprints = [compute_reference_fingerprint(row.text) for row in rows]
    expected = [
        (row.doc_id, f"{fingerprint:016x}", rows[root].doc_id)
        for row, fingerprint, root in zip(
            rows, fingerprints, find_connected_components(close(fingerprints, 4))
        )
    ]
    assert sorted(simhash_groups(spark, sample_dir).collect()) == expected
