"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from rxlists.llm.hamming_join import BUCKET_SIZE, find_hamming_links
from rxlists.llm.tables import select_texts
from rxlists.operators.common.components import connected_components
from rxlists.operators.common.joins import salted_join
from rxlists.sources.scratch import stage_as_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Limit the chunk size so that per-bit counts fit in 16-bit integers.
_SHINGLES_PER_CHUNK = 2**16 - 1


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles, counting
    duplicates. Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, shift, None) for shift in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while chunk := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), signed=True
    )


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the ``simhash`` of the full text, for every row."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                simhash(text.as_py(), shingle_words)
                for text in batch["text"].cast("binary")
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, "int64")
            )

    return select_texts(documents).mapInArrow(
        fingerprint_partition, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ID in the connected component. Null and empty texts have fingerprint 0, which is linked
    like any other. Rows with null IDs are included; a group containing only such rows has a null
    ``component_id``.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the join.
    """
    fingerprints = stage_as_parquet(fingerprint_documents(documents, shingle_words))
    distinct_fingerprints = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = stage_as_parquet(
        find_hamming_links(
            distinct_fingerprints.select("fingerprint"), max_distance, bucket_size
        )
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left")
    members = stage_as_parquet(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    labelled_members = salted_join(
        members.drop("doc_id"), component_ids, ["root"], spread_by=["fingerprint"]
    )
    groups = salted_join(
        fingerprints,
        labelled_members.drop("root"),
        ["fingerprint"],
        spread_by=["doc_id"],
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group, preserving its columns.

    If several rows share that ID, the one whose text sorts first is kept. Rows with null IDs
    cannot be identified, so they are all kept.
    """
    doc_id = col("doc_id")
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = groups.filter(doc_id == col("component_id")).select("doc_id")
    keyed_docs = documents.filter(doc_id.isNotNull()).select(
        "doc_id", struct("*").alias("document")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("document.text")
    )
    deduplicated = (
        keyed_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return deduplicated.select("document.*").union(documents.filter(doc_id.isNull()))
