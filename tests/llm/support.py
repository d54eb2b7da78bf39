"""Synthetic documents and helpers shared by the corpus operator tests."""

import hashlib
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally, added to inputs to detect name collisions.
CLASHING_COLUMNS = (
    "spans score key size copy copies document seed part origin draw fingerprint toxic target a.b"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo zu an el".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


LONG_TEXT = generate_text(0, 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "word"),
    (5, "The same Row, twice."),
    (5, "The same Row, twice."),
    (6, "The same Row, twice."),
    (-7, " İ ß ﬁ ▁ é J̌ 日本語 😀 x​y\x00\x1c  <|endoftext|>it's "),
    (None, "A row without an id"),
    (2**61, "é" * 100_000 + "o" * 100_000),
    (2**62, LONG_TEXT),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (id, text) or (id, text, source) rows, adding ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return spark.createDataFrame(table).repartition(n_partitions)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def make_labelled_sentences() -> tuple[list[tuple], list[tuple]]:
    """Return (id, sentence) rows and (id, toxic) labels. Every third sentence has a mock insult."""
    insults = ["numbskull", "dimwit", "blockhead", "nincompoop"]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(1000, 1300)]
    sentences = [
        (
            doc_id,
            f"{generate_text(doc_id, 6)} {insults[doc_id % 4] * toxic} {generate_text(7 * doc_id, 6)}",
        )
        for doc_id, toxic in labels
    ]
    return sentences, labels


def digest_row(doc_id: int, spans: list[tuple], kinds: Iterable[str]) -> tuple:
    """Return the id, the span count per kind and the SHA-256 of the (kind, start, end) spans."""
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    counts = Counter(kind for kind, _, _ in spans)
    return (
        doc_id,
        *[counts[kind] for kind in kinds],
        hashlib.sha256(serialized.encode()).hexdigest(),
    )
