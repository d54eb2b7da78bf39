"""Find, mask and summarize text spans detected by a scanner."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from rxlists.llm.batches import slice_batches_by_size
from rxlists.llm.tables import map_arrow_batches, select_texts

_BYTES_PER_SLICE = 2**21

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``base`` marks a match of a fixed base pattern."""

    kind: str
    start: int
    end: int
    base: bool = False


# Maps a batch of texts to one list of spans per text.
Scanner = Callable[[list[str]], list[list[Span]]]


def find_spans(documents: DataFrame, scanner: Scanner) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row. Null texts have no spans."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            spans = pa.array(scanner(batch["text"].to_pylist()), _SPANS_ARROW_TYPE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return select_texts(documents).mapInArrow(
        scan_partition, f"doc_id bigint, spans {_SPANS_TYPE}"
    )


def mask_spans(
    documents: DataFrame, scanner: Scanner, length_column: str | None = None
) -> DataFrame:
    """Mask each detected span in ``text``, keeping all rows and columns. Null texts stay null.

    If ``length_column`` exists, it is updated to the new character count for masked rows.
    """

    def update_column(
        batch: pa.RecordBatch, name: str, updates: list
    ) -> pa.RecordBatch:
        index = batch.schema.get_field_index(name)
        values = pc.coalesce(pa.array(updates).cast(batch[name].type), batch[name])
        return batch.set_column(index, batch.field(index), values)

    def mask_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_size(batches, _BYTES_PER_SLICE):
            texts = batch["text"].fill_null("").to_pylist()
            scan_results = zip(texts, scanner(texts))
            masked_texts = [
                mask_text(text, spans) if spans else None
                for text, spans in scan_results
            ]
            if length_column in batch.schema.names:
                batch = update_column(
                    batch, length_column, [text and len(text) for text in masked_texts]
                )
            yield update_column(batch, "text", masked_texts)

    return map_arrow_batches(documents, mask_partition, "text", length_column)


def mask_text(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``, merging overlaps."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def build_span_report(doc_spans: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Flatten the output of ``find_spans`` into an audit report.

    ``n_<kind>`` counts the base spans of each kind, ``base_sha256`` hashes the base spans, and
    ``spans`` lists all spans. The last two serialize spans as comma-separated ``kind:start:end``
    values in scanner order.
    """

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span.kind == kind)).cast("bigint")

    base_spans = F.filter("spans", lambda span: span.base)
    return doc_spans.select(
        "doc_id",
        *[count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds],
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
