"""Detect and mask PII in documents."""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillwatt.llm.arrays import slice_by_weight, to_numpy
from spillwatt.llm.pii import crf, examples
from spillwatt.llm.pii.patterns import Span, find_pattern_spans
from spillwatt.llm.tasks import make_text_udf

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_WORDS_PER_DOCUMENT = 20
_BYTES_PER_BATCH = 1 << 16


def fit_model(
    docs_df: DataFrame,
    annotated: Sequence[tuple[str, Sequence[Span]]] = (),
    sample_docs: int = 500,
    num_synthetic_lines: int = 3_000,
) -> crf.SemiMarkovCrf:
    """Train the span model on synthetic lines plus any manually ``annotated`` lines.

    The synthetic lines mix fake PII and hard negatives with words from at most ``sample_docs``
    documents, so the model learns that this corpus's ordinary words are not PII. ``sample_docs``
    and ``num_synthetic_lines`` bound training regardless of corpus size; the corpus may be empty.
    """
    lowercase_words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)\p{Ll}{1,24}(?!\S)"), 0
    )
    doc_words = F.slice(
        F.array_distinct(lowercase_words), 1, _WORDS_PER_DOCUMENT
    ).alias("words")
    text_hash = F.xxhash64("text")
    num_buckets = max(1, docs_df.count() // sample_docs)
    sample_df = (
        docs_df.where(F.pmod(text_hash, num_buckets) == 0)
        .select(text_hash.alias("lot"), doc_words)
        .dropna()
        .distinct()
    )
    words = [
        word for row in sample_df.orderBy("lot").take(sample_docs) for word in row.words
    ]
    return crf.train(
        [*examples.generate_labelled_lines(words, num_synthetic_lines), *annotated]
    )


def find_pii_spans(text: str, model: crf.SemiMarkovCrf) -> list[Span]:
    """Return the pattern spans, followed by the model spans that do not overlap them.

    Each group is ordered by kind and start offset.
    """
    pattern_spans = find_pattern_spans(text)
    sorted_spans = sorted(pattern_spans, key=lambda span: span.start)
    running_max_end = [0, *accumulate((span.end for span in sorted_spans), max)]
    model_spans = [
        span
        for span in model.spans(text)
        if running_max_end[
            bisect_left(sorted_spans, span.end, key=lambda other: other.start)
        ]
        <= span.start
    ]
    return pattern_spans + sorted(model_spans)


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with ``[kind]``, merging overlapping spans under the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _scan_texts(texts: pa.Array, model: crf.SemiMarkovCrf) -> pa.StructArray:
    spans = []
    masked_texts = []
    texts = texts.fill_null("")
    for batch_slice in slice_by_weight(
        to_numpy(pc.binary_length(texts)), _BYTES_PER_BATCH
    ):
        # No span or feature crosses a line break, so a batch can be joined and scanned in one pass.
        batch = texts[batch_slice].to_pylist()
        offsets, batch_spans = [0, *accumulate(len(text) + 1 for text in batch)], [
            [] for _ in batch
        ]
        for kind, start, end in find_pii_spans("\n".join(batch), model):
            index = bisect_right(offsets, start) - 1
            batch_spans[index].append(
                Span(kind, start - offsets[index], end - offsets[index])
            )
        spans += batch_spans
        masked_texts += [
            mask_spans(text, text_spans) if text_spans else None
            for text, text_spans in zip(batch, batch_spans)
        ]
    columns = [pa.array(spans, _SPANS_TYPE), pa.array(masked_texts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["spans", "masked"])


def find_personal_data(docs_df: DataFrame, model: crf.SemiMarkovCrf) -> DataFrame:
    """Return the ``doc_id``, PII ``spans`` and ``masked_text`` of each row.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Patterns detect the
    kinds ``email``, ``ip``, ``card`` and ``phone``, and their spans are always kept. The model adds
    ``name``, ``address``, ``birth_date``, ``national_id``, ``bank_account`` and ``secret``, and
    reports formats that the patterns miss as ``other_email``, ``other_ip`` and so on.

    Null or empty text has no spans and is returned unchanged. Duplicate rows are preserved, and
    other columns are ignored.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    scan_udf = make_text_udf(
        docs_df.sparkSession,
        lambda texts: _scan_texts(texts, broadcast_model.value),
        "spans array<struct<kind: string, start: bigint, end: bigint>>, masked string",
    )
    return docs_df.select("doc_id", "text", scan_udf("text").alias("found")).selectExpr(
        "doc_id", "found.spans", "ifnull(found.masked, text) AS masked_text"
    )
