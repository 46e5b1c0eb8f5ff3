"""Tagger training and shuffle-free PII detection over a full corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import iter_chunks
from kerbline.llm.corpus import excerpt, or_empty, collect_training_sample
from kerbline.llm.pii.examples import generate_synthetic_examples
from kerbline.llm.pii.patterns import KINDS, Span, is_plausible, find_pattern_spans
from kerbline.llm.pii.tagger import Tagger, fit_tagger

_CHUNK_BYTES = 4 << 20
_EXAMPLES_PER_ROW = 8
_SPANS_TYPE = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
    )
)


def train_tagger(
    labelled: DataFrame, max_rows: int = 5000, excerpt_chars: int = 2000
) -> Tagger:
    """Train a tagger on documents with ``spans``, an array of ``kind``, ``start`` and ``end``.

    Samples up to ``max_rows`` documents by hash, and takes an excerpt of ``excerpt_chars`` around
    the first span of each. Rows with null text or null spans are skipped, as are spans of
    unsupported kinds.
    """
    first_start = F.coalesce(F.array_min(F.col("spans.start")), F.lit(0))
    offset = F.greatest(first_start - excerpt_chars // 2, F.lit(0)).cast("int")
    excerpt_spans = F.filter(
        "spans",
        lambda s: s.kind.isin(*KINDS)
        & s.start.between(0, offset + excerpt_chars)
        & (s.end > 0),
    )
    spans = F.transform(
        excerpt_spans, lambda s: F.struct(s.kind, s.start - offset, s.end - offset)
    )
    columns = [F.substring("text", offset + 1, excerpt_chars), spans]
    sample = collect_training_sample(
        labelled.dropna(subset=["text", "spans"]), "doc_id", columns, max_rows
    )
    return fit_tagger(
        [(text, [Span(*span) for span in spans]) for text, spans in sample]
    )


def bootstrap_tagger(
    documents: DataFrame, max_rows: int = 1000, excerpt_chars: int = 400
) -> Tagger:
    """Train a tagger on synthetic values inserted into up to ``max_rows`` unlabelled excerpts."""
    columns = [excerpt("text", excerpt_chars)]
    sample = collect_training_sample(documents, "doc_id", columns, max_rows)
    texts = [text for (text,) in sample if text]
    return fit_tagger(generate_synthetic_examples(texts, _EXAMPLES_PER_ROW * max_rows))


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add detected PII as ``spans``, each with ``kind``, ``start``, ``end`` and ``by_pattern``.

    All pattern matches are kept. The tagger runs on each full text and adds plausible spans that do
    not overlap a match, such as obfuscated addresses and national phone numbers. Spans use code
    point offsets and are sorted by start, then kind. Null or empty texts have no spans. All rows
    are preserved regardless of their other columns, and an existing ``spans`` column is replaced.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_detect_spans(texts, tagger), _ARROW_SPANS_TYPE)

    return documents.withColumn("spans", find_spans(or_empty("text")))


def _detect_spans(column: pa.Array, tagger: Tagger) -> Iterator[list[tuple]]:
    for chunk in iter_chunks([pa.record_batch({"text": column})], "text", _CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        yield from map(_merge_with_pattern_spans, texts, tagger.spans(texts))


def _merge_with_pattern_spans(text: str, tagged: list[Span]) -> list[tuple]:
    matches = find_pattern_spans(text)
    match_mask = bytearray(len(text))
    for _, start, end in matches:
        match_mask[start:end] = b"\1" * (end - start)
    added = {
        s
        for s in tagged
        if 1 not in match_mask[s.start : s.end] and is_plausible(text, s)
    }
    return [
        (*span, span not in added)
        for span in sorted([*matches, *added], key=Span.order)
    ]
