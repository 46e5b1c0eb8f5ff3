import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import suffix_dedup
from kerbline.llm.corpus import select_keyed_text
from kerbline.llm.suffix_array import ScratchSpace, sort_suffixes
from kerbline.llm.suffix_dedup import remove_repeated_bytes
from kerbline.llm.suffix_search import search_shard
from tests.helpers import values
from tests.llm.corpora import BLANK_ROWS, sort_rows, generate_overlapping_docs, table


def reference_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[offset : offset + length] for offset in range(len(text) - length + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        duplicate_mask = bytearray(len(text))
        for offset, window in enumerate(doc_windows):
            if counts[window] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(text), sum(duplicate_mask), spans, bytes(
            b for b, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None, max_examples=200, database=None)
@given(
    unit=st.lists(st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=40),
    repeats=st.integers(1, 4),
    cap=st.sampled_from([1, 5, 300]),
    block=st.sampled_from([3, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(unit, repeats, cap, block):
    text = bytes(unit) * repeats
    suffix_array = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, cap, ScratchSpace(block)
    )
    suffixes = sorted(text[offset:] for offset in range(len(text)))
    lcps = (len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes))
    assert [text[offset:] for offset in suffix_array.positions] == suffixes
    assert suffix_array.lcps.tolist() == [min(length, cap) for length in lcps]


def test_suffix_sort_peak_memory_is_below_shard_size():
    text = np.random.default_rng(0).integers(4, size=1_000_000, dtype=np.uint8)
    tracemalloc.start()
    suffix_array = sort_suffixes(
        text, 256, 200, ScratchSpace(block=2048, largest_in_memory=4096)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    prefixes = [
        text[offset : offset + 60].tobytes() for offset in suffix_array.positions[::37]
    ]
    assert prefixes == sorted(prefixes)
    assert peak < len(text) / 2


@settings(deadline=None, max_examples=300, database=None)
@given(
    phrases=st.lists(st.text("ab\0é", min_size=1, max_size=30), min_size=4, max_size=4),
    picks=st.lists(st.lists(st.integers(0, 3), max_size=6), min_size=1, max_size=4),
    length=st.integers(1, 26),
    block=st.sampled_from([5, 1000]),
)
def test_search_shard_finds_duplicate_windows_at_any_offset(
    phrases, picks, length, block
):
    texts = ["".join(phrases[index] for index in indices) for indices in picks]
    doc_ids = np.arange(len(texts))
    chunk = pa.record_batch({"doc": doc_ids, "version": doc_ids, "text": texts})
    (segment_batch,) = suffix_dedup._extract_segment_contents(
        suffix_dedup._Segmenter(length).segments, [chunk]
    )
    # Skip merging duplicate segments and use each segment's index as its anchor.
    columns = {name: segment_batch[name] for name in ("digest", "phase", "content")}
    columns |= {
        "anchor": np.arange(len(segment_batch)),
        "copies": np.ones(len(segment_batch), int),
    }
    segments = segment_batch.to_pylist()
    actual = set()
    for repeats in search_shard(
        [pa.record_batch(columns)], length, ScratchSpace(block), 100
    ):
        for repeat in repeats.to_pylist():
            doc, start = (segments[repeat["anchor"]][name] for name in ("doc", "start"))
            actual |= {
                (doc, start + offset) for offset in range(repeat["low"], repeat["high"])
            }
    expected = reference_suffix_dedup(list(enumerate(texts)), length)
    assert actual == {
        (row[0], offset)
        for row in expected
        for span in row[3]
        for offset in range(*span)
    }


@pytest.mark.parametrize("length", [200, 23])
def test_dedup_matches_brute_force_reference(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "_CHUNK_BYTES", 2000)
    rows = generate_overlapping_docs(120, 150, seed=length)
    rows += [
        *BLANK_ROWS,
        rows[0],
        (None, rows[1][1][50:]),
        (rows[2][0], "another text " * 3),
    ]
    rows += [(700, "a" * 300_000), (701, "b" * length), (702, "c" * (length + 1))]
    rows += [(703, "d" * (length - 1)), (704, "d" * (length - 1))]
    deduped_df = remove_repeated_bytes(
        table(spark, rows), length, ScratchSpace(500, largest_in_memory=2000)
    )
    assert values(deduped_df) == sort_rows(reference_suffix_dedup(rows, length))


@pytest.mark.usefixtures("as_if_huge")
def test_hot_anchor_skew_handling_preserves_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "task_count", lambda _: 32)
    rng = random.Random(0)
    phrase = rng.randbytes(98).hex()
    rows = [
        (n, rng.randbytes(40).hex() + phrase + rng.randbytes(40).hex())
        for n in range(400)
    ]
    documents_df = table(spark, rows)
    segmenter = suffix_dedup._detect_hot_anchors(
        select_keyed_text(documents_df), suffix_dedup._Segmenter(200)
    )
    assert len(segmenter.crowded) == 3
    expected = list(reference_suffix_dedup(rows, 200))
    assert 0 < sum(row[2] > 0 for row in expected) < len(rows)
    assert values(remove_repeated_bytes(documents_df)) == expected


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_bytes(table(spark, [])).isEmpty()
