import re

import pytest

from kerbline.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.helpers import values
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    BLANK_ROWS,
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_overlapping_docs,
    table,
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_decontaminate(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        )


@pytest.mark.parametrize(("window", "large"), [(10, False), (6, True)])
def test_benchmark_overlap_matches_reference(spark, request, window, large):
    if large:
        request.getfixturevalue("as_if_huge")
    docs = generate_overlapping_docs(160, 40, seed=window)
    items = [row for row in docs[:40] if len(tokenize(row[1])) > 3]
    items += [
        *BLANK_ROWS,
        items[0],
        (None, "no id here"),
        (900, "Solo!"),
        (901, "r " * 12),
    ]
    items += [(910 + n, " ".join(f"s{n}x{i}" for i in range(n))) for n in range(2, 10)]
    rows = [
        *docs[40:],
        *BLANK_ROWS,
        docs[50],
        (None, "(solo)"),
        (800, "NO id-here"),
        (800, "no id"),
    ]
    rows += [(n, f"ab {text} ab") for n, text in items[-8:]] + [
        (n, text[:-1]) for n, text in items[-8:]
    ]
    rows += [(801, "r " * 9), (802, "r " * 25), (803, "x y z " * 20_000 + "solo")]
    overlap_df = benchmark_overlap(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA), window
    )
    assert values(overlap_df.drop("hits")) == sort_rows(
        reference_decontaminate(rows, items, window)
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    rows = [
        (1, "a b c"),
        (1, "a b d"),
        (None, "b c"),
        (2, None),
        (2, None),
        (None, "x a b c"),
    ]
    clean_df = drop_contaminated(
        table(spark, rows), table(spark, [(1, "A, b c.")], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == DOCUMENTS_SCHEMA.names
    assert values(clean_df, "doc_id", "text") == [
        (None, "b c"),
        (1, "a b d"),
        (2, None),
        (2, None),
    ]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, "a b")]
    assert benchmark_overlap(
        table(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
    overlap_df = benchmark_overlap(
        table(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert values(overlap_df) == [(1, 2, [], 0, [], False)]
