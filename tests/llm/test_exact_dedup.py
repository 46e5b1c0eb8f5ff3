import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbline.llm.corpus import ascii_lower
from kerbline.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import get_physical_plan, values
from tests.llm.corpora import (
    BLANK_ROWS,
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_overlapping_docs,
    table,
)

LONG_TEXT = "Long É " * 100_000
ROWS = [
    *generate_overlapping_docs(80, 2),
    *BLANK_ROWS,
    *((n, "Hot Text" if n % 2 else "hOT tEXT") for n in range(1000, 1090)),
    *[
        (500, "twice"),
        (500, "twice"),
        (500, "other"),
        (None, "twice"),
        (None, "hot text"),
    ],
    *[(1089, "Hot Text"), (None, "no id"), (None, "NO ID")],
    *[
        (600, LONG_TEXT),
        (601, LONG_TEXT.upper()),
        (602, LONG_TEXT.lower()),
        (603, LONG_TEXT + " "),
    ],
]


def reference_exact_dedup(rows, select_id):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    for content, ids in ids_by_content.items():
        canonical_id = select_id((n for n in ids if n is not None), default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, canonical_id, len(ids), i == ids.index(canonical_id), content


def test_ascii_lower_changes_only_ascii_letters(spark):
    text = "".join(map(chr, range(0x500))) + "%41+K İ 😀"
    lowercased_df = table(spark, [(1, text), (2, text[:128])]).select(
        ascii_lower(F.col("text"))
    )
    assert values(lowercased_df) == [
        (t.encode().lower().decode(),) for t in (text[:128], text)
    ]


@pytest.mark.parametrize(("keep", "best"), [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("sliced", [False, True])
def test_duplicate_groups_match_reference(spark, request, keep, best, sliced):
    if sliced:
        request.getfixturevalue("as_if_huge")
    result_df = find_exact_duplicates(table(spark, ROWS), keep)
    assert ("sliced_content" in get_physical_plan(result_df)) == sliced
    assert values(result_df) == sort_rows(reference_exact_dedup(ROWS, best))


def test_retained_rows_are_unchanged(spark):
    deduped_df = drop_exact_duplicates(
        table(spark, [(2, "A", "en"), (1, "a", "de"), (1, "a", "de")])
    )
    assert deduped_df.columns == DOCUMENTS_SCHEMA.names
    assert values(deduped_df, "doc_id", "text", "lang", "row") == [
        (1, "a", "de", "extra")
    ]


def test_plan_has_single_range_shuffle_and_no_python_udfs(spark, data_root):
    documents_df = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    plan = get_physical_plan(find_exact_duplicates(documents_df))
    assert re.findall(r"Exchange (\w+)", plan) == ["rangepartitioning"]
    assert not re.search("Python|Arrow", plan)


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(table(spark, [])).isEmpty()
