import pytest

from kerbline.llm import substring_dedup
from kerbline.llm.substring_dedup import difference_cover, remove_repeated_windows
from tests.helpers import values
from tests.llm.corpora import BLANK_ROWS, sort_rows, generate_overlapping_docs, table

OUTPUT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def reference_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        deduped_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduped_bytes.decode(),
        )
    return sort_rows(map(results.get, rows))


@pytest.mark.parametrize("period", [*range(1, 15), 21, 32, 50, 101])
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 1


@pytest.mark.parametrize(("window", "period"), [(20, 13), (5, 3), (1, 13)])
def test_remove_repeated_windows_matches_reference(spark, monkeypatch, window, period):
    monkeypatch.setattr(substring_dedup, "_CHUNK_BYTES", 1000)
    rows = generate_overlapping_docs(120, 60)
    longest_row = max(rows, key=lambda row: len(row[1]))
    rows += [*BLANK_ROWS, longest_row, (None, longest_row[1]), (700, "x y z " * 50_000)]
    result_df = remove_repeated_windows(table(spark, rows), window, period)
    assert values(result_df, *OUTPUT_COLUMNS) == reference_substring_dedup(rows, window)


def test_removes_full_window_at_every_offset_and_keeps_shorter_repeats(spark):
    def make_text(prefix, num_words):
        return "".join(f"{prefix}-{n} " for n in range(num_words))

    rows = [
        (
            1000 * size + 26 * a + 2 * b + side,
            make_text(f"{size}.{a}.{b}.{side}", offset) + shared_text,
        )
        for size in (19, 20)
        for a in range(13)
        for b in range(13)
        for shared_text in [make_text(f"{size}/{a}/{b}", size)]
        for side, offset in enumerate((a, b))
    ]
    result_df = remove_repeated_windows(
        table(spark, [*rows, (1, "one id"), (1, "two texts")])
    )
    expected_removals = [
        (20_001 + 26 * a + 2 * b, [(b, b + 20)]) for a in range(13) for b in range(13)
    ]
    assert [
        row for row in values(result_df, "doc_id", "removed") if row[1] or row[0] == 1
    ] == [
        (1, []),
        (1, []),
        *expected_removals,
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_windows(table(spark, [])).isEmpty()
