import bisect
import os
import random
import struct
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from kerbline.llm import tokens
from kerbline.llm.packing import pack_best_fit
from kerbline.llm.queries import TOKENIZER_FILE
from tests.helpers import make_df_from_columns, values
from tests.llm.corpora import BLANK_ROWS, sort_rows, generate_overlapping_docs, table


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_chunked_tokenization_matches_full_text_tokenization(
    spark, monkeypatch, name, by_word
):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 300)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 100)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    edge_case_words = (
        "it's",
        "ΟΔΟΣ",
        "e",
        "\u0301",
        "J\u030c",
        "<|endoftext|>",
        "a\x1cb\x85c",
        "12.5",
        "😀",
    )
    rows = [
        *generate_overlapping_docs(60, 30, edge_case_words),
        *BLANK_ROWS,
        (700, "a " * 15),
        (700, "a " * 15),
    ]
    rows += [(701, "a " * 16), (702, "long text. " * 5000)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for piece, start in enumerate(range(0, len(token_ids), 16)):
            piece_tokens = token_ids[start : start + 16]
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    struct.pack(f"<{len(piece_tokens)}I", *piece_tokens),
                )
            )
    pieces_df = tokens.tokenize_documents(table(spark, rows), path, 7, 16, by_word)
    assert values(pieces_df) == sort_rows(expected)


@pytest.mark.parametrize(
    "draw_length",
    [
        lambda rng: min(256, 1 + int(rng.lognormvariate(4, 1))),
        lambda rng: rng.randint(1, 12),
        lambda rng: rng.choice([130, 130, 77, 1]),
    ],
    ids=["mixed", "tiny", "ties"],
)
def test_sequence_count_is_close_to_sequential_best_fit(spark, draw_length):
    rng = random.Random(0)
    lengths = [draw_length(rng) for _ in range(3000)]
    packed_df = pack_best_fit(
        make_df_from_columns(spark, id=range(3000), length=lengths), 256
    )
    assert values(packed_df, "id", "length") == list(enumerate(lengths))
    assert (
        validate_and_count_sequences(packed_df, 256)
        <= 1.01 * count_best_fit_bins(lengths, 256) + 1
    )


def test_best_fit_applies_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        packed_df = pack_best_fit(
            make_df_from_columns(spark, length=[60, 65, 35, 40] * 50), 100
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert validate_and_count_sequences(packed_df, 100) == 100


def test_unpackable_rows_get_nulls_and_existing_placements_are_overwritten(spark):
    existing_columns = dict.fromkeys(
        ("offset", "sequence_id", "size", "row"), ["old"] * 4
    )
    packed_df = pack_best_fit(
        make_df_from_columns(spark, length=[None, 0, 8, 9], **existing_columns), 8
    )
    assert values(packed_df, "length", "offset", "row") == [
        (None, None, "old"),
        (0, None, "old"),
        (8, 0, "old"),
        (9, None, "old"),
    ]


def test_empty_input_returns_empty_result(spark):
    assert pack_best_fit(make_df_from_columns(spark, length=[1]).limit(0)).isEmpty()
