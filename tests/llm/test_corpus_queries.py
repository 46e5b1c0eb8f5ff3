"""End-to-end tests for the corpus queries and pipeline."""

import hashlib
import struct
import zlib

import duckdb
import pytest

import corpus_pipeline
from kerbline.crosscheck import build_reference_sql
from kerbline.llm import queries
from kerbline.llm.pii.patterns import KINDS, find_pattern_spans
from tests.helpers import assert_same_rows, values
from tests.llm import test_packing, test_simhash, test_suffix_dedup
from tests.llm.corpora import BENCHMARK_SCHEMA, BLANK_ROWS, DOCUMENTS_SCHEMA, table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return values(
        queries.read_corpus_table(spark, folder, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name",
    ["benchmark_contamination", "exact_duplicate_groups", "repeated_word_windows"],
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        expected = connection.sql(build_reference_sql("llm", name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_repeated_byte_strings_match_reference(spark, folder, texts):
    assert values(queries.repeated_byte_strings(spark, folder)) == [
        (doc_id, size, removed, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for doc_id, size, removed, spans, deduped_bytes in test_suffix_dedup.reference_suffix_dedup(
            texts, 200
        )
    ]


def test_fingerprints_are_formatted_as_unsigned_hex(spark, folder, texts):
    actual = values(
        queries.near_duplicate_groups(spark, folder), "doc_id", "fingerprint"
    )
    assert actual == [
        (doc_id, f"{test_simhash.reference_simhash(text) % 2**64:016x}")
        for doc_id, text in texts
    ]


def test_personal_data_reports_counts_and_spans(spark, folder, texts):
    actual = values(queries.personal_data(spark, folder))
    assert any(row[-1] for row in actual)
    for (_, text), (_, *counts, digest, spans) in zip(texts, actual, strict=True):
        matches = [":".join(map(str, span)) for span in find_pattern_spans(text)]
        assert counts == [
            sum(match.startswith(kind) for match in matches) for kind in KINDS
        ]
        assert digest == hashlib.sha256(",".join(matches).encode()).hexdigest()
        assert set(matches) <= set(spans.split(","))


def test_each_stage_drops_expected_rows(spark, tmp_path, monkeypatch):
    # Two synthetic languages, one per word stem.
    def make_text(stem, topic):
        return " ".join(f"{stem}{topic}{n}" for n in range(700))

    benchmark_text = "kala mana taka " * 4
    clean_rows = [
        (1, make_text("kala", 1), "aa"),
        (2, make_text("gogo", 2), "oo"),
        (None, make_text("gogo", 3)),
    ]
    duplicates = [
        (3, make_text("kala", 4).upper(), "aa"),
        *[(4, make_text("kala", 4), "aa")] * 2,
    ]
    rows = [
        *clean_rows,
        *duplicates,
        (5, f"{clean_rows[0][1]} kala", "aa"),
        (6, make_text("kala", 6) + f" {benchmark_text}"),
    ]
    rows += [*BLANK_ROWS, (7, "12 34", "aa")]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, folder):
            assert docs.columns == DOCUMENTS_SCHEMA.names
            stage_inputs[name] = values(docs, "doc_id")
            return stage(spark, docs, folder)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert stage_inputs["exact_dedup"] == [None, 1, 2, 3, 4, 4, 5, 6]
    assert stage_inputs["near_dedup"] == [None, 1, 2, 4, 5, 6]
    assert stage_inputs["decontamination"] == [None, 1, 2, 4, 6]
    assert (
        stage_inputs["packing"]
        == values(packed_df.filter("piece = 0"), "doc_id")
        == [None, 1, 2, 4]
    )
    assert test_packing.validate_and_count_sequences(packed_df, 2048) > 4
    for ids, length, checksum in values(packed_df, "ids", "length", "ids_crc32"):
        assert (len(ids), zlib.crc32(ids)) == (struct.calcsize(f"<{length}I"), checksum)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, table(spark, []), folder).isEmpty()
