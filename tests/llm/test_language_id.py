from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm import queries
from kerbline.llm.corpus import collect_training_sample
from kerbline.llm.language_id import (
    LanguageModel,
    codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.helpers import values
from tests.llm.corpora import (
    BLANK_ROWS,
    DOCUMENTS_SCHEMA,
    generate_overlapping_docs,
    table,
)

# Vocabularies for three synthetic languages.
WORDS_BY_LANGUAGE = {
    "aa": ("kala", "mana", "taka"),
    "oo": ("gogo", "rodo", "zoro"),
    "ru": ("дада", "нини"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (*row, lang)
        for lang, words in WORDS_BY_LANGUAGE.items()
        for row in generate_overlapping_docs(60, 20, words)
    ]
    invalid_rows = [
        (1, "kala", None),
        (2, None, "xx"),
        (3, "123", "xx"),
        (None, "kala", "aa"),
    ]
    return train_language_model(table(spark, rows + invalid_rows))


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_differ_in_at_least_half_their_bits(languages):
    codebook = codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codebook, 2)) >= 0.5
    assert (codebook.min(axis=0) < codebook.max(axis=0)).all()


def test_decode_corrects_single_bit_error_and_ignores_zero_weight_bit():
    codebook = codewords(4)
    uniform_model = LanguageModel(
        "abcd", codebook, np.zeros(0), np.full(codebook.shape, 1 / 7)
    )
    single_bit_errors = 3 * codebook[2] * (1 - 2 * np.eye(7))
    assert set(uniform_model.decode(single_bit_errors).argmax(axis=1)) == {2}
    amplified_error = single_bit_errors[[1]] * [1, 50, 1, 1, 1, 1, 1]
    masked_model = replace(
        uniform_model, trust=uniform_model.trust * [1, 0, 1, 1, 1, 1, 1]
    )
    assert (
        uniform_model.decode(amplified_error).argmax()
        != masked_model.decode(amplified_error).argmax()
        == 2
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    long_text = "kala mana " * 300 + "gogo rodo zoro " * 50_000
    rows = [*[(1, "TAKA, mana!", "oo")] * 2, (2, "Нини"), (3, long_text), (4, "1 + 😀")]
    predictions = identify_languages(table(spark, rows + BLANK_ROWS), model)
    predictions = values(predictions, "doc_id", "lang_pred", "ambiguous", "score")
    assert model.languages == ["aa", "oo", "ru"]
    assert [row[1] for row in predictions] == [
        "und",
        "aa",
        "aa",
        "ru",
        "oo",
        *["und"] * 4,
    ]
    for _, language, ambiguous, score in predictions:
        assert (
            (ambiguous, score) == (True, 0) if language == "und" else 0.5 < score <= 1
        )


def test_tie_is_ambiguous_and_broken_alphabetically(spark, model):
    zero_weight_model = replace(
        model, weights=0 * model.weights, trust=np.ones_like(model.trust)
    )
    result_df = identify_languages(table(spark, [(1, "kala")]), zero_weight_model)
    assert values(result_df, "lang_pred", "score", "ambiguous") == [
        ("aa", pytest.approx(1 / 3), True)
    ]


def test_drop_unidentified_preserves_identified_rows(spark, model):
    identified_df = drop_unidentified(
        table(spark, [(1, "gogo zoro"), *BLANK_ROWS]), model
    )
    assert identified_df.columns == DOCUMENTS_SCHEMA.names
    assert values(identified_df, "doc_id", "score") == [(1, "extra")]


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([(1, "kala", "aa")], "aa")]
)
def test_model_handles_zero_or_one_language(spark, rows, expected):
    model = train_language_model(table(spark, rows))
    assert values(
        identify_languages(table(spark, [(1, "any")]), model), "lang_pred"
    ) == [expected]
    assert identify_languages(table(spark, []), model).isEmpty()


def test_sample_is_bounded_keeps_rare_groups_and_ignores_partitioning(spark):
    df, is_rare = spark.range(5000), F.col("id") < 3
    first_sample, second_sample = (
        collect_training_sample(df.repartition(n), "id", [F.col("id")], 20, per=is_rare)
        for n in (1, 5)
    )
    assert first_sample == second_sample
    assert len(first_sample) == 23


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = dict(
        values(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "lang"
        )
    )
    held_out_df = queries.document_languages(spark, data_dir).filter("held_out")
    is_correct = [
        labels[doc_id] == lang
        for doc_id, lang in values(held_out_df, "doc_id", "lang_pred")
    ]
    assert 0.2 < len(is_correct) / len(labels) < 0.3
    assert np.mean(is_correct) > 0.98
