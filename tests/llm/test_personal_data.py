"""PII detection tests. All addresses and numbers in this file are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm import queries
from kerbline.llm.pii.detection import (
    bootstrap_tagger,
    find_personal_data,
    train_tagger,
)
from kerbline.llm.pii.examples import generate_synthetic_examples
from kerbline.llm.pii.patterns import Span, is_plausible, find_pattern_spans
from kerbline.llm.pii.tagger import Tagger, fit_tagger
from tests.helpers import values
from tests.llm.corpora import BLANK_ROWS, table


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return (
        14 <= len(extract_digits(value)) <= 19
        and sum(extract_digits("".join(map(str, weighted_digits)))) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.+- ()é1",
    "b.c",
    "@d.e",
    "1.2.",
    "0255",
    "256",
    "4242 4242",
    "+1 555",
    "0" * 7,
]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return queries.read_corpus_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def tagger(documents):
    return bootstrap_tagger(documents.filter("doc_id % 2 = 0"))


@pytest.fixture(scope="module")
def unseen_prose(documents):
    texts = values(documents.filter("doc_id % 2 = 1"), "text")
    return [text for text in texts if not re.search("[0-9@]", text)]


@settings(deadline=None, max_examples=1500, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_pattern_spans_match_reference_detectors(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert find_pattern_spans(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1", "a@", "@a.b "])
def test_patterns_handle_long_repetitive_input(unit):
    assert all(span.kind == "ip" for span in find_pattern_spans(unit * 300_000))


@pytest.mark.parametrize(
    ("kind", "value", "plausible"),
    [
        ("email", "ann at mail dot org", True),
        ("email", "ann {at} mail {dot} museum", True),
        ("email", "look at that", False),
        ("email", "look at that dot there", False),
        ("ip", "10[.]0[.]0[.]1", True),
        ("ip", "10.0.0.256", False),
        ("ip", "2001:db8::7:1", True),
        ("card", "4242.4242.4242.4242", True),
        ("card", "4242424242424243", False),
        ("phone", "(555) 010-0199", True),
        ("phone", "5550100199", False),
        ("phone", "12 345 678 901 234", False),
    ],
)
def test_is_plausible_validates_span_value_and_boundary(kind, value, plausible):
    assert is_plausible(value, Span(kind, 0, len(value))) == plausible
    assert not is_plausible(f"{value}7", Span(kind, 0, len(value)))


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_tagger = fit_tagger([("a@b.c", [Span("email", 0, 5)])], steps=1)
    network = Tagger(*(param.astype(float) for param in initial_tagger))
    char_codes = rng.integers(129, size=(7, 1))
    tags = rng.integers(5, size=(7, 1))

    def compute_loss():
        emissions = network.scores(char_codes)[:, :, 0]
        path = tags.ravel()
        log_alpha = network.transitions[0] + emissions[0]
        for emission in emissions[1:]:
            log_alpha = (
                np.logaddexp.reduce(log_alpha[:, None] + network.transitions) + emission
            )
        transition_scores = network.transitions[[0, *path[:-1]], path]
        return (
            np.logaddexp.reduce(log_alpha)
            - emissions[range(7), path].sum()
            - transition_scores.sum()
        )

    for param, gradient in zip(network, network.gradients(char_codes, tags)):
        delta = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_exact_span_recall_on_synthetic_pii_in_unseen_text(tagger, unseen_prose):
    examples = generate_synthetic_examples(unseen_prose, 600, seed=1)
    predictions = tagger.spans([text for text, _ in examples])
    is_detected = [
        span in predicted
        for (_, spans), predicted in zip(examples, predictions)
        for span in spans
    ]
    assert np.mean(is_detected) > 0.9


def test_detects_spans_across_window_boundaries(tagger):
    texts = [
        f"{('some words ' * 30)[-offset:]}(555) 010-0199 and more"
        for offset in range(235, 262)
    ]
    assert tagger.spans(texts) == [
        [("phone", offset, offset + 14)] for offset in range(235, 262)
    ]


def test_no_false_positives_on_clean_text(spark, tagger, unseen_prose):
    result_df = find_personal_data(table(spark, enumerate(unseen_prose)), tagger)
    assert not any(values(result_df, "spans"))


def test_combines_tagger_and_pattern_spans_over_full_text(spark, tagger):
    text = "😀 write to ann@mail.org or ring (555) 010-0199 today"
    rows = [(1, text), (1, text), (2, "plain words " * 50_000 + text), *BLANK_ROWS]
    actual = values(find_personal_data(table(spark, rows), tagger), "doc_id", "spans")
    spans = [("email", 11, 23, True), ("phone", 32, 46, False)]
    shifted_spans = [
        (kind, start + 600_000, end + 600_000, from_pattern)
        for kind, start, end, from_pattern in spans
    ]
    assert [row[1] for row in actual] == [[], spans, spans, shifted_spans, [], [], []]
    assert find_personal_data(table(spark, []), tagger).isEmpty()


def test_tagger_learns_from_labels_and_tags_nothing_when_untrained(spark):
    schema = (
        "doc_id long, text string, spans array<struct<kind:string,start:int,end:int>>"
    )
    texts = [f"{'so ' * n}ring x{100 + n} now" for n in range(40)]
    rows = [
        (n, text, [("phone", 3 * n + 5, 3 * n + 9)]) for n, text in enumerate(texts)
    ]
    invalid_rows = [
        (None, None, []),
        (1, "ring", None),
        (2, "so", [("name", 0, 2), None, ("ip", 1, None)]),
    ]
    labelled_df = spark.createDataFrame(rows + invalid_rows, schema)
    eval_texts = ["so so ring x177 now"]
    assert train_tagger(labelled_df, excerpt_chars=40).spans(eval_texts) == [
        [("phone", 11, 15)]
    ]
    assert train_tagger(labelled_df.limit(0)).spans(eval_texts) == [[]]
