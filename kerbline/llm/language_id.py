"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a logistic classifier over hashed
character n-grams. A text is assigned the language whose codeword has the lowest loss, so the other
bits can correct a misclassified one. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010):
for each language, a bit is weighted by its accuracy on held-out examples of that language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import find_equal_runs
from kerbline.llm.corpus import excerpt, collect_training_sample

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_EPOCHS = 4
_LEARNING_RATE = 0.5
_MIN_EXCERPT_LENGTH = 8
_HOLDOUT_INTERVAL = 5
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` (+1 or -1) and ``trust`` (the decoding weights) have one row per language and one
    column per bit.
    """

    languages: Sequence[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert rows of classifier log odds to per-language probabilities."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        # Codewords differ in about half their bits, so log odds are twice the mean loss difference.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 2000, excerpt_chars: int = 1000
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows that lack either.

    Samples up to ``rows_per_language`` documents per language by hash, and takes an excerpt of
    ``excerpt_chars`` from anywhere in each. If no rows are usable, the model has no languages.
    """
    valid = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    language = F.col("lang").cast("string")
    columns = [excerpt("text", excerpt_chars).alias("text"), language.alias("lang")]
    sample = collect_training_sample(
        valid, "doc_id", columns, rows_per_language, per=language
    )
    return _fit([row.text for row in sample], [row.lang for row in sample])


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and ``ambiguous``.

    Each row is classified independently on its full text. A prediction is ambiguous if the top two
    probabilities differ by less than ``min_lead``; exact ties are broken alphabetically. Texts that
    are null or contain no letters are ``und`` and ambiguous, with score 0, as is every text if the
    model has no languages. All rows are preserved, including duplicates, and existing columns with
    these three names are replaced.
    """
    prediction = _prediction_column(documents, model, min_lead)
    return documents.withColumns(
        {n: prediction[n] for n in ("lang_pred", "score", "ambiguous")}
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_lead: float = 0.1
) -> DataFrame:
    """Drop the rows that ``identify_languages`` flags as ambiguous, leaving the rest unchanged."""
    return documents.filter(
        ~_prediction_column(documents, model, min_lead)["ambiguous"]
    )


def codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix whose rows differ in at least half their bits.

    No column is constant. Small language sets use an exhaustive code, with one bit per binary
    split, and larger sets use a Hadamard code.
    """
    rows = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        bits = np.arange(1, 1 << max(0, n_languages - 1)) >> rows
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & rows
        )
    return np.where(bits & 1, 1.0, -1.0)


def _prediction_column(
    documents: DataFrame, model: LanguageModel, min_lead: float
) -> Column:
    # The broadcast size is fixed by the hash space and the code length.
    model_fields = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_table = _build_letter_table()
        for texts in batches:
            yield _predict_batch(
                texts, LanguageModel(**model_fields.value), min_lead, letter_table
            )

    return identify(F.col("text").cast("string"))


def _predict_batch(
    texts: pa.Array, model: LanguageModel, min_lead: float, letter_table: np.ndarray
) -> pa.StructArray:
    margins = np.zeros((len(texts), model.weights.shape[1]))
    has_features = np.zeros(len(texts), bool)
    for i, text in enumerate(texts):
        ngrams, values = _extract_features(text.as_py() or "", letter_table)
        margins[i], has_features[i] = (
            values @ model.weights.take(ngrams, axis=0),
            len(ngrams) > 0,
        )
    # The two leading zero columns are placeholders for a missing best and second-best language.
    probs = np.zeros((len(texts), 2 + len(model.languages)))
    if model.languages:
        probs[has_features, 2:] = model.decode(margins[has_features])
    second_best, best = np.sort(probs, axis=1)[:, -2:].T
    names = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        probs.argmax(axis=1)
    )
    ambiguous = (best == 0) | (best - second_best < min_lead)
    return pa.StructArray.from_arrays(
        [names, best, ambiguous], ["lang_pred", "score", "ambiguous"]
    )


def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _extract_features(text: str, letter_table: np.ndarray) -> Features:
    """Return hashed n-grams of letters and word breaks, and their sqrt-scaled frequencies."""
    chars = letter_table.take(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    )
    if not chars.any():
        return np.zeros(0, np.uint32), np.zeros(0, np.float32)
    chars = chars.compress(np.append(True, (chars[1:] | chars[:-1]) > 0))
    hashes_by_order = [(chars + 1) * _HASH_MULTIPLIER]
    for order in range(1, _MAX_NGRAM_ORDER):
        hashes_by_order.append(
            (hashes_by_order[-1][:-1] ^ chars[order:]) * _HASH_MULTIPLIER
        )
    ngrams = np.sort(np.concatenate(hashes_by_order) >> (32 - _FEATURE_BITS))
    starts, stops = find_equal_runs(ngrams)
    return ngrams.take(starts), np.sqrt(
        (stops - starts) / len(ngrams), dtype=np.float32
    )


def _fit(texts: Sequence[str], labels: Sequence[str]) -> LanguageModel:
    languages = sorted(set(labels))
    code = codewords(len(languages))
    letter_table = _build_letter_table()
    rng = np.random.default_rng(0)
    training = []
    holdout = []
    counts = np.zeros(len(languages), int)
    for text, language in zip(texts, map(languages.index, labels)):
        counts[language] += 1
        (training if counts[language] % _HOLDOUT_INTERVAL else holdout).append(
            (text, language)
        )

    def iter_examples(rows: list[tuple[str, int]]) -> Iterator[tuple[Features, int]]:
        """Yield examples for each full text and a random excerpt, to cover short texts too."""
        for text, language in (rows[i] for i in rng.permutation(len(rows))):
            size = max(_MIN_EXCERPT_LENGTH, int(len(text) ** rng.uniform(0.4, 0.9)))
            start = rng.integers(max(1, len(text) - size))
            yield _extract_features(text[start : start + size], letter_table), language
            yield _extract_features(text, letter_table), language

    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-3)
    for _ in range(_EPOCHS):
        for (ngrams, values), language in iter_examples(training):
            active_weights = weights.take(ngrams, axis=0)
            errors = (np.tanh(values @ active_weights / 2) - code[language]) / 2
            gradient = np.outer(values, errors.astype(np.float32))
            grad_sq_sums[ngrams] = active_sums = (
                grad_sq_sums.take(ngrams, axis=0) + gradient**2
            )
            weights[ngrams] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                active_sums
            )

    n_correct = np.ones_like(code)
    for (ngrams, values), language in iter_examples(holdout):
        n_correct[language] += (values @ weights[ngrams]) * code[language] > 0
    return LanguageModel(
        languages, code, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
    )
