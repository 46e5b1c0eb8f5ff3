"""Small synthetic corpora for tests."""

import random

from pyspark.sql.types import LongType

from kerbline.schema import schema_from_names
from tests.helpers import make_df

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "row",
    "id",
    "size",
    "start",
    "content",
    "slice",
    "words",
    "fingerprint",
    "kept",
    "score",
    "spans",
    "draw",
    "host",
    "a.b",
)
DOCUMENTS_SCHEMA = schema_from_names(
    ("doc_id", "text", "lang", *CONFLICTING_COLUMNS), doc_id=LongType()
)
PAGES_SCHEMA = schema_from_names(
    ("page_id", "url", "html", "text", *CONFLICTING_COLUMNS), page_id=LongType()
)
BENCHMARK_SCHEMA = schema_from_names(
    ("item_id", "text", *CONFLICTING_COLUMNS), item_id=LongType()
)
BLANK_ROWS = [(9001, None), (9002, ""), (9003, " \t\n"), (None, None)]


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a three-partition DataFrame, mapping row values to the schema's leading columns."""
    records = (
        dict.fromkeys(CONFLICTING_COLUMNS, "extra") | dict(zip(schema.names, row))
        for row in rows
    )
    return make_df(spark, records, schema).repartition(3)


def generate_overlapping_docs(
    num_docs,
    max_span_words,
    vocabulary=("ab", "Ab", "é", "É", "c,", "dd\u00a0d", "😀"),
    seed=0,
):
    """Generate (id, text) rows with shuffled ids and spans repeated within and across texts."""
    rng, docs = random.Random(seed), []
    for _ in range(num_docs):
        words = rng.choices(vocabulary, k=rng.randint(0, max_span_words))
        for _ in range(rng.randint(0, 3)):
            source = rng.choice([*docs, words])
            start = rng.randint(0, len(source))
            insert_at = rng.randint(0, len(words))
            words[insert_at:insert_at] = source[
                start : start + rng.randint(1, max_span_words)
            ]
        docs.append(words)
    separators = (" ",) * 30 + ("\n", "  ", "\t\x0b\x0c\r")
    texts = ("".join(word + rng.choice(separators) for word in words) for words in docs)
    return list(zip(rng.sample(range(-5, 5 * num_docs), num_docs), texts))


def sort_rows(rows):
    """Sort rows with nulls first, matching the order of ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
