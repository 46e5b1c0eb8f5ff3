"""Expressions for comparing text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.parsing import as_column


def tidy(text: Column | str) -> Column:
    """Trim the text, collapse repeated spaces and convert to upper case."""
    return F.upper(F.regexp_replace(F.trim(text), " {2,}", " "))


def fingerprint(columns: Iterable[Column | str]) -> Column:
    """Hash multiple columns into a compact SHA-256 key for a shuffle or state store.

    The values are serialized as a JSON array first, which distinguishes null from the empty string
    and keeps column boundaries unambiguous.
    """
    string_values = F.array(*(as_column(column).cast("string") for column in columns))
    return F.unhex(F.sha2(F.to_json(string_values), 256))


def one_edit_patterns(text: Column | str) -> Column:
    """Build blocking keys, as structs of ``gap`` and ``rest``, for matching within edit distance 1.

    Each key represents the text with a wildcard that either replaces a character or is inserted
    at one position. Two distinct strings share a key if and only if they differ by one insertion,
    deletion or substitution, so fuzzy matches can be found by grouping instead of pairwise
    comparison. ``rest`` is hashed to keep the total key size linear in the text length.
    """
    text = as_column(text)
    length = F.length(text)

    def build_pattern(gap: Column, rest: Column) -> Column:
        return F.struct(gap.alias("gap"), F.unhex(F.sha2(rest, 256)).alias("rest"))

    substitution_patterns = F.transform(
        F.sequence(F.lit(1), length),
        lambda gap: build_pattern(gap, F.overlay(text, F.lit(""), gap, 1)),
    )
    insertion_patterns = F.transform(
        F.sequence(F.lit(1), length + 1), lambda gap: build_pattern(gap, text)
    )
    return F.concat(substitution_patterns, insertion_patterns)
