"""Fuzzy-match free-text street names to the streets in the collision records.

A name may be truncated or contain up to two typos. Candidates are generated by symmetric deletion:
two strings within edit distance two share a variant with at most two characters deleted from each,
so joining on those variants avoids an all-pairs comparison. Distinct streets can be one edit apart;
ties prefer the street reported in the note's grid cell, then the one with more mentions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.aggregates import sum_columns
from kerbline.functions.geo import CELL_COLUMNS
from kerbline.operators.ranking import count_by
from kerbline.operators.skew import lookup_join
from kerbline.reports.street_names import (
    is_complete_street_name,
    extract_street_mentions,
    with_standard_name,
)
from kerbline.workspace import checkpoint_dataframe

_MAX_EDIT_DISTANCE = 2
_MIN_PREFIX_LENGTH = 5
# Accented uppercase Latin letters and their ASCII equivalents.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜÝ"
_PLAIN = "AAAAAACEEEEIIIINOOOOOOUUUUY"


def match_notes(notes: DataFrame, collisions: DataFrame) -> DataFrame:
    """Match the ``written`` text for each ``note_id`` and non-blank ``field`` to a ``street``.

    ``method`` is ``exact`` if the standardised names are equal, ``completed`` for a prefix match,
    and ``corrected`` otherwise. ``seen_there`` is true if a collision in the note's grid cell
    mentions the street. Unmatched text, such as a remark, has a null street and method.
    """
    mention_counts = count_by(
        extract_street_mentions(collisions),
        "field",
        "written",
        *CELL_COLUMNS,
        name="mentions"
    )
    street_mentions = with_standard_name(mention_counts).withColumnRenamed(
        "name", "street"
    )
    street_cells = checkpoint_dataframe(
        street_mentions.groupBy("street", *CELL_COLUMNS).agg(*sum_columns("mentions"))
    )
    streets = (
        street_cells.filter(is_complete_street_name("street"))
        .groupBy("street")
        .agg(*sum_columns("mentions"))
    )

    note_mentions = extract_street_mentions(notes, keep=["note_id"]).withColumn(
        "cell", F.struct(*CELL_COLUMNS)
    )
    distinct_mentions = checkpoint_dataframe(
        with_standard_name(note_mentions.drop("note_id").distinct())
    )
    candidates = lookup_join(
        distinct_mentions,
        _find_candidate_matches(distinct_mentions.select("name").distinct(), streets),
        ["name"],
    )
    with_cell_counts = lookup_join(
        candidates,
        street_cells.toDF("street", *CELL_COLUMNS, "here"),
        ["street", *CELL_COLUMNS],
        "left",
    )
    is_seen_in_cell = F.isnotnull("here").alias("seen_there")
    ranking_key = F.struct(
        -F.col("distance"), is_seen_in_cell, "mentions", "street", "method"
    )
    join_keys = ["field", "written", "cell"]
    best_matches = with_cell_counts.groupBy(join_keys).agg(
        F.max(ranking_key).alias("best")
    )
    return lookup_join(note_mentions, best_matches, join_keys, "left").select(
        "note_id", "field", "written", "best.street", "best.method", "best.seen_there"
    )


def _find_candidate_matches(names: DataFrame, streets: DataFrame) -> DataFrame:
    """Return candidate ``name`` and ``street`` pairs with their ``method`` and ``distance``."""
    # A name cannot match if it exceeds the longest street name by more than the edit limit.
    max_street_length = streets.agg(F.max(F.length("street"))).first()[0] or 0
    names = names.filter(F.length("name") <= max_street_length + _MAX_EDIT_DISTANCE)
    name, street = (
        F.translate(column, _ACCENTED, _PLAIN) for column in ("name", "street")
    )
    fuzzy_matches = lookup_join(
        _explode_deletion_variants(names, name),
        _explode_deletion_variants(streets, street),
        ["remnant"],
    )
    prefix_lengths = F.explode(
        F.sequence(F.lit(_MIN_PREFIX_LENGTH), F.length("street"))
    )
    prefixes = streets.withColumn("length", prefix_lengths).withColumn(
        "start", F.left(street, "length")
    )
    prefix_matches = lookup_join(names.withColumn("start", name), prefixes, ["start"])
    columns = ["name", *streets.columns]
    is_exact = name == street
    is_prefix = street.startswith(name)
    method = (
        F.when(is_exact, "exact").when(is_prefix, "completed").otherwise("corrected")
    )
    distance = F.when(is_prefix & ~is_exact, 0.5).otherwise(F.levenshtein(name, street))
    pairs = (
        fuzzy_matches.select(columns).union(prefix_matches.select(columns)).distinct()
    )
    return pairs.withColumns({"method": method, "distance": distance})


def _explode_deletion_variants(df: DataFrame, text: Column) -> DataFrame:
    """Explode each row into the distinct variants (``remnant``) of ``text`` with 0-2 deletions."""
    df = df.withColumn("remnant", text)
    for _ in range(_MAX_EDIT_DISTANCE):
        # The position past the end deletes nothing, which retains the unmodified string.
        positions = F.sequence(F.lit(1), F.length("remnant") + 1)
        variants = F.transform(
            positions, lambda pos: F.overlay("remnant", F.lit(""), pos, 1)
        )
        df = df.withColumn("remnant", F.explode(variants))
    return df.distinct()
