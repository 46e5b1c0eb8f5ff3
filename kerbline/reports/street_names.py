"""Resolve street name variants to a canonical name.

Three increasingly conservative steps run over the distinct spellings:

1. *Standardise* by rule: normalise the text, strip full stops, ordinal suffixes and address house
   numbers, and expand direction and street type abbreviations.
2. *Complete* a name without a street type if it is a prefix of exactly one name that has one.
3. *Correct* a name that is one edit from another.

Many distinct streets differ by one letter or word, so string similarity alone is not enough. The
target must also be more frequent, appear in the same grid cells and never be reported as
intersecting the original name.

Unmatched text remains a separate name, as do free-text remarks, which are detected by punctuation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.aggregates import TOTALS, casualty_totals, sum_columns
from kerbline.functions.geo import CELL_COLUMNS, grid_cell
from kerbline.functions.text import one_edit_patterns, tidy
from kerbline.operators.filters import filter_not_null
from kerbline.operators.ranking import count_by, top_k
from kerbline.operators.skew import lookup_join
from kerbline.schema import CORNER_COLUMNS, STREET_COLUMNS
from kerbline.workspace import checkpoint_dataframe

# Common street types with their postal abbreviations.
STREET_TYPES = {
    "AVENUE": ("AV", "AVE"),
    "BOULEVARD": ("BLVD",),
    "BRIDGE": ("BRG",),
    "CAUSEWAY": ("CSWY",),
    "CIRCLE": ("CIR",),
    "COURT": ("CT",),
    "CRESCENT": ("CRES",),
    "DRIVE": ("DR",),
    "EXPRESSWAY": ("EXPY", "EXPWY"),
    "HIGHWAY": ("HWY",),
    "LANE": ("LN",),
    "PARKWAY": ("PKWY", "PKY"),
    "PLACE": ("PL",),
    "PLAZA": ("PLZ",),
    "ROAD": ("RD",),
    "SKYWAY": ("SKWY",),
    "SQUARE": ("SQ",),
    "STREET": ("ST", "STR"),
    "TERRACE": ("TER", "TERR"),
    "TUNNEL": ("TUNL",),
    "TURNPIKE": ("TPKE",),
    "WAY": ("WY",),
}
# Street type prefixes that are also standalone words and must not be expanded.
_WHOLE_WORDS = frozenset({"CAUSE", "EXPRESS", "HIGH", "PARK", "SKY", "TURN"})

_HOUSE_NUMBER_PATTERN = r"^[0-9]+(?:-[0-9]+)?[A-Z]? "
_DIRECTIONS = {"N": "NORTH", "E": "EAST", "S": "SOUTH", "W": "WEST"}
_ORDINAL_SUFFIX_PATTERN = r"(?<=[0-9])(?:ST|ND|RD|TH)(?= )"
_REMARK_PATTERN = r'[,;:!?"\\№\n]'
# Minimum target-to-source frequency ratios, and the grid resolution used to compare locations.
_COMPLETION_FREQUENCY_RATIO = 2
_CORRECTION_FREQUENCY_RATIO = 5
_CELLS_PER_DEGREE = 200


def resolve_street_names(collisions: DataFrame) -> DataFrame:
    """Return the canonical ``street`` for each distinct street field and ``written`` value.

    ``method`` is the last step that changed the value: ``unchanged``, ``standardised``,
    ``completed`` or ``corrected``. ``mentions`` counts the raw value, and ``street_mentions``
    counts all variants of its street, so the result can be used to rank every street.
    """
    mention_counts = count_by(
        extract_street_mentions(collisions),
        "field",
        "written",
        *CELL_COLUMNS,
        name="mentions",
    )
    mentions = checkpoint_dataframe(with_standard_name(mention_counts))
    streets = checkpoint_dataframe(
        _match_names(mentions, _find_intersecting_streets(collisions))
    )
    totals = streets.groupBy("street").agg(F.sum("mentions").alias("street_mentions"))
    resolved = lookup_join(streets.drop("mentions"), totals, ["street"])
    spelling_counts = mentions.groupBy("field", "written", "name").agg(
        *sum_columns("mentions")
    )
    method = (
        F.when(F.isnotnull("corrected"), "corrected")
        .when(F.isnotnull("completed"), "completed")
        .when(F.col("name") != F.col("written"), "standardised")
        .otherwise("unchanged")
    )
    return lookup_join(spelling_counts, resolved, ["name"]).select(
        "field",
        "written",
        "street",
        method.alias("method"),
        "mentions",
        "street_mentions",
    )


def with_resolved_street(df: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add the canonical ``street`` from the on-street name, falling back to the address, then null.

    Names are resolved against the collisions in ``evidence``, which must include all of ``df``.
    """
    resolved_names = checkpoint_dataframe(
        resolve_street_names(evidence).filter(~_is_remark("written"))
    )
    on_street_lookup = resolved_names.filter(F.col("field") == "on_street_name").select(
        "written", "street"
    )
    joined = lookup_join(
        df, on_street_lookup.toDF("on_street_name", "_on"), ["on_street_name"], "left"
    )
    # House numbers make raw addresses too numerous to broadcast, so join on the standardised name.
    addresses = with_standard_name(
        resolved_names.filter(F.col("field") == "off_street_name")
    )
    off_street_lookup = (
        addresses.select("name", "street").distinct().toDF("_name", "_off")
    )
    needs_address = F.isnull("_on") & (F.trim("off_street_name") != "")
    standard_name = standardize_street_name("off_street_name", is_address=F.lit(True))
    with_join_key = joined.withColumn(
        "_name", F.when(needs_address & ~_is_remark("off_street_name"), standard_name)
    )
    joined = lookup_join(with_join_key, off_street_lookup, ["_name"], "left")
    return joined.select(*df.columns, F.coalesce("_on", "_off").alias("street"))


def resolved_street_ranking(collisions: DataFrame, k: int = 100) -> DataFrame:
    """Rank the top ``k`` streets by collisions, merging spelling variants and addresses.

    Each collision is attributed to its on-street name, falling back to the street in its address.
    """
    has_street = F.trim("on_street_name") != ""
    field = F.when(has_street, "on_street_name").otherwise("off_street_name")
    raw_name = F.when(has_street, F.col("on_street_name")).otherwise(
        F.col("off_street_name")
    )
    by_spelling = collisions.groupBy(field.alias("field"), raw_name.alias("written"))
    totals = (
        by_spelling.agg(*casualty_totals())
        .join(resolve_street_names(collisions), ["field", "written"])
        .groupBy("street")
        .agg(*sum_columns(*TOTALS), F.count("*").alias("spellings"))
    )
    return top_k(totals, "collisions", ["street"], k)


def extract_street_mentions(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot non-blank street columns into rows of ``field``, ``written`` text and grid cell."""
    with_cells = df.withColumns(grid_cell(_CELLS_PER_DEGREE))
    mentions = with_cells.unpivot(
        [*keep, *CELL_COLUMNS], list(STREET_COLUMNS), "field", "written"
    )
    return mentions.filter(F.trim("written") != "")


def with_standard_name(mentions: DataFrame) -> DataFrame:
    """Add the standardised ``name`` for the ``written`` value of each ``field``."""
    is_address = F.col("field") == "off_street_name"
    return mentions.withColumn("name", standardize_street_name("written", is_address))


def is_complete_street_name(column: str) -> Column:
    """Check that a standardised name ends in a street type and is not a free-text remark."""
    return _has_street_type(column) & ~_is_remark(column)


def standardize_street_name(raw_name: Column | str, is_address: Column) -> Column:
    """Normalise a name, expand its direction and street type, and strip address house numbers.

    A number or letter followed only by a street type is preserved as part of the name, as in
    ``3 AVENUE`` and ``E STREET``.
    """
    type_lookup = _build_street_type_lookup()
    type_map = F.str_to_map(F.lit(",".join(map(":".join, type_lookup.items()))))
    not_bare_type_pattern = rf"(?!(?:{'|'.join(type_lookup)})\z)"

    def normalize_numbers_and_direction(text: Column) -> Column:
        street = F.regexp_replace(
            text, _HOUSE_NUMBER_PATTERN + not_bare_type_pattern, ""
        )
        name = F.regexp_replace(
            F.when(is_address, street).otherwise(text), _ORDINAL_SUFFIX_PATTERN, ""
        )
        for letter, direction in _DIRECTIONS.items():
            name = F.regexp_replace(
                name, f"^{letter} {not_bare_type_pattern}", f"{direction} "
            )
        return name

    def expand_street_type(text: Column) -> Column:
        last_word = F.substring_index(text, " ", -1)
        stem = F.left(text, F.length(text) - F.length(last_word))
        expanded = F.when(
            stem != "", F.concat(stem, F.try_element_at(type_map, last_word))
        )
        return F.coalesce(expanded, text)

    cleaned = tidy(F.regexp_replace(raw_name, r"(?<=\p{L})\.", " "))
    return F.transform(
        F.transform(F.array(cleaned), normalize_numbers_and_direction),
        expand_street_type,
    )[0]


def _build_street_type_lookup() -> dict[str, str]:
    """Map abbreviations and unambiguous prefixes to their full street type."""
    type_lookup = {}
    for street_type, abbreviations in STREET_TYPES.items():
        prefixes = {
            street_type[:length] for length in range(2, len(street_type) + 1)
        } - _WHOLE_WORDS
        unique_prefixes = [
            p
            for p in sorted(prefixes)
            if sum(t.startswith(p) for t in STREET_TYPES) == 1
        ]
        type_lookup |= dict.fromkeys([*unique_prefixes, *abbreviations], street_type)
    return type_lookup


def _match_names(mentions: DataFrame, intersections: DataFrame) -> DataFrame:
    """Map each standardised ``name`` to its ``completed``, ``corrected`` and ``street`` values."""
    names = checkpoint_dataframe(mentions.groupBy("name").agg(*sum_columns("mentions")))
    name_cells = checkpoint_dataframe(
        filter_not_null(mentions, *CELL_COLUMNS)
        .select("name", *CELL_COLUMNS)
        .distinct()
    )
    intersections = checkpoint_dataframe(intersections.distinct())

    def filter_candidates(
        candidates: DataFrame, overlap_condition: Column
    ) -> DataFrame:
        overlapping = _compute_cell_overlap(
            checkpoint_dataframe(candidates), name_cells
        ).filter(overlap_condition)
        return overlapping.select("name", "meant").join(
            intersections, ["name", "meant"], "left_anti"
        )

    # A truncated name is rarely a distinct street, so accept 50% cell overlap or no location data.
    num_cells = F.col("cells")
    num_shared = F.col("shared")
    completions = filter_candidates(
        _find_prefix_matches(names), 2 * num_shared >= num_cells
    )
    misspellings = checkpoint_dataframe(
        filter_candidates(
            _find_fuzzy_matches(names), (num_shared == num_cells) & (num_cells > 0)
        )
    )
    # Exclude corrections whose target is itself a misspelling.
    corrections = misspellings.join(
        misspellings.select(F.col("name").alias("meant")), "meant", "left_anti"
    )
    return (
        names.join(completions.toDF("name", "completed"), "name", "left")
        .withColumn("whole", F.coalesce("completed", "name"))
        .join(
            corrections.select("name", "meant").toDF("whole", "corrected"),
            "whole",
            "left",
        )
        .withColumn("street", F.coalesce("corrected", "whole"))
    )


def _is_remark(column: str) -> Column:
    return F.col(column).rlike(_REMARK_PATTERN)


def _has_street_type(column: str) -> Column:
    return F.substring_index(column, " ", -1).isin(*STREET_TYPES)


def _find_prefix_matches(names: DataFrame) -> DataFrame:
    """Match each ``name`` lacking a street type to a unique, more frequent completion (``meant``).

    The name must be a prefix covering at least half of the complete name.
    """
    length = F.length("name")
    prefix_length = F.explode(F.sequence(F.ceil(length / 2).cast("int"), length - 1))
    prefix_lookup = (
        names.filter(is_complete_street_name("name"))
        .withColumn("cut", prefix_length)
        .groupBy(F.left("name", "cut").alias("start"))
        .agg(
            F.when(F.count("*") == 1, F.min(F.struct("name", "mentions"))).alias(
                "whole"
            )
        )
        .withColumnRenamed("start", "name")
    )
    meets_frequency_ratio = F.col(
        "whole.mentions"
    ) >= _COMPLETION_FREQUENCY_RATIO * F.col("mentions")
    matches = (
        names.filter(~_has_street_type("name"))
        .join(prefix_lookup, "name")
        .filter(meets_frequency_ratio)
    )
    return matches.select("name", F.col("whole.name").alias("meant"))


def _find_fuzzy_matches(names: DataFrame) -> DataFrame:
    """Match each ``name`` to its most frequent one-edit variant (``meant``) with equal digits."""
    name = F.col("name")
    patterns = names.filter(~_is_remark("name")).select(
        "name", "mentions", F.inline(one_edit_patterns(name))
    )
    # Names sharing a pattern differ by one character, so the alphabet size bounds each partition.
    # Standalone letters distinguish streets just as digits do, e.g. AVENUE A and AVENUE B.
    identifiers = F.regexp_replace(name, r"(?<![^ ])(\p{L})(?![^ ])|[^0-9]", "$1")
    pattern_window = Window.partitionBy("gap", "rest", identifiers)
    return (
        patterns.withColumn(
            "best", F.max(F.struct("mentions", "name")).over(pattern_window)
        )
        .filter(
            F.col("best.mentions") >= _CORRECTION_FREQUENCY_RATIO * F.col("mentions")
        )
        .groupBy("name")
        .agg(F.max("best")["name"].alias("meant"))
    )


def _compute_cell_overlap(candidates: DataFrame, name_cells: DataFrame) -> DataFrame:
    """Count each candidate name's grid ``cells`` and how many are ``shared`` with its target."""
    target_cells = name_cells.toDF("meant", *CELL_COLUMNS).withColumn(
        "shared", F.lit(True)
    )
    overlap_counts = (
        lookup_join(name_cells, candidates, ["name"])
        .join(target_cells, ["meant", *CELL_COLUMNS], "left")
        .groupBy("name")
        .agg(F.count("*").alias("cells"), F.count("shared").alias("shared"))
    )
    return candidates.join(overlap_counts, "name", "left").fillna(0)


def _find_intersecting_streets(collisions: DataFrame) -> DataFrame:
    """Return standardised name pairs that intersect and must not be merged, in both orders."""
    intersections = (
        filter_not_null(collisions, *CORNER_COLUMNS).select(*CORNER_COLUMNS).distinct()
    )
    on_street, cross_street = (
        standardize_street_name(column, is_address=F.lit(False))
        for column in CORNER_COLUMNS
    )
    pairs = intersections.select(on_street.alias("a"), cross_street.alias("b"))
    return pairs.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("name", "meant"))
