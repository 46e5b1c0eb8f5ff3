"""Tests for street name resolution, using synthetic spelling variants with known expected results."""

import pytest
from pyspark.sql import functions as F

from kerbline.reports import street_names
from kerbline.reports.street_matching import match_notes
from kerbline.schema import SCENE_NOTES_SCHEMA, STREET_COLUMNS
from kerbline.sources.tables import read_collisions_with_id, read_table
from tests.helpers import collisions, make_df, values

BASE_LOCATION = {"latitude": 33.2501, "longitude": -41.5001}
OTHER_LOCATION = {"latitude": 33.3001, "longitude": -41.6001}
COMMON_STREET_NAMES = [
    "MARROWBY AVENUE",
    "GREAT TOLLEN PARKWAY",
    "WEST 42 STREET",
    "OAKEN ROAD",
    "OAKEN LANE",
]
LONG_STREET_NAME = (
    "ADMIRAL HORATIA WINTERBOURNE OF THE NORTHERN ISLANDS MEMORIAL BOULEVARD"
)
COMMON_STREET_NAMES += [LONG_STREET_NAME, "ELM WAY", "AVENUE A", "E STREET"]
# Each variant is (field, raw text, location, expected street, expected method).
VARIANTS = [
    ("on", " marrowby  avenue ", BASE_LOCATION, "MARROWBY AVENUE", "standardised"),
    ("cross", "MARROWBY AVE", {}, "MARROWBY AVENUE", "standardised"),
    ("on", "MARROWBY AVEN", {}, "MARROWBY AVENUE", "standardised"),
    ("off", "12-14     MARROWBY AV", {}, "MARROWBY AVENUE", "standardised"),
    ("on", "MARROWBI AVENUE", BASE_LOCATION, "MARROWBY AVENUE", "corrected"),
    ("on", "MAROWBY AVE", BASE_LOCATION, "MARROWBY AVENUE", "corrected"),
    ("on", "GREAT TOLLEN P", {}, "GREAT TOLLEN PARKWAY", "completed"),
    ("on", "GREAT TOLL", {}, "GREAT TOLLEN PARKWAY", "completed"),
    ("on", "HARROWBY AVENUE", OTHER_LOCATION, "HARROWBY AVENUE", "unchanged"),
    ("on", "WEST 43 STREET", BASE_LOCATION, "WEST 43 STREET", "unchanged"),
    *(
        ("cross", text, {}, "WEST 42 STREET", "standardised")
        for text in ("W 42 ST", "WEST 42 ST.", "WEST 42ND STREET", "w. 42nd st")
    ),
    (
        "on",
        LONG_STREET_NAME.replace("HORATIA", "HORACIA"),
        BASE_LOCATION,
        LONG_STREET_NAME,
        "corrected",
    ),
    ("on", "ELN WAY", BASE_LOCATION, "ELM WAY", "corrected"),
    ("on", "AVENUE B", BASE_LOCATION, "AVENUE B", "unchanged"),
    ("on", "MARROWBY", OTHER_LOCATION, "MARROWBY", "unchanged"),
    ("on", "OAKEN", BASE_LOCATION, "OAKEN", "unchanged"),
    ("off", "3 AVE", {}, "3 AVENUE", "standardised"),
    ("off", "120 3 AVENUE", {}, "3 AVENUE", "standardised"),
    (
        "off",
        "BY THE GATE; " * 300 + "№ 4",
        {},
        "BY THE GATE; " * 300 + "№ 4",
        "unchanged",
    ),
]


@pytest.fixture(scope="module")
def reports(spark):
    variant_rows = [
        {f"{field}_street_name": text, **location}
        for field, text, location, *_ in VARIANTS
    ]
    common_rows = [
        {"on_street_name": name, **BASE_LOCATION} for name in COMMON_STREET_NAMES
    ] * 30
    return collisions(spark, *common_rows, *variant_rows, {"on_street_name": "  "}, {})


def test_resolves_variants_without_merging_similar_streets(reports):
    resolved = values(
        street_names.resolve_street_names(reports), "written", "street", "method"
    )
    expected = [(text, street, method) for _, text, _, street, method in VARIANTS]
    assert resolved == sorted(
        expected + [(name, name, "unchanged") for name in COMMON_STREET_NAMES]
    )


def test_similarly_named_cross_street_is_not_treated_as_misspelling(spark):
    base_row = {"on_street_name": "MARROWBY AVENUE", **BASE_LOCATION}
    df = collisions(
        spark, *[base_row] * 30, {**base_row, "cross_street_name": "HARROWBY AVENUE"}
    )
    assert set(values(street_names.resolve_street_names(df), "method")) == {"unchanged"}


@pytest.mark.parametrize(("alone", "longer", "crossing"), [(50, 1, 0), (1, 50, 1)])
def test_street_without_type_suffix_is_not_completed_to_another_street(
    spark, alone, longer, crossing
):
    street, terrace = (
        {STREET_COLUMNS[0]: name, **BASE_LOCATION}
        for name in ("BROADWAY", "BROADWAY TERRACE")
    )
    intersection = {**terrace, "cross_street_name": "BROADWAY"}
    df = collisions(
        spark, *[street] * alone, *[terrace] * longer, *[intersection] * crossing
    )
    assert set(values(street_names.resolve_street_names(df), "method")) == {"unchanged"}


def test_completes_most_truncated_names_with_few_false_matches(spark, data_root):
    clean_df = read_collisions_with_id(spark, str(data_root / "sf0.01"))
    # Duplicate 5% of the rows with the street name truncated before its type suffix.
    truncated_name = F.regexp_replace(F.trim(STREET_COLUMNS[0]), " [^ ]+$", "")
    sample_df = clean_df.sample(0.05, seed=1)
    truncated_df = sample_df.withColumns(
        {"meant": F.col(STREET_COLUMNS[0]), STREET_COLUMNS[0]: truncated_name}
    )
    resolved_df = street_names.resolve_street_names(
        clean_df.union(truncated_df.drop("meant"))
    )
    street_lookup = dict(
        values(
            resolved_df.filter(F.col("field") == STREET_COLUMNS[0]), "written", "street"
        )
    )
    name_pairs = values(
        truncated_df.filter(F.isnotnull("meant")), STREET_COLUMNS[0], "meant"
    )
    missed = [
        street_lookup[text]
        for text, original in name_pairs
        if street_lookup[text] != street_lookup[original]
    ]
    false_matches = [
        street for street in missed if street.split()[-1] in street_names.STREET_TYPES
    ]
    assert len(missed) / len(name_pairs) < 0.25
    assert len(false_matches) / len(name_pairs) < 0.005


def test_ranking_groups_spellings_and_addresses_by_resolved_street(reports):
    ranking_df = street_names.resolved_street_ranking(reports, k=2)
    assert values(ranking_df, "rank", "street", "collisions", "spellings") == [
        (1, "MARROWBY AVENUE", 35, 6),
        (2, "GREAT TOLLEN PARKWAY", 32, 3),
    ]


def test_preserves_mention_count_and_nearly_all_mentions_have_type_suffix(
    spark, data_root
):
    df = read_collisions_with_id(spark, str(data_root / "sf0.01"))
    mention_count = sum(
        df.filter(F.trim(field) != "").count() for field in STREET_COLUMNS
    )
    resolved = values(street_names.resolve_street_names(df), "street", "mentions")
    with_suffix_count = sum(
        n for street, n in resolved if street.split()[-1] in street_names.STREET_TYPES
    )
    assert sum(n for _, n in resolved) == mention_count
    assert with_suffix_count / mention_count > 0.99


def test_corrects_most_injected_typos_without_merging_streets(spark, data_root):
    clean_df = read_collisions_with_id(spark, str(data_root / "sf0.1"))
    # Duplicate 1% of the rows with one character of the street name overwritten to simulate a typo.
    mistyped_df = clean_df.sample(0.01, seed=1).withColumns(
        {
            "meant": F.col("on_street_name"),
            "on_street_name": F.overlay(STREET_COLUMNS[0], F.lit("#"), 3),
        }
    )
    resolved_df = street_names.resolve_street_names(
        clean_df.union(mistyped_df.drop("meant"))
    )
    street_lookup = dict(
        values(
            resolved_df.filter(F.col("field") == STREET_COLUMNS[0]), "written", "street"
        )
    )
    name_pairs = values(
        mistyped_df.filter(F.isnotnull("meant")), "on_street_name", "meant"
    )
    corrected_count = sum(
        street_lookup[text] == street_lookup[original] for text, original in name_pairs
    )
    assert corrected_count / len(name_pairs) > 0.8
    assert all(
        "#" in name
        for name in values(resolved_df.filter("method = 'corrected'"), "written")
    )


def test_note_is_matched_by_spelling_then_by_location(spark):
    streets = {
        "MARROWBY AVENUE": BASE_LOCATION,
        "HARROWBY AVENUE": OTHER_LOCATION,
        "PEÑA LANE": BASE_LOCATION,
    }
    collisions_df = collisions(
        spark,
        *({STREET_COLUMNS[0]: name, **location} for name, location in streets.items()),
    )
    cases = [
        ("pena ln.", {}, "PEÑA LANE", "exact"),
        ("MRAROWBY AVENU3", {}, "MARROWBY AVENUE", "corrected"),
        ("ARROWBY AVE", BASE_LOCATION, "MARROWBY AVENUE", "corrected"),
        ("ARROWBY AVE", OTHER_LOCATION, "HARROWBY AVENUE", "corrected"),
        ("Harrowby Avenue", BASE_LOCATION, "HARROWBY AVENUE", "exact"),
        ("HARROWB", {}, "HARROWBY AVENUE", "completed"),
        ("by the gate; " * 300, BASE_LOCATION, None, None),
    ]
    rows = (
        {"note_id": n, STREET_COLUMNS[0]: case[0], **case[1]}
        for n, case in enumerate(cases)
    )
    matched_df = match_notes(make_df(spark, rows, SCENE_NOTES_SCHEMA), collisions_df)
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert values(matched_df, "note_id", "street", "method") == expected


def test_notes_are_matched_to_the_street_of_their_collision(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    notes_df = read_table(spark, data_dir, "scene_notes")
    collisions_df = read_collisions_with_id(spark, data_dir)
    names = (
        street_names.standardize_street_name(field, F.lit(field == STREET_COLUMNS[2]))
        for field in STREET_COLUMNS
    )
    reported_df = collisions_df.select(
        "collision_id", F.array_compact(F.array(*names)).alias("streets")
    )
    matched_df = match_notes(notes_df.drop("collision_id"), collisions_df).join(
        notes_df, "note_id"
    )
    pairs = values(matched_df.join(reported_df, "collision_id"), "street", "streets")
    assert sum(street in streets for street, streets in pairs) / len(pairs) > 0.97
