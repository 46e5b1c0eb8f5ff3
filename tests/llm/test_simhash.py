import random
from itertools import combinations

import pytest
import xxhash

from kerbline.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.helpers import make_df_from_columns, values
from tests.llm.corpora import (
    BLANK_ROWS,
    DOCUMENTS_SCHEMA,
    sort_rows,
    generate_overlapping_docs,
    table,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_near_duplicate_pairs(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return components


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_edges_yield_same_connected_components_as_brute_force(spark, radius):
    rng = random.Random(radius)
    fingerprints = [0, -1, 2**63 - 1]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(to_signed_int64(rng.choice(fingerprints) ^ flip_mask))
    nodes = sorted(set(fingerprints))
    edges = values(
        build_fingerprint_edges(make_df_from_columns(spark, fingerprint=nodes), radius)
    )
    assert set(edges) <= set(find_near_duplicate_pairs(nodes, radius))
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_duplicate_pairs(nodes, radius)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    base_words = [f"w{n}" for n in range(300)]
    edited_rows = [
        (800 + n, " ".join([*base_words[: 9 * n], "new", *base_words[9 * n + n :]]))
        for n in range(25)
    ]
    rows = [
        *generate_overlapping_docs(60, 6),
        *edited_rows,
        *BLANK_ROWS,
        edited_rows[3],
        (803, "other"),
        (None, "no id"),
    ]
    rows.append((700, "x y z " * 12_000))
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = find_connected_components(
        set(fingerprints), find_near_duplicate_pairs(set(fingerprints), 4)
    )
    assert any(len(members) > 2 for members in components.values())
    doc_fingerprints = [(doc_id, fp) for (doc_id, _), fp in zip(rows, fingerprints)]
    expected = [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in doc_fingerprints
                    if other_fp in components[fp] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]
    assert values(find_near_duplicates(table(spark, rows))) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_huge")
def test_keeps_one_row_per_near_duplicate_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c"),
        (None, "d"),
        *((n, "A  B") for n in range(2, 40)),
    ]
    deduped_df = drop_near_duplicates(table(spark, [*rows, *BLANK_ROWS]))
    assert deduped_df.columns == DOCUMENTS_SCHEMA.names
    assert values(deduped_df, "doc_id", "text") == [
        (None, "d"),
        (1, "a b"),
        (1, "c"),
        (9001, None),
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
