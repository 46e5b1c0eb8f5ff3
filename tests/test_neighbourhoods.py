"""Test connected components, fuzzy matching and radius sums against brute-force references."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.functions.geo import EARTH_RADIUS_METRES
from kerbline.functions.text import one_edit_patterns
from kerbline.operators.components import with_component
from kerbline.operators.radius import sum_within_radius
from tests.helpers import make_df_from_columns, values


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so a small graph spans several tasks, like a large one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


@pytest.mark.usefixtures("uncoalesced")
@pytest.mark.parametrize("name", [int, "né{}".format], ids=["numbers", "text"])
def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(spark, name):
    nodes = [name(n) for n in random.Random(1).sample(range(-500, 500), 420)]
    chain = nodes[:200]
    hub = nodes[200]
    spokes = nodes[201:300]
    random_graph_nodes = nodes[300:400]
    edges = [
        *itertools.pairwise(chain),
        *((spoke, hub) for spoke in spokes),
        *(random.Random(seed).choices(random_graph_nodes, k=2) for seed in range(60)),
        (hub, hub),
    ]
    src_ids, dst_ids = zip(*edges)
    result_df = with_component(
        make_df_from_columns(spark, id=nodes),
        "id",
        make_df_from_columns(spark, a=src_ids, b=dst_ids),
    )
    assert values(result_df) == reference_connected_components(nodes, edges)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_strings_share_a_pattern_iff_one_edit_apart(spark):
    words = [
        "".join(letters)
        for n in (2, 3, 4)
        for letters in itertools.product("aé🚲", repeat=n)
    ]
    rows = (
        make_df_from_columns(spark, word=words)
        .select("word", one_edit_patterns("word"))
        .collect()
    )
    patterns_by_word = {word: set(patterns) for word, patterns in rows}
    for a, b in itertools.combinations(words, 2):
        assert bool(patterns_by_word[a] & patterns_by_word[b]) == is_one_edit_apart(
            a, b
        ), (a, b)


def haversine_metres(site, points):
    (site_lat, site_lon), (lat, lon) = np.radians(site), np.radians(points).T
    lon_term = np.cos(lat) * np.cos(site_lat) * np.sin((lon - site_lon) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_METRES
        * np.arcsin(np.sqrt(np.sin((lat - site_lat) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("points_per_cube", [10_000, 8], ids=["flat", "subdivided"])
def test_sum_within_radius_matches_brute_force_including_pole_and_antimeridian(
    spark, points_per_cube
):
    sample_uniform = np.random.default_rng(0).uniform
    points = np.vstack(
        [
            sample_uniform((33.25, -41.5), (33.254, -41.496), (800, 2)),
            sample_uniform((33.252, -41.498), (33.2521, -41.4979), (400, 2)),
            sample_uniform((10, 179.998), (10.002, 180), (100, 2)),
            sample_uniform((10, -180), (10.002, -179.998), (100, 2)),
            sample_uniform((89.998, -180), (90, 180), (200, 2)),
        ]
    )
    weights = np.arange(len(points))
    points_df = make_df_from_columns(
        spark, latitude=points[:, 0], longitude=points[:, 1], weight=weights
    )
    sites_df = points_df.filter(F.col("weight") % 5 == 0)
    result_df = sum_within_radius(sites_df, points_df, ["weight"], 100, points_per_cube)
    assert values(result_df) == sorted(
        (*site, weights[haversine_metres(site, points) <= 100].sum())
        for site in points[::5]
    )


def test_subdivision_terminates_on_coincident_points(spark):
    pole_df = make_df_from_columns(
        spark, latitude=[90.0] * 4, longitude=[0.0, 0.0, 45.0, 90.0], n=[1] * 4
    )
    site_df = make_df_from_columns(spark, latitude=[89.9995], longitude=[10.0])
    assert values(
        sum_within_radius(site_df, pole_df, ["n"], 100, points_per_cube=1), "n"
    ) == [4]
