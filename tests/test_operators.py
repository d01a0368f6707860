"""Tests for operators that avoid all-pairs joins and skew, checked against brute force on random data."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.support import (
    assert_results_equal,
    sort_rows,
    make_listing,
    plan_of,
    run_sql,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.operators import skew
from tidystay.operators.clipping import clip_outliers
from tidystay.operators.components import component_roots
from tidystay.operators.nearest import EARTH_RADIUS_KM, find_nearest_centre
from tidystay.operators.proximity import find_proximity_links
from tidystay.operators.running import RunningAggregate, with_running_aggregates
from tidystay.operators.similar_text import (
    generate_edit_patterns,
    extract_blocking_substrings,
    text_id,
)
from tidystay.plans import entities, entities_sql
from tidystay.sources.literals import create_literal_df


def add_random_typo(rng, text, alphabet):
    """Apply one random insertion, deletion or substitution. May return the text unchanged."""
    index = rng.randrange(len(text) + 1)
    return text[:index] + rng.choice(["", *alphabet]) + text[index + rng.randrange(2) :]


@pytest.fixture(scope="module")
def texts():
    """Return all short strings over a two-letter alphabet, plus longer ones derived by successive random edits."""
    rng = Random(2)
    corpus = [
        "".join(letters)
        for length in range(6)
        for letters in product("ab", repeat=length)
    ]
    for text in ("sunny loft near the old quay", "aaaaaaaaaaaa", "abcabcabc"):
        variants = [text]
        for _ in range(60):
            variants.append(add_random_typo(rng, rng.choice(variants), "abc "))
        corpus += variants
    return sorted(set(corpus))


@pytest.fixture(scope="module")
def close_texts(texts):
    return {pair for pair in combinations(texts, 2) if plain.edit_distance(*pair) <= 2}


def pairs_sharing_blocking_key(keyed_df):
    keys_by_text = dict(keyed_df.groupBy("text").agg(F.collect_set("mark")).collect())
    key_sets = {text: set(keys) for text, keys in keys_by_text.items()}
    return {
        (left, right)
        for left, right in combinations(sorted(key_sets), 2)
        if key_sets[left] & key_sets[right]
    }


def test_texts_share_edit_pattern_iff_within_two_edits(spark, texts, close_texts):
    texts_df = create_literal_df(spark, zip(texts), "text string")
    patterns_df = generate_edit_patterns(texts_df, "text").join(
        texts_df.withColumn("text_id", text_id(F.col("text"), [])), "text_id"
    )
    assert (
        pairs_sharing_blocking_key(patterns_df.withColumn("mark", F.hex("pattern")))
        == close_texts
    )


def test_texts_within_two_edits_share_blocking_substring(spark, texts, close_texts):
    substrings_df = create_literal_df(spark, zip(texts), "text string").withColumn(
        "mark", F.explode(extract_blocking_substrings("text"))
    )
    assert pairs_sharing_blocking_key(substrings_df) >= close_texts


def test_connected_components_of_long_chains_stars_and_random_graphs(spark):
    rng = Random(4)
    edges = [
        *pairwise(range(600)),
        *pairwise(rng.sample(range(1000, 1600), 600)),
        *((2999, leaf) for leaf in range(2000, 2300)),
        *((rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)),
        (4000, 4000),
    ]
    roots_df = component_roots(create_literal_df(spark, edges, "one int, other int"))
    assert collect_sorted_tuples(roots_df) == sort_rows(
        plain.find_component_roots(edges).items()
    )


def test_proximity_links_yield_same_components_as_brute_force(spark):
    rng, max_distance = Random(6), 10
    points = [
        (point_id, rng.choice("ab"), *(rng.randrange(-110, 110) for _ in "xy"))
        for point_id in range(700)
    ]
    close_pairs = [
        (left[0], right[0])
        for left, right in combinations(points, 2)
        if left[1] == right[1]
        and abs(left[2] - right[2]) <= max_distance
        and abs(left[3] - right[3]) <= max_distance
    ]
    links_df = find_proximity_links(
        create_literal_df(spark, points, "id int, key string, x long, y long"),
        ["key"],
        max_distance,
    )
    assert plain.find_component_roots(
        collect_sorted_tuples(links_df)
    ) == plain.find_component_roots(close_pairs)


def test_relisted_groups_match_brute_force_for_host_with_many_listings(
    spark, texts, tmp_path
):
    rng = Random(7)
    rows = [
        make_listing(
            str(rng.randrange(600)),
            name=rng.choice(texts),
            latitude=f"{rng.randrange(-30, 30) / 10_000:.4f}",
            longitude=f"{rng.randrange(-30, 30) / 10_000:.4f}",
        )
        for _ in range(350)
    ]
    data_dir = write_inputs(tmp_path, raw_listings=rows)
    expected = run_sql(entities_sql.RELISTED_GROUPS, data_dir)
    assert len(expected["group_size"].unique()) > 4
    assert_results_equal(entities.relisted_groups(spark, data_dir), expected)


def unit_vector(lat, lon):
    lat, lon = math.radians(lat), math.radians(lon)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def test_finds_nearest_centre_locally_and_across_poles_and_antimeridian(spark):
    rng = Random(8)

    def generate_coordinates(count):
        global_points = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return global_points + [
            (rng.gauss(31, 0.05), rng.gauss(-41, 0.05)) for _ in range(count)
        ]

    centres = generate_coordinates(25)
    points = [
        *generate_coordinates(150),
        (90.0, 0.0),
        (-90.0, 180.0),
        (0.0, -180.0),
        (0.0, 180.0),
    ]
    result = find_nearest_centre(
        create_literal_df(spark, points, "lat double, lon double"),
        ["lat", "lon"],
        create_literal_df(spark, centres, "centre_lat double, centre_lon double"),
        tie_break="centre_lat",
    ).collect()
    assert len(result) == len(points)
    for row in result:
        chord, centre = min(
            (
                math.dist(unit_vector(row.lat, row.lon), unit_vector(*candidate)),
                candidate,
            )
            for candidate in centres
        )
        assert (row.centre_lat, row.centre_lon) == centre
        assert row.distance_km == pytest.approx(
            2 * EARTH_RADIUS_KM * math.asin(chord / 2)
        )


def reference_sigma_clip(values):
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if inliers == remaining:
            return (
                iterations,
                len(remaining),
                len(values) - len(remaining),
                min(remaining),
                max(remaining),
                float(mean),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("tail_size", [1000, 12])
def test_sigma_clipping_is_exact_regardless_of_pass_count(spark, tail_size):
    rng = Random(9)
    groups = {
        "long tail": [int(rng.lognormvariate(5, 1)) + 1 for _ in range(300)],
        "both tails": [500_000 + rng.randrange(50) for _ in range(200)]
        + [1, 2, 400_000, 600_000, 999_999_999],
        "exactly on the limit": [1] * 9 + [11],
        "all equal": [7] * 5,
        "alone": [3],
    }
    df = create_literal_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, price int",
    )
    expected = [(key, *reference_sigma_clip(values)) for key, values in groups.items()]
    assert collect_sorted_tuples(
        clip_outliers(df, ["key"], "price", tail_size)
    ) == sort_rows(expected)


@pytest.mark.parametrize("hot_share", [0, 1 / 3], ids=["even", "hot"])
def test_running_aggregates_match_reference_with_and_without_hot_key(spark, hot_share):
    rng = Random(10)
    rows = [
        (
            0 if rng.random() < hot_share else rng.randrange(500),
            time,
            rng.choice([None, *range(-30, 30)]),
        )
        for time in range(15_000)
    ]
    totals = Counter()
    next_time_by_key = {}
    preceding_totals = {}
    next_times = {}
    for key, time, value in rows:
        preceding_totals[time] = totals[key]
        totals[key] += value or 0
    for key, time, _ in reversed(rows):
        next_times[time], next_time_by_key[key] = next_time_by_key.get(key), time

    df = create_literal_df(
        spark, rng.sample(rows, len(rows)), "key int, time int, value int"
    )
    assert skew.has_hot_key(df, ["key"]) == bool(hot_share)
    result_df = with_running_aggregates(
        df,
        ["key"],
        ["time"],
        total=RunningAggregate("sum", "value"),
        next=RunningAggregate("min", "time", True),
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (key, time, value, preceding_totals[time], next_times[time])
        for key, time, value in rows
    )


@pytest.mark.parametrize(
    "limit", [skew.MAX_BROADCAST_BYTES, 0], ids=["fits", "too large"]
)
def test_filter_keys_are_broadcast_only_within_size_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = create_literal_df(
        session, [(1, "a"), (2, "a"), (3, "b"), (4, None)], "number int, key string"
    )
    filtered_df = skew.filter_by_keys(
        df, create_literal_df(session, [("a",), (None,)], "key string"), "left_anti"
    )
    assert collect_sorted_tuples(filtered_df) == [(3, "b"), (4, None)]
    assert ("BroadcastHashJoin" in plan_of(filtered_df)) == (limit > 0)
