"""Tests comparing distributed operators with brute-force results, using low thresholds to cover every code path."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlake.operators import graph, joins, ranking
from cartlake.operators.layout import interleave_bits
from cartlake.operators.lineage import stage
from cartlake.operators.pairs import find_cooccurring_pairs
from cartlake.operators.spatial import within_radius
from cartlake.queries import analytics, models
from tests.support import assert_same_rows, create_df, haversine_km, select, settings


@pytest.fixture
def many_ranges(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def rng():
    return random.Random(11)


def test_running_totals_accumulate_across_range_partitions(spark, many_ranges, rng):
    rows = [
        (rng.choice(["hot", "hot", "hot", None, f"g{n % 9}"]), n, rng.randint(-5, 5))
        for n in range(300)
    ]

    def sum_amounts(group, start):
        return sum(
            amount for row_group, n, amount in rows if row_group == group and n >= start
        )

    df = create_df(spark, "g string, n int, amount int", rows)
    expected = [(*row, sum_amounts(*row[:2]), sum_amounts(row[0], 0)) for row in rows]
    assert_same_rows(
        ranking.running_totals(df, ["g"], [F.desc("n")], ["amount"]), expected
    )
    assert_same_rows(
        ranking.with_row_number(df, [], [F.asc("n")], "place"),
        [(*row, row[1] + 1) for row in rows],
    )


def test_percentiles_are_exact_across_range_partitions(spark, many_ranges, rng):
    sizes = {"hot": 400, "odd": 7, "two": 2, "one": 1, None: 10}
    groups = {
        name: sorted(rng.randrange(90) / 2 for _ in range(size))
        for name, size in sizes.items()
    }
    df = create_df(
        spark,
        "g string, v double",
        ((name, v) for name, values in groups.items() for v in [*values, None]),
    )
    percentiles = (1, 50, 90, 99, 100)

    agg_exprs = [
        ranking.median_of("v"),
        *(ranking.percentile_of("v", percentile) for percentile in percentiles),
    ]
    expected = [
        (
            name,
            statistics.median(values),
            *(values[math.ceil(len(values) * p / 100) - 1] for p in percentiles),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(
        ranking.distribution(df, ["g"], "v").groupBy("g").agg(*agg_exprs), expected
    )


@pytest.mark.parametrize(
    ("small_group", "block_size"),
    [(0, 3), (0, 128), (3, 3), (16, 128), (40, 3), (99, 3)],
)
def test_cooccurring_pairs_match_brute_force(spark, rng, small_group, block_size):
    groups = [
        sorted(rng.sample(range(60), size))
        for size in (50, 30, 30, 12, *rng.choices([1, 2, 3, 5], k=60))
    ]
    member_counts = Counter(member for group in groups for member in group)
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))

    memberships_df = create_df(
        spark,
        "group int, member int",
        ((n, m) for n, group in enumerate(groups) for m in group),
    )
    expected = [
        (a, b, count, member_counts[a], member_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert_same_rows(
        find_cooccurring_pairs(memberships_df, small_group, block_size), expected
    )


def test_large_group_does_not_cause_pair_explosion(spark):
    # Generating all pairs for group -1 would produce five billion rows.
    members_df = spark.range(100_000).withColumnRenamed("id", "member")
    memberships_df = members_df.select(
        F.explode(F.array(F.lit(-1), F.floor(F.col("member") / 2))).alias("group"),
        "member",
    )
    assert_same_rows(
        find_cooccurring_pairs(memberships_df).groupBy("shared").count(), [(2, 50_000)]
    )


def test_connected_components_handles_long_chains_and_hubs(spark, rng):
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:250]
    star = nodes[250:380]
    ring = nodes[380:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise([*ring, ring[0]]),
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, ring, pair)
        for node in component
    ]
    assert_same_rows(
        graph.connected_components(create_df(spark, "a int, b int", edges)), expected
    )


def test_copurchase_rank_matches_reference_pagerank(spark, any_dir):
    adjacency = defaultdict(dict)
    for a, b, weight in select(any_dir, "FROM product_links"):
        adjacency[a][b] = adjacency[b][a] = weight
    weighted_degree = {node: sum(edges.values()) for node, edges in adjacency.items()}
    scores = {node: 1 / len(adjacency) for node in adjacency}
    for _ in range(20):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(scores[src] * w / weighted_degree[src] for src, w in edges.items())
            for node, edges in adjacency.items()
        }
    assert_same_rows(
        analytics.copurchase_rank(spark, any_dir),
        [(n, weighted_degree[n], scores[n]) for n in adjacency],
    )


def test_hub_placement_matches_reference_weighted_kmeans(spark, any_dir):
    sites_sql = """
        SELECT lat, lng, count(*) FROM newest_customers JOIN zip_positions ON zip_code_prefix = customer_zip_code_prefix
        GROUP BY zip_code_prefix, lat, lng ORDER BY count(*) DESC, zip_code_prefix
    """
    points, weights = np.hsplit(
        np.array(select(any_dir, sites_sql), dtype=float).reshape(-1, 3), [2]
    )
    hubs = points[:10].copy()

    def assign_clusters():
        nearest_hub = np.array(
            [((hubs - point) ** 2).sum(axis=1).argmin() for point in points]
        )
        return [nearest_hub == i for i in range(len(hubs))]

    for _ in range(10):
        for i, mask in enumerate(assign_clusters()):
            if mask.any():
                hubs[i] = (points[mask] * weights[mask]).sum(axis=0) / weights[
                    mask
                ].sum()
    expected = [
        (i + 1, *hubs[i].tolist(), int(mask.sum()), int(weights[mask].sum()))
        for i, mask in enumerate(assign_clusters())
    ]
    assert_same_rows(models.delivery_hub_placement(spark, any_dir), expected)


@pytest.mark.parametrize(
    "cell_capacity", [6, 1000], ids=["crowded cells", "sparse cells"]
)
def test_radius_search_is_exact_in_dense_areas_and_near_pole_and_antimeridian(
    spark, rng, cell_capacity
):
    def generate_points(points_per_region):
        regions = [
            (-23.5, -46.6, 0.05, 0.05),
            (-23.5, -46.6, 0.8, 0.8),
            (89.5, 0, 0.5, 180),
            (10, 180, 0.5, 0.5),
        ]
        return [
            (
                lat + rng.uniform(-lat_delta, lat_delta),
                (lng + rng.uniform(-lng_delta, lng_delta) + 180) % 360 - 180,
            )
            for lat, lng, lat_delta, lng_delta in regions * points_per_region
        ]

    targets = [(*point, rng.randint(1, 4)) for point in generate_points(40)] * 2
    origins = [*generate_points(15), targets[0][:2], (0, 0)]
    expected = []
    for origin_id, origin in enumerate(origins):
        matches = [
            (weight, km)
            for *target, weight in targets
            if (km := haversine_km(origin, target)) <= 50
        ]
        if matches:
            expected.append(
                (
                    origin_id,
                    sum(weight for weight, _ in matches),
                    min(km for _, km in matches),
                )
            )

    origins_df = create_df(
        spark,
        "origin int, lat double, lng double",
        ((n, *point) for n, point in enumerate(origins)),
    )
    targets_df = create_df(spark, "lat double, lng double, weight int", targets)
    assert_same_rows(
        within_radius(stage(origins_df), stage(targets_df), 50, cell_capacity), expected
    )


def test_interleave_bits_treats_first_column_as_most_significant(spark):
    df = create_df(spark, "a int, b int", [(0b111, 0b000), (0b101, 0b011)])
    assert_same_rows(
        df.select(interleave_bits([F.col("a"), F.col("b")], bits=3)),
        [(0b101010,), (0b100111,)],
    )


def test_null_safe_join_matches_null_keys(spark):
    left_df, right_df = (
        create_df(spark, f"key string, {name} int", [(None, 1), (name, 2)])
        for name in ("a", "b")
    )
    assert_same_rows(
        joins.join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, 1, 1), ("a", 2, None)],
    )
