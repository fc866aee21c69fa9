"""Compare the spatial operators with brute force on inputs that stress their grids and optimizations."""

import random
import statistics
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgelens.operators import broadcasts, proximity
from lodgelens.operators.local_median import peer_medians
from lodgelens.operators.nearest import nearest_neighbours
from lodgelens.operators.radius import radius_join
from tests.brute_force import distances_km, connected_component_ids
from tests.comparing import assert_rows_equal

POINTS_SCHEMA = "id long, latitude double, longitude double"
CIRCLES_SCHEMA = "circle long, centre_lat double, centre_lon double, radius_km double"

latitudes = st.floats(-90, 90) | st.floats(89.9, 90) | st.floats(-0.01, 0.01)
longitudes = st.floats(-180, 180) | st.floats(179.99, 180) | st.floats(-180, -179.99)


def create_df_with_ids(spark, rows, schema):
    return spark.createDataFrame(
        [(row_id, *row) for row_id, row in enumerate(rows)], schema
    )


def generate_point_clusters(rng, n_clusters, cluster_size, width):
    """Generate Gaussian point clusters in an area about 3 km wide that spans the antimeridian."""
    centres = [
        (rng.uniform(60, 60.025), rng.uniform(179.975, 180.025))
        for _ in range(n_clusters)
    ]
    return [
        (rng.gauss(lat, width), (rng.gauss(lon, 2 * width) + 180) % 360 - 180)
        for lat, lon in centres
        for _ in range(cluster_size)
    ]


def assert_radius_join_is_exact(spark, points):
    """Compare ``radius_join`` with brute force, with each radius just large enough to include the next point."""
    distances = distances_km(points, points)
    radii = np.roll(distances, -1, axis=1).diagonal() * (1 + 1e-7) + 1e-9
    circles = [(*point, float(radius)) for point, radius in zip(points, radii)]
    pairs_df = radius_join(
        create_df_with_ids(spark, circles, CIRCLES_SCHEMA),
        create_df_with_ids(spark, points, POINTS_SCHEMA),
    )
    assert_rows_equal(
        pairs_df.select("circle", "id"),
        np.argwhere(distances <= radii[:, None]).tolist(),
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(latitudes, longitudes), min_size=40, max_size=80))
def test_radius_join_anywhere_on_the_globe(spark, points):
    assert_radius_join_is_exact(spark, points)


def test_radius_join_with_some_levels_broadcast_and_some_shuffled(spark, monkeypatch):
    monkeypatch.setattr(broadcasts, "BROADCAST_LIMIT_BYTES", 30_000)
    assert_radius_join_is_exact(
        spark,
        generate_point_clusters(random.Random(1), 8, 25, 0.0003) + [(-40.0, 10.0)],
    )


def test_nearest_neighbours_in_dense_and_sparse_regions(spark):
    rng = random.Random(2)
    sparse_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points = (
        generate_point_clusters(rng, 5, 40, 0.0002)
        + sparse_points
        + [sparse_points[0]] * 9
    )
    expected = []
    for point_id, distances in enumerate(distances_km(points, points)):
        neighbours = sorted(
            (round(km, 6), i) for i, km in enumerate(distances) if i != point_id
        )
        expected += [
            (point_id, rank, neighbour_id)
            for rank, (_, neighbour_id) in enumerate(neighbours[:3], 1)
        ]
    assert_rows_equal(
        nearest_neighbours(create_df_with_ids(spark, points, POINTS_SCHEMA), 3).drop(
            "distance"
        ),
        expected,
    )


def test_nearest_neighbours_with_fewer_than_k_candidates(spark):
    result_df = nearest_neighbours(
        create_df_with_ids(spark, [(0.0, 0.0), (0.0, 180.0)], POINTS_SCHEMA), 5
    )
    assert_rows_equal(result_df.drop("distance"), [(0, 1, 1), (1, 1, 0)])


def test_clusters_are_exact_when_sampled_points_miss_a_link(spark, monkeypatch):
    monkeypatch.setattr(proximity, "WITNESSES", 2)
    rng = random.Random(3)
    points = generate_point_clusters(rng, 25, 40, 0.0004)
    prices = np.array(
        [rng.choice([100, 110, 143, 170, 400]) for _ in points], dtype=float
    )
    similar_price = 10 * np.maximum.outer(prices, prices) <= 13 * np.minimum.outer(
        prices, prices
    )
    edges = np.argwhere(similar_price & (distances_km(points, points) <= 0.3)).tolist()
    expected = connected_component_ids(range(len(points)), edges)

    rows = [(*point, price) for point, price in zip(points, prices.tolist())]
    criteria = proximity.LinkCriteria(0.3, alike="price", max_ratio=Fraction(13, 10))
    result_df = proximity.linked_clusters(
        create_df_with_ids(spark, rows, f"{POINTS_SCHEMA}, price double"), criteria
    )
    assert_rows_equal(result_df.select("id", "cluster_id"), expected.items())


def test_medians_are_exact_when_nearby_points_share_most_peers(spark):
    rng = random.Random(4)
    points = generate_point_clusters(rng, 3, 500, 0.002)
    points += points[:50]
    prices = np.array([rng.randrange(1, 300) for _ in points], dtype=float)
    within_radius = distances_km(points, points) <= 1
    np.fill_diagonal(within_radius, False)
    expected = [
        (point_id, int(peer_mask.sum()), statistics.median(prices[peer_mask].tolist()))
        for point_id, peer_mask in enumerate(within_radius)
    ]
    rows = [(*point, price) for point, price in zip(points, prices.tolist())]
    result_df = peer_medians(
        create_df_with_ids(spark, rows, f"{POINTS_SCHEMA}, price double"),
        "price",
        1.0,
        [],
    )
    assert_rows_equal(result_df.select("id", "n_peers", "median"), expected)
