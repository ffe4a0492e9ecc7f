"""Tests for spatial joins against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from random import Random

import pytest

from roadpulse.functions.geo import EARTH_RADIUS_M
from roadpulse.operators.spatial import join_boxes, find_nearest_sites
from tests.helpers import make_df


def distance_m(point_a: tuple[float, float], point_b: tuple[float, float]) -> float:
    def to_unit_vector(lat: float, lon: float) -> tuple[float, ...]:
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(
        to_unit_vector(*map(math.radians, point_a)),
        to_unit_vector(*map(math.radians, point_b)),
    )
    return 2 * EARTH_RADIUS_M * math.asin(min(chord / 2, 1.0))


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_joins_points_to_bounding_boxes_of_any_size(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(0)
    points = [
        (rng.randrange(-40, 40) / 16, rng.randrange(-40, 40) / 16) for _ in range(300)
    ]
    boxes = [(-1e308, -1e308, 1e308, 1e308), (1.0, 0.0, -1.0, 2.0)]
    for lat, lon in rng.choices(points, k=80):
        height, width = rng.choices([0, 1e-9, 1 / 16, 0.3, 2, 400], k=2)
        boxes.append((lat, lon - width, lat + height, lon))
    expected = [
        (lat, lon, *box)
        for lat, lon in points
        for box in boxes
        if box[0] <= lat <= box[2] and box[1] <= lon <= box[3]
    ]
    joined_df = join_boxes(
        make_df(spark, [*points, (None, None)], "lat double, lon double"),
        make_df(
            spark,
            [*boxes, (None, -9, 9, 9)],
            "min_lat double, min_lon double, max_lat double, max_lon double",
        ),
    )
    assert sorted(joined_df.collect()) == sorted(expected)


def test_nearest_sites_in_dense_cluster_at_pole_and_across_antimeridian(spark):
    rng = Random(0)

    def generate_points(
        count: int, lat: float, lon: float, max_offset: float
    ) -> list[tuple[float, float]]:
        return [
            (
                lat + rng.uniform(-max_offset, max_offset),
                lon + rng.uniform(-max_offset, max_offset),
            )
            for _ in range(count)
        ]

    sites = (
        generate_points(1_500, 10, 20, 0.0002)
        + generate_points(60, 10, 20, 0.02)
        + [(10.0, 20.0)] * 300
    )
    sites += [(89.999, 170.0), (0.0, -179.999), (-30.0, 0.001), (-30.0, -0.001)]
    points = generate_points(30, 10, 20, 0.0003) + generate_points(60, 10, 20, 0.03)
    points += [
        (10.0, 20.0),
        (89.999, -10.0),
        (0.0, 179.999),
        (-30.0, 0.0),
        (-60.0, 0.0),
    ]
    matches = find_nearest_sites(
        make_df(spark, points * 2, "lat double, lon double"),
        make_df(
            spark,
            [(site_id, *site) for site_id, site in enumerate(sites)],
            "site bigint, lat double, lon double",
        ),
        radius_m=500,
    ).collect()

    nearest = {
        point: min(
            (round(distance_m(point, site), 6), site_id)
            for site_id, site in enumerate(sites)
        )
        for point in points
    }
    assert sorted(row[:3] for row in matches) == sorted(
        (*point, site_id)
        for point, (distance, site_id) in nearest.items()
        if distance <= 500
    )
    assert 40 < len(matches) < len(points)
    for row in matches:
        assert row.distance_m == pytest.approx(nearest[row[:2]][0], abs=1e-4)
