from __future__ import annotations

import math

import numpy as np
import pytest

from isotherm.operators.nearest import nearest_stations
from isotherm.session import create_local_dataframe
from tests.support import to_sorted_pandas, collect_column


def generate_random_coordinates(rng, n, lat=0.0, lon=0.0, spread=200.0):
    lats = np.clip(lat + rng.uniform(-spread, spread, n) / 2, -90, 90)
    return list(
        zip(
            lats.tolist(),
            ((lon + rng.uniform(-spread, spread, n) + 180) % 360 - 180).tolist(),
        )
    )


def search(spark, sites, stations, k):
    sites_df = create_local_dataframe(
        spark,
        [(n, *coord) for n, coord in enumerate(sites)],
        "site_id long, lat double, lon double",
    )
    rows = [(f"{n:08d}", *coord) for n, coord in enumerate(stations)]
    stations_df = create_local_dataframe(
        spark, rows, "station_id string, lat double, lon double"
    )
    return nearest_stations(sites_df, stations_df, k)


def to_unit_vectors(coords):
    """Convert (lat, lon) pairs to unit vectors. At a pole, all longitudes map to exactly the same vector."""
    lat, lon = np.radians(coords).T
    cos_lat = np.sin(np.pi / 2 - np.abs(lat))
    return np.column_stack([cos_lat * np.cos(lon), cos_lat * np.sin(lon), np.sin(lat)])


@pytest.mark.parametrize("k", [1, 4, 20])
def test_matches_brute_force_search(spark, k):
    rng = np.random.default_rng(k)

    def make_coordinates(n):
        return [
            *generate_random_coordinates(rng, n),
            *generate_random_coordinates(rng, 3 * n, 51, 17, 0.01),
            *generate_random_coordinates(rng, n, 51, 17, 1e-5),
            *generate_random_coordinates(rng, n, -20, 180, 0.5),
            *[
                (lat, 360 * rng.random() - 180)
                for lat, _ in generate_random_coordinates(rng, n, 89.9, 0, 0.1)
            ],
            *[(10.0, 10.0)] * n,
        ]

    sites = make_coordinates(30)
    stations = make_coordinates(60)
    result = to_sorted_pandas(search(spark, sites, stations, k), "site_id", "nearness")
    chords = np.linalg.norm(
        to_unit_vectors(sites)[:, None] - to_unit_vectors(stations), axis=2
    )
    expected_ids = np.argsort(chords, axis=1, kind="stable")[:, :k]
    assert result.station_id.astype(int).tolist() == expected_ids.ravel().tolist()
    expected_km = (
        2 * 6371 * np.arcsin(np.take_along_axis(chords, expected_ids, axis=1) / 2)
    )
    np.testing.assert_allclose(result.distance_km, expected_km.ravel(), atol=1e-6)


def test_breaks_distance_ties_by_lowest_station_id(spark):
    result = search(
        spark, [(90.0, 33.0)], [(80.0, lon) for lon in range(-170, 180, 10)], 4
    )
    assert collect_column(result, "station_id", "nearness") == [
        f"{n:08d}" for n in range(4)
    ]


def test_handles_fewer_than_k_stations(spark):
    assert collect_column(
        search(spark, [(0.0, 0.0)], [(0.0, 180.0), (None, 0.0)], 4),
        "distance_km",
        "nearness",
    ) == [pytest.approx(math.pi * 6371)]
    assert search(spark, [(0.0, 0.0)], [], 4).count() == 0
