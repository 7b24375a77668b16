import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.functions import geo
from tests.support import create_df, rows_of

PAIRS_SCHEMA = "lat_a double, lon_a double, lat_b double, lon_b double"
HERE = ("lat_a", "lon_a")
THERE = ("lat_b", "lon_b")


def test_distance_km_returns_great_circle_distance(spark):
    degrees_apart = {
        (12.0, 34.0, 12.0, 34.0): 0,
        (0.0, 179.5, 0.0, -179.5): 1,
        (89.0, 0.0, 89.0, 180.0): 2,
        (30.0, 10.0, -30.0, -170.0): 180,
    }
    pairs_df = create_df(spark, PAIRS_SCHEMA, degrees_apart)
    for *pair, km in rows_of(
        pairs_df.select("*", geo.distance_km(*map(F.col, HERE + THERE)))
    ):
        expected = math.radians(degrees_apart[tuple(pair)]) * geo.EARTH_RADIUS_KM
        assert km == pytest.approx(expected)


def test_nearby_cells_cover_all_points_within_radius(spark):
    rng = np.random.default_rng(1)
    centres = np.array([(40, -80), (0, 0), (10, 180), (89.96, 0)])[
        rng.integers(4, size=2000)
    ]
    points = np.hstack(
        [centres + rng.uniform(-0.04, 0.04, centres.shape) for _ in range(2)]
    )
    point_a, point_b = (
        geo.to_unit_sphere(*map(F.col, names)) for names in (HERE, THERE)
    )
    nearby_df = create_df(spark, PAIRS_SCHEMA, points).filter(
        geo.distance_km(*map(F.col, HERE + THERE)) <= 5
    )
    coverage_df = nearby_df.select(
        F.array_contains(
            geo.nearby_cell_ids(point_a, 5, 6), geo.grid_cell_id(point_b, 6)
        )
    )
    assert set(rows_of(coverage_df)) == {(True,)}
