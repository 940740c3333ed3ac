"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from rinkstats.operators.neighbours import nearest_neighbours
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.landing import create_df

_RANDOM = np.random.default_rng(0)
POINTS = {
    "scattered": _RANDOM.normal(size=(2500, 6)),
    "a third equal": np.vstack([np.ones((400, 6)), _RANDOM.normal(size=(800, 6))]),
    "on a grid": _RANDOM.integers(0, 4, size=(700, 4)).astype(float),
    "with outliers": np.vstack(
        [_RANDOM.normal(size=(300, 3)), [[1e6, 0, 0], [0, -1e6, 0]]]
    ),
    "mostly at the maximum": -_RANDOM.random((2000, 6))
    * (_RANDOM.random((2000, 6)) < 0.2),
    "on many axes": np.eye(40)[_RANDOM.integers(0, 40, 1500)]
    * _RANDOM.integers(1, 99, (1500, 1)),
    "all equal": np.zeros((50, 6)),
    "fewer than wanted": _RANDOM.normal(size=(3, 6)),
    "alone": np.ones((1, 6)),
}


@pytest.mark.parametrize("shape", POINTS)
def test_nearest_neighbours_match_brute_force(spark, shape):
    points = POINTS[shape]
    ids = [2**40 - 3 * n for n in range(len(points))]
    points_df = create_df(
        spark, zip(ids, points.tolist(), strict=True), "id long, vector array<double>"
    )
    neighbours_df = nearest_neighbours(points_df, 5, min_cell_points=1)
    assert_rows_equal(
        neighbours_df, brute_force.find_nearest_neighbours(ids, points, 5)
    )
