"""Nearest neighbours against all distances, on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.nearest import closest, nearest_others


@pytest.mark.parametrize("ring", [7, 2_000])
def test_equals_all_distances(spark, ring):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 100, (6, 4))
    points = np.vstack([centres[i % 6] + draw.normal(0, 1 + i % 3, 4) for i in range(150)] + [np.ones((5, 4)) * 500, [[1e6, 0, 0, 0]]])
    points[:20] = np.round(points[:20] / 50) * 50  # equal distances
    names = [f"p{i:03d}" for i in draw.permutation(len(points))]
    table = spark.createDataFrame([(n, p.tolist()) for n, p in zip(names, points, strict=True)], "id string, point array<double>")
    got = {r.id: (r.other, r.distance) for r in nearest_others(table, ring).collect()}
    assert len(got) == len(points)
    for name, point in zip(names, points, strict=True):
        all_others = [(round(float(np.linalg.norm(point - p)), 6), n) for n, p in zip(names, points, strict=True) if n != name]
        distance, other = min(all_others)
        assert got[name] == (other, pytest.approx(distance, abs=1e-6))


def test_one_point_and_none(spark):
    table = spark.createDataFrame([("a", [1.0, 2.0])], "id string, point array<double>")
    assert [tuple(r) for r in nearest_others(table).collect()] == [("a", None, None)]
    assert nearest_others(table.limit(0)).count() == 0


def test_bounds_spare_most_comparisons():
    draw = np.random.default_rng(5)
    points = draw.uniform(0, 1000, (4_000, 2))
    ids = np.array([f"{i:04d}" for i in range(len(points))], dtype=object)
    away = np.linalg.norm(points, axis=1)
    found, distance, compared = closest(points, ids, away, np.full(len(points), 40.0), points, ids, away)
    assert (found >= 0).all() and distance.max() < 40 and compared < 0.25 * len(points) ** 2
