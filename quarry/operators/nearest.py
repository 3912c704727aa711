"""Exact nearest neighbours among points, pruned by distances to pivots.

A sample of the points serves as pivots.  Every point belongs to the cell of its nearest pivot, and to a ring of that
cell by its distance from it.  A point first meets its own ring, which bounds how far its nearest neighbour can be.  By the
triangle inequality it then needs only those rings that reach into that distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, ship_package

#: Points aimed at in a ring, and the most pivots; with more points than both allow, rings grow.
RING, PIVOTS = 2_000, 2_048
#: Visiting points compared with a ring in one task.
VISITORS = 50_000
#: Decimals to which coordinates are told apart.
DECIMALS = 9

_PLACED = "id string, point array<double>, cell int, away double"
_FOUND = "id string, other string, distance double"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` from every row of ``b``, from differences, so that small ones stay exact."""
    return np.sqrt(sum((a[:, None, i] - b[None, :, i]) ** 2 for i in range(a.shape[1])))


def closest(
    visitors: np.ndarray, names: np.ndarray, away: np.ndarray, reach: np.ndarray, points: np.ndarray, ids: np.ndarray, at: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """For each visitor the nearest of ``points`` other than itself within ``reach``: its index (-1: none), the distance, and the pairs compared.

    ``away`` and ``at`` are the distances of visitors and points from the pivot.  Points lie in ascending order of ``ids``, so the
    first of several at the same distance has the smallest.
    """
    found, best, compared = np.full(len(visitors), -1), np.full(len(visitors), np.inf), 0
    order = np.argsort(away)
    for low in range(0, len(order), 64):
        some = order[low : low + 64]
        slack = 1e-9 * (1 + away[some])
        inside = np.flatnonzero((at >= (away[some] - reach[some] - slack).min()) & (at <= (away[some] + reach[some] + slack).max()))
        if not len(inside):
            continue
        compared += len(some) * len(inside)
        distance = _distances(visitors[some], points[inside])
        distance[names[some][:, None] == ids[inside][None]] = np.inf
        nearest = distance.argmin(axis=1)
        best[some] = distance[np.arange(len(some)), nearest]
        found[some] = np.where(np.isfinite(best[some]), inside[nearest], -1)
    return found, best, compared


def _compare(group: pa.Table) -> pa.Table:
    """The nearest point of one ring for each of its visitors."""
    asks = group.column("asks")
    visitors, points = group.filter(asks), group.filter(pc.invert(asks)).sort_by("id")
    if not len(visitors) or not len(points):
        return pa.table({"id": pa.array([], pa.string()), "other": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
    names, ids = (t.column("id").to_numpy() for t in (visitors, points))
    columns = (visitors.column(c).to_numpy() for c in ("away", "reach"))
    found, distance, _ = closest(_matrix(visitors.column("point")), names, *columns, _matrix(points.column("point")), ids, points.column("away").to_numpy())
    hit = found >= 0
    return pa.table({"id": pa.array(names[hit], pa.string()), "other": pa.array(ids[found[hit]], pa.string()), "distance": distance[hit]})


def _visit(placed: DataFrame, visits: DataFrame) -> DataFrame:
    """Compares every row of ``visits`` (id, point, cell, ring, away, reach) with the points of that ring.

    A ring with very many visitors meets them in several tasks.
    """
    crowds = visits.groupBy("cell", "ring").agg(F.ceil(F.count("*") / VISITORS).alias("crowds"))
    columns = ["cell", "ring", "crowd", "id", "point", "away", "reach"]
    crowd = F.pmod(F.xxhash64("id"), "crowds")
    asks = visits.join(crowds, ["cell", "ring"]).withColumn("crowd", crowd).select(*columns, F.lit(True).alias("asks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("crowds") - 1))
    points = placed.join(crowds, ["cell", "ring"]).withColumns({"crowd": every, "reach": F.lit(0.0)})
    both = asks.unionByName(points.select(*columns, F.lit(False).alias("asks")))
    return both.groupBy("cell", "ring", "crowd").applyInArrow(_compare, _FOUND)


def nearest_others(points: DataFrame, ring: int = RING) -> DataFrame:
    """Every point's nearest other point: id, other, distance.

    ``points`` has id string, unique and not null, and point array<double> of one length throughout.  Equal distances go to the
    smaller id.  Points that agree to ``DECIMALS`` decimals are at distance 0 and meet others only once.  A point without any
    other gets nulls.
    """
    spark = points.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rounded = points.select("id", F.transform("point", lambda x: F.round(x, DECIMALS) + F.lit(0.0)).alias("point")).checkpoint()
    groups = rounded.groupBy("point").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    copies = rounded.join(groups.where("n > 1"), "point")
    second = copies.where("id != first").groupBy(F.col("first").alias("id")).agg(F.min("id").alias("other"))
    equal = copies.where("id != first").select("id", F.col("first").alias("other")).unionByName(second).withColumn("distance", F.lit(0.0))

    distinct = groups.select(F.col("first").alias("id"), "point", "n").checkpoint()
    number = distinct.count()
    sample = distinct.orderBy(F.xxhash64("id")).limit(max(1, min(PIVOTS, number // ring))).select("point").toArrow()
    if not number:
        return points.select("id", F.lit(None).cast("string").alias("other"), F.lit(None).cast("double").alias("distance"))
    pivots = _matrix(sample.column("point"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 1_000):
                batch = whole.slice(low, 1_000)
                away = _distances(_matrix(batch.column("point")), pivots)
                cell = away.argmin(axis=1)
                columns = [batch.column("id"), batch.column("point"), pa.array(cell, pa.int32()), pa.array(away.min(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "point", "cell", "away"])

    placed = distinct.select("id", "point").mapInArrow(place, _PLACED).checkpoint()
    # Rings of equal width, so many that they would hold ``aim`` points each if these lay evenly.
    aim = max(ring, number // PIVOTS)
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / aim).alias("rings"), F.max("away").alias("radius"))
    place_in = F.least(F.floor(F.col("away") * F.col("rings") / F.greatest("radius", F.lit(1e-300))), F.col("rings") - 1)
    placed = placed.join(cells, "cell").withColumn("ring", place_in.cast("int")).drop("rings", "radius").checkpoint()
    single = distinct.where("n = 1").select("id")
    own = _visit(placed, placed.join(single, "id").withColumn("reach", F.lit(float("inf")))).checkpoint()

    # At most two rows per pivot, or as many as there are cells and full rings.
    edges = placed.groupBy("cell", "ring").agg(F.min("away").alias("low"), F.max("away").alias("high")).toPandas()
    ring_cell, ring_number, low, high = (edges[c].to_numpy() for c in ("cell", "ring", "low", "high"))

    def reach_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                away = _distances(_matrix(batch.column("point")), pivots)
                reach = batch.column("reach").to_numpy()
                to_pivot = away[:, ring_cell]
                # No point of the ring is nearer than this; points of other cells also lie beyond the border between the pivots.
                least = np.maximum(np.maximum(low - to_pivot, to_pivot - high), (to_pivot - away.min(axis=1)[:, None]) / 2)
                home = (ring_cell == batch.column("cell").to_numpy()[:, None]) & (ring_number == batch.column("ring").to_numpy()[:, None])
                row, ring_at = np.nonzero((least <= reach[:, None] * (1 + 1e-9) + 1e-9) & ~home)
                taken = batch.select(["id", "point", "reach"]).take(pa.array(row))
                columns = [*taken.columns, pa.array(ring_cell[ring_at], pa.int32()), pa.array(ring_number[ring_at], pa.int32()), pa.array(to_pivot[row, ring_at])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "point", "reach", "cell", "ring", "away"])

    asking = placed.join(single, "id").join(own.select("id", F.col("distance").alias("reach")), "id", "left").fillna(float("inf"), ["reach"])
    visits = asking.select("id", "point", "cell", "ring", "reach").mapInArrow(
        reach_out, "id string, point array<double>, reach double, cell int, ring int, away double"
    )
    found = own.unionByName(_visit(placed, visits.checkpoint())).unionByName(equal)
    order = Window.partitionBy("id").orderBy("distance", "other")
    best = found.withColumn("nth", F.row_number().over(order)).where("nth = 1").drop("nth")
    return points.select("id").join(best, "id", "left")
