"""The items with the highest inner product for every user, longest vectors first.

An inner product is at most the product of the two lengths.  Items are therefore read in order of length, and a user
leaves as soon as the longest item still to come cannot beat what it has.  Users stay distributed; only one
block of items, of bounded size, is sent to the tasks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordering import cumulative_below
from quarry.session import ensure_checkpoint_dir, ship_package

#: Items sent to the tasks at once (40 MB with 50 dimensions), and items scored between two looks at the bounds.
BLOCK, STEP = 100_000, 1_024

_STATE = "id bigint, features array<double>, length double, scores array<double>, items array<bigint>"


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _merge(scores: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest ``scores`` with their ``items``, equal scores by ascending item."""
    best = np.lexsort((items, -scores))[:k]
    return scores[best], items[best]


def score_block(
    users: np.ndarray, lengths: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]], vectors: np.ndarray, ids: np.ndarray,
    item_lengths: np.ndarray, k: int,
) -> int:
    """Updates each user's ``best`` (scores, items) with a block of items in descending length; returns the products made."""
    floor = np.array([scores[-1] if len(scores) == k else -np.inf for scores, _ in best])
    made = 0
    for low in range(0, len(ids), STEP):
        live = np.flatnonzero(floor <= lengths * item_lengths[low] * (1 + 1e-9))
        if not len(live):
            break
        here = ids[low : low + STEP]
        products = users[live] @ vectors[low : low + STEP].T
        made += products.size
        for user, row in zip(live.tolist(), products, strict=True):
            good = np.flatnonzero(row >= floor[user])
            if len(good):
                scores, items = best[user]
                if len(good) > 4 * k:  # what is below the k-th of these alone cannot stay
                    good = good[row[good] >= np.partition(row[good], len(good) - k)[len(good) - k]]
                scores, items = best[user] = _merge(np.concatenate([scores, row[good]]), np.concatenate([items, here[good]]), k)
                if len(scores) == k:
                    floor[user] = scores[-1]
    return made


def best_items(users: DataFrame, items: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The ``k`` items with the highest inner product for each user: user_id, rank (from 1), item_id, score.

    Both tables have id bigint, unique, and features, an array of numbers of one length throughout.  Equal scores go to the smaller
    item.  Users get fewer rows only where there are fewer than ``k`` items.
    """
    spark = users.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))

    def measured(table: DataFrame) -> DataFrame:
        return table.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<double>").alias("features")).withColumn("length", length)

    ranked = measured(items).withColumn("key", -F.col("length")).checkpoint()
    before = cumulative_below(ranked, "key").select("key", "below")
    number = F.col("below") + F.row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    ranked = ranked.join(before, "key").select("id", "features", "length", number.alias("number")).checkpoint()
    state = measured(users).withColumns({"scores": F.array().cast("array<double>"), "items": F.array().cast("array<bigint>")})

    for first in range(0, ranked.count(), block):
        part = ranked.where((F.col("number") >= first) & (F.col("number") < first + block)).orderBy("number").toArrow().combine_chunks()
        vectors = _rows(part.column("features").combine_chunks())
        longest = float(part.column("length")[0].as_py())
        beaten = (F.size("scores") == k) & (F.element_at("scores", -1) > F.col("length") * longest * (1 + 1e-9))
        if first and state.where(~beaten).isEmpty():
            break
        shared = spark.sparkContext.broadcast((vectors, part.column("id").to_numpy(), part.column("length").to_numpy()))

        def score(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vectors, ids, item_lengths = shared.value
            for whole in batches:
                for low in range(0, whole.num_rows, 1_000):
                    batch = whole.slice(low, 1_000)
                    known = zip(*(batch.column(c).to_pylist() for c in ("scores", "items")), strict=True)
                    best = [(np.array(s, np.float64), np.array(i, np.int64)) for s, i in known]
                    score_block(_rows(batch.column("features")), batch.column("length").to_numpy(), best, vectors, ids, item_lengths, k)
                    columns = [*batch.columns[:3], pa.array([s for s, _ in best]), pa.array([i for _, i in best])]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "features", "length", "scores", "items"])

        state = state.mapInArrow(score, _STATE).checkpoint()
        shared.unpersist()
    return state.select(F.col("id").alias("user_id"), F.posexplode(F.arrays_zip("scores", "items")).alias("place", "best")).select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("best.items").alias("item_id"), F.col("best.scores").alias("score")
    )
