"""Exact nearest vectors by inner product: columnar branch-and-bound.

Candidates lie in vertical layout, one row per dimension.  Dimensions are read in
blocks; after each, the part of the inner product still to come is at most the product
of the two remaining lengths.  Candidates that cannot reach the best scores found so far
are dropped and the survivors compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.session import ship_package
from quarry.sources.tables import read_table

#: Queries broadcast at once; more take more passes over the candidates.
QUERIES_PER_PASS = 20_000
#: Candidates compared at once, and dimensions read between two checks.
CHUNK = 16_384
DIMENSIONS = 16


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids and the matrix (dimensions x vectors) of a batch of equally long vectors."""
    ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return ids, np.ascontiguousarray(flat.reshape(len(ids), -1).T)


def _tails(vectors: np.ndarray) -> np.ndarray:
    """Length of what remains of each vector from every block of dimensions on; the last row is 0."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, len(vectors), DIMENSIONS), axis=0)
    return np.sqrt(np.vstack([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, vectors.shape[1]))]))


def search_chunk(
    query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, tails: np.ndarray, query_tails: np.ndarray,
    best: list[tuple[int, int]], k: int,
) -> list[tuple[int, int]]:
    """The ``k`` best (-score, id) of ``best`` and of the candidates ``ids`` other than ``own``."""
    alive = np.flatnonzero(ids != own)
    scores = np.zeros(len(alive), vectors.dtype)
    for block, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = vectors[start : start + DIMENSIONS]
        scores += query[start : start + DIMENSIONS] @ (part if len(alive) == len(ids) else part[:, alive])
        rest = tails[block + 1, alive] * query_tails[block + 1]
        slack = 1e-9 * (np.abs(scores) + rest) + 1e-6
        floor = -np.inf if len(best) < k else -best[-1][0]
        if len(alive) > k:  # the k-th best of what every candidate reaches at least
            floor = max(floor, np.partition(scores - rest - slack, len(alive) - k)[len(alive) - k])
        stay = scores + rest + slack >= floor
        if not stay.all():
            alive, scores = alive[stay], scores[stay]
    found = [(-int(s), int(i)) for s, i in zip(scores.tolist(), ids[alive].tolist(), strict=True)]
    return sorted(best + found)[:k]


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """For every query its ``k`` candidates of highest inner product.

    Both have vec_id bigint and vector array<bigint>.  Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id; a row never finds its own id.  Vectors that are
    null, empty or hold a null take no part; only vectors of equal length are compared.
    Scores must fit 64 bits.  Queries are spread in groups of about ``QUERIES_PER_PASS``; of several, each is
    searched and written before the next is broadcast.  Every task keeps k rows per query, so what the driver and a
    task hold grows neither with the candidates nor with the queries.
    """
    spark = queries.sparkSession
    ship_package(spark)
    valid = "vec_id IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    queries = queries.where(valid).select("vec_id", "vector")
    candidates = candidates.where(valid).select("vec_id", "vector")
    groups = max(1, -(-queries.count() // QUERIES_PER_PASS))
    parts = []
    for group in range(groups):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
            largest = 0.0
            for own, vector in zip(*(shared.value.column(c).to_pylist() for c in ("vec_id", "vector")), strict=True):
                exact = np.array(vector, np.int64)
                tails = _tails(exact[:, None])[:, 0]
                largest = max(largest, tails[0])
                asked.setdefault(len(vector), []).append((own, exact, tails))
            best: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for batch in batches:
                lengths = batch.column("vector").value_lengths().to_numpy()
                for length in np.unique(lengths):
                    if int(length) not in asked:
                        continue
                    ids, vectors = _columns(batch.filter(pa.array(lengths == length)))
                    tails = _tails(vectors)
                    # Sums below 2**53 are exact in floating point, where matrix products are fast.
                    kind = np.float64 if largest * tails[0].max(initial=0.0) < 2**52 else np.int64
                    vectors = vectors.astype(kind)
                    for n, (own, exact, query_tails) in enumerate(asked[int(length)]):
                        key = (int(length), n)
                        best[key] = search_chunk(
                            exact.astype(kind), own, ids, vectors, tails, query_tails, best.get(key, []), k
                        )
            rows = [(asked[length][n][0], i, -s) for (length, n), found in best.items() for s, i in found]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"]
            )

        found = candidates.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        if groups > 1:  # one group's vectors at a time in the driver and on the executors
            found = written(found, "nearest")
            shared.destroy()
        parts.append(found)
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, in 1/256 steps.

    Vectors with a null or a component that is not finite take no part.
    """
    steps = (
        read_table(spark, data_dir, "embeddings")
        .where(
            "NOT exists(embedding, x -> x IS NULL OR isnan(x) "
            "OR abs(x) = CAST('Infinity' AS DOUBLE))"
        )
        .select("vec_id", F.expr("transform(embedding, x -> floor(256 * CAST(x AS DOUBLE)))").alias("vector"))
    )
    return nearest_vectors(steps.where("vec_id % 50 = 0"), steps)
