"""Face images to principal components.

decode -> 50 x 50 grey vectors -> centred (mean removed, not scaled) -> the top
``k`` eigenvectors of the pixel covariance matrix.

The covariance matrix is accumulated across the cluster (one Gram matrix per
partition from a NumPy matrix product, merged on the executors), so its size
is fixed by the pixel count (2,500 x 2,500), not by the number of images.  Only
that one matrix reaches the driver, where NumPy's symmetric eigensolver takes the top axes; ``ml.feature.PCA`` would instead run
a full SVD of it on the JVM, which is far slower at this width.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import label_from_path
from quarry.operators.nearest import nearest_others
from quarry.session import ship_package
from quarry.sources.images import decoded_images, grey_images, grey_vector
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

WIDTH = 50
HEIGHT = 50


def decoded_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, width, height, channels, data)`` for every face file; -1 sizes and null data when undecodable."""
    return decoded_images(read_table(spark, data_dir, "face_files"))


def decode_face_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file; undecodable files have -1 sizes and null data."""
    return decoded_faces(spark, data_dir)


def image_vectors(decoded: DataFrame, width: int = WIDTH, height: int = HEIGHT) -> DataFrame:
    """``(path, pixels)``: decodable images as ``width x height`` grey vectors."""
    ok = decoded.where(F.col("width") > 0)
    return ok.select(
        "path",
        grey_vector(F.col("width"), F.col("height"), F.col("channels"), F.col("data"), width, height).alias("pixels"),
    )


def face_pixel_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, pixels)``: every decodable face as a 50 x 50 grey vector of 2,500 doubles."""
    return grey_images(read_table(spark, data_dir, "face_files"), WIDTH, HEIGHT)


def center_vectors(df: DataFrame, col: str, out: str = "centred") -> DataFrame:
    """Subtract each position's mean over all rows (no scaling)."""
    vec = df.withColumn("__v", array_to_vector(col))
    scaler = StandardScaler(withMean=True, withStd=False, inputCol="__v", outputCol="__c").fit(vec)
    return scaler.transform(vec).withColumn(out, vector_to_array("__c")).drop("__v", "__c")


def center_face_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, centred)``: face vectors minus each pixel position's mean, not scaled."""
    return center_vectors(face_pixel_vectors(spark, data_dir), "pixels").select("path", "centred")


def _partial_gram(batches, chunk: int = 1024):
    """(X^T X, column sums, row count) of one partition, built ``chunk`` vectors at a time."""
    gram = total = None
    n = 0
    for whole in batches:
        for start in range(0, whole.num_rows, chunk):
            vectors = whole.column(0).slice(start, chunk)
            x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
            g, s = x.T @ x, x.sum(axis=0)
            gram, total, n = (g, s, len(x)) if gram is None else (gram + g, total + s, n + len(x))
    if n:
        yield pa.RecordBatch.from_pydict({"gram": [gram.tobytes()], "total": [total.tobytes()], "n": [n]})


def _add_partials(a, b):
    return a[0] + b[0], a[1] + b[1], a[2] + b[2]


def merged_on_executors(partials: RDD, fan_in: int = 16) -> RDD:
    """``partials`` added up to one state in one partition, ``fan_in`` partitions at a time."""
    left = partials.getNumPartitions()
    while left > 1:
        left = -(-left // fan_in)
        keyed = partials.mapPartitionsWithIndex(lambda i, states, left=left: ((i % left, s) for s in states))
        partials = keyed.reduceByKey(_add_partials, left, int).values()
    return partials


def covariance_matrix(df: DataFrame, col: str) -> np.ndarray:
    """Sample covariance of an ``array<double>`` column; the mean need not be subtracted before.

    Each partition contributes its Gram matrix, column sums and row count (one
    matrix product per chunk of rows).  These states, each ``d x d`` whatever the row
    count, are added up on the executors, and only the last one reaches the driver.
    """
    ship_package(df.sparkSession)
    states = df.select(col).where(F.col(col).isNotNull()).mapInArrow(_partial_gram, "gram binary, total binary, n bigint")
    partials = states.rdd.map(lambda r: (np.frombuffer(r.gram), np.frombuffer(r.total), r.n))
    state = merged_on_executors(partials).collect()
    if not state:
        raise ValueError(f"no vectors in {col}")
    gram, total, n = state[0]
    mean = total / n
    return (gram.reshape(len(mean), -1) - n * np.outer(mean, mean)) / max(n - 1, 1)


def principal_axes(cov: np.ndarray, k: int) -> np.ndarray:
    """The top ``k`` unit eigenvectors (columns), largest eigenvalue first, each
    signed so that its largest-magnitude loading is positive."""
    values, vectors = np.linalg.eigh(cov)
    top = vectors[:, np.argsort(values)[::-1][:k]]
    lead = top[np.argmax(np.abs(top), axis=0), np.arange(top.shape[1])]
    return top * np.where(lead < 0, -1.0, 1.0)


def principal_components(spark: SparkSession, df: DataFrame, col: str, k: int = 10) -> DataFrame:
    """``(component, feature, loading)`` of the top ``k`` principal axes of ``col``."""
    axes = principal_axes(covariance_matrix(df, col), k)
    log.info("principal axes matrix: %d x %d", axes.shape[0], axes.shape[1])
    rows = [(int(c), int(f), float(axes[f, c])) for c in range(axes.shape[1]) for f in range(axes.shape[0])]
    return spark.createDataFrame(rows, "component int, feature int, loading double")


def reduce_face_images(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` principal axes (2,500 x k loadings) of the centred face vectors."""
    return principal_components(spark, face_pixel_vectors(spark, data_dir), "pixels", k)


def project(df: DataFrame, col: str, axes: np.ndarray, out: str = "coords") -> DataFrame:
    """Coordinates of each vector of ``col`` on the columns of ``axes`` (d x k).

    The axes (bounded by d x k, here 2,500 x 10) travel with the UDF; each Arrow
    batch is projected with one matrix product.
    """
    ship_package(df.sparkSession)
    basis = np.ascontiguousarray(axes, dtype=np.float64)

    @F.arrow_udf("array<double>")
    def _coords(vectors: pa.Array) -> pa.Array:
        coords = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), len(basis)) @ basis
        return pa.array(list(coords), pa.list_(pa.float64()))

    return df.withColumn(out, _coords(F.col(col)))


def face_projection(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``(path, coords)``: each decodable face's coordinates on the top ``k``
    principal axes of the centred face vectors."""
    centred = center_face_vectors(spark, data_dir)
    axes = principal_axes(covariance_matrix(centred, "centred"), k)
    return project(centred, "centred", axes).select("path", "coords")


def recognise_faces(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The person on every face, taken to be that on the most similar other one.

    Similarity is the Euclidean distance on the top ``k`` principal axes.  Returns path, subject (its folder), nearest_path,
    distance and predicted_subject; the last three are null if there is only one face.
    """
    points = face_projection(spark, data_dir, k).select(F.col("path").alias("id"), F.col("coords").alias("point"))
    return nearest_others(points).select(
        F.col("id").alias("path"),
        label_from_path("id").alias("subject"),
        F.col("other").alias("nearest_path"),
        "distance",
        label_from_path("other").alias("predicted_subject"),
    )
