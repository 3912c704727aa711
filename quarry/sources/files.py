"""Readers for files and external tables, and small table helpers.

* ``scan_text_lines``    -- one row per line of text files.
* ``scan_whole_files``   -- one row per file: ``(path, text)``.
* ``scan_named_files``   -- the same with each file's exact name below the folder, empty files included.
* ``scan_images``        -- Spark's image source: ``(path, width, height, channels, data)``.
* ``scan_json``          -- JSON records, with an explicit schema when given.
* ``read_delimited``     -- delimited text with a fixed schema, no quoting.
* ``sql_on_views``       -- run SQL over DataFrames registered as session views.
* ``table_from_rows``    -- a typed table from literal records.
* ``scan_jdbc``          -- a table behind a JDBC URL, read in parallel ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir, ship_package
from quarry.sources.sinks import file_store


def scan_text_lines(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """``(value)``: one row per line.  ``min_partitions`` asks for at least that
    many input splits (large files are split either way)."""
    df = spark.read.text(path)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """``(path, text)``: one row per file under ``path`` (a folder or glob).

    Spark skips empty files and names starting with ``_`` or ``.``; paths come
    percent-encoded, see :func:`quarry.functions.text.decoded_parent`.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text"))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, bytes)`` of every file below ``folder`` (an absolute path or URI), path being its exact name relative to it.

    Spark's own readers leave out empty files and names beginning with '_' or '.'; this does not.  Tasks list the folders, one
    level after the other.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, root = file_store(folder)
        for batch in batches:
            for inside in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{root}/{inside}" if inside else root))
                names = [f"{inside}/{f.base_name}" if inside else f.base_name for f in found]
                sizes = [f.size if f.type == fs.FileType.File else None for f in found]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], ["path", "bytes"])

    level, files = spark.createDataFrame([("",)], "path string"), []
    while not level.isEmpty():
        listed = level.repartition("path").mapInArrow(entries, "path string, bytes bigint").checkpoint()
        files.append(listed.where("bytes IS NOT NULL"))
        level = listed.where("bytes IS NULL").select("path")
    return reduce(DataFrame.unionByName, files)


def scan_named_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, text)``: every file below ``folder``, an absolute path or URI, with its name relative to it.

    Names are returned as they are on disk, not percent-encoded, and texts whole: empty files are ``''``, and line ends stay.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{root}/{path}") as stream:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([stream.read()], pa.binary())], ["path", "content"])

    files = list_files(spark, folder).repartition("path").mapInArrow(read, "path string, content binary")
    return files.select("path", F.col("content").cast("string").alias("text"))


def scan_images(spark: SparkSession, path: str, drop_invalid: bool = False) -> DataFrame:
    """Image files decoded by Spark's image source.

    ``data`` holds the bytes in BGR(A) order for colour images; an undecodable
    file gets width -1 unless ``drop_invalid``.
    """
    df = spark.read.format("image").option("dropInvalid", drop_invalid).load(path)
    return df.select(
        F.col("image.origin").alias("path"),
        F.col("image.width").alias("width"),
        F.col("image.height").alias("height"),
        F.col("image.nChannels").alias("channels"),
        F.col("image.data").alias("data"),
    )


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """JSON records (one per line); with ``schema`` no inference pass is made."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.json(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = " ", null_value: str = "\\N") -> DataFrame:
    """Delimited text with a fixed schema and no quoting.  Bad or missing fields
    become null; extra fields are ignored."""
    return (
        spark.read.schema(schema)
        .options(sep=sep, quote="", nullValue=null_value, mode="PERMISSIVE")
        .csv(path)
    )


def sql_on_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a session view under its keyword and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def table_from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A typed table distributed from literal records."""
    return spark.createDataFrame(list(rows), schema)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select the columns in ``mapping`` and rename them (old -> new)."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Rows of ``table`` behind a JDBC ``url``.

    With ``partition_column`` (numeric) and its ``lower``/``upper`` bounds the
    table is read by ``partitions`` parallel range queries; filters on the
    result are pushed into the database's WHERE clause.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=props,
    )
