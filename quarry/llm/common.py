"""Helpers shared by the operators: cutting lineage, and files written by tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from quarry.session import fresh_path

#: Deletes the ASCII capitals' difference and nothing else: bytes.translate table.
ASCII_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    The plan of what follows starts at those files, so a lost executor costs a
    re-read and never a recomputation of all that came before.  Its shuffle files
    are deleted as soon as it is written.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def open_output(folder: str, suffix: str):
    """A new file below ``folder`` for one task attempt: its URI and a binary stream.

    The name is unique to the attempt.  Callers return the URI as a row, so only
    files of attempts that Spark accepted are ever listed and read.
    """
    from pyarrow import fs

    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    store, path = resolve(uri)
    if isinstance(store, fs.LocalFileSystem):
        store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path)


def open_input(uri: str):
    """The file at ``uri`` as a binary stream."""
    store, path = resolve(uri)
    return store.open_input_stream(path)


def resolve(uri: str):
    """The file system and inner path of ``uri``; a plain path is a local one."""
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
