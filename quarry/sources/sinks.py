"""Writing tables and text outputs.

Writes replace their target (``mode("overwrite")``) unless the job's meaning is
to append, so a rerun of a job leaves the same contents rather than a second
copy.  Jobs read their results back from the written table, which also cuts the
lineage of long plans.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_parquet(df: DataFrame, cols: Sequence[str], path: str) -> None:
    """Project ``cols`` and append them to the Parquet folder ``path``."""
    df.select(*cols).write.mode("append").parquet(path)


def write_text(lines: Column | str, df: DataFrame, path: str) -> None:
    """Write one text line per row (the string column ``lines``), replacing ``path``."""
    col = F.col(lines) if isinstance(lines, str) else lines
    df.select(col.alias("value")).write.mode("overwrite").text(path)


def file_store(uri: str):
    """The file system that ``uri`` names, and the path there; a plain path is a local one."""
    from pyarrow import fs

    if "://" in uri and not uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri)
    return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").strip("/")


def write_files(df: DataFrame, folder: str) -> int:
    """Write every row of ``df`` (path, text) as one UTF-8 file below ``folder``, an absolute path or URI; returns their number.

    ``path`` is the file's relative name, kept as it is.  The tasks write the files themselves, each under another name first, so
    that a task run twice leaves every file once and whole.  A null text makes an empty file; of rows with one path, one is
    left.  A null path, or one that leads out of ``folder``, is an error.
    """
    ship_package(df.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        unfinished = f"{root.rstrip('/')}-unfinished"  # beside the folder, so that no reader takes a part for a file
        store.create_dir(unfinished, recursive=True)
        made: set[str] = set()
        for batch in batches:
            for path, text in zip(batch.column("path").to_pylist(), batch.column("text"), strict=True):
                if path is None or {"", ".", ".."} & set(path.split("/")):
                    raise ValueError(f"not the name of a file in the folder: {path!r}")
                target = posixpath.join(root, path)
                parent = posixpath.dirname(target)
                if parent not in made:
                    store.create_dir(parent, recursive=True)
                    made.add(parent)
                part = posixpath.join(unfinished, uuid.uuid4().hex)
                with store.open_output_stream(part) as stream:
                    stream.write(text.as_py() or b"")
                store.move(part, target)
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    files = df.select("path", F.col("text").cast("binary").alias("text")).mapInArrow(write, "files bigint")
    return files.agg(F.sum("files")).first()[0] or 0
