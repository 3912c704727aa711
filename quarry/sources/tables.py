"""Reading the raw input tables.

Every input is one Parquet dataset per table under a data folder:
``<data_dir>/<table>.parquet``.  Readers only name the columns a job needs, so
Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` under ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def read_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw text table: one ``line string`` column."""
    return read_table(spark, data_dir, table).select("line")
