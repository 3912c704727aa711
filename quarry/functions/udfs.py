"""SQL-callable user functions.

* ``code_point_length`` -- a SQL function (``CREATE TEMPORARY FUNCTION ...
  RETURN char_length(s)``), so it runs inside the JVM with code generation.
* ``row_count`` -- rows of a group, nulls included, as int.
* ``row_count_partial`` -- the same count in mergeable form: for each distinct
  value of its argument within the group, ``(value, n)``.  Spark gives Python
  aggregate functions no map-side combine and calls them once per group, so
  grouping by a high-cardinality key is slow and a hot key would reach one
  worker whole.  Grouped by ``spark_partition_id()`` instead, the partial
  counts run once per input partition, vectorised (``value_counts``), and the
  states merge by a plain ``sum`` per value in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from quarry.session import ship_package


def register_scalar_udf(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str, vectorized: bool = True):
    """Make ``fn`` callable from SQL as ``name``.

    With ``vectorized`` the function receives and returns pandas Series (Arrow
    batches); otherwise it is called once per row.
    """
    ship_package(spark)
    udf = F.pandas_udf(fn, return_type) if vectorized else F.udf(fn, return_type)
    return spark.udf.register(name, udf)


def register_aggregate_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], object], return_type: DataType | str):
    """Make a Series-to-scalar function callable from SQL as an aggregate ``name``."""
    ship_package(spark)
    return spark.udf.register(name, F.pandas_udf(fn, return_type))


def register_code_point_length(spark: SparkSession, name: str = "code_point_length") -> None:
    """``name(s)``: number of Unicode code points of ``s``; null for null."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN char_length(s)")


def _count_rows(values: pd.Series) -> int:
    return int(len(values))


def _count_by_value(values: pd.Series) -> list:
    counts = values.value_counts(dropna=False)
    return [{"value": None if pd.isna(k) else k, "n": int(c)} for k, c in counts.items()]


def register_row_count(spark: SparkSession, name: str = "row_count", value_type: str = "string") -> None:
    """Register ``name(x)`` (rows of a group, nulls included, as int) and
    ``name_partial(x)`` (``array<struct<value, n>>``: rows per distinct value of
    ``x`` within the group; the states of several groups merge by adding ``n``
    per value)."""
    register_aggregate_udf(spark, name, _count_rows, "int")
    register_aggregate_udf(spark, f"{name}_partial", _count_by_value, f"array<struct<value:{value_type},n:int>>")
