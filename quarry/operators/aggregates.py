"""Small aggregate operators shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: ``(column, n, mean, stdev, min, max)`` over its
    non-null values, the deviation being the population one (divide by n).

    All columns are profiled in a single aggregation pass, then unpivoted.
    Integer columns use exact sums and round once at the end, so the figures do not
    depend on summation order: mean = sum / n, variance = (n sum x^2 - (sum x)^2) / n^2.
    Where these products pass 38 digits, the deviation comes from ``stddev_pop`` instead.
    """
    types = dict(df.dtypes)
    aggs = []
    for i, c in enumerate(cols):
        mean, sd = F.avg(c), F.stddev_pop(c)
        if types[c] in ("tinyint", "smallint", "int", "bigint"):
            x, n = F.col(c).cast("decimal(38,0)"), F.count(c).cast("decimal(38,0)")
            total = F.try_sum(x)
            # One square past 38 digits makes its row null, which the count of squares shows.
            square = F.try_multiply(x, x)
            squares = F.when(F.count(square) == F.count(c), F.try_sum(square))
            spread = F.try_subtract(F.try_multiply(n, squares), F.try_multiply(total, total))
            mean = F.coalesce(total.cast("double") / n.cast("double"), mean)
            sd = F.coalesce(F.sqrt(spread.cast("double") / F.pow(n.cast("double"), F.lit(2))), sd)
        aggs += [
            F.count(c).alias(f"n{i}"),
            mean.alias(f"mean{i}"),
            sd.alias(f"sd{i}"),
            F.min(c).cast("double").alias(f"lo{i}"),
            F.max(c).cast("double").alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stdev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of ``col``."""
    return df.select(col).distinct()


def names_for_ids(names: DataFrame, ids: DataFrame, key: str = "artist_id") -> DataFrame:
    """The rows of ``names`` whose ``key`` occurs in ``ids`` (a semi-join)."""
    return names.join(ids.select(key), key, "left_semi")
