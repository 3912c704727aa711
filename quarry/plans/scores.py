"""Jobs over ``name score`` lines: a catalog table, top scores per name.

Per-name top-N uses ``row_number() <= n`` over a window partitioned by name.
Spark plans that as a partial ``WindowGroupLimit`` ahead of the shuffle, so a
name holding a third of all rows contributes at most ``n`` rows per input
partition to the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import fields, strict_int
from quarry.plans.plays import top_rows_per_group
from quarry.session import output_path
from quarry.sources.tables import read_lines

DATABASE = "quarry_scores"


def parse_scores(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(name, score)`` per non-blank line cut at single spaces; ``score`` is
    null unless the second field is an optional sign and digits within int range."""
    f = fields(F.col(line_col), " ")
    return lines.where(~F.col(line_col).rlike(r"\A\s*\z")).select(
        F.get(f, 0).alias("name"),
        strict_int(F.get(f, 1), "int").alias("score"),
    )


def load_delimited_table(spark: SparkSession, rows: DataFrame, table: str, database: str = DATABASE) -> DataFrame:
    """Create ``database`` if missing, drop and recreate ``table`` from ``rows``.

    A rerun replaces the table's rows.  A new database is placed in the shared
    folder (``spark.checkpoint.dir``), so its files are reachable by every
    executor whatever the warehouse default; the folder is named after the
    application, because a session-scoped catalog forgets its tables while
    their files would remain and block a later application's first load.
    """
    app = spark.sparkContext.applicationId
    location = output_path(spark, "warehouse", app, f"{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    rows.write.saveAsTable(f"{database}.{table}")
    return spark.table(f"{database}.{table}")


def save_as_table(df: DataFrame, table: str) -> DataFrame:
    """Replace catalog table ``table`` with ``df`` and return it."""
    df.write.mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded ``(name, score)`` rows of the score lines."""
    return parse_scores(read_lines(spark, data_dir, "score_lines"))


def load_scores_top_four(spark: SparkSession, data_dir: str, n: int = 4, database: str = DATABASE) -> DataFrame:
    """Load the score lines as a table, keep each name's ``n`` highest scores
    (nulls last, ties cut) and save the result as a table."""
    loaded = load_delimited_table(spark, score_rows(spark, data_dir), "scores", database)
    top = top_rows_per_group(loaded, ["name"], [F.col("score").desc_nulls_last()], n)
    return save_as_table(top.select("name", "score"), f"{database}.top_scores")


def top_values_per_group(df: DataFrame, key: str, col: str, n: int = 5) -> DataFrame:
    """Up to ``n`` largest values per key as a descending array, keys ascending."""
    kept = top_rows_per_group(df.where(F.col(col).isNotNull()), [key], [F.col(col).desc()], n)
    return (
        kept.groupBy(key)
        .agg(F.sort_array(F.collect_list(col), asc=False).alias("scores"))
        .orderBy(key)
    )


def top_values_padded(df: DataFrame, key: str, col: str, n: int = 5) -> DataFrame:
    """As :func:`top_values_per_group`, but always ``n`` slots, padded with nulls."""
    top = top_values_per_group(df, key, col, n)
    padded = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.get(F.col("scores"), i))
    return top.select(key, padded.alias("scores"))


def top_five_scores_per_name(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``(name, scores)``: each name's five highest scores, descending."""
    return top_values_per_group(score_rows(spark, data_dir), "name", "score", n)


def top_five_scores_padded(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``(name, scores)``: five slots per name, padded with nulls."""
    return top_values_padded(score_rows(spark, data_dir), "name", "score", n)


_SCORES_SQL = r"""
WITH f AS (SELECT string_split(line, ' ') AS f FROM score_lines WHERE NOT regexp_matches(line, '^\s*$')),
scores AS (
  SELECT f[1] AS name,
         CASE WHEN len(f) >= 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$') THEN TRY_CAST(f[2] AS INTEGER) END AS score
  FROM f)
"""

LOAD_SCORES_TOP_FOUR_SQL = _SCORES_SQL + """
SELECT name, score FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC NULLS LAST) AS rn FROM scores)
WHERE rn <= 4
"""

TOP_FIVE_SCORES_PER_NAME_SQL = _SCORES_SQL + """
SELECT name, list(score ORDER BY score DESC) AS scores FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rn FROM scores WHERE score IS NOT NULL)
WHERE rn <= 5 GROUP BY name
"""

TOP_FIVE_SCORES_PADDED_SQL = _SCORES_SQL + """
SELECT name, [s[i] FOR i IN range(1, 6)] AS scores FROM (
  SELECT name, list(score ORDER BY score DESC) AS s FROM (
    SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rn FROM scores WHERE score IS NOT NULL)
  WHERE rn <= 5 GROUP BY name)
"""
