"""Jobs over lines of space-separated integers.

* ``explode_number_lines`` -- one row per integer piece, non-integers quarantined.
* ``median_of_numbers``    -- exact lower median (rank ceil(n/2), no averaging).
* ``unpaired_number``      -- XOR of all values.
* ``top_five_numbers``     -- the five largest pieces with their original text.
* ``approx_median_of_numbers`` -- the lower median from a quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import strict_int
from quarry.operators.ordering import value_at_rank
from quarry.session import job_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_lines


def integer_pieces(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(piece, value)``: every non-empty piece cut at single spaces; ``value``
    is its 64-bit integer value, or null when the piece is not an integer."""
    pieces = lines.select(F.explode(F.split(F.col(line_col), " ", -1)).alias("piece"))
    return pieces.where(F.col("piece") != "").withColumn("value", strict_int("piece", "bigint"))


def number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integer values of the number lines, repeats kept."""
    pieces = integer_pieces(read_lines(spark, data_dir, "number_lines"))
    return pieces.where(F.col("value").isNotNull()).select("value")


def explode_number_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One ``value bigint`` row per integer piece; other pieces go to a quarantine table."""
    out_dir = out_dir or job_path(spark, data_dir, "number_lines")
    pieces = integer_pieces(read_lines(spark, data_dir, "number_lines"))
    write_table(pieces.where(F.col("value").isNull()).select("piece"), f"{out_dir}/quarantine")
    return pieces.where(F.col("value").isNotNull()).select("value")


def median_of_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median: the value at 1-based rank ceil(n/2) of all integers."""
    values = number_values(spark, data_dir)
    return value_at_rank(values, "value", F.ceil(F.col("n") / 2)).select(
        F.col("value").cast("bigint").alias("median")
    )


def unpaired_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """XOR of all integers (null without values); the unpaired value when every
    other value occurs an even number of times."""
    return number_values(spark, data_dir).agg(F.bit_xor("value").alias("xor"))


def top_n_pieces(pieces: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` largest integer pieces, value descending then text ascending,
    numbered from 1.  The original text is kept (``'007'`` stays ``'007'``)."""
    order = [F.col("value").desc(), F.col("piece").asc()]
    top = pieces.where(F.col("value").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        F.col("piece").alias("token"),
    )


def top_five_numbers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five largest integer pieces with their original text, duplicates kept."""
    return top_n_pieces(integer_pieces(read_lines(spark, data_dir, "number_lines")), n)


def approx_median_of_numbers(spark: SparkSession, data_dir: str, sketch_size: int = 20_000) -> DataFrame:
    """Lower median from a KLL sketch of whole integers, so it is always one of the values.

    A sketch of 20,000 items misses the true rank by about 0.0003 n.
    """
    sketch = number_values(spark, data_dir).agg(
        F.count("value").alias("n"), F.kll_sketch_agg_bigint("value", sketch_size).alias("sketch")
    )
    return sketch.select(F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5))).alias("median"))


# DuckDB statements stating what each job returns, over tables registered as
# views under their names.
_PIECES_SQL = """
WITH pieces AS (
  SELECT piece FROM (SELECT unnest(string_split(line, ' ')) AS piece FROM number_lines) WHERE piece <> ''
), vals AS (
  SELECT piece, CASE WHEN regexp_matches(piece, '^[+-]?[0-9]+$') THEN TRY_CAST(piece AS BIGINT) END AS value FROM pieces
)
"""

EXPLODE_NUMBER_LINES_SQL = _PIECES_SQL + "SELECT value FROM vals WHERE value IS NOT NULL"

MEDIAN_OF_NUMBERS_SQL = _PIECES_SQL + """
, ranked AS (SELECT value, row_number() OVER (ORDER BY value) AS r, count(*) OVER () AS n FROM vals WHERE value IS NOT NULL)
SELECT (SELECT value FROM ranked WHERE r = (n + 1) // 2) AS median
"""

UNPAIRED_NUMBER_SQL = _PIECES_SQL + "SELECT bit_xor(value) AS xor FROM vals WHERE value IS NOT NULL"

TOP_FIVE_NUMBERS_SQL = _PIECES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY value DESC, piece ASC) AS INTEGER) AS position, piece AS token
FROM vals WHERE value IS NOT NULL ORDER BY value DESC, piece ASC LIMIT 5
"""
