"""Jobs over raw sale records: typing with quarantine and per-day aggregates.

Days stay text (``'2016-3-28'``): they are only grouped and compared for
equality, so ``'2016-03-28'`` is a different day.  Amounts may be negative
(refunds) or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import DIGITS_PATTERN, strict_int, strip_spaces
from quarry.session import job_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

PURCHASE_COLUMNS = ["day", "buyer_id", "url", "amount"]


def typed_buyer(raw: Column) -> Column:
    """The buyer id as bigint: outer spaces stripped, then ASCII digits only."""
    return strict_int(strip_spaces(raw), "bigint", DIGITS_PATTERN)


def valid_buyer(raw: Column) -> Column:
    """A null buyer id is kept; a present one must parse."""
    return raw.isNull() | typed_buyer(raw).isNotNull()


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows (the rows ``ingest_purchases`` keeps)."""
    raw = read_table(spark, data_dir, "purchases")
    return raw.where(valid_buyer(F.col("buyer_id"))).select(
        "day", typed_buyer(F.col("buyer_id")).alias("buyer_id"), "url", "amount"
    )


def ingest_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed purchases table and the quarantine of unparseable buyer ids."""
    out_dir = out_dir or job_path(spark, data_dir, "purchases")
    raw = read_table(spark, data_dir, "purchases")
    write_table(raw.where(~valid_buyer(F.col("buyer_id"))), f"{out_dir}/quarantine")
    write_table(purchases(spark, data_dir), f"{out_dir}/typed")
    return spark.read.parquet(f"{out_dir}/typed")


def group_sum(df: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    """Sum of ``col`` per key (null when every value of a group is null)."""
    return df.groupBy(*keys).agg(F.sum(col).cast("bigint").alias(alias))


def daily_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, total)``: summed amounts per day, null days as one group."""
    return group_sum(purchases(spark, data_dir), ["day"], "amount", "total")


def filtered_sum(df: DataFrame, col: str, **equals) -> DataFrame:
    """One row: the sum of ``col`` over rows matching every ``name=value``; null if none."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond).agg(F.sum(col).cast("bigint").alias("total"))


def buyer_day_purchase_total(
    spark: SparkSession, data_dir: str, buyer: int = 1, day: str = "2016-3-24"
) -> DataFrame:
    """One row: the summed amounts of one buyer on one day (text day)."""
    return filtered_sum(purchases(spark, data_dir), "amount", buyer_id=buyer, day=day)


def top_row(df: DataFrame, order: list[Column]) -> DataFrame:
    """Exactly one row, the first by ``order`` (none for an empty input)."""
    return df.orderBy(*order).limit(1)


def largest_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single purchase with the largest amount, ties broken by day, buyer and url."""
    order = [
        F.col("amount").desc(),
        F.col("day").asc_nulls_first(),
        F.col("buyer_id").asc_nulls_first(),
        F.col("url").asc_nulls_first(),
    ]
    return top_row(purchases(spark, data_dir).where(F.col("amount").isNotNull()), order)


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """All rows tied at the largest non-null ``col``; repeats stay repeats."""
    top = df.agg(F.max(col)).scalar()
    return df.where(F.col(col) == top)


def purchases_at_max_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase tied at the largest amount."""
    return rows_at_max(purchases(spark, data_dir), "amount").select(*PURCHASE_COLUMNS)


def group_max(df: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    """The largest ``col`` per key."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias))


def max_amount_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(day, max_amount)``: the largest amount per day."""
    return group_max(purchases(spark, data_dir), ["day"], "amount", "max_amount")


def month_of(day: Column) -> Column:
    """``YYYY-MM`` of a year-month-day text, padded or not; "" for null and for what is no calendar date."""
    date = F.when(day.rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), day.try_cast("date"))
    return F.coalesce(F.substring(date.cast("string"), 1, 7), F.lit(""))


def site_of(url: Column) -> Column:
    """The lower-cased host of ``url``; "" without ``://``."""
    return F.lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def site_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, distinct buyers and summed amounts by month and site.

    Rows with a null site cover all sites of a month, rows with a null month all months of a
    site, and the row with both null is the grand total.  Buyers are counted anew at each level.
    """
    rows = purchases(spark, data_dir).select(
        month_of(F.col("day")).alias("month"), site_of(F.col("url")).alias("site"), "buyer_id", "amount"
    )
    return rows.cube("month", "site").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("buyer_id").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total"),
    )


_TYPED_SQL = """
WITH typed AS (
  SELECT day,
         CASE WHEN buyer_id IS NULL THEN NULL
              WHEN regexp_matches(regexp_replace(regexp_replace(buyer_id, '^ +', ''), ' +$', ''), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(regexp_replace(buyer_id, '^ +', ''), ' +$', '') AS BIGINT) END AS buyer_id,
         url, amount, buyer_id AS raw_buyer
  FROM purchases
), purchases_t AS (
  SELECT day, buyer_id, url, amount FROM typed WHERE raw_buyer IS NULL OR buyer_id IS NOT NULL
)
"""

INGEST_PURCHASES_SQL = _TYPED_SQL + "SELECT * FROM purchases_t"
DAILY_PURCHASE_TOTALS_SQL = _TYPED_SQL + "SELECT day, CAST(sum(amount) AS BIGINT) AS total FROM purchases_t GROUP BY day"
BUYER_DAY_PURCHASE_TOTAL_SQL = _TYPED_SQL + (
    "SELECT CAST(sum(amount) AS BIGINT) AS total FROM purchases_t WHERE buyer_id = 1 AND day = '2016-3-24'"
)
LARGEST_PURCHASE_SQL = _TYPED_SQL + """
SELECT * FROM purchases_t WHERE amount IS NOT NULL
ORDER BY amount DESC, day ASC NULLS FIRST, buyer_id ASC NULLS FIRST, url ASC NULLS FIRST LIMIT 1
"""
PURCHASES_AT_MAX_AMOUNT_SQL = _TYPED_SQL + (
    "SELECT * FROM purchases_t WHERE amount = (SELECT max(amount) FROM purchases_t)"
)
MAX_AMOUNT_PER_DAY_SQL = _TYPED_SQL + "SELECT day, max(amount) AS max_amount FROM purchases_t GROUP BY day"
SITE_SALES_REPORT_SQL = _TYPED_SQL + """
SELECT month, site, count(*) AS purchases, count(DISTINCT buyer_id) AS buyers, CAST(coalesce(sum(amount), 0) AS BIGINT) AS total
FROM (SELECT CASE WHEN regexp_matches(day, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
                  THEN coalesce(strftime(TRY_CAST(day AS DATE), '%Y-%m'), '') ELSE '' END AS month,
             lower(coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')) AS site, buyer_id, amount
      FROM purchases_t)
GROUP BY CUBE (month, site)
"""
