"""Benchmark passages inside documents, by a prefix-filtered set join.

An item is matched by its windows of ten consecutive words.  A document contains a
window only if it contains every word of it, so one word per window, the one that is
rarest in the documents, is the prefix that the join needs.  A hit on it
fixes where the window would have to start; start and end must lie inside the
document, and the words there are then compared one by one.  Everything is plain
DataFrame code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import written
from quarry.sources.tables import read_table

#: Windows joined in one pass over the documents.  It bounds the broadcast side at some 100 MB; more
#: windows take more passes.
WINDOWS_PER_PASS = 250_000

_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of ``text`` in order, in their own case: runs of ASCII letters, digits and all other
    non-ASCII characters.  Null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BREAKS), lambda w: w != "")


def _folded(word: Column) -> Column:
    """``word`` with A-Z lower-cased, and nothing else."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _token(word: Column) -> Column:
    """Join key of a word.  Words that differ in the case of A-Z only share it; others may too, and are told apart later."""
    return F.xxhash64(F.lower(word))


def benchmark_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Distinct windows of ``items`` (item_id, text): words array and the items that hold them.

    An item of fewer than ``size`` words is one window of its own length; one without words has none.
    """
    words = items.select("item_id", F.transform(words_of(F.col("text")), _folded).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    return (
        words.select("item_id", "all", F.explode(starts).alias("at"))
        .select("item_id", F.slice("all", F.col("at"), size).alias("words"))
        .distinct()
    )


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the windows (window_id, words) occur in ``texts`` (_doc, words): _doc, window_id, first, last."""
    tokens = windows.select("window_id", "words", F.posexplode("words").alias("offset", "word")).withColumn(
        "token", _token(F.col("word"))
    )
    known = tokens.select("token").distinct()
    counts = (
        texts.select(F.explode("words").alias("word"))
        .select(_token(F.col("word")).alias("token"))
        .join(F.broadcast(known), "token")
        .groupBy("token")
        .count()
    )
    rarest = (
        tokens.join(counts, "token", "left")
        .groupBy("window_id")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "token", "offset")).alias("least"))
        .where("least.count > 0")  # a window with a word that no document has occurs nowhere
        .select("window_id", "least.token", "least.offset")
    )
    wanted = windows.select("window_id", F.size("words").alias("length"), F.array_join("words", " ").alias("wanted"))
    prefixes = written(rarest.join(wanted, "window_id"), "window-prefixes")
    first = F.col("at") - F.col("offset")
    # Only expressions that compile: a lambda here would make Spark copy a text's words for every hit.
    there = _folded(F.array_join(F.slice("words", first + 1, F.col("length")), " "))
    return (
        texts.select("_doc", "words", F.posexplode("words").alias("at", "word"))
        .withColumn("token", _token(F.col("word")))
        .join(F.broadcast(prefixes), "token")
        .where((first >= 0) & (first + F.col("length") <= F.size("words")))
        .where(there == F.col("wanted"))
        .select("_doc", "window_id", first.alias("first"), (first + F.col("length")).alias("last"))
    )


def find_contamination(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text) with what it shares with ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window), items (the
    sorted ids, as strings, of items with occurring windows; empty if none).  Rows that share a
    doc_id are told apart only by their text: equal ids get the union of their hits.
    Rows without text have no words.
    """
    items = items.where(F.col("item_id").isNotNull())
    held = written(benchmark_windows(items, size).withColumn("window_id", F.xxhash64(F.to_json("words"))), "windows")
    windows = held.select("window_id", "words").distinct()
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    texts = documents.select(F.col("doc_id").alias("_doc"), words_of(F.col("text")).alias("words"))
    found = [
        _occurrences(texts, windows.where(F.pmod("window_id", F.lit(passes)) == k) if passes > 1 else windows)
        for k in range(passes)
    ]
    hits = written(reduce(DataFrame.unionByName, found), "window-hits")
    spans = hits.groupBy("_doc", "first").agg(F.max("last").alias("last"))
    so_far = F.max("last").over(
        Window.partitionBy("_doc").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    )
    covered = (
        spans.withColumn("from", F.greatest("first", F.coalesce(so_far, F.lit(0))))
        .groupBy("_doc")
        .agg(F.sum(F.greatest(F.col("last") - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    shared = (
        hits.select("_doc", "window_id")
        .distinct()
        .join(held.select("window_id", "item_id"), "window_id")
        .groupBy("_doc")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return (
        documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
        .join(covered.join(shared, "_doc"), F.col("doc_id") == F.col("_doc"), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``documents`` without the rows that contain a window of ``items``.  All columns stay as they are.

    Rows whose doc_id is null are kept: nothing can be found about them.
    """
    found = find_contamination(documents.select("doc_id", "text").where("doc_id IS NOT NULL"), items, size)
    return documents.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(
        *(f"`{c}`" for c in documents.columns)
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, as counts and a digest of the item ids."""
    found = find_contamination(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark").select("item_id", "text"),
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
