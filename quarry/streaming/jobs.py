"""Structured Streaming versions of the ingestion and running-total jobs.

Every job reads its input table as a file stream, checkpoints its progress
(offsets, commits and aggregation state) under ``<out>/_checkpoint``, and writes
each micro-batch with ``foreachBatch`` into its own ``batch_id=<n>`` folder,
replacing that folder if the batch runs again.  A batch that is replayed after
a crash (written but not yet committed) therefore rewrites the same rows
instead of adding a second copy, and a restart resumes after the last
committed batch: no row is lost or counted twice.

Running totals use ``outputMode("update")``: each batch emits the new absolute
values of the keys it changed, which replace those keys' rows in a table with one row
per key.  The table alternates between two folders: a batch reads the one its predecessor
wrote and writes the other, so a replayed batch starts from the same rows again.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import corpus_tokens
from quarry.plans.plays import PLAY_COLUMNS, aliases, resolve_aliases, valid_play
from quarry.plans.purchases import typed_buyer, valid_buyer
from quarry.session import output_path
from quarry.sources.tables import read_table, table_path


def _written_at(spark: SparkSession, source: str) -> str:
    """When ``source`` was last replaced, if it is a single file; a folder only ever gains files.

    A stream never reads a path twice, so a replaced file needs an output folder and progress of its own.
    """
    files = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length").limit(2).collect()
    if len(files) == 1 and files[0].path.rstrip("/").endswith(source.rstrip("/").rpartition("/")[2]):
        return f"{files[0].modificationTime} {files[0].length}"
    return ""


def _out(spark: SparkSession, name: str, source: str, out_dir: str | None) -> str:
    if out_dir:
        return out_dir
    tag = hashlib.sha1(f"{source} {_written_at(spark, source)}".encode()).hexdigest()[:10]
    return output_path(spark, "stream", f"{name}-{tag}")


def as_glob(path: str) -> str:
    """``path`` as a glob matching only itself.

    The file stream source needs a directory as the base of a plain path; a
    glob lets one Parquet file (or a folder) stand as the stream's input.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    stripped = path.rstrip("/")
    return f"{stripped[:-1]}[{stripped[-1]}]"


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files at ``source`` (a file, folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_glob(source))


def _write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def run_until_drained(query) -> None:
    """Wait for an ``availableNow`` query to process all input, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start(df: DataFrame, out: str, on_batch, mode: str = "append"):
    """Start ``df`` as an ``availableNow`` stream handing each batch to ``on_batch``."""
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_batches(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """All rows written by the batches under ``root`` (empty before the first batch).

    Anything but a missing or still empty folder, such as a damaged file, is an error.
    """
    try:
        return spark.read.parquet(root)
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema_ddl + ", batch_id bigint")


#: Parts that a maintained table is dealt into by key.
BUCKETS = 64


def _current(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[int, int]:
    """Which of its two slots each bucket of the table below ``root`` uses after ``batch_id``, or after the latest batch."""
    listed = read_batches(spark, f"{root}/manifest", "batch bigint, bucket int, slot int, parity int")
    after = listed.agg(F.max("batch")).scalar() if batch_id is None else F.lit(batch_id)
    return {r["bucket"]: r["slot"] for r in listed.where(F.col("batch") == after).select("bucket", "slot").collect()}


def _rows_now(spark: SparkSession, root: str, schema_ddl: str, current: dict[int, int]) -> DataFrame:
    """The rows in the ``current`` slots; Spark reads no other folders."""
    slots = [F.col("bucket").isin([b for b, s in current.items() if s == slot]) & (F.col("slot") == slot) for slot in (0, 1)]
    return read_batches(spark, f"{root}/rows", schema_ddl + ", bucket int, slot int").where(slots[0] | slots[1])


def upsert(changed: DataFrame, root: str, keys: list[str], batch_id: int, buckets: int = BUCKETS) -> None:
    """Bring the table below ``root`` to its state after ``batch_id``: earlier rows, with those of ``changed`` in place.

    Rows are dealt into buckets by key, and only buckets with a changed row are written: each into the one of its two
    slots that the batch before does not use.  A small manifest then names the slots in use.  A batch that is run again
    starts from the same slots and so leaves the same table.
    """
    spark = changed.sparkSession
    changed = changed.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
    try:
        before = _current(spark, root, batch_id - 1)
        touched = [r["bucket"] for r in changed.select("bucket").distinct().collect()]
        after = before | {b: 1 - before.get(b, 1) for b in touched}
        if touched:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changed.drop("bucket").schema)
            earlier = _rows_now(spark, root, ddl, {b: before[b] for b in touched if b in before}).drop("slot", "batch_id").alias("earlier")
            same = [F.col(f"earlier.{k}").eqNullSafe(F.col(f"changed.{k}")) for k in keys]
            kept = earlier.join(changed.select(*keys).alias("changed"), same, "left_anti")
            slot = F.when(F.col("bucket").isin([b for b in touched if after[b]]), 1).otherwise(0)
            table = changed.unionByName(kept).withColumn("slot", slot)
            table.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(f"{root}/rows")
        manifest = spark.createDataFrame([(batch_id, b, s) for b, s in after.items()], "batch bigint, bucket int, slot int")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{root}/manifest/parity={batch_id % 2}")
    finally:
        changed.unpersist()


def maintained_table(spark: SparkSession, root: str, schema_ddl: str) -> DataFrame:
    """The table that :func:`upsert` keeps below ``root`` after its latest batch: one row per key."""
    return _rows_now(spark, root, schema_ddl, _current(spark, root)).drop("bucket", "slot", "batch_id")


# ------------------------------------------------------------------- plays --

def _plays_stream(spark: SparkSession, data_dir: str, source: str | None, max_files: int | None) -> tuple[DataFrame, str]:
    src = source or table_path(data_dir, "plays")
    schema = read_table(spark, data_dir, "plays").schema if source is None else spark.read.parquet(src).schema
    return read_stream(spark, src, schema, max_files), src


PLAYS_DDL = "user_id bigint, artist_id bigint, play_count int, logged_at timestamp_ntz"


def stream_ingest_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate arriving plays, resolve aliases one hop, append valid rows to the
    ratings table and invalid ones to the quarantine table.  Returns the ratings."""
    stream, src = _plays_stream(spark, data_dir, source, max_files_per_trigger)
    out = _out(spark, "ingest_plays", src, out_dir)
    amap = aliases(spark, data_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_folder(resolve_aliases(batch.where(valid_play()), amap).select(*PLAY_COLUMNS), f"{out}/ratings", batch_id)
        _write_batch_folder(batch.where(~valid_play()), f"{out}/quarantine", batch_id)

    run_until_drained(start(stream, out, on_batch))
    return read_batches(spark, f"{out}/ratings", PLAYS_DDL).select(*PLAY_COLUMNS)


def _upsert_job(stream: DataFrame, out: str, keys: list[str], schema_ddl: str) -> DataFrame:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, f"{out}/table", keys, batch_id)

    run_until_drained(start(stream, out, on_batch, mode="update"))
    return maintained_table(stream.sparkSession, f"{out}/table", schema_ddl)


def stream_artist_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running play totals per artist; the final table equals the batch totals."""
    stream, src = _plays_stream(spark, data_dir, source, max_files_per_trigger)
    out = _out(spark, "artist_totals", src, out_dir)
    rated = resolve_aliases(stream.where(valid_play()), aliases(spark, data_dir))
    totals = rated.groupBy("artist_id").agg(F.sum("play_count").cast("bigint").alias("total"))
    return _upsert_job(totals, out, ["artist_id"], "artist_id bigint, total bigint")


def stream_last_played(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """What every user played last, by logged_at; of several artists at that time, the largest id.

    A row that arrives late never replaces a newer one.
    """
    stream, src = _plays_stream(spark, data_dir, source, max_files_per_trigger)
    out = _out(spark, "last_played", src, out_dir)
    rated = resolve_aliases(stream.where(valid_play()), aliases(spark, data_dir))
    last = rated.groupBy("user_id").agg(F.max(F.struct("logged_at", "artist_id")).alias("last"))
    return _upsert_job(
        last.select("user_id", "last.artist_id", "last.logged_at"),
        out,
        ["user_id"],
        "user_id bigint, artist_id bigint, logged_at timestamp_ntz",
    )


def stream_daily_user_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Plays and valid rows per (user, calendar day of logged_at), late rows included."""
    stream, src = _plays_stream(spark, data_dir, source, max_files_per_trigger)
    out = _out(spark, "daily_user_plays", src, out_dir)
    daily = (
        stream.where(valid_play())
        .groupBy("user_id", F.to_date("logged_at").alias("day"))
        .agg(F.sum("play_count").cast("bigint").alias("plays"), F.count("*").alias("play_rows"))
    )
    return _upsert_job(daily, out, ["user_id", "day"], "user_id bigint, day date, plays bigint, play_rows bigint")


def event_time_utc(c: Column) -> Column:
    """A stored wall-clock timestamp read as UTC, as the event time of a watermark."""
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), F.lit("UTC"))


def stream_hourly_artist_plays(
    spark: SparkSession,
    data_dir: str,
    lateness: str = "1 hour",
    out_dir: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly play totals per artist over event time.  An hour is emitted once
    the watermark (latest event time minus ``lateness``) passes its end.  Rows
    older than the watermark a previous batch closed with are dropped (Spark
    compares arriving rows with that watermark, so a row is dropped at the
    latest one batch after it falls behind).  Returns the hours emitted so far."""
    stream, src = _plays_stream(spark, data_dir, source, max_files_per_trigger)
    out = _out(spark, "hourly_artist_plays", src, out_dir)
    rated = resolve_aliases(stream.where(valid_play()), aliases(spark, data_dir))
    hourly = (
        rated.withColumn("event_time", event_time_utc(F.col("logged_at")))
        .withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("hour"), "artist_id")
        .agg(F.sum("play_count").cast("bigint").alias("plays"))
        .select(F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "artist_id", "plays")
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _write_batch_folder(batch, f"{out}/hours", batch_id)

    run_until_drained(start(hourly, out, on_batch, mode="append"))
    return read_batches(
        spark, f"{out}/hours", "hour_start timestamp, hour_end timestamp, artist_id bigint, plays bigint"
    ).select("hour_start", "hour_end", "artist_id", "plays")


# ------------------------------------------------------------ posts, sales --

def stream_post_token_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running token occurrences over all arriving posts (digit pieces dropped,
    stop words kept)."""
    src = source or table_path(data_dir, "posts")
    stream = read_stream(spark, src, spark.read.parquet(src).schema, max_files_per_trigger)
    out = _out(spark, "post_token_counts", src, out_dir)
    counts = stream.select(F.explode(corpus_tokens(F.col("text"))).alias("token")).groupBy("token").agg(
        F.count("*").alias("n")
    )
    return _upsert_job(counts, out, ["token"], "token string, n bigint")


def stream_daily_purchase_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running purchase totals per day (null day as one group); rows whose buyer
    id does not parse are not counted."""
    src = source or table_path(data_dir, "purchases")
    stream = read_stream(spark, src, spark.read.parquet(src).schema, max_files_per_trigger)
    out = _out(spark, "daily_purchase_totals", src, out_dir)
    typed = stream.where(valid_buyer(F.col("buyer_id"))).select("day", typed_buyer(F.col("buyer_id")).alias("buyer_id"), "amount")
    totals = typed.groupBy("day").agg(F.sum("amount").cast("bigint").alias("total"))
    return _upsert_job(totals, out, ["day"], "day string, total bigint")


STREAM_DAILY_USER_PLAYS_SQL = """
SELECT user_id, CAST(logged_at AS DATE) AS day, CAST(sum(play_count) AS BIGINT) AS plays, count(*) AS play_rows
FROM plays WHERE artist_id IS NOT NULL AND play_count IS NOT NULL GROUP BY 1, 2
"""
