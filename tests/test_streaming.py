import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from quarry.plans import plays as P
from quarry.plans import posts as T
from quarry.plans import purchases as S
from quarry.streaming import jobs as J


def _chunks(spark, table_file, root, parts, start=0, stop=None):
    """Write row ranges of a table as separate folders under ``root``, in row order."""
    df = spark.read.parquet(table_file).withColumn("__i", F.col("_metadata.row_index"))
    n = df.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, stop if stop is not None else parts):
        chunk = df.where((F.col("__i") >= bounds[i]) & (F.col("__i") < bounds[i + 1])).drop("__i")
        chunk.coalesce(1).write.parquet(os.path.join(root, f"chunk_{i:03d}"))


def _drop_last_commit(out):
    commits = os.path.join(out, "_checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_ingest_and_totals_survive_restarts(spark, tmp_path):
    d = data_dir("sf0.01")
    src = str(tmp_path / "plays_in")
    glob = os.path.join(src, "*", "*.parquet")
    out_i, out_t = str(tmp_path / "ingest"), str(tmp_path / "totals")
    _chunks(spark, f"{d}/plays.parquet", src, 4, 0, 2)
    J.stream_ingest_plays(spark, d, out_i, source=glob, max_files_per_trigger=1)
    J.stream_artist_totals(spark, d, out_t, source=glob, max_files_per_trigger=1)
    _chunks(spark, f"{d}/plays.parquet", src, 4, 2, 4)
    J.stream_ingest_plays(spark, d, out_i, source=glob, max_files_per_trigger=1)
    J.stream_artist_totals(spark, d, out_t, source=glob, max_files_per_trigger=1)
    _drop_last_commit(out_i)
    _drop_last_commit(out_t)
    ratings = J.stream_ingest_plays(spark, d, out_i, source=glob, max_files_per_trigger=1)
    totals = J.stream_artist_totals(spark, d, out_t, source=glob, max_files_per_trigger=1)
    assert _rows(ratings) == _rows(P.ratings(spark, d))
    assert _rows(totals) == _rows(P.artist_play_totals(spark, d))
    quarantine = spark.read.parquet(f"{out_i}/quarantine").drop("batch_id")
    raw = spark.read.parquet(f"{d}/plays.parquet")
    assert _rows(quarantine) == _rows(raw.where(~P.valid_play()))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_stream_aggregates_equal_batch(spark, tmp_path, sf):
    d = data_dir(sf)
    con = duck(d)
    assert_same_rows(J.stream_daily_user_plays(spark, d, str(tmp_path / "daily")), con, J.STREAM_DAILY_USER_PLAYS_SQL)
    assert_same_rows(J.stream_last_played(spark, d, str(tmp_path / "last")), con, P.LAST_PLAYED_SQL)
    assert_same_rows(J.stream_daily_purchase_totals(spark, d, str(tmp_path / "sales")), con, S.DAILY_PURCHASE_TOTALS_SQL)
    assert_same_rows(J.stream_post_token_counts(spark, d, str(tmp_path / "tokens")), con, T.ALL_POSTS_TOKEN_COUNTS_SQL)


def test_daily_purchases_in_several_batches(spark, tmp_path):
    d = data_dir("odd")
    src = str(tmp_path / "sales_in")
    _chunks(spark, f"{d}/purchases.parquet", src, 3)
    got = J.stream_daily_purchase_totals(
        spark, d, str(tmp_path / "out"), source=os.path.join(src, "*", "*.parquet"), max_files_per_trigger=1
    )
    assert _rows(got) == _rows(S.daily_purchase_totals(spark, d))


def test_hourly_windows_close_after_lateness(spark, tmp_path):
    d = data_dir("sf0.01")
    src = str(tmp_path / "plays_in")
    _chunks(spark, f"{d}/plays.parquet", src, 5)
    hours = J.stream_hourly_artist_plays(
        spark, d, "1 hour", str(tmp_path / "hourly"), source=os.path.join(src, "*", "*.parquet"), max_files_per_trigger=1
    ).collect()
    assert hours, "closed hours are emitted"
    keys = [(r.hour_start, r.artist_id) for r in hours]
    assert len(keys) == len(set(keys))
    exact = {
        (r.h, r.artist_id): r.plays
        for r in P.ratings(spark, d)
        .groupBy(F.date_trunc("hour", "logged_at").alias("h"), "artist_id")
        .agg(F.sum("play_count").alias("plays"))
        .collect()
    }
    # The session runs in UTC, so an emitted hour start equals the stored wall-clock hour.
    # Emitted totals never exceed the batch totals: late rows are dropped, never added twice.
    assert all(r.plays <= exact[(r.hour_start, r.artist_id)] for r in hours)
    matched = sum(r.plays == exact[(r.hour_start, r.artist_id)] for r in hours)
    assert matched >= 0.9 * len(hours)


def test_hourly_windows_drop_rows_beyond_lateness(spark, tmp_path):
    import datetime as dt

    # Made-up plays in three arriving files; artist ids are not aliases.
    d = str(tmp_path / "tables")
    spark.createDataFrame([("1\t2",)], "line string").write.parquet(f"{d}/alias_lines.parquet")
    schema = "user_id bigint, artist_id bigint, play_count int, logged_at timestamp_ntz"
    files = [
        [(1, 7, 3, dt.datetime(2005, 3, 1, 10, 15)), (1, 7, 4, dt.datetime(2005, 3, 1, 12, 30))],
        # Watermark now 11:30; 11:45 is on time.
        [(2, 7, 5, dt.datetime(2005, 3, 1, 11, 45)), (3, 7, 1, dt.datetime(2005, 3, 1, 14, 5))],
        # 10:50 is older than the watermark the previous batch closed with: dropped.
        [(2, 7, 6, dt.datetime(2005, 3, 1, 10, 50))],
    ]
    src = str(tmp_path / "in")
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{i}")
    got = J.stream_hourly_artist_plays(
        spark, d, "1 hour", str(tmp_path / "out"), source=f"{src}/*/*.parquet", max_files_per_trigger=1
    ).collect()
    hours = {r.hour_start.hour: r.plays for r in got}
    assert hours == {10: 3, 11: 5, 12: 4}


def test_table_on_disk_follows_every_batch_and_a_replay(spark, tmp_path):
    root = str(tmp_path / "totals")
    ddl = "day string, total bigint"
    batches = [[("mon", 1), (None, 2)], [("mon", 5), ("tue", 3)], [(None, 7)]]
    after = [{("mon", 1), (None, 2)}, {("mon", 5), (None, 2), ("tue", 3)}, {("mon", 5), (None, 7), ("tue", 3)}]
    for i, rows in enumerate(batches):
        for _ in range(2):  # the second write is a replay
            J.upsert(spark.createDataFrame(rows, ddl), root, ["day"], i)
            assert _rows(J.maintained_table(spark, root, ddl)) == Counter(after[i])


def test_a_small_batch_writes_only_its_buckets(spark, tmp_path):
    root = str(tmp_path / "totals")
    rows = spark.range(500).selectExpr("id", "id AS total")

    def files():
        return {p.relative_to(root): p.stat().st_mtime_ns for p in (tmp_path / "totals/rows").rglob("*.parquet")}

    J.upsert(rows, root, ["id"], 0)
    first = files()
    for _ in range(2):
        J.upsert(rows.where("id = 7").withColumn("total", F.lit(-1).cast("bigint")), root, ["id"], 1)
        second = files()
        assert first.items() <= second.items() and {str(p.parent.parent) for p in second.keys() - first.keys()} == {
            f"rows/bucket={rows.where('id = 7').select(F.pmod(F.xxhash64('id'), F.lit(J.BUCKETS))).first()[0]}"
        }
        assert _rows(J.maintained_table(spark, root, "id bigint, total bigint")) == Counter((i, -1 if i == 7 else i) for i in range(500))
    J.upsert(rows.limit(0), root, ["id"], 2)
    assert J.maintained_table(spark, root, "id bigint, total bigint").count() == 500


def test_replaced_input_file_is_read_again(spark, tmp_path):
    table = tmp_path / "purchases.parquet"
    for sf in ("sf0.001", "sf0.01"):
        shutil.copyfile(f"{data_dir(sf)}/purchases.parquet", table)
        assert _rows(J.stream_daily_purchase_totals(spark, str(tmp_path))) == _rows(
            S.daily_purchase_totals(spark, data_dir(sf))
        )


def test_only_a_missing_folder_reads_as_empty(spark, tmp_path):
    assert J.read_batches(spark, str(tmp_path / "none"), "n bigint").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part.parquet").write_bytes(b"made-up damaged file for this test")
    with pytest.raises(Exception):
        J.read_batches(spark, str(tmp_path / "bad"), "n bigint").count()
