import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from quarry.operators.aggregates import column_stats
from quarry.plans import plays as P


def lines(spark, xs):
    return spark.createDataFrame([(x,) for x in xs], "line string")


def test_parse_id_names_fixture(spark):
    # Made-up catalogue lines, including malformed ones.
    df = lines(spark, ["1\t Ada ", "2", "x\tB", "3\t", "4\tC\tD", "4\tC\tD", "+5\tE", " 6\tF", "99999999999\tG"])
    got = sorted(tuple(r) for r in P.parse_id_names(df).collect())
    assert got == [(1, "Ada"), (3, ""), (4, "C\tD"), (5, "E")]


def test_alias_fixture_and_quarantine(spark):
    # Made-up alias lines, including malformed ones.
    df = lines(spark, ["5\t6", "6\t7", "\t9", "8\t1x", "8\t3", "8\t4", "9"])
    cands = P.alias_candidates(df)
    got = sorted(tuple(r) for r in P.alias_map(cands).collect())
    assert got == [(5, 6), (6, 7), (8, 4)]
    bad = sorted(r.line for r in cands.where("alias_id is null or canonical_id is null").collect())
    assert bad == ["8\t1x", "9"]


def test_resolve_aliases_is_one_hop(spark):
    # Made-up plays and aliases.
    plays = spark.createDataFrame([(1, 5, 2), (1, 6, 3), (1, 7, 4)], "user_id long, artist_id long, play_count int")
    amap = spark.createDataFrame([(5, 6), (6, 7)], "alias_id long, canonical_id long")
    got = sorted(tuple(r) for r in P.resolve_aliases(plays, amap).select("user_id", "artist_id", "play_count").collect())
    assert got == [(1, 6, 2), (1, 7, 3), (1, 7, 4)]
    totals = {r.artist_id: r.total for r in P.item_popularity(P.resolve_aliases(plays, amap)).collect()}
    assert totals == {6: 2, 7: 7}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_play_jobs_match_sql(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    assert_same_rows(P.parse_artist_names(spark, d), con, P.PARSE_ARTIST_NAMES_SQL)
    assert_same_rows(P.parse_artist_aliases(spark, d), con, P.PARSE_ARTIST_ALIASES_SQL)
    assert_same_rows(P.alias_name_pairs(spark, d), con, P.ALIAS_NAME_PAIRS_SQL)
    assert_same_rows(P.ingest_plays(spark, d), con, P.INGEST_PLAYS_SQL)
    assert_same_rows(P.artist_play_totals(spark, d), con, P.ARTIST_PLAY_TOTALS_SQL)
    assert_same_rows(P.play_id_stats(spark, d), con, P.PLAY_ID_STATS_SQL, digits=9)
    assert_same_rows(P.distinct_artists_played(spark, d), con, P.DISTINCT_ARTISTS_PLAYED_SQL)
    assert_same_rows(P.first_hundred_users(spark, d), con, P.FIRST_HUNDRED_USERS_SQL)
    assert_same_rows(P.top_listeners_per_artist(spark, d), con, P.TOP_LISTENERS_PER_ARTIST_SQL)
    assert_same_rows(P.listener_profiles(spark, d), con, P.LISTENER_PROFILES_SQL)
    assert_same_rows(P.artist_chart(spark, d), con, P.ARTIST_CHART_SQL)
    assert_same_rows(P.user_play_history(spark, d), con, P.USER_PLAY_HISTORY_SQL)


def test_ingest_partitions_input_and_rerun_replaces(spark, tmp_path):
    d = data_dir("sf0.01")
    out = str(tmp_path / "plays")
    first = P.ingest_plays(spark, d, out).count()
    again = P.ingest_plays(spark, d, out).count()
    bad = spark.read.parquet(f"{out}/quarantine").count()
    total = spark.read.parquet(f"{d}/plays.parquet").count()
    assert first == again and first + bad == total


def test_approx_listeners_within_bound(spark):
    d = data_dir("sf0.01")
    exact = {
        r.artist_id: r.n
        for r in P.ratings(spark, d).groupBy("artist_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r.artist_id: r.listeners for r in P.approx_listeners_per_artist(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - exact[a]) <= max(2, 0.05 * exact[a]) for a in exact)


def test_approx_quantiles_within_rank_bound(spark):
    d = data_dir("sf0.01")
    vals = sorted(r.play_count for r in P.ratings(spark, d).select("play_count").collect())
    n = len(vals)
    rows = P.approx_play_count_quantiles(spark, d).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        first = vals.index(r.value) + 1
        last = n - vals[::-1].index(r.value)
        k = math.ceil(r.p * n)
        assert first - 0.01 * n <= k <= last + 0.01 * n


def test_quantiles_of_empty_input_are_null(spark, tmp_path):
    # Made-up plays table with no usable row, written to a scratch folder.
    d = str(tmp_path)
    spark.createDataFrame(
        [(1, None, 3, dt.datetime(2005, 3, 1))], "user_id long, artist_id long, play_count int, logged_at timestamp"
    ).write.parquet(f"{d}/plays.parquet")
    spark.createDataFrame([("1\t2",)], "line string").write.parquet(f"{d}/alias_lines.parquet")
    rows = P.approx_play_count_quantiles(spark, d).collect()
    assert [(r.p, r.value) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_statistics_of_very_large_ids(spark):
    ids = spark.createDataFrame([(9 * 10**18,), (9 * 10**18 + 4096,), (None,)], "id bigint")
    row = column_stats(ids, ["id"]).first()
    assert (row.n, row.min, row.max) == (2, 9e18, 9e18 + 4096)
    assert row.mean == pytest.approx(9e18) and row.stdev == pytest.approx(2048)


def test_runs_on_two_folders_keep_both_results(spark):
    small, large = (P.parse_artist_names(spark, data_dir(sf)) for sf in ("sf0.001", "sf0.01"))
    assert small.count() == P.artist_names(spark, data_dir("sf0.001")).count()
    assert large.count() == P.artist_names(spark, data_dir("sf0.01")).count()


def test_alias_chains_and_cycles(spark):
    import random

    draw = random.Random(4)
    links = {i: i + 1 for i in range(100, 140)}  # one long chain
    links |= {1: 2, 2: 3, 3: 1, 4: 3, 5: 4, 6: 6, 7: 6}  # cycles and what leads into them
    links |= {i: draw.randrange(1000, 1400) for i in range(1000, 1300)}

    def end(alias):
        seen = []
        while alias in links and alias not in seen:
            seen.append(alias)
            alias = links[alias]
        return min(seen[seen.index(alias):]) if alias in seen else alias

    frame = spark.createDataFrame(list(links.items()), "alias_id long, canonical_id long")
    assert {r.alias_id: r.final_id for r in P.final_ids(frame).collect()} == {a: end(a) for a in links}
    assert P.final_ids(frame.limit(0)).count() == 0


def test_listeners_of_four_weeks(spark, tmp_path):
    d = data_dir("sf0.01")
    got = {(r.artist_id, r.week): r.listeners for r in P.rolling_artist_listeners(spark, d, out_dir=str(tmp_path)).collect()}
    plays = P.ratings(spark, d).selectExpr("artist_id", "user_id", "CAST(logged_at AS DATE) AS day").distinct().collect()
    last = max(r.day - dt.timedelta(r.day.weekday()) for r in plays)
    exact = defaultdict(set)
    for r in plays:
        for later in range(4):
            week = r.day - dt.timedelta(r.day.weekday()) + dt.timedelta(7 * later)
            if week <= last:
                exact[r.artist_id, week].add(r.user_id)
    assert got.keys() == exact.keys()
    assert all(abs(n - len(exact[k])) <= max(2, 0.05 * len(exact[k])) for k, n in got.items())
    heard = defaultdict(set)
    for r in plays:
        if dt.date(2005, 3, 10) <= r.day <= dt.date(2005, 4, 2):
            heard[r.artist_id].add(r.user_id)
    some = P.listeners_between(spark.read.parquet(f"{tmp_path}/daily_listeners"), "2005-03-10", "2005-04-02").collect()
    assert {r.artist_id for r in some} == heard.keys()
    assert all(abs(r.listeners - len(heard[r.artist_id])) <= max(2, 0.05 * len(heard[r.artist_id])) for r in some)


def test_row_keys_are_made_by_as_many_tasks_as_rows_need(spark, monkeypatch):
    # Made-up plays, two of them equal.
    rows = spark.range(300).selectExpr("id AS user_id", "id % 7 AS artist_id").union(spark.createDataFrame([(5, 5)], "user_id long, artist_id long"))
    whole = {tuple(r) for r in P.with_row_key(rows).collect()}
    monkeypatch.setattr(P, "ROWS_PER_TASK", 10)
    keyed = P.with_row_key(rows)
    assert {tuple(r) for r in keyed.collect()} == whole and len(whole) == 301
    assert keyed.rdd.getNumPartitions() == 31
