"""Jobs over listening data: raw play reports, the artist catalogue and aliases.

``ratings`` -- the cleaned play table every recommendation job uses -- is built
by :func:`ratings`: rows with a null artist or play count are set aside, and an
artist id that is a known alias is replaced by its canonical id (one hop; a
canonical id that is itself an alias is not followed).  Nothing is summed, so
repeated reports stay repeated.

The catalogue tables (artist names, aliases) are small next to the plays.  Joins
against them are left to Spark's planner, which broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (re-checked at
run time by adaptive execution) and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import fields, strict_int, strip_outer_control
from quarry.operators.aggregates import column_stats, distinct_values, names_for_ids
from quarry.operators.overlap import most_similar_sets
from quarry.session import ensure_checkpoint_dir, job_path
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_lines, read_table

PLAY_COLUMNS = ["user_id", "artist_id", "play_count", "logged_at"]
HEAVY_USER = 990001


# ---------------------------------------------------------------- catalogue --

def parse_id_names(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(artist_id, name)`` from ``<id> TAB <name>`` lines, one row per distinct pair.

    The line is cut at its first tab only; lines without a tab or without a
    32-bit integer id are dropped.  The name loses characters at or below U+0020
    at both ends and may end up empty.
    """
    line = F.col(line_col)
    tab = F.instr(line, "\t")
    head = F.substring_index(line, "\t", 1)
    tail = F.substr(line, tab + F.lit(1))
    parsed = lines.select(
        tab.alias("tab"),
        strict_int(head, "int").cast("bigint").alias("artist_id"),
        strip_outer_control(tail).alias("name"),
    )
    return (
        parsed.where((F.col("tab") > 0) & F.col("artist_id").isNotNull())
        .select("artist_id", "name")
        .distinct()
    )


def alias_candidates(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Alias lines with ``alias_id``/``canonical_id`` parsed (null when malformed).

    Lines whose first tab-separated field is empty are dropped here, silently.
    """
    f = fields(F.col(line_col), "\t")
    parsed = lines.select(
        F.col(line_col).alias("line"),
        F.get(f, 0).alias("first"),
        strict_int(F.get(f, 0), "int").cast("bigint").alias("alias_id"),
        strict_int(F.get(f, 1), "int").cast("bigint").alias("canonical_id"),
    )
    return parsed.where(F.col("first") != "")


def alias_map(candidates: DataFrame) -> DataFrame:
    """One ``(alias_id, canonical_id)`` per alias; the largest canonical id wins."""
    return (
        candidates.where(F.col("alias_id").isNotNull() & F.col("canonical_id").isNotNull())
        .groupBy("alias_id")
        .agg(F.max("canonical_id").alias("canonical_id"))
    )


def artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ``(artist_id, name)`` catalogue rows."""
    return parse_id_names(read_lines(spark, data_dir, "artist_lines"))


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alias map: one ``(alias_id, canonical_id)`` per alias."""
    return alias_map(alias_candidates(read_lines(spark, data_dir, "alias_lines")))


def parse_artist_names(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the catalogue lines into ``(artist_id, name)`` and write the catalogue table."""
    path = f"{out_dir or job_path(spark, data_dir, 'catalogue')}/artist_names"
    write_table(artist_names(spark, data_dir), path)
    return spark.read.parquet(path)


def parse_artist_aliases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse alias lines into one canonical id per alias; malformed lines are quarantined."""
    out_dir = out_dir or job_path(spark, data_dir, "catalogue")
    cands = alias_candidates(read_lines(spark, data_dir, "alias_lines"))
    valid = F.col("alias_id").isNotNull() & F.col("canonical_id").isNotNull()
    write_table(cands.where(~valid).select("line"), f"{out_dir}/alias_quarantine")
    write_table(alias_map(cands), f"{out_dir}/aliases")
    return spark.read.parquet(f"{out_dir}/aliases")


def alias_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue names at both ends of every alias (null where an id has no name)."""
    names = artist_names(spark, data_dir)
    left = names.select(F.col("artist_id").alias("alias_id"), F.col("name").alias("alias_name"))
    right = names.select(F.col("artist_id").alias("canonical_id"), F.col("name").alias("canonical_name"))
    return (
        aliases(spark, data_dir)
        .join(left, "alias_id", "left")
        .join(right, "canonical_id", "left")
        .select("alias_id", "alias_name", "canonical_id", "canonical_name")
    )


def final_ids(links: DataFrame) -> DataFrame:
    """``(alias_id, final_id)``: where the links from each alias end.

    ``links`` has one ``(alias_id, canonical_id)`` per alias.  Links that run into a cycle end at the
    smallest id on it.  Every pass doubles the number of links followed, so a chain of n links takes
    about log2(n) joins.
    """
    ensure_checkpoint_dir(links.sparkSession)
    reached = F.col("canonical_id")
    state = links.select("alias_id", reached.alias("next"), reached.alias("smallest")).checkpoint()
    followed, before = 1, -1
    while True:
        onward = state.select(
            F.col("alias_id").alias("next"), F.col("next").alias("after"), F.col("smallest").alias("smallest_after")
        )
        ahead = state.join(onward, "next", "left")
        unfinished = ahead.where("after IS NOT NULL").count()
        # Each pass finishes some aliases of any chain that is left.  When none finishes, only cycles remain, and
        # once as many links were followed as there are aliases left, every one has been round its cycle.
        if unfinished == 0 or (unfinished == before and followed >= unfinished):
            return ahead.select("alias_id", F.coalesce("smallest_after", "next").alias("final_id"))
        state = ahead.select(
            "alias_id", F.coalesce("after", "next").alias("next"), F.least("smallest", "smallest_after").alias("smallest")
        ).checkpoint()
        followed, before = 2 * followed, unfinished


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(alias_id, final_id)``: every alias followed through all further aliases."""
    return final_ids(aliases(spark, data_dir))


# ------------------------------------------------------------------ ratings --

def valid_play(df: DataFrame | None = None) -> Column:
    """A play row is usable when it names an artist and a play count."""
    return F.col("artist_id").isNotNull() & F.col("play_count").isNotNull()


def resolve_aliases(plays: DataFrame, alias_df: DataFrame) -> DataFrame:
    """Replace alias artist ids by their canonical id, one hop, row by row."""
    return (
        plays.join(alias_df.withColumnRenamed("alias_id", "artist_id"), "artist_id", "left")
        .withColumn("artist_id", F.coalesce("canonical_id", "artist_id"))
        .drop("canonical_id")
    )


COPIES_AT_ONCE = 10_000
#: Rows that one task compares with each other to number equal ones.
ROWS_PER_TASK = 500_000


def with_row_key(rated: DataFrame) -> DataFrame:
    """Adds ``row_key``: an identity that depends on the rows alone, not on files or partitions.

    Equal rows are counted and numbered from 1; the key hashes a row's values and its number.
    Numbers are made ``COPIES_AT_ONCE`` at a time, so a row repeated very often stays out of one array.  Most rows are unique, so
    counting them needs memory for each: they are dealt over as many tasks as their number asks for.
    """
    tasks = max(rated.sparkSession.sparkContext.defaultParallelism, -(-rated.count() // ROWS_PER_TASK))
    last = F.floor((F.col("copies") - 1) / COPIES_AT_ONCE)
    start = F.col("part") * COPIES_AT_ONCE
    return (
        rated.repartition(tasks, *rated.columns)
        .groupBy(*rated.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
        .withColumn("number", F.explode(F.sequence(start + 1, F.least(start + COPIES_AT_ONCE, "copies"))))
        .select(*rated.columns, F.xxhash64(*rated.columns, "number").alias("row_key"))
    )


def ratings(spark: SparkSession, data_dir: str, row_key: bool = False) -> DataFrame:
    """The cleaned plays: valid rows with aliases resolved, nothing summed."""
    plays = read_table(spark, data_dir, "plays")
    rated = resolve_aliases(plays.where(valid_play()), aliases(spark, data_dir)).select(*PLAY_COLUMNS)
    return with_row_key(rated) if row_key else rated


def ingest_plays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings table and the quarantine of unusable play rows.

    Output rows plus quarantined rows equal the input rows.  Both tables are
    replaced on a rerun.  Returns the ratings table read back.
    """
    out_dir = out_dir or job_path(spark, data_dir, "plays")
    plays = read_table(spark, data_dir, "plays")
    write_table(plays.where(~valid_play()), f"{out_dir}/quarantine")
    rated = resolve_aliases(plays.where(valid_play()), aliases(spark, data_dir)).select(*PLAY_COLUMNS)
    write_table(rated, f"{out_dir}/ratings")
    return spark.read.parquet(f"{out_dir}/ratings")


# ------------------------------------------------------------- aggregations --

def item_popularity(rated: DataFrame) -> DataFrame:
    """Sum of play counts per artist (plays, not listeners)."""
    return rated.groupBy("artist_id").agg(F.sum("play_count").cast("bigint").alias("total"))


def artist_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(artist_id, total)``: summed play counts per canonical artist."""
    return item_popularity(ratings(spark, data_dir))


def play_id_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, population deviation, min and max of the raw user and artist ids."""
    return column_stats(read_table(spark, data_dir, "plays"), ["user_id", "artist_id"])


def distinct_artists_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(artist_id)``: every distinct artist of the ratings."""
    return distinct_values(ratings(spark, data_dir), "artist_id")


def smallest_users(rated: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` smallest distinct user ids, ascending."""
    return rated.select("user_id").distinct().orderBy("user_id").limit(n)


def first_hundred_users(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """``(user_id)``: the hundred smallest user ids of the ratings."""
    return smallest_users(ratings(spark, data_dir), n)


def top_rows_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """At most ``n`` rows per key, first by ``order``; ties are cut (row_number).

    Spark plans ``row_number() <= n`` as a partial ``WindowGroupLimit`` before
    the shuffle, so a hot key sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def top_listeners_per_artist(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each artist's ``n`` users with the most plays, ties to the smaller user id."""
    totals = ratings(spark, data_dir).groupBy("artist_id", "user_id").agg(
        F.sum("play_count").cast("bigint").alias("total")
    )
    return top_rows_per_group(
        totals, ["artist_id"], [F.col("total").desc(), F.col("user_id").asc()], n
    ).select("artist_id", "user_id", "total")


def listener_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: total plays, distinct artists and the most played artist."""
    per_pair = ratings(spark, data_dir).groupBy("user_id", "artist_id").agg(
        F.sum("play_count").cast("bigint").alias("plays")
    )
    best = F.max(F.struct(F.col("plays"), (-F.col("artist_id")).alias("neg_artist")))
    return per_pair.groupBy("user_id").agg(
        F.sum("plays").cast("bigint").alias("total"),
        F.count("*").cast("bigint").alias("artists"),
        (-best["neg_artist"]).alias("top_artist_id"),
    )


def artist_chart(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most played artists with their smallest catalogue name."""
    order = [F.col("total").desc(), F.col("artist_id").asc()]
    top = artist_play_totals(spark, data_dir).orderBy(*order).limit(n)
    names = artist_names(spark, data_dir).groupBy("artist_id").agg(F.min("name").alias("name"))
    return (
        top.join(names, "artist_id", "left")
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
            "artist_id",
            "name",
            "total",
        )
    )


def user_play_history(spark: SparkSession, data_dir: str, user: int = HEAVY_USER) -> DataFrame:
    """Named artists one user played, by raw artist id (before alias resolution)."""
    played = (
        read_table(spark, data_dir, "plays")
        .where((F.col("user_id") == F.lit(user)) & F.col("artist_id").isNotNull())
        .select("artist_id")
        .distinct()
    )
    return names_for_ids(artist_names(spark, data_dir), played).select("artist_id", "name")


#: Size of a listener sketch: 2^14 registers, a standard error below 1%.  Few listeners take little room and count exactly.
SKETCH_BITS = 14


def approx_listeners_per_artist(spark: SparkSession, data_dir: str, bits: int = SKETCH_BITS) -> DataFrame:
    """``(artist_id, listeners)``: distinct listeners per artist from sketches, within about 1.04 / sqrt(2^bits)."""
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", bits))
    return ratings(spark, data_dir).groupBy("artist_id").agg(sketch.alias("listeners"))


def daily_listeners(rated: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """``(artist_id, day, sketch)``: one mergeable summary of an artist's listeners per day."""
    day = F.to_date("logged_at").alias("day")
    return rated.groupBy("artist_id", day).agg(F.hll_sketch_agg("user_id", bits).alias("sketch"))


def listeners_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """``(artist_id, listeners)`` from ``first`` to ``last``, both included, from stored daily summaries alone."""
    days = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"))


def rolling_artist_listeners(spark: SparkSession, data_dir: str, weeks: int = 4, out_dir: str | None = None) -> DataFrame:
    """``(artist_id, week, listeners)``: distinct listeners in the ``weeks`` weeks that end with the week from Monday ``week`` on.

    The plays are read once, into daily summaries stored by day; every window is merged from those.  An artist has a
    row for each window in which it was played, up to the last week with any play.
    """
    out = f"{out_dir or job_path(spark, data_dir, 'plays')}/daily_listeners"
    write_table(daily_listeners(ratings(spark, data_dir)), out, ["day"])
    monday = F.date_trunc("week", "day").cast("date")
    weekly = spark.read.parquet(out).groupBy("artist_id", monday.alias("played")).agg(F.hll_union_agg("sketch").alias("sketch")).checkpoint()
    last = weekly.agg(F.max("played")).scalar()
    ends = F.sequence(F.lit(0), F.lit(weeks - 1))
    return (
        weekly.select("artist_id", "sketch", "played", F.explode(ends).alias("later"))
        .select("artist_id", "sketch", F.date_add("played", 7 * F.col("later")).alias("week"))
        .where(F.col("week") <= last)
        .groupBy("artist_id", "week")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("listeners"))
    )


def similar_artists(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every artist, the ``n`` artists whose listeners overlap most with its own, for "fans also like" lists."""
    listeners = ratings(spark, data_dir).select(F.col("artist_id").alias("item"), F.col("user_id").alias("member"))
    return most_similar_sets(listeners, n).withColumnsRenamed({"item": "artist_id", "other": "similar_id"})


def approx_play_count_quantiles(
    spark: SparkSession, data_dir: str, probs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1000
) -> DataFrame:
    """Quantiles of play counts from Spark's sketch; rank error at most n / accuracy."""
    p_arr = F.array(*[F.lit(float(p)) for p in probs])
    sketch = ratings(spark, data_dir).agg(
        F.percentile_approx("play_count", p_arr, accuracy).alias("vals")
    )
    return (
        sketch.select(F.posexplode(p_arr).alias("i", "p"), "vals")
        .select("p", F.get("vals", F.col("i")).cast("int").alias("value"))
        .orderBy("p")
    )


# DuckDB statements stating what each job returns.
_NAMES_SQL = r"""
names AS (
  SELECT DISTINCT CAST(TRY_CAST(head AS INTEGER) AS BIGINT) AS artist_id,
         regexp_replace(regexp_replace(tail, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS name
  FROM (SELECT strpos(line, chr(9)) AS tab,
               CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) END AS head,
               substr(line, strpos(line, chr(9)) + 1) AS tail
        FROM artist_lines)
  WHERE tab > 0 AND regexp_matches(head, '^[+-]?[0-9]+$') AND TRY_CAST(head AS INTEGER) IS NOT NULL
)"""

_ALIASES_SQL = r"""
alias_fields AS (
  SELECT line, string_split(line, chr(9)) AS f FROM alias_lines
), alias_parsed AS (
  SELECT line, f[1] AS first,
         CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN CAST(TRY_CAST(f[1] AS INTEGER) AS BIGINT) END AS alias_id,
         CASE WHEN len(f) >= 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$') THEN CAST(TRY_CAST(f[2] AS INTEGER) AS BIGINT) END AS canonical_id
  FROM alias_fields
), aliases AS (
  SELECT alias_id, max(canonical_id) AS canonical_id FROM alias_parsed
  WHERE first <> '' AND alias_id IS NOT NULL AND canonical_id IS NOT NULL GROUP BY alias_id
)"""

_RATINGS_SQL = "WITH " + _ALIASES_SQL.strip() + """,
ratings AS (
  SELECT p.user_id, coalesce(a.canonical_id, p.artist_id) AS artist_id, p.play_count, p.logged_at
  FROM plays p LEFT JOIN aliases a ON p.artist_id = a.alias_id
  WHERE p.artist_id IS NOT NULL AND p.play_count IS NOT NULL
)
"""

PARSE_ARTIST_NAMES_SQL = "WITH " + _NAMES_SQL.strip() + " SELECT artist_id, name FROM names"

PARSE_ARTIST_ALIASES_SQL = "WITH " + _ALIASES_SQL.strip() + " SELECT alias_id, canonical_id FROM aliases"

ALIAS_NAME_PAIRS_SQL = "WITH " + _ALIASES_SQL.strip() + ", " + _NAMES_SQL.strip() + """
SELECT a.alias_id, n1.name AS alias_name, a.canonical_id, n2.name AS canonical_name
FROM aliases a LEFT JOIN names n1 ON n1.artist_id = a.alias_id LEFT JOIN names n2 ON n2.artist_id = a.canonical_id
"""

INGEST_PLAYS_SQL = _RATINGS_SQL + "SELECT user_id, artist_id, play_count, logged_at FROM ratings"

ARTIST_PLAY_TOTALS_SQL = _RATINGS_SQL + (
    "SELECT artist_id, CAST(sum(play_count) AS BIGINT) AS total FROM ratings GROUP BY artist_id"
)

PLAY_ID_STATS_SQL = """
WITH s AS (
  SELECT count(user_id) AS nu, sum(CAST(user_id AS HUGEINT)) AS su, sum(CAST(user_id AS HUGEINT) * user_id) AS qu,
         min(user_id) AS lu, max(user_id) AS hu,
         count(artist_id) AS na, sum(CAST(artist_id AS HUGEINT)) AS sa, sum(CAST(artist_id AS HUGEINT) * artist_id) AS qa,
         min(artist_id) AS la, max(artist_id) AS ha
  FROM plays
)
SELECT 'user_id' AS column, nu AS n, CAST(su AS DOUBLE) / CAST(nu AS DOUBLE) AS mean,
       sqrt(CAST(nu * qu - su * su AS DOUBLE) / CAST(CAST(nu AS HUGEINT) * nu AS DOUBLE)) AS stdev,
       CAST(lu AS DOUBLE) AS min, CAST(hu AS DOUBLE) AS max FROM s
UNION ALL
SELECT 'artist_id', na, CAST(sa AS DOUBLE) / CAST(na AS DOUBLE),
       sqrt(CAST(na * qa - sa * sa AS DOUBLE) / CAST(CAST(na AS HUGEINT) * na AS DOUBLE)),
       CAST(la AS DOUBLE), CAST(ha AS DOUBLE) FROM s
"""

DISTINCT_ARTISTS_PLAYED_SQL = _RATINGS_SQL + "SELECT DISTINCT artist_id FROM ratings"

FIRST_HUNDRED_USERS_SQL = _RATINGS_SQL + "SELECT DISTINCT user_id FROM ratings ORDER BY user_id LIMIT 100"

TOP_LISTENERS_PER_ARTIST_SQL = _RATINGS_SQL + """
SELECT artist_id, user_id, total FROM (
  SELECT artist_id, user_id, total,
         row_number() OVER (PARTITION BY artist_id ORDER BY total DESC, user_id) AS rn
  FROM (SELECT artist_id, user_id, CAST(sum(play_count) AS BIGINT) AS total FROM ratings GROUP BY 1, 2))
WHERE rn <= 4
"""

LISTENER_PROFILES_SQL = _RATINGS_SQL + """
, per AS (SELECT user_id, artist_id, sum(play_count) AS plays FROM ratings GROUP BY 1, 2)
SELECT user_id, CAST(sum(plays) AS BIGINT) AS total, count(*) AS artists,
       arg_max(artist_id, (plays, -artist_id)) AS top_artist_id
FROM per GROUP BY user_id
"""

ARTIST_CHART_SQL = _RATINGS_SQL.replace("WITH ", "WITH " + _NAMES_SQL.strip() + ", ", 1) + """
, totals AS (SELECT artist_id, CAST(sum(play_count) AS BIGINT) AS total FROM ratings GROUP BY 1),
top AS (SELECT artist_id, total, row_number() OVER (ORDER BY total DESC, artist_id) AS position FROM totals)
SELECT CAST(position AS INTEGER) AS position, t.artist_id, (SELECT min(name) FROM names n WHERE n.artist_id = t.artist_id) AS name, total
FROM top t WHERE position <= 20
"""

USER_PLAY_HISTORY_SQL = "WITH " + _NAMES_SQL.strip() + """
SELECT DISTINCT n.artist_id, n.name FROM names n
JOIN (SELECT DISTINCT artist_id FROM plays WHERE user_id = 990001 AND artist_id IS NOT NULL) p USING (artist_id)
"""

LAST_PLAYED_SQL = _RATINGS_SQL + """
SELECT user_id, artist_id, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY logged_at DESC, artist_id DESC) AS rn FROM ratings)
WHERE rn = 1
"""

SIMILAR_ARTISTS_SQL = _RATINGS_SQL + """
, heard AS (SELECT DISTINCT artist_id, user_id FROM ratings),
sizes AS (SELECT artist_id, count(*) AS n FROM heard GROUP BY 1),
pairs AS (
  SELECT a.artist_id, b.artist_id AS similar_id, count(*) AS shared
  FROM heard a JOIN heard b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, shared / (x.n + y.n - shared) AS similarity
  FROM pairs p JOIN sizes x ON x.artist_id = p.artist_id JOIN sizes y ON y.artist_id = similar_id)
SELECT artist_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, shared, similarity FROM scored
WINDOW w AS (PARTITION BY artist_id ORDER BY similarity DESC, similar_id) QUALIFY rank <= 10
"""
