import pytest

from conftest import data_dir
from quarry.plans import people, purchases, scores


def test_sales_fixture(spark):
    # Made-up sale records.
    rows = [
        ("2019-7-4", 11, "tea.test", 300), ("2019-7-4", 12, "ink.test", 450), ("2019-7-9", 11, "tea.test", 80),
        ("2019-7-4", 11, "oak.test", 25), ("2019-7-9", 13, "ink.test", 700),
    ]
    df = spark.createDataFrame(rows, "day string, buyer_id long, url string, amount int")
    sums = {r.day: r.total for r in purchases.group_sum(df, ["day"], "amount", "total").collect()}
    assert sums == {"2019-7-4": 775, "2019-7-9": 780}
    assert purchases.filtered_sum(df, "amount", buyer_id=11, day="2019-7-4").first().total == 325
    assert purchases.filtered_sum(df, "amount", buyer_id=99).first().total is None
    two = df.unionByName(spark.createDataFrame([("2019-7-12", 14, "elm.test", 700)], df.schema))
    assert {r.buyer_id for r in purchases.rows_at_max(two, "amount").collect()} == {13, 14}
    import pyspark.sql.functions as F
    top = purchases.top_row(two, [F.col("amount").desc(), F.col("day")]).collect()
    assert [tuple(r) for r in top] == [("2019-7-12", 14, "elm.test", 700)]


def test_score_fixtures(spark):
    # Made-up score lines, including malformed ones.
    lines = spark.createDataFrame([(x,) for x in ["a 9", "a 8", "a 7", "a 7", "a 7", "b x", "c", "d 4 extra", "", "e  3"]], "line string")
    parsed = scores.parse_scores(lines)
    assert sorted(parsed.collect(), key=str) == sorted(
        [("a", 9), ("a", 8), ("a", 7), ("a", 7), ("a", 7), ("b", None), ("c", None), ("d", 4), ("e", None)], key=str)
    vals = spark.createDataFrame([("b", 3), ("a", 1), ("b", 9)], "name string, score int")
    assert [tuple(r) for r in scores.top_values_per_group(vals, "name", "score").collect()] == [("a", [1]), ("b", [9, 3])]
    padded = {r.name: r.scores for r in scores.top_values_padded(vals, "name", "score").collect()}
    assert padded["b"] == [9, 3, None, None, None]


def test_person_fixtures(spark):
    # Made-up person lines, including malformed ones.
    lines = spark.createDataFrame([(x,) for x in ["1,Ann,6", "2, Bo,7", "3,Cy,10", "4,Di,7.5", "5,Ed,x", "6,Fy", ""]], "line string")
    typed, bad = people.parse_typed_records(lines)
    assert sorted(r.id for r in people.filter_threshold(typed, "age", 7, True).collect()) == [2, 3]
    assert [r.name for r in people.filter_threshold(typed, "age", 7, False).collect()] == ["Cy"]
    assert sorted(r.line for r in bad.collect()) == ["", "4,Di,7.5", "5,Ed,x", "6,Fy"]
    text, short = people.parse_string_records(lines)
    kept = sorted(r.age for r in people.filter_numeric_string(text, "age", 7).collect())
    assert kept == ["10", "7", "7.5"]
    assert short.count() == 2


def test_json_people_rules(spark):
    # Made-up JSON lines covering the typing rules.
    lines = spark.createDataFrame([(x,) for x in [
        '{"name":"A","age":12}', '{"name":"B","age":12.0}', '{"name":"C","age":"12"}',
        '{"name":"D","age":12.5}', '{"name":5}', '{"name":"E\\u00e9","age":null}', '{"name":"F"', '[1]',
        '{"name":"G","age":1} trailing', '{"name":"H"}}', '{"name":"I"} {"name":"J"}', '{"name":"K"},{"name":"L"}',
        '{"name":"M","age":12.00000000001}',
    ]], "line string")
    rows, bad = people.parse_json_people(lines)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("A", 12), ("B", 12), ("C", None), ("D", None), (None, None), ("Eé", None), ("M", None)], key=str)
    assert bad.count() == 6


def test_json_append_twice_doubles(spark, tmp_path):
    d = data_dir("sf0.01")
    folder = str(tmp_path / "people")
    once = people.json_people_to_parquet(spark, d, folder).count()
    twice = people.json_people_to_parquet(spark, d, folder).count()
    assert twice == 2 * once


def test_load_scores_rerun_replaces(spark):
    d = data_dir("sf0.01")
    first = scores.load_scores_top_four(spark, d).count()
    assert scores.load_scores_top_four(spark, d).count() == first
    assert spark.table(f"{scores.DATABASE}.scores").count() == scores.score_rows(spark, d).count()


def test_row_count_functions(spark):
    from quarry.functions.udfs import register_row_count

    register_row_count(spark)
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",), (None,), (None,)], "q string").repartition(3)
    df.createOrReplaceTempView("row_count_input")
    direct = {r.q: r.n for r in spark.sql("SELECT q, row_count(q) AS n FROM row_count_input GROUP BY q").collect()}
    assert direct == {"a": 2, None: 3, "b": 1}
    merged = spark.sql(
        "WITH p AS (SELECT row_count_partial(q) AS s FROM row_count_input GROUP BY spark_partition_id()) "
        "SELECT value, CAST(sum(n) AS INT) AS n FROM (SELECT inline(s) FROM p) GROUP BY value"
    )
    assert {r.value: r.n for r in merged.collect()} == direct


def test_scalar_udf_registration(spark):
    from quarry.functions.udfs import register_code_point_length, register_scalar_udf

    register_scalar_udf(spark, "shout", lambda s: s.str.upper(), "string")
    register_scalar_udf(spark, "twice", lambda x: None if x is None else 2 * x, "int", vectorized=False)
    register_code_point_length(spark)
    row = spark.sql("SELECT shout('héllo') AS a, twice(21) AS b, code_point_length('héllo') AS c, code_point_length(NULL) AS d").first()
    assert tuple(row) == ("HÉLLO", 42, 5, None)


def test_site_sales_report(spark, tmp_path):
    # Made-up sale records: two spellings of a month, a day that does not exist, a refund and no address.
    rows = [
        ("2020-3-1", "1", "http://Tea.test/a", 5), ("2020-03-30", "1", "http://tea.test?b", -2), ("2020-2-30", "2", "tea.test", 7),
        (None, None, "http://ink.test", None),
    ]
    spark.createDataFrame(rows, "day string, buyer_id string, url string, amount int").write.parquet(f"{tmp_path}/purchases.parquet")
    got = {(r.month, r.site): (r.purchases, r.buyers, r.total) for r in purchases.site_sales_report(spark, str(tmp_path)).collect()}
    assert got == {
        ("2020-03", "tea.test"): (2, 1, 3), ("", ""): (1, 1, 7), ("", "ink.test"): (1, 0, 0),
        ("2020-03", None): (2, 1, 3), ("", None): (2, 1, 7),
        (None, "tea.test"): (2, 1, 3), (None, ""): (1, 1, 7), (None, "ink.test"): (1, 0, 0), (None, None): (4, 2, 10),
    }


def test_repeated_json_keys_are_kept(spark, tmp_path):
    # Made-up lines.
    lines = [('{"name":"A","name":"B","age":3}',), ('{"name":"C","age":1,"age":2}',), ('{"name":"D"',)]
    spark.createDataFrame(lines, "line string").write.parquet(str(tmp_path / "person_json.parquet"))
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    got = people.json_people_to_parquet(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, got)) == [("B", 3), ("C", 2)]
    assert spark.read.parquet(str(tmp_path / "out-quarantine")).count() == 1
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before
