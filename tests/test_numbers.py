import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from quarry.plans import numbers as N


@pytest.fixture
def lines_df(spark):
    def make(lines):
        return spark.createDataFrame([(x,) for x in lines], "line string")
    return make


def test_integer_rule_and_top_five(spark, lines_df):
    df = lines_df(["3", "10", "007", " 10  1", "5 x 1.5 +2 -0", "99999999999999999999"])
    pieces = N.integer_pieces(df)
    bad = sorted(r.piece for r in pieces.where("value is null").collect())
    assert bad == ["1.5", "99999999999999999999", "x"]
    top = [tuple(r) for r in N.top_n_pieces(pieces, 5).collect()]
    assert top == [(1, "10"), (2, "10"), (3, "007"), (4, "5"), (5, "3")]


def test_xor_fixture(spark, lines_df):
    vals = N.integer_pieces(lines_df(["4", "9", "4", "7", "9"])).where("value is not null")
    assert vals.agg(F.bit_xor("value")).first()[0] == 7


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_number_jobs_match_sql(spark, sf):
    d = data_dir(sf)
    con = duck(d)
    assert_same_rows(N.explode_number_lines(spark, d), con, N.EXPLODE_NUMBER_LINES_SQL)
    assert_same_rows(N.median_of_numbers(spark, d), con, N.MEDIAN_OF_NUMBERS_SQL)
    assert_same_rows(N.unpaired_number(spark, d), con, N.UNPAIRED_NUMBER_SQL)
    assert_same_rows(N.top_five_numbers(spark, d), con, N.TOP_FIVE_NUMBERS_SQL)


def test_approx_median_within_rank_bound(spark):
    d = data_dir("sf0.01")
    vals = sorted(r.value for r in N.number_values(spark, d).collect())
    n = len(vals)
    got = N.approx_median_of_numbers(spark, d).first()[0]
    first = vals.index(got) + 1
    last = n - vals[::-1].index(got)
    k = (n + 1) // 2
    slack = 0.001 * n + 1
    assert first - slack <= k <= last + slack


def test_approx_median_keeps_large_integers(spark, tmp_path):
    spark.createDataFrame([("9007199254740993",)], "line string").write.parquet(str(tmp_path / "one" / "number_lines.parquet"))
    assert N.approx_median_of_numbers(spark, str(tmp_path / "one")).first().median == 9007199254740993
    spark.createDataFrame([("no number",)], "line string").write.parquet(str(tmp_path / "none" / "number_lines.parquet"))
    assert N.approx_median_of_numbers(spark, str(tmp_path / "none")).first().median is None
