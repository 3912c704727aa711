"""Physical-plan checks: top-k operators, pushed filters, pruned columns, and
no cartesian products or row-at-a-time Python in the relational jobs."""

import contextlib
import io

import pytest

from conftest import data_dir
from quarry.plans import numbers, people, plays, posts, purchases, scores


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize(
    "job",
    [
        plays.top_listeners_per_artist, plays.listener_profiles, plays.artist_chart, plays.alias_name_pairs,
        plays.user_play_history, numbers.top_five_numbers, numbers.median_of_numbers, purchases.purchases_at_max_amount,
        scores.top_five_scores_padded, people.person_field_maps, posts.post_tokens,
        posts.posts_inverted_index,
    ],
)
def test_no_cartesian_or_row_python(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not [w for w in BAD if w in plan]


def test_top_k_operators(spark):
    d = data_dir("sf0.001")
    per_group = plan_of(plays.top_listeners_per_artist(spark, d))
    assert per_group.count("WindowGroupLimit") >= 2  # partial before the exchange, final after
    assert "TakeOrderedAndProject" in plan_of(plays.first_hundred_users(spark, d))
    assert "TakeOrderedAndProject" in plan_of(purchases.largest_purchase(spark, d))


def test_filters_and_columns_reach_the_scan(spark):
    d = data_dir("sf0.001")
    hist = plan_of(plays.user_play_history(spark, d))
    assert "EqualTo(user_id,990001)" in hist
    totals = plan_of(plays.artist_play_totals(spark, d))
    assert "ReadSchema: struct<artist_id:bigint,play_count:int>" in totals
    assert "IsNotNull(artist_id)" in totals and "IsNotNull(play_count)" in totals
