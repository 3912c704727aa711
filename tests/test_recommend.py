import math
import random

import numpy as np
import pytest

from conftest import data_dir
from quarry.operators.inner_product import best_items, score_block
from quarry.plans import plays as P


def _planted(spark):
    # Made-up plays: two groups of users, each playing only its own ten artists.
    rows = []
    rng = random.Random(2)
    for u in range(1, 41):
        group = u % 2
        for a in range(10):
            if rng.random() < 0.7:
                rows.append((u, 1000 + group * 100 + a, rng.randint(1, 20)))
    return spark.createDataFrame(rows, "user_id long, artist_id long, play_count int")


def test_copies_of_a_row_are_numbered_in_parts(spark):
    rows = spark.createDataFrame([(1, None)] * 5 + [(2, 3)], "user_id bigint, artist_id bigint")
    many = rows.where("user_id = 1").crossJoin(spark.range(4_001).select()).unionByName(rows.where("user_id = 2"))
    keyed = P.with_row_key(many)
    assert keyed.count() == 5 * 4_001 + 1
    assert keyed.select("row_key").distinct().count() == 5 * 4_001 + 1


def test_longest_items_first_equals_the_full_product(spark):
    draw = np.random.default_rng(2)
    items = draw.integers(-4, 5, (900, 3)) * draw.choice([1, 10], (900, 1))
    users = draw.integers(-4, 5, (40, 3))
    tables = [
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows.astype(float))], "id long, features array<double>") for rows in (users, items)
    ]
    want = []
    for user, scores in enumerate(users @ items.T):
        best = np.lexsort((np.arange(900), -scores))[:7]
        want += [(user, rank, int(i), float(scores[i])) for rank, i in enumerate(best, 1)]
    for block in (200, 100_000):
        assert sorted(map(tuple, best_items(*tables, 7, block).collect())) == want
    assert best_items(tables[0].limit(0), tables[1], 7).count() == 0
    assert best_items(tables[0], tables[1].limit(0), 7).count() == 0


def test_short_items_are_not_scored():
    draw = np.random.default_rng(3)
    items = draw.normal(size=(20_000, 5)) * np.linspace(10, 0.1, 20_000)[:, None]
    items = items[np.argsort(-np.linalg.norm(items, axis=1))]
    users = draw.normal(size=(50, 5))
    best = [(np.zeros(0), np.zeros(0, np.int64))] * 50
    made = score_block(users, np.linalg.norm(users, axis=1), best, items, np.arange(20_000), np.linalg.norm(items, axis=1), 5)
    assert made < 0.5 * 50 * 20_000
    assert all(np.array_equal(i, np.argsort(-(items @ u), kind="stable")[:5]) for u, (_, i) in zip(users, best, strict=True))
