"""Overlap of sets against all pairs, on made-up sets."""

from __future__ import annotations

import random

import pytest
from conftest import assert_same_rows, data_dir, duck
from quarry.plans import plays


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_similar_artists(spark, tables):
    assert_same_rows(plays.similar_artists(spark, data_dir(tables)), duck(data_dir(tables)), plays.SIMILAR_ARTISTS_SQL)
