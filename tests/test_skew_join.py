"""The salted join equals the plain join, with keys hot on either side and NULL keys."""

from __future__ import annotations

import pytest

from ledgerline.operators.joins import skew_join


@pytest.fixture(scope="module")
def sides(spark):
    # One key owns most fact rows, another most dimension rows; NULL keys on both sides.
    fact = [("hot_fact", i) for i in range(3000)] + [(f"k{i % 50}", i) for i in range(500)] + [(None, 1), ("hot_dim", 7)]
    dim = [("hot_dim", f"d{i}") for i in range(800)] + [(f"k{i}", f"v{i}") for i in range(40)] + [
        ("hot_fact", "x"), ("hot_fact", "y"), (None, "n")]
    return (spark.createDataFrame(fact, "key string, n int"), spark.createDataFrame(dim, "key string, v string"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(sides, how):
    fact, dim = sides
    got = sorted(map(tuple, skew_join(fact, dim, "key", how, hot_share=0.01).collect()), key=repr)
    want = sorted(map(tuple, fact.join(dim, "key", how).collect()), key=repr)
    assert got == want
