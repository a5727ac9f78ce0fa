"""Page recommendations: hand-worked rows, a shared browser, and the reference SQL."""

import itertools

import pytest

from readerlens.operators.recommendations import common_viewers, recommend_pages
from readerlens.plans import audience
from tests.compare import assert_same


def test_unseen_pages_of_similar_readers_come_first(spark):
    """Made-up readers: a and b are alike, c read x only."""
    views = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "y"), ("b", "z"), ("c", "x"), ("d", "w")]
    found = sorted(tuple(r) for r in recommend_pages(spark.createDataFrame(views, "user_pseudo_id string, page string")).collect())
    # viewers: x 3, y 2, z 1; x and y share 2 (2 / sqrt(6)), x and z share 1 (1 / sqrt(3)), y and z share 1 (1 / sqrt(2))
    assert found == [("a", 1, "z", 1.284457), ("c", 1, "y", 0.816497), ("c", 2, "z", 0.57735)]


def test_a_shared_browser_meets_all_its_pages(spark):
    pages = [f"p{i:03}" for i in range(150)]
    views = spark.createDataFrame([("shared", p) for p in pages] + [("one", "p000"), ("one", "p149")], "user_pseudo_id string, page string")
    found = {(r.page, r.other): r.both for r in common_viewers(views).collect()}
    assert found == {pair: 2 if set(pair) == {"p000", "p149"} else 1 for pair in itertools.permutations(pages, 2)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_recommendations_equal_reference_sql(spark, request, tables):
    con = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    assert_same(audience.recommend_pages(spark, request.getfixturevalue(tables)), con, audience.RECOMMEND_PAGES_SQL)
