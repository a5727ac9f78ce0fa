"""Ways to registration, shared journeys and regional favourites: hand-worked rows, brute force and reference SQL."""

import itertools
import random

import numpy as np
import pytest

from readerlens.functions.classify import classify_content
from readerlens.operators.journeys import pages_leading_to_registration, reading_journeys
from readerlens.operators.recommendations import regional_page_preferences
from readerlens.plans import audience
from readerlens.sources.workdir import work_dir
from tests.compare import assert_same, duck_rows


@pytest.mark.parametrize("job, sql", [(audience.reading_journeys, audience.READING_JOURNEYS_SQL),
                                      (audience.regional_page_preferences, audience.REGIONAL_PAGE_PREFERENCES_SQL)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_equal_reference_sql(spark, request, job, sql, tables):
    con = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    assert_same(job(spark, request.getfixturevalue(tables)), con, sql)


def test_chances_to_register(spark):
    """Made-up moves: of four views of Home one leads to Register, one to News, one back to Home; half of News leads to Home."""
    moves = [(None, "Home", 2), ("Home", "Home", 1), ("News", "Home", 1), ("Home", "Register", 1), ("Home", "News", 1), (None, "News", 1),
             (None, "Terms", 5), ("Register", "Terms", 1)]
    found = pages_leading_to_registration(spark.createDataFrame(moves, "from_title string, to_title string, moves long"), work_dir(spark, "chances"))
    # home = 1/4 + home/4 + news/4 and news = home/2, so home = 2/5
    shares = {r.page_title: (r.content_category, r.views, round(r.registration_share, 9)) for r in found.collect()}
    assert shares == {"Home": ("Other", 4, 0.4), "News": ("Other", 2, 0.2), "Register": ("Registration", 1, 1.0), "Terms": ("Other", 6, 0.0)}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_chances_solve_the_linear_equations(spark, request, tables):
    con = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    found = audience.pages_leading_to_registration(spark, request.getfixturevalue(tables)).toPandas().sort_values("page_title")
    _, moves = duck_rows(con, audience.PAGE_TRANSITIONS_SQL)
    _, ends = duck_rows(con, audience.LANDING_EXIT_PAGES_SQL)
    views = {title: exits for title, _, exits, _ in ends}
    for source, _, n, _ in moves:
        views[source] = views.get(source, 0) + n
    titles = sorted(views.keys() | {target for _, target, _, _ in moves})
    place = {title: i for i, title in enumerate(titles)}
    registers = {r.t for r in spark.createDataFrame([(t,) for t in titles], "t string").where(classify_content("t") == "Registration").collect()}
    chain, reached = np.zeros((len(titles), len(titles))), np.array([float(t in registers) for t in titles])
    for source, target, n, _ in moves:
        if source not in registers:
            chain[place[source], place[target]] = n / views[source]
    exact = np.linalg.solve(np.eye(len(titles)) - chain, reached)
    found = found.set_index("page_title").loc[titles]
    assert list(found["views"]) == [views[t] for t in titles]
    assert np.abs(found["registration_share"] - exact).max() < 1e-9


def test_journeys_equal_brute_force(spark):
    """Made-up sessions of up to nine views of five pages, some at the same time."""
    rng = random.Random(3)
    sessions = {f"s{i}": sorted({(rng.randrange(12), rng.choice("abcde")) for _ in range(rng.randrange(1, 10))}) for i in range(60)}
    rows = [("u", s, page, (at, page)) for s, views in sessions.items() for at, page in views]
    schema = "user_pseudo_id string, session_id string, page string, at struct<event_timestamp:long,page:string>"
    found = {tuple(r)[:4]: r.sessions for r in reading_journeys(spark.createDataFrame(rows, schema), work_dir(spark, "journeys"), 5).collect()}
    expected = {}
    for length in (2, 3, 4):
        for journey in itertools.permutations("abcde", length):
            n = sum(any(tuple(p for _, p in part) == journey for part in itertools.combinations(views, length)) for views in sessions.values())
            if n >= 3:
                expected[journey + (None,) * (4 - length)] = n
    assert found == expected and any(j[3] for j in found)


def test_regional_favourites(spark):
    """Made-up views: page x is read by all of governorate 1 and by half the country."""
    views = [("x", "a", 8, 1), ("x", "b", 3, 1), ("y", "b", 10, 1), ("y", "c", 20, 2), ("y", "d", 1, 2), ("x", "a", 1, 2)]
    found = regional_page_preferences(spark.createDataFrame(views, "page string, user_pseudo_id string, views long, gov_id int"))
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == [(1, "x", 11, 2, 1.0, 0.5, 2.0), (2, "y", 21, 2, 2 / 3, 0.75, 2 / 3 / 0.75)]
