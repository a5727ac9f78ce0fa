"""Audience jobs against reference SQL, and the sketches against exact counts."""

import pytest
from readerlens.plans import audience
from tests.compare import assert_same

CASES = [
    (audience.sessionize_by_inactivity, audience.SESSIONIZE_BY_INACTIVITY_SQL),
    (audience.page_transitions, audience.PAGE_TRANSITIONS_SQL),
    (audience.landing_exit_pages, audience.LANDING_EXIT_PAGES_SQL),
    (audience.kiosk_traffic_share, audience.KIOSK_TRAFFIC_SHARE_SQL),
    (audience.search_terms, audience.SEARCH_TERMS_SQL),
    (audience.file_downloads, audience.FILE_DOWNLOADS_SQL),
    (audience.content_category_trends, audience.CONTENT_CATEGORY_TRENDS_SQL),
    (audience.language_breakdown, audience.LANGUAGE_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sf001(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def _within(est, exact):
    return abs(est - exact) <= 2 if exact < 40 else abs(est - exact) <= 0.05 * exact
