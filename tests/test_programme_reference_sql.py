"""Programme jobs equal their reference SQL on the sf0.01 and odd tables."""

import pytest

from readerlens.plans import programme
from tests.compare import assert_same

CASES = [
    (programme.clean_students, programme.CLEAN_STUDENTS_SQL),
    (programme.program_kpis, programme.PROGRAM_KPIS_SQL),
    (programme.regional_participation, programme.REGIONAL_PARTICIPATION_SQL),
    (programme.stage_distribution, programme.STAGE_DISTRIBUTION_SQL),
    (programme.facilitator_ratio, programme.FACILITATOR_RATIO_SQL),
    (programme.material_access_gaps, programme.MATERIAL_ACCESS_GAPS_SQL),
    (programme.seasonal_participation, programme.SEASONAL_PARTICIPATION_SQL),
    (programme.clean_reading_activities, programme.CLEAN_READING_ACTIVITIES_SQL),
    (programme.institution_book_balance, programme.INSTITUTION_BOOK_BALANCE_SQL),
    (programme.regional_web_vs_enrolment, programme.REGIONAL_WEB_VS_ENROLMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sf001(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)
