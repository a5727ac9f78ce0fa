"""Training of educators, model institutions and record checks: hand-worked rows and reference SQL."""

import datetime as dt

import pytest

from readerlens.operators.effectiveness import assign_model_institutions, educator_training_effect
from readerlens.operators.record_audit import audit_records, dangling_rows
from readerlens.plans import students
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (students.educator_training_effect, students.EDUCATOR_TRAINING_EFFECT_SQL),
    (students.assign_model_institutions, students.ASSIGN_MODEL_INSTITUTIONS_SQL),
    (students.audit_programme_records, students.AUDIT_PROGRAMME_RECORDS_SQL)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_jobs_equal_reference_sql(spark, request, job, sql, tables):
    con = request.getfixturevalue("duck001" if tables == "sf001" else "duck_odd")
    assert_same(job(spark, request.getfixturevalue(tables)), con, sql)


def test_training_is_judged_beside_untrained_peers(spark):
    """Made-up reading with periods of two days: 1 is trained on day 3, 2 on day 4 and 3 never."""
    day = [dt.date(2025, 1, d) for d in range(1, 32)]
    daily = [(1, day[3], day[1], 2), (1, day[3], day[2], 2), (1, day[3], day[4], 8), (1, day[3], day[5], 50),
             (2, day[4], day[3], 9), (3, None, day[2], 5), (3, None, day[3], 5), (3, None, day[4], 1), (4, None, None, None)]
    rows = spark.createDataFrame(daily, "institution_id long, first_trained date, activity_date date, activities long")
    found = {r.institution_id: tuple(r)[1:] for r in educator_training_effect(rows, day[1], day[5], 2).collect()}
    assert found == {1: (day[3], 4, 8, 2, 5, 6, 2 / (6 / 5)), 2: (day[4], 9, 0, 2, 10, 1, 0.0)}
    assert educator_training_effect(rows, day[2], day[5], 2).count() == 1


def test_model_of_nearest_size(spark):
    """Made-up institutions: 1 lies between the models 3 and 4, of which 4 has the higher rate; 2 has no model of its kind."""
    sizes = {1: (10, 1), 2: (10, 0), 3: (8, 6), 4: (12, 10), 5: (20, 20)}
    people = [(i * 100 + n, i, n < joined) for i, (size, joined) in sizes.items() for n in range(size)]
    schools = spark.createDataFrame([(i, "library" if i == 2 else "school", None) for i in [*sizes, 6]], "institution_id long, kind string, stage string")
    found = assign_model_institutions(schools, spark.createDataFrame(people, "student_id long, institution_id long, registered boolean"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 10, 10.0, 4, 12, 10 / 12 * 100), (2, 10, 0.0, None, None, None)]


def test_repeats_conflicts_and_lost_references(spark):
    rows = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (2, None, "b"), (2, None, "c"), (3, 9, None), (3, 9, None)], "id long, gov_id long, name string")
    lost = dangling_rows(rows, "gov_id", spark.createDataFrame([(5,), (None,)], "gov_id long"))
    assert [tuple(r) for r in lost.collect()] == [(3, 9, None)] * 2
    assert tuple(audit_records("t", rows, "gov_id", lost).first()) == ("t", 6, 3, 2, 1, 2, 2)
    assert tuple(audit_records("t", rows.limit(0), "gov_id", lost.limit(0)).first()) == ("t", 0, 0, 0, 0, 0, 0)
