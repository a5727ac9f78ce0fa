"""Programme figures of a few made-up records, worked out by hand."""

import datetime as dt

import pytest

from readerlens.operators import programme as P
from readerlens.operators import traffic


@pytest.fixture(scope="module")
def clean(spark):
    """Seven students: four in governorate 1, two in 2 and one whose governorate and stage aren't known."""
    rows = [(1, 1, "Primary", True), (2, 1, "Primary", True), (3, 1, "Primary", False), (4, 1, "Secondary", False),
            (5, 2, "Primary", True), (6, 2, "Primary", True), (7, None, None, None)]
    return spark.createDataFrame(rows, "student_id long, gov_id int, stage string, registered boolean")


@pytest.fixture(scope="module")
def institutions(spark):
    return spark.createDataFrame([(10, 1), (20, 2), (30, None)], "institution_id long, gov_id int")


@pytest.fixture(scope="module")
def educators(spark):
    """Four educators, one of them twice, one of an institution that isn't listed."""
    rows = [(1, 10, " primary "), (1, 10, " primary "), (2, 10, "Primary"), (3, 20, "Kindergarten"), (4, 99, None)]
    return spark.createDataFrame(rows, "educator_id long, institution_id long, stage string")


def _by(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in rows}
    assert len(found) == len(rows)
    return found


def test_kpis_count_people_once(spark, educators, institutions):
    records = spark.createDataFrame([(1, False), (1, True), (2, None), (3, False), (4, True), (None, True)],
                                    "student_id long, registered boolean")
    assert tuple(P.program_kpis(records, educators, institutions).first()) == (4, 2, 50.0, 3, 4)
    assert tuple(P.program_kpis(records.limit(0), educators.limit(0), institutions).first()) == (0, 0, None, 3, 0)


def test_governorates_with_equal_figures_share_a_rank(clean):
    assert _by(P.regional_participation(clean), "gov_id") == {
        (1,): (4, 2, 50.0, 1, 2), (2,): (2, 2, 100.0, 1, 1), (None,): (1, 0, 0.0, 2, 3)}


def test_unknown_stages_count_as_other(clean, educators):
    found = _by(P.stage_distribution(clean, educators), "population", "stage")
    assert {k: (n, round(share, 6)) for k, (n, share) in found.items()} == {
        ("student", "Primary"): (5, 71.428571), ("student", "Secondary"): (1, 14.285714), ("student", "Other"): (1, 14.285714),
        ("educator", "Primary"): (2, 50.0), ("educator", "Other"): (2, 50.0)}


def test_students_per_educator_where_one_side_is_missing(clean, educators, institutions):
    assert _by(P.facilitator_ratio(clean, educators, institutions), "gov_id", "stage") == {
        (1, "Primary"): (3, 2, 1.5), (1, "Secondary"): (1, 0, None), (2, "Primary"): (2, 0, None),
        (2, None): (0, 1, 0.0), (None, None): (1, 1, 1.0)}


def test_returned_books_lower_access(spark, clean, institutions):
    """Twelve copies stay with six students; shipments under way or of unknown size don't count."""
    rows = [(10, "Primary", "delivered", 9), (10, "Primary", "returned", -3), (10, "Secondary", "delivered", 1),
            (20, "Primary", "delivered", 5), (20, "Primary", "in_transit", 50), (10, "Secondary", "delivered", None)]
    shipped = spark.createDataFrame(rows, "institution_id long, stage string, status string, copies int")
    found = _by(P.material_access_gaps(clean.where("gov_id is not null"), shipped, institutions), "gov_id", "stage")
    assert found == {(1, "Primary"): (3, 6, 2.0, False), (1, "Secondary"): (1, 1, 1.0, True), (2, "Primary"): (2, 5, 2.5, False)}


def test_activities_sent_twice_count_once_a_month(spark):
    day = dt.date
    rows = [(1, 7, day(2025, 1, 31), 20), (1, 7, day(2025, 1, 31), 20), (2, 7, day(2025, 1, 1), None),
            (3, 8, day(2025, 2, 1), 5), (4, None, day(2024, 2, 1), None)]
    activities = spark.createDataFrame(rows, "activity_id long, student_id long, activity_date date, minutes int")
    assert _by(P.seasonal_participation(activities), "year", "month") == {
        (2025, 1): (2, 1, 20), (2025, 2): (1, 1, 5), (2024, 2): (1, 0, None)}


def test_places_without_a_name_are_told_from_subtotals(spark):
    rows = [("Africa", "Egypt", "Giza", None, "u1", "page_view", 60_000), ("Africa", "Egypt", "Giza", None, "u1", "scroll", None),
            ("Africa", "Egypt", "Cairo", "Cairo", "u1", "page_view", 30_000), ("Africa", "Egypt", "Cairo", "Cairo", "u2", "page_view", 0)]
    ev = spark.createDataFrame(rows, "continent string, country string, region string, city string, user_pseudo_id string, "
                                     "event_name string, engagement_time_msec long")
    giza, cairo, all_places = (1, 1, 1.0), (2, 2, 0.5), (2, 3, 1.5)
    assert _by(traffic.geo_engagement(ev), "level", "continent", "country", "region", "city") == {
        (4, "Africa", "Egypt", "Giza", None): giza, (3, "Africa", "Egypt", "Giza", None): giza,
        (4, "Africa", "Egypt", "Cairo", "Cairo"): cairo, (3, "Africa", "Egypt", "Cairo", None): cairo,
        (2, "Africa", "Egypt", None, None): all_places, (1, "Africa", None, None, None): all_places,
        (0, None, None, None, None): all_places}
