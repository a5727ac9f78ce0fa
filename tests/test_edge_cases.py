"""Hand-built events with odd rows: parameter bags, thresholds, rounding and NULL keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from readerlens.functions.rounding import round_half_away
from readerlens.operators import models as M
from readerlens.operators import reports as R
from readerlens.operators.flatten import flatten_events
from readerlens.schema import RAW_EVENT_SCHEMA

T0 = int(dt.datetime(2025, 10, 5, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
MIN = 60 * 1_000_000


def p(key, s=None, i=None):
    return {"key": key, "value": {"string_value": s, "int_value": i}}


def raw_row(user, us, name, params, shard="20251005", event_date="20251005", category="desktop"):
    return (shard, event_date, us, name, user,
            {"category": category, "operating_system": "Windows", "web_info": {"browser": "Chrome"},
             "mobile_brand_name": None, "mobile_model_name": None, "language": "ar-eg",
             "screen_resolution": None},
            {"continent": "Africa", "country": "Egypt", "region": "Cairo Governorate", "city": "Cairo"},
            {"source": "(direct)", "medium": "(none)", "name": None},
            params)


@pytest.fixture(scope="module")
def odd_events(spark):
    # Made-up events for the test, covering awkward parameter bags.
    rows = [
        raw_row("u1", T0, "page_view", [p("ga_session_id", i=100), p("page_title", "Library"),
                                         p("page_title", "Second title"), p("engagement_time_msec", i=60000)]),
        raw_row("u1", T0 + MIN, "page_view", [p("ga_session_id", s="100"), p("page_title", "Library")]),
        raw_row("u1", T0 + 2 * MIN, "user_engagement", []),
        raw_row("u2", T0, "session_start", None),
        raw_row("u2", T0 + MIN, "page_view", [p("page_location", "https://x/a?ref=1"), p("ga_session_id", i=7)]),
        raw_row(None, T0, "page_view", [p("ga_session_id", i=5), p("page_title", "Student login")]),
        raw_row("u3", T0, None, [p("engagement_time_msec", s="12")], event_date="20251004"),
    ]
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def test_parameter_lookup(odd_events):
    flat = {(r.user_pseudo_id, r.event_timestamp): r for r in flatten_events(odd_events).collect()}
    first = flat[("u1", T0)]
    assert (first.session_id, first.page_title, first.engagement_time_msec) == (100, "Library", 60000)
    assert flat[("u1", T0 + MIN)].session_id is None          # id stored as text
    assert flat[("u1", T0 + 2 * MIN)].page_title is None       # empty bag
    assert flat[("u2", T0)].session_id is None                 # NULL bag
    assert flat[("u2", T0 + MIN)].page_url == "https://x/a?ref=1"
    assert flat[("u3", T0)].engagement_time_msec is None       # value in the other slot
    assert flat[("u3", T0)].event_date == dt.date(2025, 10, 4)


def test_sessions_and_null_user(odd_events):
    ev = flatten_events(odd_events)
    sessions = {(r.user_pseudo_id, r.session_id): r for r in M.user_sessions(ev).collect()}
    assert set(sessions) == {("u1", 100), ("u2", 7), (None, 5)}
    assert sessions[("u1", 100)].page_views == 1


def test_data_quality_on_odd_rows(odd_events):
    row = R.report_data_quality(flatten_events(odd_events)).first()
    assert row.total_events == 7 and row.distinct_users == 3 and row.missing_event_names == 1
    # Only the first row carries an integer engagement time.
    assert row.pct_missing_engagement_time == round_half(6 / 7 * 100)


def round_half(x):
    import math
    return math.copysign(math.floor(abs(x) * 100 + 0.5) / 100, x)


def test_empty_input_gives_null_ratios(odd_events):
    empty = flatten_events(odd_events.limit(0))
    row = R.report_data_quality(empty).first()
    assert row.total_events == 0 and row.pct_missing_engagement_time is None
    summary = R.report_executive_summary(empty, corrected=True).first()
    assert summary.avg_sessions_per_user is None


def test_segment_thresholds(spark):
    rows = [(1, 10.0), (1, 10.5), (2, 10.0), (3, 30.0), (3, 31.0), (7, 60.0), (7, 61.0), (0, 0.0)]
    df = spark.createDataFrame(rows, "active_days long, total_engagement_minutes double")
    from readerlens.functions.classify import classify_user_segment
    got = [r.s for r in df.select(classify_user_segment("active_days", "total_engagement_minutes").alias("s")).collect()]
    assert got == ["One-Time Visitor", "Casual Reader", "Inactive", "Casual Reader", "Active Reader",
                   "Active Reader", "Power Reader", "Inactive"]


def test_score_caps_and_rescale(spark):
    from readerlens.functions.scores import score_engagement
    df = spark.createDataFrame([(50, 100, 999.0, 400)], "d long, s long, m double, t long")
    row = df.select(score_engagement(F.col("d"), F.col("s"), F.col("m"), F.col("t")).alias("a"),
                    score_engagement(F.col("d"), F.col("s"), F.col("m"), F.col("t"), True).alias("b")).first()
    assert row.a == 235.0 and row.b == 100.0


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_away(F.col("x")).alias("r")).collect()]
    assert got == [0.13, -0.13, 2.5, None]


def test_content_rules_order_and_case(spark):
    from readerlens.functions.classify import classify_content, classify_channel
    # Made-up titles and traffic sources for the test.
    titles = ["Student LOGIN", "طالب", "مدرسة", "Books for grade 4", "Reading list", "About", None]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    got = [r.c for r in df.select(classify_content("t").alias("c")).collect()]
    assert got == ["Registration", "Student Portal", "Teacher Portal", "Library", "Reading Content", "Other", "Other"]
    pairs = [("(direct)", "(none)"), ("facebook", "organic"), ("facebook", "cpc"), ("Facebook", "cpc"),
             ("blog", "referral"), ("news", "email"), ("x", None)]
    df = spark.createDataFrame(pairs, "s string, m string")
    got = [r.c for r in df.select(classify_channel("s", "m").alias("c")).collect()]
    assert got == ["Direct", "Organic Search", "Organic Social", "Other", "Referral", "Email", "Other"]


def test_param_profile_against_brute_force(spark):
    from collections import Counter, defaultdict

    from readerlens.operators.quality import event_param_profile
    # Made-up parameter bags with NULL keys, repeats and empty or missing bags.
    bags = [
        [p("a", i=1), p("a", s="x"), p(None, i=2), p("b")],
        [p(None), p(None, s="y"), p("a", i=3)],
        [p("b", s="z"), p("b", s="z"), p("b", i=4)],
        [],
        None,
        [p("a", i=1)],
    ]
    rows = [raw_row("u", T0 + i, "page_view", bag) for i, bag in enumerate(bags)]
    df = spark.createDataFrame(rows + rows[:1], RAW_EVENT_SCHEMA)
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for bag in [b for b in bags] + [bags[0]]:
        counts = Counter(e["key"] for e in bag or [])
        for key, c in counts.items():
            expected[key][0] += 1
            expected[key][2] += c >= 2
        for e in bag or []:
            expected[e["key"]][1] += 1
            expected[e["key"]][3] += e["value"]["int_value"] is not None
            expected[e["key"]][4] += e["value"]["string_value"] is not None
    got = {r.param_key: [r.events_with_key, r.entries, r.repeated_in_event, r.int_values, r.string_values]
           for r in event_param_profile(df).collect()}
    assert got == {k: list(v) for k, v in expected.items()}
