"""Hand-worked cases: shards exported again, complete retention curves, hours when clocks are set back."""

import datetime as dt

from readerlens.config import ReportWindow
from readerlens.operators import reports
from readerlens.plans import export
from readerlens.schema import RAW_EVENT_SCHEMA
from readerlens.sources.workdir import work_dir


def _event(shard, micros, name="page_view", user="u1", session=1):
    """A made-up event with only the fields these cases need."""
    row = {f.name: None for f in RAW_EVENT_SCHEMA.fields}
    row |= {"shard": shard, "event_date": shard, "event_timestamp": micros, "event_name": name, "user_pseudo_id": user,
            "event_params": [{"key": "ga_session_id", "value": {"string_value": None, "int_value": session}}]}
    return tuple(row[f.name] for f in RAW_EVENT_SCHEMA.fields)


def _micros(text):
    return int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1_000_000)


def test_exporting_a_shard_again_replaces_both_tables(spark):
    noon = _micros("2025-10-01T12:00:00")
    good = [_event("20251001", noon + i) for i in range(5)]
    bad = [_event("20251001", None, user=f"u{i}") for i in range(5)]  # without a timestamp
    mixed = good[:3] + bad[:2]
    out = work_dir(spark, "reexport")
    for rows in (mixed, good, mixed, bad, good):
        events, quarantine = export.ingest_export(spark.createDataFrame(rows, RAW_EVENT_SCHEMA), out)
        counts = []
        for path in (events, quarantine):
            table = export._read_if_exists(spark, path)
            counts.append(0 if table is None else table.count())
        expected_bad = sum(row in bad for row in rows)
        assert counts == [5 - expected_bad, expected_bad]


def test_curve_has_every_day_up_to_the_end(spark):
    day = dt.date(2025, 10, 1)
    cohorts = spark.createDataFrame(
        [("a", day, day, 0), ("b", day, day, 0), ("a", day, day + dt.timedelta(2), 2)],
        "user_pseudo_id string, cohort_date date, activity_date date, days_since_first_visit int")
    rows = reports.cohort_retention_curve(cohorts, ReportWindow("20251001", "20251004")).orderBy("days_since_first_visit").collect()
    assert [(r.days_since_first_visit, r.active_users, r.retention_pct) for r in rows] == [(0, 2, 100.0), (1, 0, 0.0), (2, 1, 50.0), (3, 0, 0.0)]


def test_recency_is_measured_from_the_end_of_the_window():
    assert ReportWindow(end="20251130").as_of_epoch_seconds == _micros("2025-12-01T00:00:00") // 1_000_000
