"""Live sessions equal batch sessions in any order, across restarts and merged state."""

import os
import random
from readerlens.sources.workdir import work_dir
from readerlens.streaming import live_sessions
from tests.test_streams import events_of_many_days, parquet_files

FLAT = "user_pseudo_id string, event_timestamp long, event_name string, page_title string, session_id long"
MINUTE = 60_000_000


def test_late_events_join_sessions_in_any_order(spark):
    """Made-up events around midnight, some of them repeated in a later batch."""
    day = 24 * 60
    events = [("a", m * MINUTE, "page_view", f"t{m}", 1) for m in (day - 50, day - 20, day + 10, day + 40, day + 71)]
    events += [("b", m * MINUTE, None, None, None) for m in (5, 35, 66)]
    expected = [("a", day - 50, day + 40, 4, 4, f"t{day + 40}"), ("a", day + 71, day + 71, 1, 1, f"t{day + 71}"),
                ("b", 5, 35, 2, 0, None), ("b", 66, 66, 1, 0, None)]
    rng = random.Random(1)
    order = [*events, *events[:3]]
    rng.shuffle(order)
    out = work_dir(spark, "late")
    for batch_id, event in enumerate(order):
        for _ in range(1 + (batch_id == 4)):  # one batch is replayed, as after a stop
            live_sessions.fold_events(spark.createDataFrame([event], FLAT), batch_id, out)
    found = live_sessions.result(spark, out).collect()
    at = {r: int(r.timestamp()) // 60 for row in found for r in (row.session_start, row.session_end)}
    assert sorted(((r.user_pseudo_id, at[r.session_start], at[r.session_end], *r[3:]) for r in found), key=str) == sorted(expected, key=str)


def test_days_share_files_of_live_sessions(spark):
    out = work_dir(spark, "live-days")
    live_sessions.run_live_sessions(spark, events_of_many_days(spark), out).awaitTermination()
    assert len(parquet_files(f"{out}/stretches/rows")) < 10
    assert live_sessions.result(spark, out).count() == 60
