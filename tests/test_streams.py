"""Streaming jobs equal the batch results, across batches and restarts."""

import datetime as dt
import os
import tempfile
from readerlens.schema import RAW_EVENT_SCHEMA
from readerlens.sources.workdir import work_dir
from readerlens.streaming import live_sessions, participation


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _small_files(spark, rows, schema):
    """A table of one file per row."""
    path = os.path.join(tempfile.mkdtemp(prefix="stream-files-"), "table")
    spark.createDataFrame(rows, schema).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(path)
    assert sum(name.endswith(".parquet") for name in os.listdir(path)) == len(rows)
    return path


def _made_up_events(spark):
    """Made-up page views, one an hour, each of another reader."""
    rows = [("20251001", "20251001", 1759276800000000 + i * 3_600_000_000, "page_view", f"u{i}", None, None, None, []) for i in range(6)]
    return _small_files(spark, rows, RAW_EVENT_SCHEMA)


def _batches(folder):
    return [name for name in os.listdir(f"{folder}/rows") if name.startswith("batch=")]


def test_small_files_make_one_batch_of_live_sessions(spark):
    out = work_dir(spark, "live")
    live_sessions.run_live_sessions(spark, _made_up_events(spark), out).awaitTermination()
    assert _batches(f"{out}/events") == ["batch=0-0"]
    assert live_sessions.result(spark, out).count() == 6


def test_small_files_make_one_batch_of_participation(spark):
    """Made-up activities of one student."""
    rows = [(i, 1, dt.date(2025, 3, 1 + i), 20) for i in range(5)]
    source = _small_files(spark, rows, "activity_id long, student_id long, activity_date date, minutes int")
    out = work_dir(spark, "participation")
    enrolled = spark.createDataFrame([(1, 5)], "student_id long, gov_id int")
    participation.run_reading_participation(spark, source, enrolled, out).awaitTermination()
    assert _batches(f"{out}/activities") == ["batch=0-0"]
    assert participation.result(spark, out).count() == 5


def parquet_files(folder):
    return [name for _, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]


def events_of_many_days(spark):
    """Made-up page views, one a day, as wrong clocks spread them."""
    rows = [("20251001", "20251001", 1759276800000000 + i * 86_400_000_000, "page_view", f"u{i}", None, None, None, []) for i in range(60)]
    path = os.path.join(tempfile.mkdtemp(prefix="stream-days-"), "table")
    spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1).write.parquet(path)
    return path
