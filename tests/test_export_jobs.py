"""Export maintenance jobs against reference SQL, plus merge restart behaviour."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from readerlens.operators import quality
from readerlens.plans import export
from readerlens.schema import RAW_EVENT_SCHEMA
from readerlens.sources.tables import read_site_events
from readerlens.sources.workdir import work_dir
from tests.compare import assert_same

CASES = [
    (export.ingest_site_events, export.INGEST_SITE_EVENTS_SQL),
    (export.dedupe_site_events, export.DEDUPE_SITE_EVENTS_SQL),
    (export.event_param_profile, export.EVENT_PARAM_PROFILE_SQL),
    (export.late_arrival_profile, export.LATE_ARRIVAL_PROFILE_SQL),
    (export.clock_skew_quarantine, export.CLOCK_SKEW_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sf001(spark, sf001, duck001, job, sql):
    assert_same(job(spark, sf001), duck001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, odd, duck_odd, job, sql):
    assert_same(job(spark, odd), duck_odd, sql)


def test_ingest_counts_and_rerun(spark, odd):
    raw = export._raw(spark, odd)
    out = tempfile.mkdtemp(prefix="ingest-test-")
    events, quarantine = export.ingest_export(raw, out)
    n_in = raw.count()
    n_ok = spark.read.parquet(events).count()
    n_bad = spark.read.parquet(quarantine).count()
    assert n_ok + n_bad == n_in
    export.ingest_export(raw.where(F.col("shard") == "20251001"), out)
    assert spark.read.parquet(events).count() == n_ok


def test_merge_resumes_and_equals_dedupe(spark, sf0001, duck_odd):
    raw = export._raw(spark, sf0001)
    shards = sorted(r.shard for r in raw.select("shard").distinct().collect())
    target = tempfile.mkdtemp(prefix="merge-test-")
    first = raw.where(F.col("shard") <= shards[len(shards) // 2])
    merged_first = export.merge_shards(spark, first, target)
    assert merged_first == [s for s in shards if s <= shards[len(shards) // 2]]
    rest = export.merge_shards(spark, raw, target)
    assert rest == [s for s in shards if s > shards[len(shards) // 2]]
    assert export.merge_shards(spark, raw, target) == []
    result = spark.read.parquet(f"{target}/data")
    expected = export.dedupe_site_events(spark, sf0001)
    cols = expected.columns
    assert result.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(result.select(*cols)).count() == 0


def test_events_of_one_day_are_compared_by_many_tasks(spark, sf0001, capsys):
    """No step deals rows by their day alone."""
    raw = read_site_events(spark, f"{sf0001}/site_events.parquet")
    found = quality.new_rows(raw.where("shard > '20251001'"), raw.where("shard <= '20251001'").hint("merge"))
    found.explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning(" in line]
    assert dealt and all("event_timestamp" in line for line in dealt)


def test_one_large_file_is_sorted_and_written_by_many_tasks(spark):
    """Made-up page views of eight days that a single task reads; partitions stay apart as if they were large."""
    rows = [(f"2025100{1 + i % 8}", "20251001", 1759276800000000 + i, "page_view", f"u{i}", None, None, None, []) for i in range(4000)]
    out = work_dir(spark, "ingest-large")
    joins_small = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(joins_small, "false")
    try:
        events, _ = export.ingest_export(spark.createDataFrame(rows, RAW_EVENT_SCHEMA).coalesce(1), out)
    finally:
        spark.conf.unset(joins_small)
    tasks = {name.split("-")[1] for _, _, names in os.walk(events) for name in names if name.endswith(".parquet")}
    assert len(tasks) > 1 and spark.read.parquet(events).count() == 4000
