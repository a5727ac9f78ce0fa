"""Plan shape: the shard filter reaches the scan, only needed columns are read,
no query runs Python row by row or builds a Cartesian product, and reports
that share one grouping read the export only as often as they must."""

import pytest

from readerlens.plans import audience


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _event_scans(spark, df) -> list[str]:
    """The export scans of ``df``'s executed plan, subqueries included, after running it."""
    df.write.format("noop").mode("overwrite").save()
    return [line for line in _plan(df).splitlines() if "FileScan" in line and "site_events" in line]


def test_sessionize_reads_wide_events_once(spark, sf0001):
    scans = _event_scans(spark, audience.sessionize_by_inactivity(spark, sf0001))
    assert len([s for s in scans if "device#" in s]) == 1
    assert len(scans) == 2
