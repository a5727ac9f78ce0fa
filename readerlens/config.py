"""Run parameters shared by the site reports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ReportWindow:
    """The reporting window of one run.

    start, end: first and last export shard, ``yyyyMMdd`` text, both included.
    as_of: the UTC instant recency figures are measured from; midnight after ``end`` if not given.
    retention_days: the day offsets the retention report measures.
    cohort_lookback_days: cohorts that first visited up to this many days
    before ``start`` still appear in the retention report.
    """

    start: str = "20250901"
    end: str = "20251110"
    as_of: str | None = None
    retention_days: tuple[int, ...] = (1, 7, 30)
    cohort_lookback_days: int = 30

    @property
    def start_date(self) -> dt.date:
        return dt.datetime.strptime(self.start, "%Y%m%d").date()

    @property
    def end_date(self) -> dt.date:
        return dt.datetime.strptime(self.end, "%Y%m%d").date()

    @property
    def as_of_epoch_seconds(self) -> int:
        if self.as_of:
            moment = dt.datetime.strptime(self.as_of, "%Y-%m-%d %H:%M:%S")
        else:
            moment = dt.datetime.combine(self.end_date, dt.time()) + dt.timedelta(days=1)
        return int(moment.replace(tzinfo=dt.timezone.utc).timestamp())

    @property
    def cohort_floor(self) -> dt.date:
        return self.start_date - dt.timedelta(days=self.cohort_lookback_days)


DEFAULT_WINDOW = ReportWindow()
