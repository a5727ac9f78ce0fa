"""readerlens: clickstream and audience analytics for a reading programme, on Spark.

The library turns a nested, day-sharded web event export into sessions, daily
activity, content and acquisition performance, device breakdowns, retention
cohorts, reader segments, lifetime-value and popularity scores and data-quality
reports, and joins the web audience with the programme's enrolment records.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own column functions, so Catalyst prunes columns, pushes filters into the
Parquet scan and keeps the work inside whole-stage code generation.
"""

from readerlens.config import ReportWindow, DEFAULT_WINDOW

__all__ = ["ReportWindow", "DEFAULT_WINDOW"]
