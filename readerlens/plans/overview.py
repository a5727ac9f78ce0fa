"""The site's whole overview run: flatten one window once, produce all eleven reports.

The flat events are written once as a table and every report reads that
table, so the nested parameter bag is parsed once per run instead of once
per report, and each report's plan starts from a short lineage.  The figures
per page and per user, which several reports need, are written once as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.config import DEFAULT_WINDOW, ReportWindow
from readerlens.operators import models as M
from readerlens.operators import reports as R
from readerlens.operators.flatten import flatten_events
from readerlens.sources.tables import read_site_events, scan_date_range, table_path
from readerlens.sources.workdir import work_dir


def overview_reports(ev: DataFrame, content: DataFrame, activity: DataFrame,
                     window: ReportWindow = DEFAULT_WINDOW) -> dict[str, DataFrame]:
    """The eleven overview reports, by name, over one flat event table, its
    ``content_performance`` and its ``user_activity``."""
    cohorts = M.user_retention_cohorts(M.user_first_visit(ev), M.user_daily_activity(ev))
    return {
        "executive_summary": R.report_executive_summary(ev),
        "platform_performance": R.report_platform_performance(ev),
        "acquisition": R.report_acquisition(M.acquisition_analysis(ev)),
        "content_performance": R.report_content_performance(ev, content, window),
        "retention": R.report_retention(cohorts, window),
        "user_segments": R.report_user_segments(ev, activity=activity),
        "daily_trends": R.report_daily_trends(ev),
        "time_of_day": R.report_time_of_day(ev),
        "lifetime_value": R.report_lifetime_value(M.user_lifetime_metrics(ev, window.end_date, activity=activity)),
        "content_recommendations": R.report_content_recommendations(ev, content),
        "data_quality": R.report_data_quality(ev),
    }


def run_overview(spark: SparkSession, events_path: str, out: str,
                 window: ReportWindow = DEFAULT_WINDOW) -> dict[str, str]:
    """Write one Parquet table per report under ``out``, a new folder; return their paths.

    ``flat_events``, ``page_performance`` and ``user_activity`` are written beside them.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    raw = scan_date_range(read_site_events(spark, events_path), window.start, window.end)
    ev = written(flatten_events(raw), "flat_events")
    content = written(M.content_performance(ev), "page_performance")
    activity = written(M.user_activity(ev), "user_activity")
    reports = overview_reports(ev, content, activity, window)
    for name, df in reports.items():
        written(df, name)
    return {name: f"{out}/{name}" for name in reports}


def site_overview_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the overview and return every report row as (report_type, row_json)."""
    out = out or work_dir(spark, "overview")
    paths = run_overview(spark, table_path(root, "site_events"), out)
    parts = []
    for path in paths.values():
        df = spark.read.parquet(path)
        parts.append(df.select("report_type", F.to_json(F.struct(*[c for c in df.columns if c != "report_type"]), {"ignoreNullFields": "false"})
                               .alias("row_json")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
