"""Readers for the event export and the programme's enrolment tables."""

from readerlens.sources.tables import (
    table_path, read_table, read_site_events, read_day_tables, scan_date_range, ENROLMENT_TABLES,
)
from readerlens.sources.workdir import work_dir

__all__ = ["table_path", "read_table", "read_site_events", "read_day_tables",
           "ENROLMENT_TABLES", "work_dir"]
