"""Export maintenance jobs: ingest with quarantine, repeats, incremental merge, profiles.

Jobs that write tables take an output folder; when none is given they use a
fresh folder under the session's checkpoint folder and return the written
table read back, so the result is what later jobs would read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerlens.operators import quality as Q
from readerlens.operators.flatten import flat_event_columns
from readerlens.schema import FLAT_COLUMNS, RAW_COLUMNS, RAW_EVENT_SCHEMA
from readerlens.sources.tables import read_site_events, table_path
from readerlens.sources.workdir import work_dir


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_site_events(spark, table_path(root, "site_events"))


def _read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # the latter: a folder without files
            return None
        raise


def _overwrite_shards(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by shard, replacing only the shards it holds.

    Writing sorts rows by shard in each task.  Rebalancing first keeps what a task
    sorts small, however many rows an exported file holds, and splits a busy day over many tasks.
    """
    (df.hint("rebalance", "shard").sortWithinPartitions("shard").write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("shard").parquet(path))


def _empty_shards(df: DataFrame, path: str, shards: list[str]) -> None:
    """Empty the partitions at ``path`` of ``shards``, where there are any; no other shard is looked at."""
    for shard in shards:
        if _read_if_exists(df.sparkSession, f"{path}/shard={shard}") is not None:
            df.drop("shard").limit(0).write.mode("overwrite").parquet(f"{path}/shard={shard}")


# --- ingest -------------------------------------------------------------------------

INGESTED_COLUMNS = ["shard"] + FLAT_COLUMNS


def ingest_export(raw: DataFrame, out: str) -> tuple[str, str]:
    """Validate raw events and write the flat events table and the quarantine table.

    ``out/events`` holds the passing rows as ``shard`` plus the 22 flat
    columns, partitioned by shard; ``out/quarantine`` holds failing rows as
    exported with a ``reason``.  Both replace all rows of the shards present in
    ``raw`` and no others, so re-running a shard, or resuming after a stop, rewrites that
    shard's partitions and never appends a second copy.
    """
    passing, failing = Q.split_valid(raw)
    events = passing.select("shard", *flat_event_columns())
    events_path, quarantine_path = f"{out}/events", f"{out}/quarantine"
    fails = Q.rejection_reason(raw).isNotNull()
    shards = raw.groupBy("shard").agg(F.bool_or(~fails).alias("some_pass"), F.bool_or(fails).alias("some_fail")).collect()
    for rows, path, held in ((events, events_path, "some_pass"), (failing, quarantine_path, "some_fail")):
        _overwrite_shards(rows, path)
        _empty_shards(rows, path, sorted(s.shard for s in shards if s.shard is not None and not s[held]))
    return events_path, quarantine_path


def ingest_site_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ingest every shard of the export and return the written events table."""
    out = out or work_dir(spark, "ingest")
    raw = _raw(spark, root)
    schema = raw.select("shard", *flat_event_columns()).schema
    events_path, _ = ingest_export(raw, out)
    return spark.read.schema(schema).parquet(events_path).select(*INGESTED_COLUMNS)


# --- repeats ------------------------------------------------------------------------

def dedupe_site_events(spark: SparkSession, root: str) -> DataFrame:
    """The export without repeated rows, each kept under its earliest shard."""
    return Q.dedupe_events(_raw(spark, root))


def merge_shards(spark: SparkSession, raw: DataFrame, target: str) -> list[str]:
    """Merge an export into a deduplicated target table, one shard at a time.

    Shards are taken in ascending order.  The target is partitioned by
    (``event_date``, ``shard``): repeats always share their event day, so each
    shard's rows are compared only with the earlier rows of the days the shard
    mentions, found by partition pruning, however long the history is.  Rows
    that repeat nothing are written as that shard's partitions; then the shard
    is recorded in ``target/_merge_log``.  Shards already in the log are
    skipped, so a stopped run resumes where it left off; a shard merged but not
    yet logged is merged again against the earlier shards only, which rewrites
    the same partitions.  Returns the shards merged by this call.
    """
    log_path = f"{target}/_merge_log"
    data_path = f"{target}/data"
    log = _read_if_exists(spark, log_path)
    done = {r.shard for r in log.select("shard").collect()} if log is not None else set()
    # One small job finds every new shard and the event days it mentions: a few
    # (shard, day) pairs per shard, however many rows each shard holds.
    days_of: dict[str, list[str]] = {}
    for r in raw.where(~F.col("shard").isin(done)).select("shard", "event_date").distinct().collect():
        days_of.setdefault(r.shard, []).append(r.event_date)
    merged = []
    for shard in sorted(days_of):
        batch = raw.where(F.col("shard") == shard)
        history = _read_if_exists(spark, data_path, RAW_EVENT_SCHEMA)
        if history is None:
            rows = Q.dedupe_events(batch)
        else:
            earlier = history.where(F.col("event_date").isin(days_of[shard]) & (F.col("shard") < shard))
            rows = Q.new_rows(batch, earlier.select(*RAW_COLUMNS))
        (rows.select(*RAW_COLUMNS).sortWithinPartitions("event_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "shard").parquet(data_path))
        entry = spark.createDataFrame([(shard, dt.datetime.now(dt.timezone.utc).isoformat())],
                                      "shard string, merged_at string")
        entry.coalesce(1).write.mode("append").parquet(log_path)
        merged.append(shard)
    return merged


def incremental_event_merge(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the export shard by shard into a deduplicated table and return it."""
    target = target or work_dir(spark, "merged-events")
    merge_shards(spark, _raw(spark, root), target)
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(f"{target}/data").select(*RAW_COLUMNS)


# --- profiles ------------------------------------------------------------------------

def event_param_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.event_param_profile(_raw(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrival_profile(_raw(spark, root))


def clock_skew_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write events with a clock off by more than a day to a quarantine table and return it."""
    out = out or work_dir(spark, "clock-skew")
    Q.clock_skew_rows(_raw(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB) ----------------------------------------------------------

def _day(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN try_strptime({col}, '%Y%m%d')::DATE END"


def _param(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


INGEST_SITE_EVENTS_SQL = f"""
SELECT shard, {_day('event_date')} AS event_date, user_pseudo_id,
  device.category AS device_category, device.operating_system AS operating_system,
  device.web_info.browser AS browser, device.mobile_brand_name AS mobile_brand,
  device.mobile_model_name AS mobile_model, device."language" AS "language",
  device.screen_resolution AS screen_resolution,
  geo.continent AS continent, geo.country AS country, geo.region AS region, geo.city AS city,
  traffic_source."source" AS acquisition_source, traffic_source.medium AS acquisition_medium,
  traffic_source."name" AS campaign_name,
  {_param('ga_session_id', 'int_value')} AS session_id,
  {_param('page_title', 'string_value')} AS page_title,
  {_param('page_location', 'string_value')} AS page_url,
  event_name, event_timestamp,
  {_param('engagement_time_msec', 'int_value')} AS engagement_time_msec
FROM site_events
WHERE event_timestamp IS NOT NULL AND {_day('shard')} IS NOT NULL
  AND {_day('event_date')} IS NOT NULL AND event_params IS NOT NULL"""

DEDUPE_SITE_EVENTS_SQL = """
SELECT min(shard) AS shard, event_date, event_timestamp, event_name, user_pseudo_id,
  device, geo, traffic_source, event_params
FROM site_events
GROUP BY event_date, event_timestamp, event_name, user_pseudo_id, device, geo, traffic_source, event_params"""

INCREMENTAL_EVENT_MERGE_SQL = DEDUPE_SITE_EVENTS_SQL

EVENT_PARAM_PROFILE_SQL = """
WITH e AS (SELECT row_number() OVER () AS rid, event_params FROM site_events),
x AS (SELECT rid, unnest(event_params) AS p FROM e),
per AS (SELECT rid, p.key AS k, count(*) AS n, count(p.value.int_value) AS ni,
          count(p.value.string_value) AS ns
        FROM x GROUP BY rid, p.key)
SELECT k AS param_key, count(*) AS events_with_key, sum(n)::BIGINT AS entries,
  count(*) FILTER (WHERE n >= 2) AS repeated_in_event, sum(ni)::BIGINT AS int_values,
  sum(ns)::BIGINT AS string_values
FROM per GROUP BY k"""

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT date_diff('day', {_day('event_date')}, {_day('shard')})::INTEGER AS lag_days,
  count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM site_events GROUP BY 1"""

CLOCK_SKEW_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT shard, event_date, event_timestamp, event_name, user_pseudo_id,
    date_diff('day', {_day('event_date')}, make_timestamp(event_timestamp)::DATE)::INTEGER AS skew_days
  FROM site_events)
WHERE abs(skew_days) > 1"""
