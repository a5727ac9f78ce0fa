"""Reader sessions followed while the event export arrives as a stream.

Every micro-batch adds its events to those of the day they happened on, however
late they come, and works out again the stretches of activity of the days it
touched.  A stretch lies within one hour, so that a shared browser's day is spread
over tasks.  Sessions are stretches of one reader that follow each other within
the allowed gap; joining them needs a few small rows per reader and day, so a late
event that lengthens a session, or joins two, takes effect wherever it falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from readerlens.functions.timeparts import MICROS_PER_HOUR, micros_to_timestamp, utc_unix_day
from readerlens.operators.flatten import flatten_events
from readerlens.operators.models import PAGE_VIEW, is_event
from readerlens.streaming.batch_files import BatchFiles, LatestFiles
from readerlens.streaming.incremental import stream_source

GAP_MICROS = 30 * 60 * 1_000_000
EVENTS = "user_pseudo_id string, event_timestamp long, viewed boolean, page_title string, digest binary, day long"
STRETCHES = ("user_pseudo_id string, first long, last long, events long, page_views long, "
             "titled struct<at:long,title:string>, day long")


def _seen(out: str) -> BatchFiles:
    return BatchFiles(f"{out}/events", "day", EVENTS, lambda rows: rows.distinct())


def _stretches(out: str) -> LatestFiles:
    return LatestFiles(f"{out}/stretches", "day", STRETCHES)


def _numbered_by_gap(rows: DataFrame, keys: list[str], first: str, last: str, gap: int) -> DataFrame:
    """Add ``run``: it rises wherever a row begins more than ``gap`` after the one before it ended."""
    in_time = Window.partitionBy(*keys).orderBy(first)
    apart = F.coalesce(F.col(first) - F.lag(last).over(in_time) > gap, F.lit(False))
    return rows.withColumn("_apart", apart.cast("int")).withColumn("run", F.sum("_apart").over(in_time)).drop("_apart")


def _joined(first: Column, last: Column, events: Column, page_views: Column, titled: Column) -> list[Column]:
    return [F.min(first).alias("first"), F.max(last).alias("last"), F.sum(events).alias("events"),
            F.sum(page_views).alias("page_views"), F.max(titled).alias("titled")]


def stretches(seen: DataFrame, gap: int = GAP_MICROS) -> DataFrame:
    """Stretches of activity per reader and hour from events (:data:`EVENTS`), each different event counted once."""
    at = F.col("event_timestamp")
    titled = F.when(F.col("page_title").isNotNull(), F.struct(at.alias("at"), F.col("page_title").alias("title")))
    hour = F.floor(at / MICROS_PER_HOUR).alias("hour")
    instants = seen.distinct().groupBy("day", "user_pseudo_id", hour, "event_timestamp").agg(
        F.count("*").alias("n"), F.count_if("viewed").alias("views"), F.max(titled).alias("titled"))
    keys = ["day", "user_pseudo_id", "hour"]
    runs = _numbered_by_gap(instants, keys, "event_timestamp", "event_timestamp", gap)
    return runs.groupBy(*keys, "run").agg(*_joined(at, at, F.col("n"), F.col("views"), F.col("titled"))).select(
        "user_pseudo_id", "first", "last", "events", "page_views", "titled", "day")


def sessions(found: DataFrame, gap: int = GAP_MICROS) -> DataFrame:
    """Join the stretches of each reader into sessions."""
    runs = _numbered_by_gap(found, ["user_pseudo_id"], "first", "last", gap)
    columns = (F.col(c) for c in ("first", "last", "events", "page_views", "titled"))
    return runs.groupBy("user_pseudo_id", "run").agg(*_joined(*columns)).select(
        "user_pseudo_id", micros_to_timestamp("first").alias("session_start"), micros_to_timestamp("last").alias("session_end"),
        "events", "page_views", F.col("titled.title").alias("last_title"))


def fold_events(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add one micro-batch of flat events to the state under ``out`` and refresh the days it touched."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*batch.columns), {"ignoreNullFields": "false"}), 256))
    arrived = batch.where("user_pseudo_id is not null").select(
        "user_pseudo_id", "event_timestamp", F.coalesce(is_event(PAGE_VIEW), F.lit(False)).alias("viewed"), "page_title",
        digest.alias("digest"), utc_unix_day("event_timestamp").alias("day")).distinct()
    touched = _seen(out).add(arrived, batch_id)
    _stretches(out).replace(stretches(touched), batch_id)


def run_live_sessions(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start or resume the stream over the export present now; state, checkpoint and result live under ``out``."""
    return (flatten_events(stream_source(spark, source, max_files_per_trigger)).writeStream
            .foreachBatch(lambda batch, batch_id: fold_events(batch, batch_id, out))
            .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())


def result(spark: SparkSession, out: str) -> DataFrame:
    """All sessions so far."""
    return sessions(_stretches(out).rows(spark))
