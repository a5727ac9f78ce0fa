"""Export hygiene: validation, repeats, parameter profile, late filing and clock skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerlens.functions.timeparts import utc_date
from readerlens.schema import RAW_COLUMNS

# Every raw column but the export day: two rows equal on these are repeats.
EVENT_IDENTITY = [c for c in RAW_COLUMNS if c != "shard"]
FEW_VALUES = ["traffic_source", "geo", "device", "event_name", "event_params"]


def parse_day(text: Column | str) -> Column:
    """A ``yyyyMMdd`` text as a date; NULL unless it is eight digits naming a real day."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def rejection_reason(raw: DataFrame) -> Column:
    """Why a raw row fails validation, or NULL when it passes."""
    return (
        F.when(F.col("event_timestamp").isNull(), F.lit("missing event_timestamp"))
        .when(parse_day("shard").isNull(), F.lit("invalid shard"))
        .when(parse_day("event_date").isNull(), F.lit("invalid event_date"))
        .when(F.col("event_params").isNull(), F.lit("missing event_params"))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with a ``reason`` column) of a raw export."""
    tagged = raw.withColumn("reason", rejection_reason(raw))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def dedupe_events(raw: DataFrame) -> DataFrame:
    """One row per group of repeated raw events, keeping the earliest shard.

    Rows are repeats when every column but ``shard`` is equal, NULL equal to
    NULL and parameter order significant.  A grouping on those columns with a
    ``min(shard)``: copies of one row collapse in the map-side partial
    aggregate, so even a row repeated millions of times ships one row per task.
    That aggregate sorts rows; columns with few values come first, so that like
    rows lie together and compress well when shuffled.
    """
    return raw.groupBy(*FEW_VALUES, *(c for c in EVENT_IDENTITY if c not in FEW_VALUES)).agg(F.min("shard").alias("shard")).select(*RAW_COLUMNS)


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_rows(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``batch`` (deduplicated) that are not repeats of a row in ``existing``.

    Repeats share their ``event_date``, so callers whose history is partitioned
    by event day prune it to the batch's days before reading.  Rows are dealt by
    all their columns, as a busy day would be too much for one task.
    """
    batch = dedupe_events(batch)
    return batch.join(existing, null_safe_match(batch, existing, EVENT_IDENTITY), "left_anti")


def event_param_profile(raw: DataFrame) -> DataFrame:
    """How often each parameter key occurs, in which value slot, and how often
    it repeats within one event.

    Every entry of every bag becomes one row (``posexplode``) that knows,
    from ``array_position`` over the bag's keys, whether it is its key's first
    or second occurrence in that event; summing those flags per key gives the
    event counts without a row id or a per-event shuffle.  A NULL key cannot be
    looked up by position, so its event counts come from the bag's NULL count.
    """
    keys = F.col("event_params").getField("key")
    n = F.size(keys)
    entries = raw.select(keys.alias("_keys"), F.posexplode("event_params").alias("_pos", "_e"))
    k = F.col("_e").getField("key")
    here = F.col("_pos") + 1
    first = F.array_position(F.col("_keys"), k)
    after_first = F.array_position(F.slice(F.col("_keys"), first + 1, F.size(F.col("_keys")) - first), k)
    per_entry = entries.select(
        k.alias("param_key"),
        F.lit(1).alias("n"),
        F.col("_e").getField("value").getField("int_value").isNotNull().cast("int").alias("ni"),
        F.col("_e").getField("value").getField("string_value").isNotNull().cast("int").alias("ns"),
        F.coalesce((first == here).cast("int"), F.lit(0)).alias("ev"),
        F.coalesce(((after_first > 0) & (first + after_first == here)).cast("int"), F.lit(0)).alias("rep"),
    )
    nulls = n - F.size(F.array_compact(keys))
    null_keys = raw.where(nulls > 0).select(
        F.lit(None).cast("string").alias("param_key"), F.lit(0).alias("n"), F.lit(0).alias("ni"),
        F.lit(0).alias("ns"), F.lit(1).alias("ev"), (nulls >= 2).cast("int").alias("rep"))
    return per_entry.unionByName(null_keys).groupBy("param_key").agg(
        F.sum("ev").cast("long").alias("events_with_key"),
        F.sum("n").cast("long").alias("entries"),
        F.sum("rep").cast("long").alias("repeated_in_event"),
        F.sum("ni").cast("long").alias("int_values"),
        F.sum("ns").cast("long").alias("string_values"),
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Rows and distinct users per lag in days from the event's stated local
    day to the shard it was filed under."""
    lag = F.datediff(parse_day("shard"), parse_day("event_date")).alias("lag_days")
    return raw.groupBy(lag).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )


def clock_skew_rows(raw: DataFrame, max_days: int = 1) -> DataFrame:
    """Events whose UTC date differs from their stated day by more than ``max_days``."""
    skew = F.datediff(utc_date("event_timestamp"), parse_day("event_date"))
    return raw.select(
        "shard", "event_date", "event_timestamp", "event_name", "user_pseudo_id",
        skew.alias("skew_days"),
    ).where(F.abs(F.col("skew_days")) > max_days)
