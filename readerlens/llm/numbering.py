"""Positions of rows in a sorted order, found by many tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerlens.llm.storage import stored

_INDEX_BITS = 33  # of monotonically_increasing_id; the bits above them number the partition


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``position``, counted from 0 within each ``group`` in the order of the columns ``order``, nulls first.

    ``group`` has no nulls.  Rows are sorted in ranges, so a large group is
    spread over many tasks, and the result is written once, so that rows which
    are equal in all columns keep their positions however often it is read.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(ranges, group, *order).sortWithinPartitions(group, *order)
                    .withColumn("place", F.monotonically_increasing_id()), "numbered")
    placed = placed.withColumn("range", F.shiftright("place", _INDEX_BITS))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select(group, "range", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start")))
    return placed.join(starts, [group, "range"]).select(*rows.columns, (F.col("place") - F.col("start")).alias("position"))


def with_distinct_ids(step: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply a step that tells documents apart by ``doc_id`` to rows that may share ids.

    ``step`` keeps the columns it gets.  Where ids repeat, it gets the rows'
    numbers in the order of ``doc_id`` for ids, and the ids are put back after it.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return step(docs)
    own_id = max(docs.columns, key=len) + "_own"
    rows = numbered(docs.select(F.lit(0).alias("table"), "doc_id", F.struct("*").alias("doc")), "table", "doc_id")
    rows = rows.select(*(F.col("position" if c == "doc_id" else f"doc.`{c}`").alias(c) for c in docs.columns),
                       F.col("doc.doc_id").alias(own_id))
    return step(rows).select(*(F.col(f"`{own_id if c == 'doc_id' else c}`").alias(c) for c in docs.columns))
