"""Table locations and scans.

A table root is a folder holding one Parquet dataset per table, named
``<table>.parquet``; each dataset may be a single file or a folder, and the
event export may be partitioned by ``shard`` (``shard=yyyyMMdd`` folders), in
which case the shard filter prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.schema import RAW_COLUMNS, RAW_EVENT_SCHEMA

ENROLMENT_TABLES = (
    "governorates", "institutions", "students", "educators", "distributions", "reading_activities",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any Parquet table under the root, with its stored schema."""
    return spark.read.parquet(table_path(root, name))


def read_site_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw event export with its declared nested schema.

    Declaring the schema keeps ``shard`` a string even when it is a partition
    folder (inference would make it an integer) and skips schema discovery.
    """
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def scan_date_range(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Raw events whose shard lies in [start, end], compared as yyyyMMdd text.

    The event timestamp plays no part: late rows filed under a later shard
    fall out, early shards with odd clocks stay in.  On a shard-partitioned
    export the predicate becomes a partition filter; on a flat file it is
    pushed to the Parquet reader's row-group statistics.
    """
    return raw.where(F.col("shard").between(F.lit(start), F.lit(end)))



def read_day_tables(spark: SparkSession, root: str, prefix: str = "events_") -> DataFrame:
    """An export laid out as one folder per day named ``<prefix>yyyyMMdd``.

    The shard is the folder's date suffix, taken from each row's file path
    (``_metadata.file_path``).  A shard filter such as :func:`scan_date_range`
    on the result is applied by Spark while listing files, so folders outside
    the range are never opened.
    """
    body = RAW_EVENT_SCHEMA.__class__([f for f in RAW_EVENT_SCHEMA.fields if f.name != "shard"])
    df = spark.read.schema(body).parquet(f"{root.rstrip('/')}/{prefix}[0-9]*")
    shard = F.regexp_extract(F.col("_metadata.file_path"), prefix + r"([0-9]{8})/", 1)
    return df.withColumn("shard", shard).select(*RAW_COLUMNS)
