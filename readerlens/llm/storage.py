"""Intermediate tables written to the shared checkpoint folder.

A table that later steps read more than once, or that must survive lost
executors, is written as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.sources.workdir import work_dir


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write a table to a new folder of the shared checkpoint folder and read it back.

    Spark reads thousands of a file's rows at once; ``rows_per_file`` keeps that small where rows are large.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_written_order(rows: DataFrame) -> DataFrame:
    """Sort a table read from Parquet files as it was written; Spark reads the largest files first.

    Each task gets the rows between two places of that order.  A table that
    isn't read straight from files is sorted as its rows come.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        file = rows.metadataColumn("_metadata")
        placed = rows.select(F.struct("*").alias("row"), F.struct(F.length(file["file_name"]), file["file_name"], file["row_index"]).alias("place"))
    except AnalysisException:
        placed = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    return placed.repartitionByRange(partitions, "place").sortWithinPartitions("place").select("row.*")
