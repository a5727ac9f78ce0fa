"""Checks of the programme's records: repeated rows, ids in conflict, and rows that refer to nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each table of the programme, with the column that refers to another table.
REFERENCES: dict[str, tuple[str, str] | None] = {
    "governorates": None,
    "institutions": ("gov_id", "governorates"),
    "students": ("institution_id", "institutions"),
    "educators": ("institution_id", "institutions"),
    "distributions": ("institution_id", "institutions"),
    "reading_activities": ("student_id", "students"),
    "portal_logins": ("student_id", "students"),
}


def dangling_rows(rows: DataFrame, column: str, referred: DataFrame) -> DataFrame:
    """Rows whose ``column`` isn't NULL and doesn't occur in ``referred``."""
    return rows.where(F.col(column).isNotNull()).join(referred.select(column).distinct(), column, "left_anti").select(*rows.columns)


def audit_records(name: str, rows: DataFrame, reference: str | None = None, dangling: DataFrame | None = None) -> DataFrame:
    """One row of figures about a table whose first column is its id; an empty table has zeros.

    Equal rows are counted together first, so an id's rows are compared by number.
    """
    unlinked = F.col(reference).isNull() if reference else F.lit(False)
    different = rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows")).withColumn("_unlinked", F.when(unlinked, F.col("_rows")))
    by_id = different.groupBy(F.col(rows.columns[0]).alias("id")).agg(
        F.sum("_rows").alias("rows"), F.count("*").alias("different"), F.sum("_unlinked").alias("unlinked"))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    figures = by_id.agg(total("rows").alias("total_rows"), F.count("id").alias("ids"), (total("rows") - total("different")).alias("repeated_rows"),
                        F.count_if(F.col("different") > 1).alias("conflicting_ids"), total("unlinked").alias("unlinked_rows"))
    lost = dangling.count() if dangling is not None else 0
    return figures.select(F.lit(name).alias("table_name"), "*", F.lit(lost).cast("long").alias("dangling_rows"))
