"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes ``(spark, docs, table_root)`` and returns the documents it
keeps, with the columns it got; the last returns packed pieces.  ``run`` writes
each stage's result to the shared checkpoint folder before the next one reads it.

Documents have an integer ``doc_id`` without nulls; a null in any other column
changes nothing.  A null or empty text is never toxic, repeats nothing and has no
words, so it stays until the mix, which only takes documents with words.  Rows that
share an id are documents of their own: of a row that comes twice one stays, different
texts both do.  An empty table gives an empty one in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerlens.llm.jobs import DOCUMENT_END, TOXIC_SCORE, tokenizer_json, training_labels
from readerlens.llm.mixing import mixed_documents
from readerlens.llm.near_duplicates import near_duplicates
from readerlens.llm.numbering import with_distinct_ids
from readerlens.llm.packing import pack_documents
from readerlens.llm.repeated_passages import without_repeated_passages
from readerlens.llm.storage import in_written_order, stored
from readerlens.llm.toxicity import fit_toxicity, without_toxic
from readerlens.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_toxic(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Documents that aren't toxic."""
    return without_toxic(docs, fit_toxicity(docs, training_labels(spark, table_root, "toxic")), TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    def without_copies(rows: DataFrame) -> DataFrame:
        copies = near_duplicates(rows).where("not kept").select("doc_id")
        return rows.join(copies, "doc_id", "left_anti").select(*rows.columns)

    return with_distinct_ids(without_copies, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    return _with_length(with_distinct_ids(without_repeated_passages, docs))


def mix(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Documents in training order, each source as often as its weight asks for."""
    return _with_length(with_distinct_ids(mixed_documents, docs))


def pack(spark: SparkSession, docs: DataFrame, table_root: str) -> DataFrame:
    """Token sequences for training; later documents of the mix go to later steps."""
    return pack_documents(in_written_order(docs.select("doc_id", "text")), tokenizer_json(), DOCUMENT_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, table_root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, table_root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_root), name)
    return docs
