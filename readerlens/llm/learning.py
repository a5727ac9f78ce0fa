"""Bounded labelled samples and folds for the classifiers that are trained here."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_CLASS = 2000
MAX_SAMPLE_CHARS = 50_000


def fold(doc_id: str | Column, folds: int) -> Column:
    """A document's fold, from 0 to folds - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds


def sample_rows(docs: DataFrame, labels: DataFrame, samples: int = SAMPLES_PER_CLASS) -> DataFrame:
    """Documents to learn from, with ``doc_id``, ``text`` and ``label``: at most ``samples`` of each label.

    ``labels`` has ``doc_id`` and ``label``; null labels are left out.  Ids are
    dealt into ``samples`` slots by hash and each slot gives one document, so the
    choice is the same in every run and no label is gathered in one task.  The
    chosen ids, a few thousand per label, are sent to all tasks that read texts.
    Texts longer than ``MAX_SAMPLE_CHARS`` are not learned from.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(samples))
    chosen = (labels.where("label is not null").groupBy("label", slot.alias("slot"))
              .agg(F.min("doc_id").alias("doc_id")).select("doc_id", "label"))
    found = docs.select("doc_id", "text").where(F.length("text").between(1, MAX_SAMPLE_CHARS)).join(F.broadcast(chosen), "doc_id")
    return found.select("doc_id", "text", "label")


def labelled_sample(docs: DataFrame, labels: DataFrame, samples: int = SAMPLES_PER_CLASS) -> pa.Table:
    """The rows of :func:`sample_rows` in the order of their ids."""
    return in_order(sample_rows(docs, labels, samples).toArrow())


def in_order(sample: pa.Table) -> pa.Table:
    return sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
